"""Dynamometer card text: a bracketed, comma separated list of numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction.
NUMBER_TOKEN = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def parse_card(text: Column) -> Column:
    """Card text to ``array<double>``: brackets and white space removed, split on commas,
    non-numeric tokens dropped, order kept.  No number left gives NULL."""
    cleaned = F.regexp_replace(text, r"[\[\]\s]", "")
    tokens = F.filter(F.split(cleaned, ","), lambda t: t.rlike(NUMBER_TOKEN))
    numbers = F.transform(tokens, lambda t: t.cast("double"))
    return F.when(F.size(numbers) > 0, numbers)


def card_max(text: Column) -> Column:
    """Largest number on a card; NULL for a blank or junk card."""
    return F.array_max(parse_card(text))
