"""Rounding and guarded arithmetic.

Stored values are rounded half up (away from zero on a tie) at fixed points, and later
steps read the rounded value.  Spark's ``round`` rounds the decimal form of a double half
up, which is what a ``NUMERIC(p, s)`` column does on store.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dec(col: Column) -> Column:
    """A measure as a decimal with 6 places (its stored scale), so that sums, means and
    ratios that land exactly on a half cent round the way a NUMERIC column does."""
    return col.cast("decimal(28,6)")


def r2(col: Column) -> Column:
    """Round half up to 2 places; the result is a double."""
    return F.round(col, 2).cast("double")


def rnd(col: Column, places: int) -> Column:
    return F.round(col, places).cast("double")


def pct_variance(value: Column, reference: Column) -> Column:
    """``(value - reference) / reference * 100`` rounded to 2 places, computed in decimal;
    NULL for a zero or NULL reference."""
    return F.when(reference != 0, r2((dec(value) - dec(reference)) / dec(reference) * 100))
