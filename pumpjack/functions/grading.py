"""Traffic-light grading as column expressions (no UDF).

``grade`` compares a value with a reference: the rounded percent variance is tested
against four thresholds, ``>=`` when higher is better and ``<=`` when lower is better.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pumpjack.config import LEVELS
from pumpjack.functions.numeric import dec, r2


def variance(value: Column, reference: Column) -> Column:
    """Percent variance rounded to 2 places, computed in decimal (callers guard a zero
    reference)."""
    return r2((dec(value) - dec(reference)) / dec(reference) * 100)


def grade_level(value: Column, reference: Column, direction: Column | str,
                t0: Column | float, t1: Column | float, t3: Column | float,
                t4: Column | float) -> tuple[Column, Column]:
    """Return ``(variance, level)``: NULL value gives level 7; a NULL or zero reference
    gives level 1; otherwise 0, 1, 3, 4 or 5 from the thresholds."""
    t0, t1, t3, t4 = (F.lit(t) if not isinstance(t, Column) else t for t in (t0, t1, t3, t4))
    direction = F.lit(direction) if isinstance(direction, str) else direction
    usable = value.isNotNull() & reference.isNotNull() & (reference != 0)
    var = F.when(usable, variance(value, reference))
    higher = direction == "H"

    def passes(t: Column) -> Column:
        return F.when(higher, var >= t).otherwise(var <= t)

    level = (F.when(value.isNull(), 7)
             .when(reference.isNull() | (reference == 0), 1)
             .when(passes(t0), 0).when(passes(t1), 1).when(passes(t3), 3)
             .when(passes(t4), 4).otherwise(5))
    return var, level.cast("int")


def level_status(level: Column) -> Column:
    expr = F.lit(None).cast("string")
    for lvl, (status, _, _) in LEVELS.items():
        expr = F.when(level == lvl, status).otherwise(expr)
    return expr


def level_severity(level: Column) -> Column:
    expr = F.lit(None).cast("string")
    for lvl, (_, severity, _) in LEVELS.items():
        expr = F.when(level == lvl, severity).otherwise(expr)
    return expr


def level_colour(level: Column) -> Column:
    expr = F.lit(None).cast("string")
    for lvl, (_, _, colour) in LEVELS.items():
        expr = F.when(level == lvl, colour).otherwise(expr)
    return expr
