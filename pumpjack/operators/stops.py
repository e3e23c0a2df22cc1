"""Stops of each well's motor, from readings of its state."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _runs(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Join neighbouring rows of equal state, in time order within ``keys``, to one run."""
    order = Window.partitionBy(*keys).orderBy("start_ts")
    changed = F.coalesce(F.col("on") != F.lag("on").over(order), F.lit(True))
    return (rows.withColumn("_changed", changed.cast("long"))
            .withColumn("_run", F.sum("_changed").over(order))
            .groupBy(*keys, "_run", "on")
            .agg(F.min("start_ts").alias("start_ts"), F.sum("readings").alias("readings"))
            .drop("_run"))


def motor_stops(r: DataFrame) -> DataFrame:
    """One row per stop: from the first reading with the motor off to the next with it on.

    ``r`` holds merged readings; those without a state or a time neither end nor lengthen a
    stop.  A stop that still lasts has no ``restart_ts`` and no length.  Readings are first
    joined to runs within each well-day, so a busy well's history is spread over many tasks,
    and only the few runs of a day are put in order per well.
    """
    states = r.where(F.col("estado_motor").isNotNull() & F.col("timestamp_lectura").isNotNull()).select(
        "well_id", F.to_date("timestamp_lectura").alias("day"),
        F.col("timestamp_lectura").alias("start_ts"), F.col("estado_motor").alias("on"),
        F.lit(1).cast("long").alias("readings"))
    runs = _runs(_runs(states, ["well_id", "day"]).drop("day"), ["well_id"])
    following = Window.partitionBy("well_id").orderBy("start_ts")
    ended = runs.withColumn("restart_ts", F.lead("start_ts").over(following))
    micros = (F.unix_micros(F.col("restart_ts").cast("timestamp"))
              - F.unix_micros(F.col("start_ts").cast("timestamp")))
    return ended.where(~F.col("on")).select(
        "well_id", "start_ts", "restart_ts", (micros / 60_000_000).alias("minutes"), "readings")
