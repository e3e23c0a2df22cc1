"""Consecutive positions 1..n over a global order, computed without one-task windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pumpjack.session import shared_dir

_LOCAL_BITS = 33


def global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add ``name`` = 1..n following ``order`` (which must be a total order).

    The frame is range-partitioned and sorted, each row gets its partition index and
    offset inside the partition, and per-partition counts (one row per partition) give
    each partition's starting position.  The numbered frame is checkpointed so both uses
    see the same rows.
    """
    shared_dir(df.sparkSession)
    numbered = (df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
                .checkpoint())
    part = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    local = F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1)
    numbered = numbered.withColumns({"_part": part, "_local": local})
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_start"))
    out = numbered.join(F.broadcast(starts), "_part")
    return out.withColumn(name, (F.col("_start") + F.col("_local") + 1).cast("long")).drop(
        "_mid", "_part", "_local", "_start")


# Newest-first picks keyed by (time, unique serial) pack both into one decimal: the time
# in microseconds, then the serial in the low digits.  A max over that key is a hash
# aggregate (a decimal buffer is fixed-width; a struct is not), and the serial of the
# winner fetches its row.  A row without a time sorts below every timed row.
_SERIAL_DIGITS = 20


def _serial_scale() -> Column:
    return F.lit(str(10 ** _SERIAL_DIGITS)).cast("decimal(38,0)")


def time_serial_key(ts: Column, serial: Column) -> Column:
    micros = F.coalesce(F.unix_micros(ts.cast("timestamp")) + 1, F.lit(0))
    return (micros.cast("decimal(38,0)") * _serial_scale() + serial.cast("decimal(38,0)")
            ).cast("decimal(38,0)")


def serial_of(key: Column) -> Column:
    """The serial packed into a ``time_serial_key``."""
    return (key % _serial_scale()).cast("long")
