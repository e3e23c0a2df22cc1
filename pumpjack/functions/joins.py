"""Join helpers with an explicit size check before a broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpjack.session import shared_dir

# A side is broadcast only when its estimated size, times an allowance for data that
# grows when decompressed, stays under this many bytes.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
DECOMPRESSION_ALLOWANCE = 10


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of ``df`` (file sizes scaled to the selected columns;
    aggregates and filters never estimate above their input).  No job runs."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def bounded_broadcast(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast when its estimated size, with the decompression
    allowance, is at most ``max_bytes``; otherwise leave the join to a shuffle (which
    adaptive execution may still turn into a broadcast once sizes are measured)."""
    if estimated_bytes(df) * DECOMPRESSION_ALLOWANCE <= max_bytes:
        return F.broadcast(df)
    return df


def broadcast_per_key(df: DataFrame, keys: DataFrame,
                      max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast when ``keys`` passes the size check of ``bounded_broadcast``.

    For a narrow ``df`` with at most one row for each row of ``keys``, such as an aggregate by
    key over a far larger table, whose own estimate says nothing about its size."""
    if estimated_bytes(keys) * DECOMPRESSION_ALLOWANCE <= max_bytes:
        return F.broadcast(df)
    return df


def counted_broadcast(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """``df``, a narrow table, computed once into the checkpoint folder and marked for broadcast
    when it has at most ``max_rows`` rows.  For aggregates whose size can't be told beforehand."""
    shared_dir(df.sparkSession)
    known = df.checkpoint()
    return F.broadcast(known) if known.count() <= max_rows else known


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of ``one_row`` (a global aggregate: exactly one row) to every row
    of ``df``.

    The row is packed into one struct and read as a scalar subquery, which Spark runs
    once and reads as a constant, so no join or shuffle touches ``df``.
    """
    packed = one_row.select(F.struct(*one_row.columns).alias("row")).scalar()
    return df.select("*", *[packed[c].alias(c) for c in one_row.columns])
