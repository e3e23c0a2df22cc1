"""Readings: merging repeated readings, the latest reading per well, reserve lookups.

A well can report the same timestamp more than once (re-sent rows, or repeated rows
with other values).  ``merge_readings`` keeps one row per ``(well_id, timestamp_lectura)``
whose every column is the largest non-null value of those rows; for the motor state
that means "on if any row is on".
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpjack.functions.joins import bounded_broadcast, broadcast_per_key
from pumpjack.sources.tables import CARD_COLUMNS

KEY = ["well_id", "timestamp_lectura"]


def merge_readings(readings: DataFrame) -> DataFrame:
    """One row per ``(well_id, timestamp_lectura)``, each column its largest non-null value.

    Catalyst prunes the aggregates a caller does not use, so selecting three columns of
    the result only aggregates those three.  Partial aggregation runs before the shuffle.
    """
    measures = [c for c in readings.columns if c not in KEY]
    return readings.groupBy(*KEY).agg(*[F.max(c).alias(c) for c in measures])


def merge_with_cards(readings: DataFrame) -> DataFrame:
    """``merge_readings`` for callers that need every column.  The largest text can't use a hash
    aggregate, so the few rows with dynamometer cards are merged apart and joined by the key,
    on which both sides are already partitioned."""
    numbers = merge_readings(readings.drop(*CARD_COLUMNS))
    carded = F.coalesce(*CARD_COLUMNS).isNotNull()
    cards = merge_readings(readings.where(carded).select(*KEY, *CARD_COLUMNS))
    return numbers.join(cards, KEY, "left").select(readings.columns)


def with_day_hour(r: DataFrame) -> DataFrame:
    return r.withColumns({
        "day": F.to_date("timestamp_lectura"),
        "hour": F.hour("timestamp_lectura"),
    })


def newest_times(readings: DataFrame, wells: DataFrame) -> DataFrame:
    """The newest ``timestamp_lectura`` of each well of ``wells``, one row per well."""
    well_ids = bounded_broadcast(wells.select("well_id").distinct())
    return (readings.select(*KEY).join(well_ids, "well_id", "left_semi")
            .groupBy("well_id").agg(F.max("timestamp_lectura").alias("timestamp_lectura")))


def latest_readings(readings: DataFrame, wells: DataFrame,
                    newest: DataFrame | None = None) -> DataFrame:
    """The merged newest reading of every well in ``wells``.

    Only the newest timestamp per well is looked up (a small aggregate with one row per
    well, partially aggregated before its shuffle), then only the raw rows at that
    timestamp are merged.  That per-well table is broadcast when the list of wells is
    small enough, so the full readings table is not shuffled for the semi join.  Pass
    ``newest`` (see ``newest_times``) where the newest times are already known.
    """
    if newest is None:
        newest = newest_times(readings, wells)
    rows = readings.join(broadcast_per_key(newest, wells.select("well_id")), KEY, "left_semi")
    return merge_readings(rows)


def snapshot(wells: DataFrame, readings: DataFrame, newest: DataFrame | None = None) -> DataFrame:
    """One row per well of ``wells`` with its merged newest reading (NULLs for a well
    that never reported) and ``last_ts``."""
    latest = latest_readings(readings, wells, newest).withColumnRenamed("timestamp_lectura", "last_ts")
    return wells.select("well_id").join(latest, "well_id", "left")


def newest_reserve(reserves: DataFrame) -> DataFrame:
    """Each well's newest reserve record: latest ``fecha_registro``; rows of that date are
    merged column by column taking the largest non-null value."""
    cols = [c for c in reserves.columns if c not in ("well_id", "fecha_registro")]
    per_date = reserves.groupBy("well_id", "fecha_registro").agg(
        *[F.max(c).alias(c) for c in cols])
    newest = per_date.groupBy("well_id").agg(
        F.max_by(F.struct(*cols), "fecha_registro").alias("r"),
        F.max("fecha_registro").alias("fecha_registro"))
    return newest.select("well_id", "fecha_registro", "r.*")


def refresh_snapshot(wells: DataFrame, previous: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Newest row per well over a previous snapshot (``last_ts`` and measures) and new
    merged readings; rows at the same time merge column by column, so a late row never
    displaces a newer one.  Silent wells keep a row of NULLs.  Work is proportional to
    the wells plus the new rows, not to the history."""
    cols = [c for c in previous.columns if c != "well_id"]
    new = new_rows.withColumnRenamed("timestamp_lectura", "last_ts").select("well_id", *cols)
    both = previous.where(F.col("last_ts").isNotNull()).unionByName(new)
    merged = both.groupBy("well_id", "last_ts").agg(
        *[F.max(c).alias(c) for c in cols if c != "last_ts"])
    newest = merged.groupBy("well_id").agg(F.max("last_ts").alias("last_ts"))
    latest = merged.join(newest, ["well_id", "last_ts"], "left_semi")
    return wells.select("well_id").join(latest, "well_id", "left").select(*previous.columns)
