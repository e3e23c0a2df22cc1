"""End-to-end jobs: the full reporting rebuild and one polling cycle.

Both write every table they produce and read it back before the next step uses it, so
each step starts from files in the shared folder rather than from an ever longer plan,
and a lost executor only costs the step it was running.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpjack.operators import dimensions, grading, landing, quality, rollups, serving
from pumpjack.operators.readings import merge_readings, merge_with_cards, refresh_snapshot
from pumpjack.operators.readings import snapshot as build_snapshot
from pumpjack.operators.snapshot import link_status
from pumpjack.plans.context import Warehouse
from pumpjack.plans.ingest import take_payloads
from pumpjack.plans.params import AS_OF
from pumpjack.plans.quality import consistency_of
from pumpjack.plans.serving import KPI_METRICS, fill_defaults_of, kpi_wide_of
from pumpjack.session import run_dir
from pumpjack.sources.sinks import insert_missing, publish, replace_partitions, write_new
from pumpjack.sources.store import Store


class _Writer:
    """Writes named tables under one folder and remembers them for the census."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root, self.paths = spark, root, {}

    def save(self, name: str, df: DataFrame, partitions: list[str] | None = None,
             spread: list[str] | None = None) -> DataFrame:
        path = os.path.join(self.root, name)
        self.paths[name] = path
        if partitions:
            return replace_partitions(df, path, partitions, spread)
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def census(self) -> DataFrame:
        parts = [self.spark.read.parquet(p).agg(F.count(F.lit(1)).alias("rows"))
                 .select(F.lit(n).alias("table_name"), "rows") for n, p in self.paths.items()]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def full_reporting_rebuild(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                           as_of: str = AS_OF) -> DataFrame:
    """Rebuild every reporting table from the raw inputs, in dependency order: readings (those
    stored, with those that only landing holds), range verdicts, dimensions, hourly, daily and
    monthly facts with their derived values, the snapshot, its grades, consistency and filled
    defaults, and the wide KPI table.  Returns the row count of each table written.

    Every run writes a folder of its own under ``out_dir``, so nothing is left of dates that the
    inputs no longer hold; the table ``current`` there names the newest complete run."""
    w = Warehouse(spark, base_dir)
    run = run_dir(spark, "warehouse")
    out = _Writer(spark, os.path.join(out_dir, os.path.basename(run)) if out_dir else run)
    day = F.to_date("timestamp_lectura")
    big = ["well_id", "timestamp_lectura"]
    landed = out.save("landing_readings",
                      landing.pivot_tags(w.t.scada_landing, w.t.tag_map, w.wells).withColumn("date", day),
                      ["date"]).drop("date")
    readings = out.save("readings", merge_with_cards(w.readings.unionByName(landed)).withColumn("date", day),
                        ["date"]).drop("date")
    # Every later step reads the written readings, not the raw table.
    w.readings = w.merged = readings
    out.save("dq_results", quality.range_verdicts(readings).withColumn("date", day), ["date"],
             big + ["rule"])
    out.paths["dim_date"] = os.path.join(out.root, "dim_date")
    insert_missing(dimensions.dim_date(dimensions.calendar_bounds(readings)),
                   out.paths["dim_date"], ["date_key"])
    out.save("dim_hour", dimensions.dim_hour(spark))
    out.save("dim_well", dimensions.dim_well(w.wells, w.reserve))
    w.hourly = out.save("hourly", w.hourly, ["day"])
    w.day_facts = out.save("daily", w.day_facts.withColumn("month", F.date_format("day", "yyyy-MM")),
                           ["month"]).drop("month")
    out.save("hourly_kpis", w.hourly_kpis, ["day"])
    w.daily_kpis = out.save("daily_kpis", w.daily_kpis)
    w.hourly_physics = out.save("hourly_physics", w.hourly_physics, ["day"])
    w.gap_fill = out.save("daily_gap_fill", w.gap_fill)
    w.daily_averages = out.save("daily_averages", w.daily_averages)
    w.monthly = out.save("monthly", w.monthly, ["month"])
    out.save("monthly_refresh", w.monthly_refresh, ["month"])
    w.snapshot = out.save("snapshot", w.snapshot)
    out.save("grades", grading.grade_snapshot_kpis(w.snapshot, w.targets, w.metrics))
    out.save("dq_consistency", consistency_of(w))
    out.save("filled_snapshot", fill_defaults_of(w))
    out.save("kpi_wide", kpi_wide_of(w, as_of))
    if out_dir:
        publish(spark.range(1).select(F.lit(out.root).alias("path")), os.path.join(out_dir, "current"))
    return out.census()


def polling_cycle(spark: SparkSession, base_dir: str, state_dir: str | None = None,
                  as_of: str = AS_OF) -> DataFrame:
    """One poll: take in payloads that no earlier poll took in, pivot them to readings,
    append them to the polled readings, refresh the snapshot from the previous one, and
    write the serving row of every well (link state and KPI grades).

    All of it is kept in the store in ``state_dir`` and counts in one step at the end, so a poll that
    stops early is repeated in full by the next one.  Payloads are known by their digests: one that
    is stored late is still read, and none is read twice.  The first poll starts from the snapshot
    of the stored readings.
    """
    store = Store(spark, state_dir or run_dir(spark, "polling"))
    w = Warehouse(spark, base_dir)
    taken = take_payloads(store, w.t.api_payloads)
    new = write_new(merge_readings(landing.pivot_tags(store.read_written(taken["landing"]), w.t.tag_map, w.wells)),
                    "polled-readings")
    previous = store.read("snapshot")
    if previous is None:
        previous = build_snapshot(w.wells, w.readings)
    one = F.lit("all")
    snapshot = store.write(refresh_snapshot(w.wells, previous, new), one)
    w.snapshot = snap = store.read_written(snapshot)
    levels = serving.kpi_levels(grading.grade_snapshot_kpis(snap, w.targets, w.metrics),
                                KPI_METRICS)
    row = store.write(snap.select("well_id", "last_ts", "estado_motor")
                      .join(link_status(snap, as_of), "well_id", "left").join(levels, "well_id", "left"), one)
    store.commit(replaced={"snapshot": snapshot, "serving": row},
                 added=taken | {"readings": store.write(new, F.to_date("timestamp_lectura"))})
    return store.read("serving")
