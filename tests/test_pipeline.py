"""End-to-end jobs: the full rebuild writes every table; polls refresh the snapshot."""

import os

import pytest
from pyspark.sql import functions as F

from pumpjack.plans import ingest, pipeline, reporting
from pumpjack.plans.snapshots import link_status
from tests.conftest import data_dir


def test_full_rebuild_writes_all_tables(spark, tmp_path):
    base = data_dir("odd")
    census = {r["table_name"]: r["rows"] for r in
              pipeline.full_reporting_rebuild(spark, base, str(tmp_path / "wh")).collect()}
    assert set(census) >= {"readings", "dq_results", "dim_date", "dim_hour", "dim_well", "hourly",
                           "daily", "monthly", "snapshot", "grades", "kpi_wide"}
    assert census["dim_hour"] == 24
    # Readings that only landing holds count as well.
    landed = ingest.pivot_tags(spark, base).select("well_id", "timestamp_lectura")
    times = (spark.read.parquet(f"{base}/well_readings.parquet").select("well_id", "timestamp_lectura")
             .union(landed).distinct().withColumn("day", F.to_date("timestamp_lectura")))
    assert census["readings"] == times.count() > reporting.hourly_rollup(spark, base).count()
    assert census["hourly"] == times.select("well_id", "day", F.hour("timestamp_lectura")).distinct().count()
    assert census["daily"] == times.select("well_id", "day").distinct().count()
    assert census["snapshot"] == spark.read.parquet(f"{base}/well_master.parquet").count()


def test_polling_cycle_twice(spark, tmp_path):
    base, state = data_dir("sf0.01"), str(tmp_path / "poll")
    first = pipeline.polling_cycle(spark, base, state)
    wells = spark.read.parquet(f"{base}/well_master.parquet").count()
    assert first.count() == wells
    # The second poll finds no new payloads and keeps the same snapshot times.
    second = pipeline.polling_cycle(spark, base, state)
    a = {r["well_id"]: r["last_ts"] for r in first.select("well_id", "last_ts").collect()}
    b = {r["well_id"]: r["last_ts"] for r in second.select("well_id", "last_ts").collect()}
    assert a == b
    # Polled payload readings can only move a well's last reading forward.
    base_last = {r["well_id"]: r["last_ts"] for r in
                 spark.read.parquet(f"{base}/well_readings.parquet").groupBy("well_id")
                 .agg(F.max("timestamp_lectura").alias("last_ts")).collect()}
    for well, ts in a.items():
        if well in base_last:
            assert ts >= base_last[well]
    assert set(r["state"] for r in first.collect()) <= {"ONLINE", "DELAYED", "OFFLINE"}
    assert link_status(spark, base).count() == wells


def test_rebuild_computes_each_reading_once(spark, sf001, tmp_path, monkeypatch):
    """Dealing rows by range samples them first, which would compute the readings twice."""
    ranged = []
    monkeypatch.setattr(type(spark.range(0)), "repartitionByRange", lambda df, *cols: ranged.append(cols) or df)

    def stop(readings):
        raise InterruptedError

    monkeypatch.setattr(pipeline.quality, "range_verdicts", stop)
    with pytest.raises(InterruptedError):
        pipeline.full_reporting_rebuild(spark, sf001, str(tmp_path))
    assert not ranged
