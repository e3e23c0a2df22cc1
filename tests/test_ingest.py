"""Landing and ingest jobs against their reference SQL, plus their write semantics."""

import os

import pytest
from pyspark.sql import functions as F

from pumpjack.plans import ingest, reference_sql
from pumpjack.plans.reporting import daily_rollup, hourly_rollup, monthly_rollup
from tests.compare import assert_same
from tests.conftest import data_dir

CASES = {
    "ingest_api_payloads": (ingest.ingest_api_payloads,
                            ["unit_id", "location_id", "var_id", "measure", "moddate", "modtime"]),
    "incremental_landing_extract": (ingest.incremental_landing_extract, ["idn"]),
    "latest_tag_values": (ingest.latest_tag_values, ["unit_id", "location_id", "var_id"]),
    "upsert_readings": (ingest.upsert_readings, ["well_id", "timestamp_lectura"]),
    "pivot_tags": (ingest.pivot_tags, ["well_id", "timestamp_lectura"]),
    "discover_wells": (ingest.discover_wells, ["well_id"]),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, scale):
    job, key = CASES[name]
    base = data_dir(scale)
    assert_same(job(spark, base), reference_sql(name), base, key)


def test_extract_saves_watermark_and_reruns_same(spark, tmp_path):
    base, state = data_dir("sf0.01"), str(tmp_path / "state")
    first = ingest.incremental_landing_extract(spark, base, "2025-09-20 00:00:00", state)
    again = ingest.incremental_landing_extract(spark, base, "2025-09-20 00:00:00", state)
    assert sorted(r.idn for r in first.select("idn").collect()) == \
        sorted(r.idn for r in again.select("idn").collect())
    newest = first.agg(F.max("event_ts")).first()[0]
    # The next run without a watermark starts from the saved one and finds nothing newer.
    assert ingest.incremental_landing_extract(spark, base, None, state).count() == 0
    saved = spark.read.parquet(f"{state}/watermark").first()["new_watermark"]
    assert saved == newest


def test_upsert_rerun_changes_nothing(spark, tmp_path):
    out = str(tmp_path / "readings")
    merged = ingest.upsert_readings(spark, data_dir("odd"), out)
    rerun = ingest.upsert_readings(spark, data_dir("odd"), out)
    assert merged.count() > 0 and _same(merged, rerun)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_backfill_rejects_reversed_range(spark):
    with pytest.raises(ValueError):
        ingest.backfill_reporting_range(spark, data_dir("odd"), "2025-09-12", "2025-09-10")
