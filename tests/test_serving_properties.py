"""Serving jobs without a fixed column list: keys, coverage and agreement with the facts."""

import datetime

import pytest
from pyspark.sql import functions as F

from pumpjack.plans import reporting, serving
from pumpjack.plans.params import AS_OF
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request):
    return data_dir(request.param)


def wells(spark, base):
    return {r["well_id"] for r in spark.read.parquet(f"{base}/well_master.parquet").collect()}


def test_kpi_wide_keys_today_and_daily_values(spark, base):
    wide = serving.kpi_wide(spark, base)
    assert wide.groupBy("well_id", "day").count().where("count > 1").count() == 0
    today = datetime.date.fromisoformat(AS_OF[:10])
    assert {r["well_id"] for r in wide.where(F.col("day") == F.lit(today)).collect()} == wells(spark, base)
    assert wide.where(F.col("day") > F.lit(today)).count() == 0
    kpis = reporting.daily_kpis(spark, base).select("well_id", "day", F.col("uptime_pct").alias("u"))
    j = wide.join(kpis, ["well_id", "day"])
    assert j.where(~F.col("uptime_pct").eqNullSafe(F.col("u"))).count() == 0


def test_kpi_views(spark, base):
    daily = serving.kpi_daily_history(spark, base)
    assert daily.where(F.col("mtbf_day_hours").isNull()).count() == 0
    monthly = serving.kpi_monthly_summary(spark, base)
    for r in monthly.select("day", "month_label").collect():
        assert r["month_label"] == r["day"].strftime("%b %Y")


def test_dashboard_and_summary_one_row_per_well(spark, base):
    for df in (serving.dashboard(spark, base), serving.status_summary(spark, base)):
        ids = [r["well_id"] for r in df.select("well_id").collect()]
        assert len(ids) == len(set(ids))
        assert set(ids) <= wells(spark, base)


def test_summary_explains_its_grades(spark, base):
    for row in serving.status_summary(spark, base).collect():
        for name in ("mtbf", "uptime", "kwh_bbl", "vol_eff", "pump_fill", "rod_load"):
            value, target, variance = (row[f"{name}{part}"] for part in ("", "_target", "_variance"))
            assert (row[f"{name}_level"] == 7) == (value is None)
            assert row[f"{name}_label"] and row[f"{name}_severity"] and row[f"{name}_colour"].startswith("#")
            if value is not None and target:
                assert abs(variance - (value - target) / target * 100) < 0.006


def test_fill_defaults_leaves_no_gaps(spark, base):
    filled = serving.fill_defaults(spark, base)
    assert filled.count() == len(wells(spark, base))
    for c in ("region", "drive_frequency_hz", "stem_tilt", "ai_accuracy", "data_quality_pct",
              "qmax", "load_legend", "mtbf_baseline"):
        assert filled.where(F.col(c).isNull()).count() == 0, c
    assert filled.where(F.col("qmax") < 0).count() == 0
