"""Physical plan checks: one scan for all range rules, no Python on telemetry rows, no
pair-producing joins, and date filters that reach the scan."""

import pytest

from pumpjack.operators import quality
from pumpjack.operators.readings import merge_readings
from pumpjack.plans import grades, ingest, models, reporting, serving, snapshots
from pumpjack.sources.tables import Tables
from tests.conftest import data_dir

FORBIDDEN = ["PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
             "BroadcastNestedLoopJoin"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_range_rules_scan_readings_once(spark):
    t = Tables(spark, data_dir("sf0.01"))
    plan = plan_of(quality.range_verdicts(merge_readings(t.well_readings)))
    assert plan.count("well_readings.parquet") == 1


@pytest.mark.parametrize("job", [
    reporting.hourly_kpis, reporting.daily_kpis, reporting.counter_deltas,
    reporting.hourly_physics, snapshots.snapshot_metrics, snapshots.well_physics,
    snapshots.effective_limits, grades.grade_snapshot_kpis, grades.grade_hourly,
    grades.grade_metric_values, models.inflow_asof_hourly, models.diagnosis_accuracy,
    serving.kpi_wide, serving.well_alerts, ingest.pivot_tags, ingest.latest_tag_values,
])
def test_no_python_or_pair_joins(spark, job):
    plan = plan_of(job(spark, data_dir("sf0.01")))
    for word in FORBIDDEN:
        assert word not in plan, word


def test_day_filter_reaches_scan(spark):
    plan = plan_of(ingest.latest_tag_values(spark, data_dir("sf0.01")))
    assert "GreaterThanOrEqual(moddate" in plan and "LessThan(moddate" in plan
