"""Data-quality, model-result, dimension and serving jobs against their reference SQL."""

import pytest

from pumpjack.plans import models, quality, reference_sql, serving
from pumpjack.plans.grades import grade_hourly
from tests.conftest import data_dir

CASES = {
    "dq_range_check": (quality.dq_range_check, ["well_id", "timestamp_lectura", "rule"]),
    "dq_well_status": (quality.dq_well_status, ["well_id"]),
    "dq_row_flags": (quality.dq_row_flags, ["well_id", "timestamp_lectura"]),
    "dq_consistency": (quality.dq_consistency, ["rule_code"]),
    "validate_diagnoses": (quality.validate_diagnoses, ["diagnostico_id"]),
    "find_orphans": (quality.find_orphans, ["kind", "id"]),
    "reconcile_layers": (quality.reconcile_layers, ["well_id"]),
    "tag_coverage": (quality.tag_coverage, ["rank"]),
    "table_census": (quality.table_census, ["table_name"]),
    "status_distribution": (quality.status_distribution, ["dimension", "status"]),
    "top_diagnosis": (models.top_diagnosis, ["well_id"]),
    "diagnosis_accuracy": (models.diagnosis_accuracy, ["well_id"]),
    "inflow_to_snapshot": (models.inflow_to_snapshot, ["well_id"]),
    "inflow_asof_hourly": (models.inflow_asof_hourly, ["well_id", "day", "hour"]),
    "remaining_reserves": (models.remaining_reserves, ["well_id", "month"]),
    "dim_date": (serving.dim_date, ["date_key"]),
    "dim_hour": (serving.dim_hour, ["hour"]),
    "dim_month": (serving.dim_month, ["year_month"]),
    "dim_well": (serving.dim_well, ["well_id"]),
    "kpi_periods": (serving.kpi_periods, ["well_id", "period", "period_start"]),
    "well_selector": (serving.well_selector, ["well_id"]),
    "well_alerts": (serving.well_alerts, ["well_id"]),
    "grade_hourly": (grade_hourly, ["well_id", "day", "hour", "metric"]),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_profile_completeness(spark, scale):
    """Exact counts match; distinct counts are sketches within 5% of the exact value."""
    base = data_dir(scale)
    got = {r["column_name"]: r for r in quality.profile_completeness(spark, base).collect()}
    from tests.compare import duck
    want = duck(reference_sql("profile_completeness"), base)
    assert len(got) == len(want)
    for row in want.itertuples():
        g = got[row.column_name]
        assert g["rows"] == row.rows and g["non_null"] == row.non_null
        assert abs(g["coverage_pct"] - row.coverage_pct) < 1e-9
        assert abs(g["distinct_approx"] - row.distinct_approx) <= 0.05 * row.distinct_approx + 1


def test_dq_range_check_rerun_replaces_dates(spark, tmp_path):
    base = data_dir("sf0.001")
    out = str(tmp_path / "dq")
    first = quality.dq_range_check(spark, base, out).count()
    again = quality.dq_range_check(spark, base, out).count()
    assert first == again > 0


def test_validate_diagnoses_splits_tables(spark, tmp_path):
    base = data_dir("odd")
    out = str(tmp_path / "diag")
    checked = quality.validate_diagnoses(spark, base, out)
    clean = spark.read.parquet(f"{out}/clean")
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert clean.count() == checked.where("valid").count()
    assert quarantine.count() == checked.where("NOT valid").count() > 0
    assert "failed" in quarantine.columns and "failed" not in clean.columns


def test_dim_date_inserts_only_missing(spark, tmp_path):
    base = data_dir("sf0.001")
    out = str(tmp_path / "dim_date")
    first = serving.dim_date(spark, base, out).count()
    assert serving.dim_date(spark, base, out).count() == first
