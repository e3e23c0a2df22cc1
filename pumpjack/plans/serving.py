"""Serving jobs: dimensions, KPI tables, dashboard, picker and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpjack.operators import dimensions, grading, models, serving
from pumpjack.operators.readings import newest_times
from pumpjack.operators.snapshot import link_status
from pumpjack.plans.context import Warehouse
from pumpjack.plans.params import AS_OF
from pumpjack.session import run_dir
from pumpjack.sources.sinks import insert_missing

KPI_METRICS = ["kpi_mtbf", "kpi_uptime", "kpi_kwh_bbl", "kpi_vol_eff", "pump_fill_monitor"]


def _calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    return dimensions.dim_date(dimensions.calendar_bounds(Warehouse(spark, base_dir).readings))


def dim_date(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Calendar covering the readings, padded by a year on each side.

    Dates are inserted into the table at ``table_dir`` only when missing, so a rerun adds
    nothing and rows already there are kept as they are.
    """
    table_dir = table_dir or run_dir(spark, "dim_date")
    return insert_missing(_calendar(spark, base_dir), table_dir, ["date_key"])


def dim_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 24 hours of the day with day and night labels."""
    return dimensions.dim_hour(spark)


def dim_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Months of the calendar dimension."""
    return dimensions.dim_month(_calendar(spark, base_dir))


def dim_well(spark: SparkSession, base_dir: str) -> DataFrame:
    """The well dimension."""
    w = Warehouse(spark, base_dir)
    return dimensions.dim_well(w.wells, w.reserve)


def kpi_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Day and month KPI rows with a period column."""
    w = Warehouse(spark, base_dir)
    return serving.kpi_periods(w.daily, w.daily_kpis, w.monthly)


def _levels(w: Warehouse) -> DataFrame:
    graded = grading.grade_snapshot_kpis(w.snapshot, w.targets, w.metrics)
    return serving.kpi_levels(graded, KPI_METRICS)


def _loads(w: Warehouse) -> DataFrame:
    return grading.grade_loads(w.wells, w.physics, w.metrics, w.variances)


def well_selector(spark: SparkSession, base_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Wells in the operator picker's order."""
    w = Warehouse(spark, base_dir).keep("snapshot")
    return serving.well_selector(w.wells, link_status(w.snapshot, as_of), w.snapshot)


def well_alerts(spark: SparkSession, base_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Wells with KPI alerts, an offline link or a stopped motor."""
    w = Warehouse(spark, base_dir).keep("snapshot")
    return serving.well_alerts(_levels(w), _loads(w), link_status(w.snapshot, as_of), w.snapshot)


def dashboard(spark: SparkSession, base_dir: str, as_of: str = AS_OF) -> DataFrame:
    """One dashboard row per well."""
    w = Warehouse(spark, base_dir).keep("snapshot")
    return serving.dashboard(dimensions.dim_well(w.wells, w.reserve), w.snapshot, w.metrics,
                             w.physics, _levels(w), link_status(w.snapshot, as_of))


def status_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Value, target, variance and grade per well for the six headline KPIs."""
    w = Warehouse(spark, base_dir).keep("snapshot")
    return serving.status_summary(grading.grade_snapshot_kpis(w.snapshot, w.targets, w.metrics), _loads(w))


def fill_defaults_of(w: Warehouse) -> DataFrame:
    """The filled snapshot of a warehouse context."""
    acc = models.diagnosis_accuracy(models.top_diagnosis(w.t.card_strokes, w.t.stroke_diagnoses),
                                    w.t.expert_reviews)
    return serving.fill_defaults(w.snapshot, w.targets, dimensions.dim_well(w.wells, w.reserve),
                                 _loads(w), acc, models.newest_inflow(w.t.inflow_results))


def fill_defaults(spark: SparkSession, base_dir: str) -> DataFrame:
    """Snapshot with its remaining gaps filled after grading."""
    return fill_defaults_of(Warehouse(spark, base_dir).keep("snapshot"))


def _kept_for_kpis(spark: SparkSession, base_dir: str) -> Warehouse:
    """Daily facts and the snapshot as written tables: two scans of the readings in all."""
    w = Warehouse(spark, base_dir).keep("day_facts")
    w.newest = newest_times(w.day_facts.withColumnRenamed("last_ts", "timestamp_lectura"), w.wells)
    return w.keep("snapshot")


def kpi_wide_of(w: Warehouse, as_of: str) -> DataFrame:
    """The wide KPI table of a warehouse context."""
    levels = _levels(w)
    current = (levels.select("well_id", *[F.col(c).alias(f"current_{c}")
                                          for c in levels.columns if c != "well_id"])
               .join(w.targets.select("well_id", "mtbf_target", "uptime_target",
                                      "kwh_bbl_target", "vol_eff_target"), "well_id", "left"))
    return serving.kpi_wide(w.daily, w.daily_kpis, w.gap_fill, w.monthly, current, w.wells, as_of)


def kpi_wide(spark: SparkSession, base_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The wide KPI serving table."""
    return kpi_wide_of(_kept_for_kpis(spark, base_dir), as_of)


def kpi_daily_history(spark: SparkSession, base_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Wide KPI rows that carry a daily MTBF."""
    wide = kpi_wide_of(_kept_for_kpis(spark, base_dir), as_of)
    return wide.where(F.col("mtbf_day_hours").isNotNull()).select(
        "well_id", "day", "mtbf_day_hours", "mtbf_day_days", "uptime_pct", "kwh_bbl",
        "vol_eff_pct", "oil", "fluid", "run_hours", "failures", "mtbf_target", "uptime_target",
        "current_kpi_mtbf_level", "current_kpi_uptime_level")


def kpi_monthly_summary(spark: SparkSession, base_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Wide KPI rows with a monthly MTBF, labelled ``Mon YYYY`` (still one row per day)."""
    wide = kpi_wide_of(_kept_for_kpis(spark, base_dir), as_of)
    return wide.where(F.col("mtbf_month_hours").isNotNull()).select(
        "well_id", "day", "month", F.date_format("day", "MMM yyyy").alias("month_label"),
        "mtbf_month_hours", "mtbf_month_days", "month_uptime_pct", "month_kwh_bbl",
        "month_oil", "month_fluid", "month_days")
