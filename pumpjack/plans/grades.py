"""Grading jobs: KPI levels, load bands, limit bands, tolerance and their combination."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pumpjack.operators import grading
from pumpjack.plans.context import Warehouse


def grade_snapshot_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Traffic-light levels of each well's current KPIs."""
    w = Warehouse(spark, base_dir)
    return grading.grade_snapshot_kpis(w.snapshot, w.targets, w.metrics)


def grade_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Levels of each well-hour's MTBF, uptime, energy per barrel and efficiency."""
    w = Warehouse(spark, base_dir)
    return grading.grade_hourly(w.hourly, w.hourly_kpis, w.targets)


def grade_metric_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Levels of every reading value named by its well's limits, against their targets."""
    w = Warehouse(spark, base_dir)
    return grading.grade_metric_values(w.merged, w.limits)


def grade_loads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unit and rod load bands and the pump stroke colour per well."""
    w = Warehouse(spark, base_dir)
    return grading.grade_loads(w.wells, w.physics, w.metrics, w.variances)


def grade_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Band states of snapshot values against warning and critical limits."""
    w = Warehouse(spark, base_dir)
    return grading.grade_bands(grading.limit_values(w.snapshot, w.effective_limits))


def grade_tolerance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tolerance breaches of snapshot values against their targets."""
    w = Warehouse(spark, base_dir)
    return grading.grade_tolerance(grading.limit_values(w.snapshot, w.effective_limits))


def grade_combined(spark: SparkSession, base_dir: str) -> DataFrame:
    """Band state and tolerance combined into one state per well and variable."""
    w = Warehouse(spark, base_dir)
    return grading.grade_combined(grading.limit_values(w.snapshot, w.effective_limits))


def grade_mtbf_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """MTBF level and label by its ratio to the target."""
    w = Warehouse(spark, base_dir)
    return grading.grade_mtbf_ratio(w.metrics, w.targets)


def grade_corridor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Legacy corridor grading of the rod load."""
    return grading.grade_corridor(Warehouse(spark, base_dir).metrics)
