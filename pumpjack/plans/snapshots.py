"""Latest-state jobs: snapshot metrics, link state, physics, targets and limits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pumpjack.operators import snapshot
from pumpjack.plans.context import Warehouse
from pumpjack.plans.params import AS_OF


def well_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole newest merged reading of every well (NULLs for a silent well)."""
    return Warehouse(spark, base_dir).snapshot


def snapshot_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rod and gearbox load %, flowing pressure, MTBF, water cut and shift per well."""
    return Warehouse(spark, base_dir).metrics


def link_status(spark: SparkSession, base_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Communication state of each well by minutes since its last reading."""
    return snapshot.link_status(Warehouse(spark, base_dir).snapshot, as_of)


def well_physics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fluid level, flowing bottom-hole pressure and load percentages per well."""
    return Warehouse(spark, base_dir).physics


def target_variances(spark: SparkSession, base_dir: str) -> DataFrame:
    """SPM, pump stroke and pump fill variances against each well's targets."""
    return Warehouse(spark, base_dir).variances


def effective_limits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Limits of every well and template variable, each field falling back to well 1."""
    return Warehouse(spark, base_dir).effective_limits


def resolve_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Operating targets per well from its limits, the template well and defaults."""
    return Warehouse(spark, base_dir).targets


def load_extremes_since(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pump load range since the previous snapshot reading of each well."""
    return snapshot.load_extremes_since(Warehouse(spark, base_dir).readings)


def card_stroke_lengths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed dynamometer cards and stroke lengths per reading."""
    return snapshot.card_stroke_lengths(Warehouse(spark, base_dir).readings)
