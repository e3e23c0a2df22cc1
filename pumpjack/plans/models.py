"""Jobs that join results of outside models: card diagnoses, inflow and decline fits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pumpjack.operators import models
from pumpjack.plans.context import Warehouse
from pumpjack.session import run_dir
from pumpjack.sources.sinks import publish


def top_diagnosis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each well's current card pattern."""
    t = Warehouse(spark, base_dir).t
    return models.top_diagnosis(t.card_strokes, t.stroke_diagnoses)


def diagnosis_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classifier accuracy per well against expert labels, graded."""
    t = Warehouse(spark, base_dir).t
    return models.diagnosis_accuracy(models.top_diagnosis(t.card_strokes, t.stroke_diagnoses),
                                     t.expert_reviews)


def inflow_to_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest inflow result and inflow efficiency per well."""
    w = Warehouse(spark, base_dir)
    return models.inflow_to_snapshot(w.snapshot, w.t.inflow_results)


def inflow_asof_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Qmax in force at the start of every well-hour."""
    w = Warehouse(spark, base_dir)
    return models.inflow_asof_hourly(w.hourly.select("well_id", "day", "hour"),
                                     w.t.inflow_results)


def remaining_reserves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest decline-fit EUR minus each month's oil."""
    w = Warehouse(spark, base_dir)
    return models.remaining_reserves(w.monthly, w.t.decline_fits)


def sync_model_results(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The newest card diagnosis, inflow result and decline fit of every well.

    Writes new versions of three tables under ``out_dir``: ``hourly`` facts with the maximum
    rate in force, ``monthly`` facts with their remaining reserves, and the ``current`` state
    that is returned.  A well that lacks one kind of result keeps the others.
    """
    out_dir = out_dir or run_dir(spark, "model-results")
    w = Warehouse(spark, base_dir).keep("hourly", "monthly")
    hour, month = ["well_id", "day", "hour"], ["well_id", "month"]
    rates = models.inflow_asof_hourly(w.hourly.select(*hour), w.t.inflow_results)
    hourly = publish(w.hourly.join(rates, hour, "left"), f"{out_dir}/hourly")
    reserves = models.remaining_reserves(w.monthly, w.t.decline_fits)
    monthly = publish(w.monthly.join(reserves, month, "left"), f"{out_dir}/monthly")
    top = models.top_diagnosis(w.t.card_strokes, w.t.stroke_diagnoses)
    accuracy = models.diagnosis_accuracy(top, w.t.expert_reviews)
    state = models.current_results(top, accuracy, models.inflow_to_snapshot(w.snapshot, w.t.inflow_results),
                                   hourly, monthly)
    return publish(state, f"{out_dir}/current")
