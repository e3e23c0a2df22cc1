"""Reporting jobs: hourly, daily and monthly facts, their KPIs and the calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpjack.config import WELL_DEFAULTS
from pumpjack.functions.grading import grade_level
from pumpjack.operators import dimensions, rollups, stops
from pumpjack.operators.readings import merge_readings
from pumpjack.plans.context import Warehouse
from pumpjack.session import run_dir
from pumpjack.sources.sinks import replace_partitions
from pumpjack.sources.tables import Tables


def _merged(t: Tables) -> DataFrame:
    return merge_readings(t.well_readings)


def hourly_rollup(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hourly facts per well: gauge means, counter maxima, run minutes, motor state.

    Written to ``out_dir`` partitioned by date; a rerun replaces the dates it covers.
    """
    hourly = rollups.hourly_rollup(_merged(Tables(spark, base_dir)))
    out_dir = out_dir or run_dir(spark, "hourly")
    return replace_partitions(hourly, out_dir, ["day"]).select(*hourly.columns)


def counter_deltas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-hour increments of each well's daily production and failure counters."""
    return rollups.counter_deltas(_merged(Tables(spark, base_dir)))


def hourly_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly uptime, energy per barrel, theoretical volume and volumetric efficiency."""
    t = Tables(spark, base_dir)
    return rollups.hourly_kpis(rollups.hourly_facts(_merged(t)), t.well_master)


def running_mtbf(spark: SparkSession, base_dir: str) -> DataFrame:
    """The day's running mean time between failures at every well-hour."""
    return rollups.running_mtbf(rollups.hourly_facts(_merged(Tables(spark, base_dir))))


def hourly_oil_uptime_grade(spark: SparkSession, base_dir: str) -> DataFrame:
    """Oil made per well-hour and the hour's uptime graded against the uptime target."""
    hourly = rollups.hourly_facts(_merged(Tables(spark, base_dir)))
    uptime = F.col("run_min") / 60 * 100
    target = F.lit(WELL_DEFAULTS["uptime_target"])
    var, level = grade_level(uptime, target, "H", 5, 0, -5, -10)
    return hourly.select("well_id", "day", "hour", "oil_inc", uptime.alias("uptime_pct"),
                         var.alias("variance"), level.alias("level"))


def daily_rollup(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily facts per well: production, run time, energy, loads and failure flags.

    Written to ``out_dir`` partitioned by month; a rerun replaces the months it covers.
    """
    daily = rollups.daily_rollup(_merged(Tables(spark, base_dir)))
    out_dir = out_dir or run_dir(spark, "daily")
    written = replace_partitions(daily.withColumn("month", F.date_format("day", "yyyy-MM")),
                                 out_dir, ["month"])
    return written.select(*daily.columns)


def end_of_day_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Motor state at each well's last reading of each day."""
    return rollups.end_of_day_state(_merged(Tables(spark, base_dir)))


def daily_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily theoretical volume, efficiencies, energy per barrel, MTBF and uptime."""
    t = Tables(spark, base_dir)
    return rollups.daily_kpis(rollups.daily_rollup(_merged(t)), t.well_master)


def daily_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each well-day's readings with a pump intake pressure, and its state."""
    return rollups.daily_completeness(rollups.daily_rollup(_merged(Tables(spark, base_dir))))


def monthly_rollup(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly facts per well from daily facts, always over whole months.

    Written to ``out_dir`` partitioned by month: each month present in the input is
    recomputed from all of its days and replaces that month as a whole.
    """
    monthly = rollups.monthly_rollup(rollups.daily_rollup(_merged(Tables(spark, base_dir))))
    out_dir = out_dir or run_dir(spark, "monthly")
    return replace_partitions(monthly, out_dir, ["month"]).select(*monthly.columns)


def field_monthly_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Production, energy, uptime and failures of each oil field by month, ranked by oil."""
    w = Warehouse(spark, base_dir)
    return rollups.field_months(w.daily, dimensions.dim_well(w.wells, w.reserve))


def motor_stops(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stop of each well's motor with its start, restart and length."""
    return stops.motor_stops(Warehouse(spark, base_dir).merged)


def daily_gap_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily MTBF filled from lifetime hours on days without failures, plus the EUR."""
    return Warehouse(spark, base_dir).keep("day_facts").gap_fill


def hourly_physics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly fluid level, tank temperature, buoyant rod weight and lift efficiency."""
    return Warehouse(spark, base_dir).keep("day_facts").hourly_physics


def daily_averages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seven daily means from hourly values first and merged readings second."""
    return Warehouse(spark, base_dir).keep("day_facts", "hourly").daily_averages


def monthly_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly facts with the means of their enriched days and remaining reserves."""
    return Warehouse(spark, base_dir).keep("day_facts", "hourly").monthly_refresh
