"""A job's view of the warehouse: raw tables and the derived frames jobs share.

Each derived frame is built once per context.  A job that uses one several times first keeps
it as a written table (see ``Warehouse.keep``): column pruning would make its copies differ,
and Spark would compute each of them from all readings.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pumpjack.operators import limits, rollups, snapshot
from pumpjack.operators.readings import merge_readings, newest_reserve, newest_times
from pumpjack.operators.readings import snapshot as build_snapshot
from pumpjack.sources.sinks import write_new
from pumpjack.sources.tables import Tables


class Warehouse:
    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self.t = Tables(spark, base_dir)

    def keep(self, *names: str) -> Warehouse:
        """Write the named frames and read them back, in this order, so that all frames built on
        them read a small written table instead of scanning the readings again."""
        for name in names:
            setattr(self, name, write_new(getattr(self, name), name))
        return self

    @cached_property
    def readings(self) -> DataFrame:
        return self.t.well_readings

    @cached_property
    def wells(self) -> DataFrame:
        return self.t.well_master

    @cached_property
    def limits(self) -> DataFrame:
        return self.t.well_limits

    @cached_property
    def merged(self) -> DataFrame:
        return merge_readings(self.readings)

    @cached_property
    def snapshot(self) -> DataFrame:
        return build_snapshot(self.wells, self.readings, self.newest)

    @cached_property
    def newest(self) -> DataFrame:
        return newest_times(self.readings, self.wells)

    @cached_property
    def reserve(self) -> DataFrame:
        return newest_reserve(self.t.reserve_records)

    @cached_property
    def targets(self) -> DataFrame:
        return limits.resolve_targets(self.wells, self.limits)

    @cached_property
    def effective_limits(self) -> DataFrame:
        return limits.effective_limits(self.wells, self.limits)

    @cached_property
    def metrics(self) -> DataFrame:
        return snapshot.snapshot_metrics(self.snapshot, self.wells)

    @cached_property
    def physics(self) -> DataFrame:
        return snapshot.well_physics(self.snapshot, self.wells, self.reserve)

    @cached_property
    def variances(self) -> DataFrame:
        return snapshot.target_variances(self.snapshot, self.targets)

    @cached_property
    def hourly(self) -> DataFrame:
        return rollups.hourly_facts(self.merged)

    @cached_property
    def hourly_kpis(self) -> DataFrame:
        return rollups.hourly_kpis(self.hourly, self.wells)

    @cached_property
    def day_facts(self) -> DataFrame:
        return rollups.day_facts(self.merged)

    @cached_property
    def daily(self) -> DataFrame:
        return rollups.daily_columns(self.day_facts)

    @cached_property
    def daily_kpis(self) -> DataFrame:
        return rollups.daily_kpis(self.daily, self.wells)

    @cached_property
    def gap_fill(self) -> DataFrame:
        return rollups.daily_gap_fill(self.daily_kpis, self.daily,
                                      rollups.lifetime_hours(self.day_facts), self.reserve)

    @cached_property
    def hourly_physics(self) -> DataFrame:
        day = self.daily_kpis.join(self.daily.select("well_id", "day", "fluid"), ["well_id", "day"])
        return rollups.hourly_physics(self.hourly, day, self.wells, self.reserve)

    @cached_property
    def daily_averages(self) -> DataFrame:
        return rollups.daily_averages(self.day_facts, self.hourly, self.hourly_physics)

    @cached_property
    def monthly(self) -> DataFrame:
        return rollups.monthly_rollup(self.daily)

    @cached_property
    def monthly_refresh(self) -> DataFrame:
        return rollups.monthly_refresh(self.monthly, self.daily_averages, self.reserve)
