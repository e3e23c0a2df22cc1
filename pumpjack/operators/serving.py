"""Serving tables: KPI periods, the wide KPI table and its views, the dashboard, the well
picker and alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumpjack.config import GLOBAL_DEFAULTS, WELL_DEFAULTS
from pumpjack.functions.grading import level_severity
from pumpjack.functions.ordering import global_position


def kpi_periods(daily: DataFrame, kpis: DataFrame, monthly: DataFrame) -> DataFrame:
    """Day and month KPI rows side by side, told apart by a period column."""
    day = (daily.select("well_id", "day", "run_hours", "failures")
           .join(kpis.select("well_id", "day", "uptime_pct", "kwh_bbl", "mtbf_hours"),
                 ["well_id", "day"])
           .select("well_id", F.lit("day").alias("period"), F.col("day").alias("period_start"),
                   "uptime_pct", "run_hours", "failures", "kwh_bbl",
                   (F.col("mtbf_hours") / 24).alias("mtbf_days")))
    month = monthly.select(
        "well_id", F.lit("month").alias("period"),
        F.to_date(F.concat(F.col("month"), F.lit("-01"))).alias("period_start"),
        "uptime_pct", "run_hours", "failures", "kwh_bbl",
        F.when(F.col("failures") > 0, F.col("run_hours") / F.col("failures") / 24)
         .alias("mtbf_days"))
    return day.unionByName(month)


def well_selector(wells: DataFrame, link: DataFrame, snap: DataFrame) -> DataFrame:
    """Wells in picker order: offline first, then stopped motors, then the rest; by name
    (code-point order, NULL last), then id."""
    j = (wells.select("well_id", F.trim("nombre_pozo").alias("nombre_pozo"))
         .join(link.select("well_id", "state"), "well_id", "left")
         .join(snap.select("well_id", "estado_motor"), "well_id", "left"))
    priority = (F.when(F.col("state") == "OFFLINE", 1)
                .when(F.col("estado_motor") == F.lit(False), 2).otherwise(3)).cast("int")
    j = j.withColumn("priority", priority).select("well_id", "nombre_pozo", "priority")
    order = [F.col("priority"), F.col("nombre_pozo").asc_nulls_last(), F.col("well_id")]
    return global_position(j, order).select("well_id", "nombre_pozo", "priority",
                                             F.col("position").cast("int").alias("position"))


def kpi_levels(graded: DataFrame, metrics: list[str]) -> DataFrame:
    """Pivot graded KPI rows to one row per well: ``<metric>_level`` and ``_value``."""
    aggs = []
    for m in metrics:
        aggs.append(F.max(F.when(F.col("metric") == m, F.col("level"))).alias(f"{m}_level"))
        aggs.append(F.max(F.when(F.col("metric") == m, F.col("value"))).alias(f"{m}_value"))
    return graded.groupBy("well_id").agg(*aggs)


def well_alerts(levels: DataFrame, loads: DataFrame, link: DataFrame,
                snap: DataFrame) -> DataFrame:
    """Wells needing attention: five KPI flags (level 3 or worse, no data included), or
    an offline link, or a stopped motor."""
    j = (levels.join(loads.select("well_id", "rod_load_level"), "well_id", "left")
         .join(link.select("well_id", "state"), "well_id", "left")
         .join(snap.select("well_id", F.col("estado_motor").alias("motor")), "well_id", "left"))

    def flag(c):
        return F.coalesce(F.col(c) >= 3, F.lit(False))

    flags = {"alert_mtbf": flag("kpi_mtbf_level"), "alert_uptime": flag("kpi_uptime_level"),
             "alert_kwh": flag("kpi_kwh_bbl_level"), "alert_vol_eff": flag("kpi_vol_eff_level"),
             "alert_rod_load": flag("rod_load_level")}
    count = sum(F.col(k).cast("int") for k in flags)
    out = j.select("well_id", *[v.alias(k) for k, v in flags.items()], "state", "motor")
    out = out.withColumn("alerts", count.cast("int"))
    keep = (F.col("alerts") > 0) | (F.col("state") == "OFFLINE") | (F.col("motor") == F.lit(False))
    return out.where(keep).select("well_id", *flags, "alerts", "state", "motor")


def dashboard(dim_well: DataFrame, snap: DataFrame, metrics: DataFrame, physics: DataFrame,
              levels: DataFrame, link: DataFrame) -> DataFrame:
    """One row per well: KPI cards (value and level), production, state, pressures, loads."""
    j = (dim_well.select("well_id", "nombre_pozo", "cliente", "campo")
         .join(snap, "well_id", "inner")
         .join(metrics, "well_id", "left").join(physics.drop("pwf"), "well_id", "left")
         .join(levels, "well_id", "left").join(link.select("well_id", "state"), "well_id", "left"))
    return j.select(
        "well_id", "nombre_pozo", "cliente", "campo", "last_ts",
        F.col("kpi_mtbf_value").alias("mtbf_hours"), F.col("kpi_mtbf_level").alias("mtbf_level"),
        F.col("kpi_uptime_value").alias("uptime_pct"),
        F.col("kpi_uptime_level").alias("uptime_level"),
        F.col("kpi_kwh_bbl_value").alias("kwh_bbl"),
        F.col("kpi_kwh_bbl_level").alias("kwh_bbl_level"),
        F.col("kpi_vol_eff_value").alias("vol_eff_pct"),
        F.col("kpi_vol_eff_level").alias("vol_eff_level"),
        F.col("produccion_petroleo_diaria").alias("oil_bpd"),
        F.col("produccion_agua_diaria").alias("water_bpd"),
        F.col("produccion_gas_diaria").alias("gas_mcfd"),
        F.col("produccion_fluido_diaria").alias("fluid_bpd"),
        F.col("state").alias("link_state"), F.col("estado_motor").alias("motor_on"),
        F.col("presion_cabezal").alias("whp"), F.col("presion_casing").alias("chp"),
        F.col("pip"), F.col("pwf"), F.col("fluid_level_ft"),
        F.col("rod_load_pct"), F.col("unit_load_pct"), F.col("gearbox_load_pct"),
        F.col("maximum_rod_load"), F.col("minimum_rod_load"))


SUMMARY_METRICS = {"mtbf": "kpi_mtbf", "uptime": "kpi_uptime", "kwh_bbl": "kpi_kwh_bbl", "vol_eff": "kpi_vol_eff",
                   "pump_fill": "pump_fill_monitor", "rod_load": "road_load"}


def status_summary(graded: DataFrame, loads: DataFrame) -> DataFrame:
    """For MTBF, uptime, kWh/bbl, volumetric efficiency, pump fill and rod load, each well's value,
    target, variance and grade: level, label, severity and colour.

    ``graded`` are the graded snapshot KPIs.  Rod load takes level, label and colour from its load
    band, and variance and severity from its grade."""
    def of(metric: str, column: str) -> Column:
        return F.max(F.when(F.col("metric") == metric, F.col(column)))

    parts = {"": "value", "_target": "reference", "_variance": "variance", "_level": "level", "_label": "status",
             "_colour": "colour"}
    wide = graded.groupBy("well_id").agg(*[of(metric, column).alias(f"{name}{part}")
                                           for name, metric in SUMMARY_METRICS.items() for part, column in parts.items()])
    severity = lambda name: level_severity(F.col(f"{name}_level")).alias(f"{name}_severity")
    wide = wide.select("*", *map(severity, SUMMARY_METRICS)).drop("rod_load_level", "rod_load_label", "rod_load_colour")
    bands = loads.select("well_id", "rod_load_level", "rod_load_label", "rod_load_colour")
    return wide.join(bands, "well_id", "left").select(
        "well_id", *[f"{name}{part}" for name in SUMMARY_METRICS for part in (*parts, "_severity")])


def fill_defaults(snap: DataFrame, targets: DataFrame, dim_well: DataFrame,
                  loads: DataFrame, accuracy: DataFrame | None = None,
                  inflow: DataFrame | None = None) -> DataFrame:
    """Fill the snapshot's remaining NULLs after grading: region, a 60 Hz drive, zero tilt,
    pump load from rod load, a load legend, model placeholders and data quality 100.

    Measurements stay as measured; targets and baselines have their own columns.  ``qmax`` is
    that of ``inflow`` where known, else a Vogel-style fallback
    q / (1 - (PIP / (PIP + 500))^2) when both are positive, else 0.  A well without a graded
    model result has accuracy 0 and the status ``Sin Modelo``."""
    j = (snap.join(targets, "well_id", "left")
         .join(dim_well.select("well_id", "region"), "well_id", "left")
         .join(loads.select("well_id", "rod_load_level"), "well_id", "left"))
    if accuracy is not None:
        j = j.join(accuracy.select("well_id", F.col("accuracy").alias("ai_accuracy")),
                   "well_id", "left")
    else:
        j = j.withColumn("ai_accuracy", F.lit(None).cast("double"))
    if inflow is not None:
        j = j.join(inflow.select("well_id", F.col("qmax").alias("known_qmax")), "well_id", "left")
    else:
        j = j.withColumn("known_qmax", F.lit(None).cast("double"))
    q, pip = F.col("produccion_fluido_diaria"), F.col("pip")
    ratio = pip / (pip + 500)
    qmax = F.when((q > 0) & (pip > 0), q / (1 - ratio * ratio)).otherwise(F.lit(0.0))
    legend = (F.when(F.col("rod_load_level") == 0, "Carga normal")
              .when(F.col("rod_load_level") == 3, "Carga en vigilancia")
              .when(F.col("rod_load_level") == 4, "Carga alta").otherwise("Sin clasificar"))
    return j.select(
        "well_id", "last_ts",
        F.coalesce("region", F.lit("SIN REGION")).alias("region"),
        F.col("spm_promedio").alias("spm"), "spm_target",
        F.col("pump_fill_monitor").alias("pump_fill"), "fill_target",
        F.col("kwh_por_barril").alias("kwh_bbl"), "kwh_bbl_baseline",
        F.lit(WELL_DEFAULTS["mtbf_baseline"]).alias("mtbf_baseline"),
        F.lit(GLOBAL_DEFAULTS["uptime_baseline"]).alias("uptime_baseline"),
        F.lit(GLOBAL_DEFAULTS["efficiency_baseline"]).alias("efficiency_baseline"),
        F.lit(60.0).alias("drive_frequency_hz"),
        F.coalesce("inclinacion_vastago", F.lit(0.0)).alias("stem_tilt"),
        F.coalesce("monitor_carga_bomba", "maximum_rod_load").alias("pump_load"),
        legend.alias("load_legend"),
        F.coalesce("ai_accuracy", F.lit(0.0)).alias("ai_accuracy"),
        F.when(F.col("ai_accuracy").isNull(), "Sin Modelo").otherwise("Con Modelo").alias("model_status"),
        F.lit(100.0).alias("data_quality_pct"),
        F.coalesce("known_qmax", qmax).alias("qmax"))


def kpi_wide(daily: DataFrame, kpis: DataFrame, gap: DataFrame, monthly: DataFrame,
             current: DataFrame, wells: DataFrame, as_of: str) -> DataFrame:
    """The wide KPI table: one row per well and day up to ``as_of`` (today's row added
    for every well), with the day's values and targets, the month's values, and the
    well's current values and grades on every row."""
    as_of_day = F.to_date(F.lit(as_of))
    days = daily.where(F.col("day") <= as_of_day).select("well_id", "day")
    today = wells.select("well_id", as_of_day.alias("day"))
    keys = days.unionByName(today).distinct()
    d = (keys.join(daily, ["well_id", "day"], "left")
         .join(kpis.drop("theoretical_bbl"), ["well_id", "day"], "left")
         .join(gap, ["well_id", "day"], "left")
         .withColumn("month", F.date_format("day", "yyyy-MM")))
    m = monthly.select("well_id", "month", *[F.col(c).alias(f"month_{c}") for c in
                                             ("oil", "fluid", "run_hours", "failures",
                                              "uptime_pct", "kwh_bbl", "days")])
    d = d.join(m, ["well_id", "month"], "left")
    mtbf_day = F.coalesce(F.col("mtbf_hours"), F.col("mtbf_filled"))
    mtbf_month = F.when(F.col("month_failures") > 0,
                        F.col("month_run_hours") / F.col("month_failures"))
    d = d.withColumns({"mtbf_day_hours": mtbf_day, "mtbf_month_hours": mtbf_month,
                       "mtbf_day_days": mtbf_day / 24, "mtbf_month_days": mtbf_month / 24})
    return d.join(current, "well_id", "left")
