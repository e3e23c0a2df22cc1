"""Grading: traffic-light levels, load bands, limit bands, tolerance and combined states."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumpjack.config import (BAND_STATES, GLOBAL_DEFAULTS, GRADE_THRESHOLDS, GREEN, GREY,
                             UNKNOWN_METRIC_THRESHOLDS, WELL_DEFAULTS)
from pumpjack.functions.grading import grade_level, level_colour, level_status
from pumpjack.functions.numeric import dec, r2
from pumpjack.sources.tables import NUMERIC_MEASURES


def metric_spec(metric: str, value: Column, reference: Column) -> Column:
    """A struct describing one metric to grade, with its configured thresholds (the
    defaults for a metric without configuration)."""
    _, direction, t0, t1, t3, t4 = GRADE_THRESHOLDS.get(metric, UNKNOWN_METRIC_THRESHOLDS)
    return F.struct(F.lit(metric).alias("metric"), value.cast("double").alias("value"),
                    reference.cast("double").alias("reference"),
                    F.lit(direction).alias("direction"), F.lit(float(t0)).alias("t0"),
                    F.lit(float(t1)).alias("t1"), F.lit(float(t3)).alias("t3"),
                    F.lit(float(t4)).alias("t4"))


def grade_rows(df: DataFrame, keys: list[str], specs: list[Column]) -> DataFrame:
    """One row per input row and metric spec, graded; a single projection, no join."""
    rows = df.select(*keys, F.inline(F.array(*specs)))
    return grade_columns(rows, keys)


def grade_columns(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Grade rows that carry metric, value, reference, direction and t0..t4 columns."""
    var, level = grade_level(F.col("value"), F.col("reference"), F.col("direction"),
                             F.col("t0"), F.col("t1"), F.col("t3"), F.col("t4"))
    graded = rows.select(*keys, "metric", "value", "reference", var.alias("variance"),
                         level.alias("level"))
    return graded.withColumns({"status": level_status(F.col("level")),
                               "colour": level_colour(F.col("level"))})


def grade_snapshot_kpis(snap: DataFrame, targets: DataFrame, metrics: DataFrame) -> DataFrame:
    """Grade each well's current KPIs; the well's own target beats the default."""
    s = (snap.join(targets, "well_id", "left")
         .join(metrics.select("well_id", "mtbf_hours", "rod_load_pct"), "well_id", "left"))
    c = F.col
    specs = [
        metric_spec("kpi_mtbf", c("mtbf_hours"), c("mtbf_target")),
        metric_spec("kpi_uptime", c("porcentaje_operacion_diario"), c("uptime_target")),
        metric_spec("kpi_kwh_bbl", c("kwh_por_barril"), c("kwh_bbl_target")),
        metric_spec("kpi_vol_eff", c("eficiencia_levantamiento"), c("vol_eff_target")),
        metric_spec("pump_fill_monitor", c("pump_fill_monitor"), c("fill_target")),
        metric_spec("gas_fill_monitor", c("monitor_llenado_gas"), c("gas_fill_target")),
        metric_spec("tank_fluid_temperature", c("temperatura_tanque_aceite"),
                    c("tank_temp_target")),
        metric_spec("daily_downtime", c("tiempo_parada_poc_diario"),
                    F.lit(GLOBAL_DEFAULTS["downtime_target"])),
        metric_spec("pump_spm", c("spm_promedio"), c("spm_target")),
        metric_spec("well_head_pressure", c("presion_cabezal"),
                    F.lit(GLOBAL_DEFAULTS["whp_baseline"])),
        metric_spec("road_load", c("rod_load_pct"), F.lit(GLOBAL_DEFAULTS["rod_load_target"])),
    ]
    return grade_rows(s, ["well_id"], specs)


def grade_hourly(hourly: DataFrame, kpis: DataFrame, targets: DataFrame) -> DataFrame:
    """Grade each well-hour's running MTBF, uptime, kWh/bbl and volumetric efficiency."""
    keys = ["well_id", "day", "hour"]
    h = (hourly.select(*keys, "mtbf_running")
         .join(kpis.select(*keys, "uptime_pct", "kwh_bbl", "vol_eff_pct"), keys)
         .join(targets.select("well_id", "mtbf_target", "uptime_target", "kwh_bbl_target",
                              "vol_eff_target"), "well_id", "left"))
    c = F.col
    specs = [
        metric_spec("kpi_mtbf", c("mtbf_running"), c("mtbf_target")),
        metric_spec("kpi_uptime", c("uptime_pct"), c("uptime_target")),
        metric_spec("kpi_kwh_bbl", c("kwh_bbl"), c("kwh_bbl_target")),
        metric_spec("kpi_vol_eff", c("vol_eff_pct"), c("vol_eff_target")),
    ]
    return grade_rows(h, keys, specs)


def value_of(variable: Column, columns: list[str] = NUMERIC_MEASURES) -> Column:
    """The reading column named by ``variable`` (a CASE over the known columns)."""
    expr = F.lit(None).cast("double")
    for col in columns:
        expr = F.when(variable == col, F.col(col).cast("double")).otherwise(expr)
    return expr


def grade_metric_values(r: DataFrame, limits: DataFrame) -> DataFrame:
    """Grade every merged reading value that a well's own limits name, against that
    limit's target.  Such metrics have no configuration, so the default ladder applies.

    Limits hold a few rows per well; they are broadcast after a size check and each
    reading meets only its own well's rows.
    """
    from pumpjack.functions.joins import bounded_broadcast
    from pumpjack.operators.limits import distinct_limits

    lim = (distinct_limits(limits).where(F.col("variable_name").isin(NUMERIC_MEASURES))
           .select("well_id", "variable_name", F.col("target_value").alias("reference")))
    j = r.join(bounded_broadcast(lim), "well_id")
    _, direction, t0, t1, t3, t4 = UNKNOWN_METRIC_THRESHOLDS
    rows = j.select("well_id", "timestamp_lectura", F.col("variable_name").alias("metric"),
                    value_of(F.col("variable_name")).alias("value"), "reference",
                    F.lit(direction).alias("direction"), F.lit(float(t0)).alias("t0"),
                    F.lit(float(t1)).alias("t1"), F.lit(float(t3)).alias("t3"),
                    F.lit(float(t4)).alias("t4"))
    return grade_columns(rows, ["well_id", "timestamp_lectura"])


def _load_grade(value: Column, low: Column, high: Column):
    level = (F.when(value.isNull(), 7).when(value <= low, 0).when(value <= high, 3)
             .otherwise(4)).cast("int")
    label = (F.when(value.isNull(), "SIN DATOS").when(value <= low, "NORMAL")
             .when(value <= high, "ALERTA").otherwise("CRÍTICO"))
    colour = (F.when(value.isNull(), GREY).when(value <= low, "#00CC66")
              .when(value <= high, "#FFBB33").otherwise("#FF4444"))
    return level, label, colour


def grade_loads(wells: DataFrame, physics: DataFrame, metrics: DataFrame,
                variances: DataFrame) -> DataFrame:
    """Unit and rod load bands (low 85, high 115) and the pump stroke variance colour."""
    j = (wells.select("well_id")
         .join(physics.select("well_id", "unit_load_pct"), "well_id", "left")
         .join(metrics.select("well_id", "rod_load_pct"), "well_id", "left")
         .join(variances.select("well_id", "stroke_var"), "well_id", "left"))
    low, high = F.lit(WELL_DEFAULTS["load_low"]), F.lit(WELL_DEFAULTS["load_high"])
    ul, ul_label, ul_colour = _load_grade(F.col("unit_load_pct"), low, high)
    rl, rl_label, rl_colour = _load_grade(F.col("rod_load_pct"), low, high)
    sv = F.abs(F.col("stroke_var"))
    stroke_colour = (F.when(sv.isNull(), GREY).when(sv <= 5, "#00CC66")
                     .when(sv <= 15, "#FFBB33").otherwise("#FF4444"))
    return j.select("well_id", ul.alias("unit_load_level"), ul_label.alias("unit_load_label"),
                    ul_colour.alias("unit_load_colour"), rl.alias("rod_load_level"),
                    rl_label.alias("rod_load_label"), rl_colour.alias("rod_load_colour"),
                    stroke_colour.alias("stroke_colour"))


def limit_values(snap: DataFrame, eff_limits: DataFrame) -> DataFrame:
    """Effective limits of each well joined with the snapshot value each one names.
    Variables that name no reading column are skipped."""
    lim = eff_limits.where(F.col("variable_name").isin(NUMERIC_MEASURES))
    j = lim.join(snap, "well_id", "left")
    return j.select(lim.columns + [value_of(F.col("variable_name")).alias("value")])


def band_state(value: Column) -> Column:
    c = F.col
    critical = (value <= c("min_critical")) | (value >= c("max_critical"))
    warning = (value <= c("min_warning")) | (value >= c("max_warning"))
    return (F.when(value.isNull(), "UNKNOWN")
            .when(F.coalesce(critical, F.lit(False)), "CRITICAL")
            .when(F.coalesce(warning, F.lit(False)), "WARNING").otherwise("NORMAL"))


def _state_colour(state: Column, palette: dict) -> tuple[Column, Column]:
    colour, severity = F.lit(None).cast("string"), F.lit(None).cast("int")
    for name, (col, sev) in palette.items():
        colour = F.when(state == name, col).otherwise(colour)
        severity = F.when(state == name, sev).otherwise(severity)
    return colour, severity


def grade_bands(values: DataFrame) -> DataFrame:
    """Band state of each (well, variable) value against its warning and critical limits;
    reaching a limit counts.  NULL limits are ignored."""
    v = values.withColumn("state", band_state(F.col("value")))
    colour, severity = _state_colour(F.col("state"), BAND_STATES)
    return v.select("well_id", "variable_name", "value", "state", colour.alias("colour"),
                    severity.alias("severity"))


def grade_tolerance(values: DataFrame) -> DataFrame:
    """Whether each value's variance from target exceeds the tolerance (default 10%)."""
    tol = F.coalesce(F.col("tolerance_pct"), F.lit(10.0))
    target, value = F.col("target_value"), F.col("value")
    no_target = target.isNull() | (target == 0)
    raw = F.when(~no_target, (dec(value) - dec(target)) / dec(target) * 100)
    breached = F.abs(raw) > dec(tol)
    return values.select(
        "well_id", "variable_name",
        F.when(no_target, F.lit(0.0)).when(value.isNull(), F.lit(None).cast("double"))
         .otherwise(r2(raw)).alias("variance"),
        F.when(no_target, GREY).when(value.isNull(), GREEN)
         .when(breached, "#FF4444").otherwise(GREEN).alias("colour"),
        F.when(no_target | value.isNull(), F.lit(False)).otherwise(breached).alias("breached"))


def grade_combined(values: DataFrame) -> DataFrame:
    """Band state first; unless critical, a tolerance breach lifts ``NORMAL`` to
    ``WARNING``.  Critical rows and rows without a usable target keep variance 0."""
    tol = F.coalesce(F.col("tolerance_pct"), F.lit(10.0))
    target, value = F.col("target_value"), F.col("value")
    band = band_state(value)
    usable = target.isNotNull() & (target != 0)
    v = values.withColumn("band", band)
    var = F.when(value.isNotNull() & (F.col("band") != "CRITICAL") & usable,
                 r2((dec(value) - dec(target)) / dec(target) * 100))
    v = v.withColumn("var", var)
    state = (F.when(value.isNull(), "UNKNOWN")
             .when((F.col("band") == "NORMAL") & (F.abs(F.col("var")) > tol), "WARNING")
             .otherwise(F.col("band")))
    palette = dict(BAND_STATES)
    palette["UNKNOWN"] = (GREY, 0)
    v = v.withColumn("state", state)
    colour, severity = _state_colour(F.col("state"), palette)
    message = F.concat_ws(" ", F.col("variable_name"), F.col("state"),
                          F.concat(F.lit("variance "), F.coalesce(F.col("var"), F.lit(0.0))
                                   .cast("string"), F.lit("%")))
    return v.select("well_id", "variable_name", "state", colour.alias("colour"),
                    severity.alias("severity"),
                    F.coalesce(F.col("var"), F.lit(0.0)).alias("variance"),
                    message.alias("message"))


def grade_mtbf_ratio(metrics: DataFrame, targets: DataFrame) -> DataFrame:
    """MTBF level by its ratio to target, with labels from ``EXCELENTE`` to ``CRÍTICO``."""
    j = metrics.select("well_id", "mtbf_hours").join(
        targets.select("well_id", "mtbf_target"), "well_id", "left")
    m, t = F.col("mtbf_hours"), F.coalesce(F.col("mtbf_target"),
                                           F.lit(WELL_DEFAULTS["mtbf_target"]))
    level = (F.when(m.isNull(), 3).when(m >= t, 0).when(m >= 0.8 * t, 1).otherwise(2))
    label = (F.when(m.isNull(), "SIN DATOS").when(m >= 10 * t, "EXCELENTE")
             .when(m >= t, "NORMAL").when(m >= 0.8 * t, "ALERTA").otherwise("CRÍTICO"))
    return j.select("well_id", "mtbf_hours", level.cast("int").alias("level"),
                    label.alias("label"))


def grade_corridor(metrics: DataFrame) -> DataFrame:
    """Legacy rod-load corridor: outside [85, 115] is 3, within 5 of the top is 2, else 1."""
    v = F.col("rod_load_pct")
    low, high = WELL_DEFAULTS["load_low"], WELL_DEFAULTS["load_high"]
    level = (F.when((v < low) | (v > high), 3).when((v >= high - 5) & (v <= high), 2)
             .otherwise(1))
    colour = F.when(level == 1, GREEN).when(level == 2, "#FFBB33").otherwise("#FF4444")
    return metrics.select("well_id", "rod_load_pct", level.cast("int").alias("level"),
                          colour.alias("colour"))
