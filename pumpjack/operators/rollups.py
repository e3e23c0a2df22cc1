"""Hourly, daily and monthly facts and their KPIs.

All facts come from merged readings (see ``merge_readings``).  Hours and days without
readings give no row.  Values that the warehouse stores rounded are rounded half up at
the same points, and later steps read the rounded values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pumpjack.config import (GLOBAL_DEFAULTS, HOURLY_PI, HOURLY_VOLUME_DIVISOR, HP_TO_KW,
                             PSI_PER_FT_WATER, WELL_DEFAULTS)
from pumpjack.functions.numeric import dec, r2, rnd
from pumpjack.operators.readings import with_day_hour

# Hourly gauge means: output name -> reading column.
HOURLY_MEANS = {
    "spm": "spm_promedio", "whp": "presion_cabezal", "chp": "presion_casing", "pip": "pip",
    "pdp": "presion_descarga_bomba", "tank_temp": "temperatura_tanque_aceite",
    "amperage": "current_amperage", "power_hp": "potencia_actual_motor",
    "fluid_flow": "fluid_flow_monitor_bpd",
}
# Hourly maxima, the daily counters restart at midnight.
HOURLY_MAXIMA = {
    "stroke_length": "longitud_carrera_nominal_unidad_in",
    "oil_counter": "produccion_petroleo_diaria", "water_counter": "produccion_agua_diaria",
    "gas_counter": "produccion_gas_diaria", "fluid_counter": "produccion_fluido_diaria",
}
HOURLY_COLUMNS = (["well_id", "day", "hour"] + list(HOURLY_MEANS) + list(HOURLY_MAXIMA)
                  + ["failures_day", "motor_on_any", "run_min", "readings"])


def hourly_base(r: DataFrame) -> DataFrame:
    """Unrounded hourly aggregates of merged readings, keyed by well, day and hour.

    Means and the run-hour spread are taken in ``decimal(18,6)``, the stored type of the
    measures, so that a mean lying exactly on a half cent rounds up as it should.
    """
    hours = dec(F.col("horas_operacion_acumuladas"))
    return (with_day_hour(r).groupBy("well_id", "day", "hour").agg(
        *[F.avg(dec(F.col(c))).alias(n) for n, c in HOURLY_MEANS.items()],
        *[F.max(c).alias(n) for n, c in HOURLY_MAXIMA.items()],
        F.max("conteo_poc_diario").cast("long").alias("failures_day"),
        F.max("estado_motor").alias("motor_on_any"),
        (F.max(hours) - F.min(hours)).alias("run_hours_span"),
        F.count(F.lit(1)).alias("readings")))


def rounded_hourly(base: DataFrame) -> list:
    """The columns of the hourly facts, from ``hourly_base``."""
    return ([F.col(c) for c in ("well_id", "day", "hour")]
            + [r2(F.col(n)).cast("double").alias(n)
               for n in list(HOURLY_MEANS) + list(HOURLY_MAXIMA)]
            + [F.col("failures_day"), F.col("motor_on_any"),
               F.least(F.lit(60.0), r2(F.col("run_hours_span") * 60).cast("double"))
               .alias("run_min"),
               F.col("readings")])


def hourly_rollup(r: DataFrame) -> DataFrame:
    """One row per well, date and hour: gauge means, counter maxima (both rounded to 2
    places), motor on at any reading, run minutes and the reading count.

    ``run_min`` is the spread of the lifetime run-hour meter within the hour, in minutes,
    capped at 60; a missing meter counts as a full hour.
    """
    base = hourly_base(r)
    return base.select(*rounded_hourly(base))


def _increments(base: DataFrame) -> DataFrame:
    """Add per-hour increments of the daily counters (unrounded counters in, rounded out)."""
    w = Window.partitionBy("well_id", "day").orderBy("hour")
    first = F.col("hour") == 0

    def oil(cur, prev):
        return (F.when(first, cur)
                .when(cur.isNull() | prev.isNull(), F.lit(0.0))
                .when(cur - prev < 0, cur).otherwise(cur - prev))

    def non_negative(cur, prev):
        return (F.when(first, cur)
                .when(cur.isNull() | prev.isNull(), F.lit(0.0))
                .otherwise(F.greatest(F.lit(0.0), cur - prev)))

    def failures(cur, prev):
        return (F.when(first, cur).when(cur.isNull(), F.lit(0).cast("long"))
                .otherwise(F.greatest(F.lit(0).cast("long"), cur - F.coalesce(prev, F.lit(0)))))

    cols = {
        "oil_inc": r2(oil(F.col("oil_counter"), F.lag("oil_counter").over(w))),
        "water_inc": r2(non_negative(F.col("water_counter"), F.lag("water_counter").over(w))),
        "gas_inc": r2(non_negative(F.col("gas_counter"), F.lag("gas_counter").over(w))),
        "fluid_inc": r2(non_negative(F.col("fluid_counter"), F.lag("fluid_counter").over(w))),
        "failures_inc": failures(F.col("failures_day"), F.lag("failures_day").over(w)),
        "day_oil": r2(F.col("oil_counter")),
    }
    return base.withColumns(cols)


def hourly_facts(r: DataFrame) -> DataFrame:
    """Rounded hourly rollup plus counter increments and the day's running MTBF.

    One aggregate over merged readings and one window per well-day produce every hourly
    column, so hourly queries share a single plan.
    """
    base = _increments(hourly_base(r))
    rounded = rounded_hourly(base)
    out = base.select(*rounded, "oil_inc", "water_inc", "gas_inc", "fluid_inc",
                      "failures_inc", "day_oil")
    run = Window.partitionBy("well_id", "day").orderBy("hour").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    hours_so_far = F.sum(F.col("run_min") / 60).over(run)
    failures_so_far = F.sum(F.coalesce(F.col("failures_inc"), F.lit(0))).over(run)
    out = out.withColumns({"hours_so_far": hours_so_far,
                           "failures_so_far": failures_so_far.cast("long")})
    return out.withColumn(
        "mtbf_running",
        F.when(F.col("hours_so_far") > 0,
               F.col("hours_so_far") / F.greatest("failures_so_far", F.lit(1))))


def counter_deltas(r: DataFrame) -> DataFrame:
    """Per well-hour increments of the daily production and failure counters.

    Hour 0 takes the counter itself.  Later hours compare with the previous present hour
    of the same day: oil restarts at the counter after a drop; water, gas and fluid never
    go below 0; failures count from 0 when there is no previous value.
    """
    base = _increments(hourly_base(r))
    return base.select("well_id", "day", "hour", "oil_inc", "water_inc", "gas_inc",
                       "fluid_inc", "failures_inc", "day_oil")


def running_mtbf(hourly: DataFrame) -> DataFrame:
    """Running MTBF within each well-day from ``hourly_facts``."""
    return hourly.select("well_id", "day", "hour", "hours_so_far", "failures_so_far",
                         "mtbf_running")


def hourly_kpis(hourly: DataFrame, wells: DataFrame) -> DataFrame:
    """Hourly uptime, kWh per barrel of fluid, theoretical volume and volumetric efficiency.

    ``hourly`` is ``hourly_facts``; ``wells`` gives the plunger diameter and the nominal
    stroke used when the hour has no measured stroke.
    """
    w = wells.select("well_id", F.col("diametro_embolo_bomba").alias("_d"),
                     F.col("longitud_carrera_nominal_unidad_in").alias("_l_nominal"))
    h = hourly.join(w, "well_id", "left")
    run, spm, fluid = F.col("run_min"), F.col("spm"), F.col("fluid_inc")
    length = F.coalesce(F.col("stroke_length"), F.col("_l_nominal"))
    theoretical = F.when(
        (run > 0) & (spm > 0),
        r2(F.lit(HOURLY_PI) / 4 * F.col("_d") * F.col("_d") * length * spm * run
           / HOURLY_VOLUME_DIVISOR))
    h = h.withColumn("theoretical_bbl", theoretical)
    return h.select(
        "well_id", "day", "hour",
        (run / 60 * 100).alias("uptime_pct"),
        F.when((run > 0) & (fluid > 0),
               rnd(F.col("power_hp") * HP_TO_KW * (run / 60) / fluid, 4)).alias("kwh_bbl"),
        "theoretical_bbl",
        F.when((fluid > 0) & (F.col("theoretical_bbl") > 0),
               r2(F.least(fluid / F.col("theoretical_bbl") * 100,
                          F.lit(GLOBAL_DEFAULTS["efficiency_cap"])))).alias("vol_eff_pct"))


def day_facts(r: DataFrame) -> DataFrame:
    """One row per well and day, computed from merged readings (not from hours).

    Besides the columns of ``daily_rollup`` it keeps what later steps would otherwise read all
    readings for again: the time of the last reading, the last known lifetime run hours, and
    the means that ``daily_averages`` falls back on.
    """
    hours, energy = F.col("horas_operacion_acumuladas"), F.col("energia_medidor_acumulada")
    return (r.withColumn("day", F.to_date("timestamp_lectura"))
            .groupBy("well_id", "day").agg(
                F.avg("spm_promedio").alias("spm_avg"),
                F.max("spm_promedio").alias("spm_max"),
                F.max("emboladas_diarias").cast("long").alias("strokes"),
                F.least(F.lit(24.0), F.max(hours) - F.min(hours)).alias("run_hours"),
                F.max("tiempo_parada_poc_diario").alias("downtime"),
                F.max("produccion_fluido_diaria").alias("fluid"),
                F.max("produccion_petroleo_diaria").alias("oil"),
                F.max("produccion_agua_diaria").alias("water"),
                F.max("produccion_gas_diaria").alias("gas"),
                F.avg("porcentaje_agua").alias("water_cut"),
                (F.max(energy) - F.min(energy)).alias("energy_kwh"),
                (F.avg("potencia_actual_motor") * HP_TO_KW).alias("power_kw"),
                F.avg("presion_cabezal").alias("whp"),
                F.avg("presion_casing").alias("chp"),
                F.avg("pip").alias("pip"),
                F.max("maximum_rod_load").alias("rod_max"),
                F.min("minimum_rod_load").alias("rod_min"),
                F.max("llenado_promedio_diario").alias("pump_fill"),
                F.max("conteo_poc_diario").cast("long").alias("failures"),
                F.bool_or(~F.col("estado_motor")).alias("failure_flag"),
                F.count(F.lit(1)).alias("readings"),
                F.count("pip").alias("valid_readings"),
                F.max("timestamp_lectura").alias("last_ts"),
                F.max_by(hours, F.when(hours.isNotNull(), F.col("timestamp_lectura")))
                .alias("lifetime_hours"),
                *[F.avg(raw).alias(f"raw_{name}") for name, (_, raw) in DAILY_MEANS.items()]))


def daily_rollup(r: DataFrame) -> DataFrame:
    """Production, run time, energy, loads and failures of every well-day of merged readings."""
    return daily_columns(day_facts(r))


def daily_columns(facts: DataFrame) -> DataFrame:
    """The daily facts that reports show, from ``day_facts``."""
    return facts.drop("last_ts", "lifetime_hours", *[f"raw_{name}" for name in DAILY_MEANS])


def lifetime_hours(facts: DataFrame) -> DataFrame:
    """Each well's newest known lifetime run hours, from ``day_facts``."""
    return (facts.where(F.col("lifetime_hours").isNotNull()).groupBy("well_id")
            .agg(F.max_by("lifetime_hours", "day").alias("lifetime_hours")))


def end_of_day_state(r: DataFrame) -> DataFrame:
    """Motor state of each well-day's last reading, NULL when that reading has none.

    Merged readings have one row per (well, time), so ``max_by`` has no ties; its buffer
    (a flag and a time) is fixed-width, so the aggregate is hash-based with partial
    aggregation, and a NULL state at the last reading is kept as NULL.
    """
    return (r.withColumn("day", F.to_date("timestamp_lectura"))
            .groupBy("well_id", "day")
            .agg(F.max("timestamp_lectura").alias("last_ts"),
                 F.max_by("estado_motor", "timestamp_lectura").alias("motor_on_end")))


def daily_kpis(daily: DataFrame, wells: DataFrame) -> DataFrame:
    """Theoretical volume, efficiencies, operating %, energy per barrel, MTBF and uptime."""
    w = wells.select("well_id", F.col("diametro_embolo_bomba").alias("_d"),
                     F.col("longitud_carrera_nominal_unidad_in").alias("_l"))
    d = daily.join(w, "well_id", "left")
    theoretical = (F.lit(GLOBAL_DEFAULTS["displacement_daily"]) * F.col("_d") * F.col("_d")
                   * F.col("_l") * F.col("spm_avg") * 1440)
    d = d.withColumn("theoretical_bbl", theoretical)
    th, fluid = F.col("theoretical_bbl"), F.col("fluid")
    run, down = F.col("run_hours"), F.col("downtime")
    return d.select(
        "well_id", "day", "theoretical_bbl",
        F.when(fluid.isNull(), F.lit(None).cast("double"))
         .when(th > 0, F.least(fluid / th * 100, F.lit(GLOBAL_DEFAULTS["efficiency_cap"])))
         .otherwise(F.lit(0.0)).alias("vol_eff_pct"),
        (run / 24 * 100).alias("operating_pct"),
        F.when(F.col("oil") > 0, F.col("energy_kwh") / F.col("oil")).alias("kwh_bbl"),
        F.when(F.col("failures") > 0, run / F.col("failures")).alias("mtbf_hours"),
        F.when(run + down > 0, run / (run + down) * 100).otherwise(F.lit(0.0))
         .alias("uptime_pct"),
        F.col("pump_fill").alias("fill_eff_pct"))


def daily_completeness(daily: DataFrame) -> DataFrame:
    """Share of a well-day's readings that carry a pump intake pressure."""
    share = F.col("valid_readings") / F.col("readings")
    return daily.select(
        "well_id", "day", (share * 100).alias("completeness_pct"),
        F.when(share >= GLOBAL_DEFAULTS["completeness_ok"], "OK").otherwise("WARNING")
         .alias("state"))


MONTH_SUMS = ("oil", "water", "gas", "fluid", "energy_kwh", "run_hours", "downtime")


def _uptime_and_energy() -> list[Column]:
    """Uptime and energy per barrel of summed days; ``_uptime_den`` sums the hours of the days
    whose downtime is known."""
    den = F.col("_uptime_den")
    return [F.when(den > 0, F.col("run_hours") / den * 100).otherwise(F.lit(0.0)).alias("uptime_pct"),
            F.when(F.col("oil") > 0, F.col("energy_kwh") / F.col("oil")).alias("kwh_bbl")]


def _monthly_sums(daily: DataFrame) -> DataFrame:
    run, down = F.col("run_hours"), F.col("downtime")
    m = daily.withColumn("month", F.date_format("day", "yyyy-MM"))
    return m.groupBy("well_id", "month").agg(
        *[F.sum(c).alias(c) for c in MONTH_SUMS],
        F.sum("failures").cast("long").alias("failures"),
        *[F.avg(c).alias(c) for c in ("spm_avg", "whp", "pip", "water_cut")],
        F.count(F.lit(1)).alias("days"),
        F.sum(F.when(down.isNotNull(), run + down)).alias("_uptime_den"))


def monthly_rollup(daily: DataFrame) -> DataFrame:
    """One row per well and calendar month from daily facts (always whole months)."""
    return _monthly_sums(daily).select(
        "well_id", "month", *MONTH_SUMS, "failures", "spm_avg", "whp", "pip", "water_cut", "days",
        (F.col("fluid") / F.col("days")).alias("fluid_per_day"), *_uptime_and_energy())


def field_months(daily: DataFrame, fields: DataFrame) -> DataFrame:
    """One row per region, field (``campo``) and month with well-days, ranked by oil.

    ``fields`` gives each well's region and field; wells without either form a group of their
    own.  Ratios are taken of the field's sums, not averaged over its wells.
    """
    keys = ["region", "campo", "month"]
    sums = (_monthly_sums(daily).join(fields.select("well_id", "region", "campo"), "well_id")
            .groupBy(*keys).agg(
                F.count(F.lit(1)).alias("wells"),
                *[F.sum(c).alias(c) for c in (*MONTH_SUMS, "failures", "_uptime_den")]))
    by_oil = Window.partitionBy("month").orderBy(F.coalesce("oil", F.lit(0.0)).desc())
    return sums.select(
        *keys, "wells", "oil", "water", "gas", "fluid", "energy_kwh", "run_hours", "failures",
        *_uptime_and_energy(),
        F.when(F.col("failures") > 0, F.col("run_hours") / F.col("failures")).alias("mtbf_hours"),
        F.rank().over(by_oil).alias("oil_rank"))


def daily_gap_fill(kpis: DataFrame, daily: DataFrame, latest_hours: DataFrame,
                   reserve: DataFrame) -> DataFrame:
    """Fill a day's MTBF when it had no failure, and the well's EUR.

    With 0 (or unknown) failures, MTBF is the well's newest lifetime run hours, else 2000.
    EUR is the initial reserve of the newest reserve record.
    """
    d = (kpis.select("well_id", "day", "mtbf_hours")
         .join(daily.select("well_id", "day", "failures"), ["well_id", "day"])
         .join(latest_hours, "well_id", "left")
         .join(reserve.select("well_id", F.col("reserva_inicial_teorica").alias("eur")),
               "well_id", "left"))
    no_failure = F.coalesce(F.col("failures"), F.lit(0)) == 0
    return d.select(
        "well_id", "day",
        F.when(no_failure, F.coalesce(F.col("lifetime_hours"),
                                      F.lit(WELL_DEFAULTS["mtbf_target"])))
         .otherwise(F.col("mtbf_hours")).alias("mtbf_filled"),
        "eur")


def specific_gravity(api: F.Column) -> F.Column:
    return F.lit(141.5) / (F.lit(131.5) + api)


def hourly_physics(hourly: DataFrame, day_kpis: DataFrame, wells: DataFrame,
                   reserve: DataFrame) -> DataFrame:
    """Fluid level, tank temperature, buoyant rod weight and the day's lift efficiency.

    ``day_kpis`` carries the day's ``fluid`` and ``theoretical_bbl``.
    """
    api = F.col("_api")
    h = (hourly.select("well_id", "day", "hour", "pip", "tank_temp")
         .join(day_kpis.select("well_id", "day", "fluid", "theoretical_bbl"),
               ["well_id", "day"], "left")
         .join(wells.select("well_id", F.col("peso_sarta_aire").alias("_air")), "well_id", "left")
         .join(reserve.select("well_id", F.col("gravedad_api").alias("_api")), "well_id", "left"))
    rod_air_klb = r2(dec(F.col("_air")) / 1000)
    th, fluid = F.col("theoretical_bbl"), F.col("fluid")
    return h.select(
        "well_id", "day", "hour",
        r2(F.col("pip") / (F.lit(PSI_PER_FT_WATER) * specific_gravity(api)))
        .alias("fluid_level_ft"),
        F.col("tank_temp").alias("tank_temp_f"),
        (rod_air_klb * (1 - F.coalesce(api, F.lit(30.0)) / 141.5)).alias("buoyant_rod_weight"),
        F.when((fluid > 0) & (th > 0), r2(fluid / th * 100)).alias("lift_eff_pct"))


# The seven daily means filled by ``daily_averages``: output -> (hourly column, raw column).
DAILY_MEANS = {
    "avg_lift_eff_pct": ("lift_eff_pct", "eficiencia_levantamiento"),
    "avg_buoyant_rod_weight": ("buoyant_rod_weight", "rod_weight_buoyant"),
    "avg_fluid_level_ft": ("fluid_level_ft", "nivel_fluido_dinamico"),
    "avg_pdp_psi": ("pdp", "presion_descarga_bomba"),
    "avg_tank_temp_f": ("tank_temp", "temperatura_tanque_aceite"),
    "avg_motor_power_hp": ("power_hp", "potencia_actual_motor"),
    "avg_fluid_flow_bpd": ("fluid_flow", "fluid_flow_monitor_bpd"),
}
# Raw means are used only where one of these is still missing after the hourly means.
RAW_MEAN_GATE = ["avg_lift_eff_pct", "avg_buoyant_rod_weight", "avg_fluid_level_ft"]


def daily_averages(facts: DataFrame, hourly: DataFrame, physics: DataFrame) -> DataFrame:
    """Seven daily means per well-day: the mean of the hourly values first; the mean of
    the day's merged readings fills what is left, but only on days where lift
    efficiency, buoyant rod weight or fluid level is still missing.

    ``facts`` are ``day_facts``, which hold the means of the readings.
    """
    keys = ["well_id", "day", "hour"]
    hours = hourly.select(*keys, "pdp", "tank_temp", "power_hp", "fluid_flow").join(
        physics.select(*keys, "lift_eff_pct", "buoyant_rod_weight", "fluid_level_ft"),
        keys, "left")
    from_hours = hours.groupBy("well_id", "day").agg(
        *[F.avg(h).alias(f"h_{name}") for name, (h, _) in DAILY_MEANS.items()])
    j = facts.join(from_hours, ["well_id", "day"], "left")
    gate = F.lit(False)
    for name in RAW_MEAN_GATE:
        gate = gate | F.col(f"h_{name}").isNull()
    cols = [F.coalesce(F.col(f"h_{name}"), F.when(gate, F.col(f"raw_{name}"))).alias(name)
            for name in DAILY_MEANS]
    return j.select("well_id", "day", *cols)


def monthly_refresh(monthly: DataFrame, averages: DataFrame, reserve: DataFrame) -> DataFrame:
    """Monthly facts with the seven means of their enriched days (unweighted means of the
    daily means) and remaining reserves defaulting to the well's initial reserve."""
    means = (averages.withColumn("month", F.date_format("day", "yyyy-MM"))
             .groupBy("well_id", "month").agg(*[F.avg(n).alias(n) for n in DAILY_MEANS]))
    return (monthly.join(means, ["well_id", "month"], "left")
            .join(reserve.select("well_id", F.col("reserva_inicial_teorica")
                                 .alias("remaining_reserves_bbl")), "well_id", "left"))
