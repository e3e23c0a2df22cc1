"""Metrics derived from each well's latest reading (the snapshot)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumpjack.config import GREEN, GREY, PSI_PER_FT_WATER
from pumpjack.functions.cards import card_max, parse_card
from pumpjack.functions.joins import counted_broadcast
from pumpjack.functions.numeric import dec, pct_variance, r2
from pumpjack.operators.readings import merge_readings
from pumpjack.sources.tables import CARD_COLUMNS


def _master(wells: DataFrame, *cols: str) -> DataFrame:
    return wells.select("well_id", *[F.col(c).alias(f"m_{c}") for c in cols])


def snapshot_metrics(snap: DataFrame, wells: DataFrame) -> DataFrame:
    """Rod and gearbox load %, flowing pressure, MTBF, water cut and shift per well."""
    s = snap.join(_master(wells, "carga_nominal_unidad", "profundidad_vertical_yacimiento",
                          "profundidad_vertical_bomba"), "well_id", "left")
    rated = dec(F.col("m_carga_nominal_unidad"))
    hours, pocs = F.col("horas_operacion_acumuladas"), F.col("conteo_poc_medidor_acum")
    fluid = dec(F.col("produccion_fluido_diaria"))
    hour = F.hour("last_ts")
    depth = (dec(F.col("m_profundidad_vertical_yacimiento"))
             - dec(F.col("m_profundidad_vertical_bomba")))
    return s.select(
        "well_id",
        F.when(rated != 0, r2(dec(F.col("maximum_rod_load")) / rated * 100)).alias("rod_load_pct"),
        F.when(rated != 0, r2(dec(F.col("carga_caja_engranajes")) / rated * 100))
         .alias("gearbox_load_pct"),
        r2(dec(F.col("pip")) + F.lit(PSI_PER_FT_WATER).cast("decimal(4,3)") * depth).alias("pwf"),
        F.when(pocs > 0, r2(dec(hours) / dec(pocs))).when(hours > 0, hours).alias("mtbf_hours"),
        F.when(fluid != 0, r2(dec(F.col("produccion_agua_diaria")) / fluid * 100))
         .alias("water_cut_pct"),
        F.when(hour.between(6, 13), "DIA").when(hour.between(14, 21), "TARDE")
         .when(hour.isNotNull(), "NOCHE").alias("shift"))


def minutes_since(ts: Column, as_of: str) -> Column:
    """Minutes from ``ts`` to ``as_of`` (a ``yyyy-MM-dd HH:mm:ss`` text), unrounded."""
    end = F.unix_micros(F.to_timestamp(F.lit(as_of)))
    return (end - F.unix_micros(ts.cast("timestamp"))) / 60_000_000


def link_status(snap: DataFrame, as_of: str) -> DataFrame:
    """Communication state by minutes since the last reading: over 60 ``OFFLINE``, over
    30 ``DELAYED``, else ``ONLINE``.  A well that never reported stays ``ONLINE``."""
    minutes = minutes_since(F.col("last_ts"), as_of)
    state = F.when(minutes > 60, "OFFLINE").when(minutes > 30, "DELAYED").otherwise("ONLINE")
    return snap.select(
        "well_id", F.round(minutes, 0).cast("long").alias("minutes_silent"),
        state.alias("state"),
        F.when(state == "OFFLINE", GREY).otherwise(GREEN).alias("colour"))


def well_physics(snap: DataFrame, wells: DataFrame, reserve: DataFrame) -> DataFrame:
    """Fluid level, flowing bottom-hole pressure and load percentages from first principles.

    SG = 141.5 / (131.5 + API) from the newest reserve record (no default API).  The
    flowing pressure adds the fluid column between the fluid level and the pump.
    """
    s = (snap.select("well_id", "pip", "maximum_rod_load")
         .join(_master(wells, "profundidad_vertical_bomba", "carga_nominal_unidad",
                       "carga_maxima_fluido_api"), "well_id", "left")
         .join(reserve.select("well_id", F.col("gravedad_api").alias("api_used")),
               "well_id", "left"))
    sg = F.lit(141.5) / (F.lit(131.5) + F.col("api_used"))
    gradient = F.lit(PSI_PER_FT_WATER) * sg
    s = s.withColumn("fluid_level_ft", r2(F.col("pip") / gradient))
    level, pump = F.col("fluid_level_ft"), F.col("m_profundidad_vertical_bomba")
    rated_klb = r2(dec(F.col("m_carga_nominal_unidad")) / 1000)
    api_load = dec(F.col("m_carga_maxima_fluido_api"))
    max_load = dec(F.col("maximum_rod_load"))
    return s.select(
        "well_id", "api_used", "fluid_level_ft",
        F.when(pump <= level, F.col("pip"))
         .otherwise(r2(F.col("pip") + (pump - level) * gradient)).alias("pwf"),
        F.when(rated_klb > 0, r2(max_load / (dec(rated_klb) * 1000) * 100)).alias("unit_load_pct"),
        F.when(api_load > 0, r2(max_load / api_load * 100)).alias("rod_load_api_pct"))


def target_variances(snap: DataFrame, targets: DataFrame) -> DataFrame:
    """Percent variance of SPM, pump stroke and pump fill against the well's targets."""
    s = snap.join(targets.select("well_id", "spm_target", "stroke_target", "fill_target"),
                  "well_id", "left")
    stroke = F.coalesce(card_max(F.col("downhole_pump_position")),
                        card_max(F.col("surface_rod_position")))
    s = s.withColumn("pump_stroke", stroke)
    return s.select(
        "well_id",
        F.coalesce("fluid_flow_monitor_bpd", "produccion_fluido_diaria").alias("flow"),
        "pump_stroke",
        pct_variance(F.col("spm_promedio"), F.col("spm_target")).alias("spm_var"),
        pct_variance(F.col("pump_stroke"), F.col("stroke_target")).alias("stroke_var"),
        pct_variance(F.col("pump_fill_monitor"), F.col("fill_target")).alias("fill_var"))


def card_stroke_lengths(readings: DataFrame) -> DataFrame:
    """Cards parsed to number arrays, with surface and pump stroke lengths.

    Rows without any card add nothing to a merged card, so they are dropped before the
    merge and the string aggregation only sees the few percent of rows with cards.
    """
    any_card = F.coalesce(*[F.col(c) for c in CARD_COLUMNS]).isNotNull()
    carded = readings.select("well_id", "timestamp_lectura", *CARD_COLUMNS).where(any_card)
    merged = merge_readings(carded)
    parsed = merged.select(
        "well_id", "timestamp_lectura",
        parse_card(F.col("surface_rod_position")).alias("surface_position"),
        parse_card(F.col("surface_rod_load")).alias("surface_load"),
        parse_card(F.col("downhole_pump_position")).alias("pump_position"),
        parse_card(F.col("downhole_pump_load")).alias("pump_load"))
    return parsed.withColumns({
        "surface_stroke": F.array_max("surface_position"),
        "pump_stroke": F.array_max("pump_position"),
    })


def load_extremes_since(readings: DataFrame) -> DataFrame:
    """Minimum and maximum pump load since the previous snapshot reading of each well.

    The previous snapshot stands at the well's second-newest timestamp; with a single
    reading the window opens one hour before it.  The tables of one row per well
    are counted and broadcast if small, so the readings are not shuffled by well.
    """
    keys = readings.select("well_id", "timestamp_lectura")
    latest = counted_broadcast(keys.groupBy("well_id").agg(F.max("timestamp_lectura").alias("latest_ts")))
    previous = (keys.join(latest, "well_id")
                .where(F.col("timestamp_lectura") < F.col("latest_ts"))
                .groupBy("well_id").agg(F.max("timestamp_lectura").alias("previous_ts")))
    windows = counted_broadcast(latest.join(previous, "well_id", "left").select(
        "well_id",
        F.coalesce("previous_ts", F.col("latest_ts") - F.expr("INTERVAL 1 HOUR"))
         .alias("window_start"),
        "latest_ts"))
    inside = (readings.select("well_id", "timestamp_lectura", "monitor_carga_bomba")
              .join(windows, "well_id")
              .where((F.col("timestamp_lectura") > F.col("window_start"))
                     & (F.col("timestamp_lectura") <= F.col("latest_ts"))))
    merged = inside.groupBy("well_id", "timestamp_lectura").agg(
        F.max("monitor_carga_bomba").alias("load"))
    extremes = merged.groupBy("well_id").agg(F.min("load").alias("load_min"),
                                             F.max("load").alias("load_max"))
    return windows.join(extremes, "well_id", "left")
