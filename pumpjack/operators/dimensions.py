"""Star dimensions: calendar, hour of day, month and well."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpjack.functions.numeric import dec, r2


def calendar_bounds(readings: DataFrame) -> DataFrame:
    """One row: January 1 of the year before the first reading date to December 31 of
    the year after the last."""
    return readings.agg(F.min("timestamp_lectura").alias("lo"),
                        F.max("timestamp_lectura").alias("hi")).select(
        F.make_date(F.year("lo") - 1, F.lit(1), F.lit(1)).alias("start"),
        F.make_date(F.year("hi") + 1, F.lit(12), F.lit(31)).alias("end"))


def dim_date(bounds: DataFrame) -> DataFrame:
    """One row per date between ``start`` and ``end`` with its calendar attributes."""
    d = bounds.select(F.explode(F.sequence("start", "end", F.expr("INTERVAL 1 DAY")))
                      .alias("date"))
    month = F.month("date")
    return d.select(
        F.date_format("date", "yyyyMMdd").cast("int").alias("date_key"), "date",
        F.year("date").alias("year"), month.alias("month"),
        F.dayofmonth("date").alias("day"), F.quarter("date").alias("quarter"),
        F.when(month <= 6, 1).otherwise(2).alias("half"),
        F.date_format("date", "yyyy-MM").alias("year_month"),
        ((F.dayofweek("date") + 5) % 7 + 1).alias("day_of_week"),
        F.date_format("date", "MMMM").alias("month_name"),
        F.date_format("date", "EEEE").alias("day_name"))


def dim_hour(spark: SparkSession) -> DataFrame:
    """24 hours labelled ``HH:00``; hours 6 to 18 are ``Dia``, the rest ``Noche``."""
    h = spark.range(24).select(F.col("id").cast("int").alias("hour"))
    return h.select("hour", F.format_string("%02d:00", "hour").alias("label"),
                    F.when(F.col("hour").between(6, 18), "Dia").otherwise("Noche").alias("period"))


def dim_month(dates: DataFrame) -> DataFrame:
    """Distinct months of the calendar with the number of its dates in each."""
    return (dates.groupBy("year_month", "year", "month", "quarter", "half", "month_name")
            .agg(F.count(F.lit(1)).cast("int").alias("days"))
            .select("year_month", "year", "month", "quarter", "half", "month_name", "days"))


def dim_well(wells: DataFrame, reserve: DataFrame) -> DataFrame:
    """The well dimension: trimmed names, equipment ratings and the newest reserve's API
    gravity and initial reserve."""
    j = wells.join(reserve.select("well_id", "gravedad_api", "reserva_inicial_teorica"),
                   "well_id", "left")
    return j.select(
        "well_id", *[F.trim(c).alias(c) for c in ("nombre_pozo", "cliente", "region", "campo")],
        r2(dec(F.col("peso_sarta_aire")) / 1000).alias("rod_weight_klb"),
        r2(dec(F.col("carga_nominal_unidad")) / 1000).alias("rated_load_klb"),
        F.col("carga_maxima_fluido_api").alias("api_load_lb"),
        F.col("profundidad_vertical_bomba").alias("pump_depth_ft"),
        F.col("profundidad_vertical_yacimiento").alias("reservoir_depth_ft"),
        F.col("diametro_embolo_bomba").alias("plunger_in"),
        F.col("longitud_carrera_nominal_unidad_in").alias("stroke_in"),
        F.col("gravedad_api").alias("api_gravity"),
        F.col("reserva_inicial_teorica").alias("initial_reserve"))
