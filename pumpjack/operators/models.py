"""Results of outside models joined into the warehouse: card diagnoses, inflow curves and
decline fits.  Every "newest per well" pick is an aggregate with a full tie-break, so it
runs with partial aggregation and never sorts a whole well's history in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pumpjack.config import GLOBAL_DEFAULTS
from pumpjack.functions.grading import grade_level
from pumpjack.functions.ordering import serial_of, time_serial_key

COMPLETED = "COMPLETADO"


def top_diagnosis(strokes: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Best-scored diagnosis of each well's newest completed stroke.

    Newest stroke: latest ``stroke_ts``, then larger ``stroke_id``.  Best diagnosis:
    highest non-null score, then smaller pattern id.  Only the exact state text counts.
    """
    done = strokes.where(F.col("estado") == COMPLETED)
    newest_ids = (done.groupBy("well_id")
                  .agg(F.max(time_serial_key(F.col("stroke_ts"), F.col("stroke_id"))).alias("k"))
                  .select(serial_of(F.col("k")).alias("stroke_id")))
    newest = done.join(newest_ids, "stroke_id", "left_semi").select(
        "well_id", "stroke_id", "stroke_ts")
    cand = (diagnoses.where(F.col("score").isNotNull())
            .join(newest, "stroke_id")
            .groupBy("well_id", "stroke_id", "stroke_ts")
            .agg(F.max(F.struct(F.col("score"), (-F.col("patron_id").cast("int")).alias("neg"),
                                F.col("patron_id"))).alias("b")))
    return cand.select("well_id", "stroke_id", "stroke_ts", F.col("b.patron_id").alias("patron_id"),
                       F.col("b.score").alias("score"))


def diagnosis_accuracy(top: DataFrame, reviews: DataFrame) -> DataFrame:
    """Classifier accuracy per well against the newest expert label of its top stroke:
    100 when they agree, 0 when not, the score x 100 without a label; graded against 85."""
    mine = reviews.join(top.select("stroke_id"), "stroke_id", "left_semi")
    newest_ids = (mine.groupBy("stroke_id")
                  .agg(F.max(time_serial_key(F.col("updated_at"), F.col("validacion_id")))
                       .alias("k"))
                  .select(serial_of(F.col("k")).alias("validacion_id")))
    labels = mine.join(newest_ids, "validacion_id", "left_semi").select(
        "stroke_id", F.col("patron_id").alias("label_patron"))
    j = top.join(labels, "stroke_id", "left")
    labelled = F.col("label_patron").isNotNull()
    accuracy = (F.when(~labelled, F.col("score") * 100)
                .when(F.col("label_patron") == F.col("patron_id"), F.lit(100.0))
                .otherwise(F.lit(0.0)))
    j = j.withColumn("accuracy", accuracy)
    var, level = grade_level(F.col("accuracy"), F.lit(GLOBAL_DEFAULTS["accuracy_target"]),
                             "H", 5, 0, -10, -25)
    return j.select("well_id", "stroke_id", "accuracy", labelled.alias("labelled"),
                    var.alias("variance"), level.alias("level"))


def newest_inflow(results: DataFrame) -> DataFrame:
    """Each well's newest inflow result with a Qmax: latest time, then method and origin
    ascending."""
    key = F.struct(F.col("fecha_calculo"), F.col("metodo"), F.col("origen"))
    order = F.struct((-F.unix_micros(F.col("fecha_calculo").cast("timestamp"))).alias("t"),
                     F.col("metodo"), F.col("origen"))
    return (results.where(F.col("qmax").isNotNull())
            .groupBy("well_id")
            .agg(F.min_by(F.struct(key.alias("k"), "qmax", "pwf_actual"), order).alias("n"))
            .select("well_id", F.col("n.k.fecha_calculo").alias("result_ts"),
                    F.col("n.qmax").alias("qmax"), F.col("n.pwf_actual").alias("pwf")))


def inflow_to_snapshot(snap: DataFrame, results: DataFrame) -> DataFrame:
    """Newest Qmax and flowing pressure per well, and inflow efficiency of the current
    fluid rate: ``min(q / Qmax %, 100)`` when both are positive."""
    j = snap.select("well_id", F.col("produccion_fluido_diaria").alias("q")).join(
        newest_inflow(results), "well_id", "left")
    q, qmax = F.col("q"), F.col("qmax")
    eff = F.when((q > 0) & (qmax > 0), F.least(q / qmax * 100, F.lit(100.0)))
    return j.select("well_id", "result_ts", "qmax", "pwf", eff.alias("efficiency_pct"))


def inflow_asof_hourly(hours: DataFrame, results: DataFrame) -> DataFrame:
    """Qmax of the newest inflow result at or before each well-hour's start.

    A result counts from the first hour start at or after its time.  Results are first
    reduced to the newest one per (well, that hour start): latest time, then smallest
    method and origin.  A pre-aggregate with partial merging, so a well with many
    results never reaches the window with more than one row per hour.  Hours and reduced
    results then share one time line per well, and a running ``last`` carries the newest
    result forward; a result sorts before an hour at the same start, so a result exactly
    on the hour counts.  No hour is paired with every earlier result.
    """
    ts = F.col("fecha_calculo")
    floor = F.date_trunc("hour", ts).cast("timestamp_ntz")
    start = F.when(floor == ts, floor).otherwise(floor + F.expr("INTERVAL 1 HOUR"))
    order = F.struct((-F.unix_micros(ts.cast("timestamp"))).alias("t"), F.col("metodo"),
                     F.col("origen"))
    reduced = (results.where(F.col("qmax").isNotNull())
               .groupBy("well_id", start.alias("t"))
               .agg(F.min_by(F.struct(ts.alias("result_ts"), F.col("qmax")), order).alias("res")))
    h = hours.select("well_id", "day", "hour",
                     (F.col("day").cast("timestamp_ntz")
                      + F.make_dt_interval(F.lit(0), F.col("hour"))).alias("t"),
                     F.lit(1).alias("kind"),
                     F.lit(None).cast("struct<result_ts:timestamp_ntz,qmax:double>").alias("res"))
    r = reduced.select("well_id", F.lit(None).cast("date").alias("day"),
                       F.lit(None).cast("int").alias("hour"), "t", F.lit(0).alias("kind"), "res")
    w = (Window.partitionBy("well_id").orderBy(F.col("t"), F.col("kind"))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    line = h.unionByName(r).withColumn("cur", F.last("res", ignorenulls=True).over(w))
    return line.where(F.col("kind") == 1).select(
        "well_id", "day", "hour", F.col("cur.result_ts").alias("result_ts"),
        F.col("cur.qmax").alias("qmax"))


def remaining_reserves(monthly: DataFrame, fits: DataFrame) -> DataFrame:
    """Newest decline fit's EUR (P50, else total) minus each month's oil (NULL as 0)."""
    newest = (fits.groupBy("well_id")
              .agg(F.min_by(F.struct("eur_p50", "eur_total"),
                            F.struct((-F.unix_micros(F.col("fecha_analisis").cast("timestamp")))
                                     .alias("t"), F.col("tipo_curva"))).alias("f"))
              .select("well_id", F.coalesce("f.eur_p50", "f.eur_total").alias("eur")))
    j = monthly.select("well_id", "month", "oil").join(newest, "well_id", "left")
    return j.select("well_id", "month", "eur",
                    (F.col("eur") - F.coalesce(F.col("oil"), F.lit(0.0))).alias("remaining"))


def current_results(top: DataFrame, accuracy: DataFrame, inflow: DataFrame, hourly: DataFrame,
                    monthly: DataFrame) -> DataFrame:
    """One row per well of ``inflow`` with its newest result of every kind, NULL where it has none.

    ``hourly`` has the ``qmax`` in force each hour, ``monthly`` the ``eur`` and ``remaining``
    reserves, of which the latest month counts.
    """
    hours = hourly.groupBy("well_id").agg(F.count("qmax").alias("hours_with_qmax"))
    newest = monthly.groupBy("well_id").agg(
        F.max("month").alias("month"), F.max_by("eur", "month").alias("eur"),
        F.max_by("remaining", "month").alias("remaining"))
    return (inflow.join(top.select("well_id", "patron_id"), "well_id", "left")
            .join(accuracy.select("well_id", "accuracy", F.col("level").alias("accuracy_level")),
                  "well_id", "left")
            .join(hours, "well_id", "left").join(newest, "well_id", "left")
            .select("well_id", "patron_id", "accuracy", "accuracy_level", "qmax", "pwf", "efficiency_pct",
                    F.coalesce("hours_with_qmax", F.lit(0)).alias("hours_with_qmax"),
                    "month", "eur", "remaining"))
