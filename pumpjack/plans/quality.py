"""Data-quality and audit jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpjack.operators import quality
from pumpjack.operators.readings import merge_readings
from pumpjack.operators.snapshot import link_status as link_state
from pumpjack.plans.context import Warehouse
from pumpjack.plans.params import AS_OF
from pumpjack.session import run_dir
from pumpjack.sources.sinks import insert_missing, publish, replace_partitions, write_new
from pumpjack.sources.store import Store


VERDICT_COLUMNS = ["well_id", "timestamp_lectura", "rule", "value", "min_value", "max_value",
                   "verdict"]


def dq_range_check(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One verdict per merged reading and range rule, all rules in one pass.

    Verdicts are written partitioned by reading date; a rerun replaces the verdicts of
    the dates it covers and keeps the others, and the key (well, time, rule) is unique
    within a date, so reruns never duplicate a verdict.
    """
    out_dir = out_dir or run_dir(spark, "dq_results")
    verdicts = quality.range_verdicts(Warehouse(spark, base_dir).merged).select(
        *VERDICT_COLUMNS, F.to_date("timestamp_lectura").alias("date"))
    # Range partitioning on (date, well, time) gives balanced tasks, each covering a
    # contiguous slice of one or two dates: few files per date, and a busy well's day is
    # split across tasks instead of landing in one.
    written = replace_partitions(verdicts, out_dir, ["date"],
                                 spread=["well_id", "timestamp_lectura"])
    return written.select(*VERDICT_COLUMNS)


def dq_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wells breaking each consistency rule on their current values."""
    return consistency_of(Warehouse(spark, base_dir))


def consistency_of(w: Warehouse) -> DataFrame:
    """The broken consistency rules of a warehouse context."""
    rows = (w.snapshot.join(w.wells.select("well_id", "profundidad_vertical_bomba",
                                           "profundidad_vertical_yacimiento", "radio_pozo",
                                           "radio_drenaje"), "well_id", "left")
            .join(w.reserve.select("well_id", "presion_fondo_fluyente_critico",
                                   "presion_estatica_yacimiento"), "well_id", "left"))
    return quality.consistency_counts(rows)


def _well_status(w: Warehouse, as_of: str) -> DataFrame:
    since = F.to_timestamp_ntz(F.lit(as_of)) - F.expr("INTERVAL 24 HOURS")
    # Only the last day of readings can hold verdicts in the window; the filter reaches
    # the Parquet scan before the merge.
    recent = w.readings.where(F.col("timestamp_lectura") >= since)
    verdicts = quality.range_verdicts(merge_readings(recent))
    return quality.well_dq_status(w.wells, verdicts, as_of)


def dq_well_status(spark: SparkSession, base_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Each well's quality status over the last 24 hours of verdicts."""
    return _well_status(Warehouse(spark, base_dir), as_of)


def dq_row_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Legacy per-reading flags for SPM, motor power and wellhead pressure."""
    w = Warehouse(spark, base_dir)
    return quality.row_flags(w.merged, w.limits)


def validate_diagnoses(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Outside-service diagnoses with the checks each one breaks.

    Valid rows go to ``<out_dir>/clean`` with their original columns; rejected rows go to
    ``<out_dir>/quarantine`` together with the list of failed checks.  Both are written
    from one checked table, so the diagnoses are read and joined once.  A rerun with the
    same folder adds only diagnoses that it doesn't hold yet.
    """
    out_dir = out_dir or run_dir(spark, "diagnoses")
    w = Warehouse(spark, base_dir)
    diagnoses = w.t.stroke_diagnoses
    checked = write_new(quality.validate_diagnoses(diagnoses, w.t.card_strokes, keep=True),
                        "checked-diagnoses")
    insert_missing(checked.where("valid").select(*diagnoses.columns), f"{out_dir}/clean",
                   ["diagnostico_id"])
    insert_missing(checked.where(~F.col("valid")), f"{out_dir}/quarantine", ["diagnostico_id"])
    return checked.select("diagnostico_id", "stroke_id", "valid", "failed")


# What every row of a table has to keep: see ``quality.broken_rules``.
CONSTRAINTS = {
    "well_master": {"required": ["nombre_pozo"], "unique": ["nombre_pozo"]},
    "well_readings": {"unique": ["well_id", "timestamp_lectura"]},
    "reserve_records": {"unique": ["well_id", "fecha_registro"]},
    "well_limits": {"allowed": "min_warning <= max_warning"},
    "card_strokes": {
        "required": ["estado"],
        "allowed": "estado IS NULL OR estado IN ('PENDIENTE', 'EN_PROCESO', 'COMPLETADO', 'ERROR')"},
    "expert_reviews": {"required": ["experto"]},
    "inflow_results": {"unique": ["well_id", "fecha_calculo", "metodo", "origen"]},
    "decline_fits": {"unique": ["well_id", "fecha_analisis", "tipo_curva"]},
}


def check_constraints(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows checked and failed for every rule of ``CONSTRAINTS``.

    Each table is checked and written once, as a new version under ``<out_dir>/<table>``: rows
    that keep all rules in the partition ``state=clean``, the others in ``state=quarantine``
    with the rules they break.
    """
    out_dir = out_dir or run_dir(spark, "constraints")
    tables = Warehouse(spark, base_dir).t
    counts = []
    for name, rules in CONSTRAINTS.items():
        given = rules | ({"allowed": F.expr(rules["allowed"])} if "allowed" in rules else {})
        checked = quality.broken_rules(getattr(tables, name), **given).withColumn(
            "state", F.when(F.size("broken") == 0, "clean").otherwise("quarantine"))
        broken = publish(checked, f"{out_dir}/{name}", ["state"]).select("broken")
        found = broken.agg(F.count(F.lit(1)).alias("checked"), *[
            F.count_if(F.array_contains("broken", rule)).alias(rule) for rule in rules])
        counts.append(found.select(F.lit(name).alias("table_name"), F.inline(F.array(*[
            F.struct(F.lit(rule).alias("rule"), "checked", F.col(rule).alias("failed"))
            for rule in rules]))))
    return reduce(DataFrame.unionByName, counts)


def trace_missing_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each measurement's values get lost between controller tags and current state."""
    w = Warehouse(spark, base_dir)
    return quality.trace_missing_values(w.t.scada_landing, w.t.tag_map, w.wells, w.readings)


def find_orphans(spark: SparkSession, base_dir: str) -> DataFrame:
    """References without a parent and wells without children."""
    w = Warehouse(spark, base_dir)
    return quality.find_orphans(w.t.scada_landing, w.wells, w.readings, w.t.reserve_records,
                                w.t.tag_map)


def reconcile_layers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-well row counts across master, readings, reserves and daily facts."""
    w = Warehouse(spark, base_dir)
    return quality.reconcile_layers(w.wells, w.readings, w.t.reserve_records)


def profile_completeness(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                         since: str | None = None) -> DataFrame:
    """Rows, non-null and approximate distinct counts and coverage per readings column.

    The profile of every day is kept in the store in ``out_dir``.  With ``since``, a date, only the
    readings from then on are read, and the earlier days count as they were stored.
    """
    store, day = Store(spark, out_dir or run_dir(spark, "profiles")), F.to_date("timestamp_lectura")
    readings = Warehouse(spark, base_dir).readings
    outdated = list(store.tables.get("profiles", {}))
    if since:
        readings = readings.where(F.col("timestamp_lectura") >= F.to_timestamp_ntz(F.lit(since)))
        outdated = [stored_day for stored_day in outdated if stored_day >= since]
    store.commit(replaced={"profiles": store.write(quality.column_profiles(readings, day), "day")},
                 emptied={"profiles": outdated})
    return quality.profile_completeness(store.read("profiles"))


def tag_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty busiest landing tags."""
    return quality.tag_coverage(Warehouse(spark, base_dir).t.scada_landing, 20)


def table_census(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, wells and time span of the telemetry and model tables."""
    t = Warehouse(spark, base_dir).t
    return quality.table_census({
        "well_readings": (t.well_readings, "well_id", "timestamp_lectura"),
        "scada_landing": (t.scada_landing, "unit_id", "moddate"),
        "card_strokes": (t.card_strokes, "well_id", "stroke_ts"),
        "inflow_results": (t.inflow_results, "well_id", "fecha_calculo"),
        "decline_fits": (t.decline_fits, "well_id", "fecha_analisis"),
        "reserve_records": (t.reserve_records, "well_id", "fecha_registro"),
    })


def status_distribution(spark: SparkSession, base_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Wells per link state and per data-quality status."""
    w = Warehouse(spark, base_dir)
    return quality.status_distribution({
        "link": link_state(w.snapshot, as_of).select("well_id", "state").withColumnRenamed(
            "state", "status"),
        "dq": _well_status(w, as_of).select("well_id", "status"),
    })
