"""Data quality: range verdicts, consistency counts, per-well status and table audits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumpjack.config import CONSISTENCY_RULES, RANGE_RULES, TEMPLATE_WELL
from pumpjack.functions.joins import attach_row, bounded_broadcast
from pumpjack.operators.landing import readable
from pumpjack.operators.readings import KEY, merge_readings, snapshot


def range_verdicts(r: DataFrame, rules: dict = RANGE_RULES) -> DataFrame:
    """One verdict per merged reading and range rule whose column is non-null.

    All rules are checked in one pass: each reading is unpivoted into (rule, value,
    bounds) rows by a single ``inline`` projection, so the readings are scanned once.
    Values on a bound pass; ``FAIL`` means strictly outside a non-null bound.
    """
    specs = [F.struct(F.lit(col).alias("rule"), F.col(col).cast("double").alias("value"),
                      F.lit(lo).cast("double").alias("min_value"),
                      F.lit(hi).cast("double").alias("max_value"))
             for col, (lo, hi) in rules.items()]
    rows = (r.select("well_id", "timestamp_lectura", F.inline(F.array(*specs)))
            .where(F.col("value").isNotNull()))
    return rows.withColumn("verdict", _verdict())


def _verdict() -> Column:
    fail = ((F.col("value") < F.col("min_value")) | (F.col("value") > F.col("max_value")))
    return F.when(F.coalesce(fail, F.lit(False)), "FAIL").otherwise("PASS")


def merged_verdicts(verdicts: DataFrame) -> DataFrame:
    """One verdict per reading and rule from those of the reading's copies: as in merged readings,
    the largest value counts."""
    values = [F.max(c).alias(c) for c in ("value", "min_value", "max_value")]
    return verdicts.groupBy(*KEY, "rule").agg(*values).withColumn("verdict", _verdict())


def _compare(left: Column, op: str, right: Column) -> Column:
    return {">": left > right, "<": left < right, ">=": left >= right, "<=": left <= right,
            "=": left == right, "<>": left != right}[op]


def consistency_counts(rows: DataFrame, rules: dict = CONSISTENCY_RULES) -> DataFrame:
    """Per consistency rule: rows with both sides set, and those breaking the rule.
    Every rule is counted in one aggregate."""
    aggs = []
    for code, (left, op, right, _) in rules.items():
        both = F.col(left).isNotNull() & F.col(right).isNotNull()
        aggs.append(F.count_if(both).alias(f"{code}|checked"))
        aggs.append(F.count_if(both & ~_compare(F.col(left), op, F.col(right)))
                    .alias(f"{code}|violations"))
    counts = rows.agg(*aggs)
    specs = [F.struct(F.lit(code).alias("rule_code"), F.lit(sev).alias("severity"),
                      F.col(f"`{code}|checked`").alias("checked"),
                      F.col(f"`{code}|violations`").alias("violations"))
             for code, (_, _, _, sev) in rules.items()]
    return counts.select(F.inline(F.array(*specs)))


def well_dq_status(wells: DataFrame, verdicts: DataFrame, as_of: str,
                   hours: int = 24) -> DataFrame:
    """Each well's status over verdicts at or after ``as_of`` minus ``hours``: ``FAIL``,
    else ``WARNING``, else ``PASS``; ``NO_DATA`` without verdicts."""
    since = F.to_timestamp_ntz(F.lit(as_of)) - F.make_dt_interval(F.lit(0), F.lit(hours))
    recent = (verdicts.where(F.col("timestamp_lectura") >= since)
              .groupBy("well_id").agg(
                  F.count_if(F.col("verdict") == "FAIL").alias("fails"),
                  F.count_if(F.col("verdict") == "WARNING").alias("warnings"),
                  F.count(F.lit(1)).alias("n")))
    j = wells.select("well_id").join(recent, "well_id", "left")
    status = (F.when(F.col("n").isNull(), "NO_DATA").when(F.col("fails") > 0, "FAIL")
              .when(F.col("warnings") > 0, "WARNING").otherwise("PASS"))
    return j.select("well_id", status.alias("status"),
                    F.coalesce(F.col("fails"), F.lit(0)).cast("long").alias("fails"))


def row_flags(r: DataFrame, limits: DataFrame) -> DataFrame:
    """Legacy per-reading flags: SPM outside [1, 20], motor power <= 0, wellhead pressure
    outside the template well's warning band.  A NULL value raises no flag."""
    bounds = (limits.where((F.col("well_id") == TEMPLATE_WELL)
                           & (F.col("variable_name") == "presion_cabezal"))
              .agg(F.max("min_warning").alias("_lo"), F.max("max_warning").alias("_hi")))
    j = attach_row(r.select("well_id", "timestamp_lectura", "spm_promedio",
                            "potencia_actual_motor", "presion_cabezal"), bounds)
    spm, power = F.col("spm_promedio"), F.col("potencia_actual_motor")
    whp = F.col("presion_cabezal")
    flags = {
        "spm_flag": F.coalesce((spm < 1) | (spm > 20), F.lit(False)),
        "power_flag": F.coalesce(power <= 0, F.lit(False)),
        "whp_flag": F.coalesce(whp < F.col("_lo"), F.lit(False))
                    | F.coalesce(whp > F.col("_hi"), F.lit(False)),
    }
    out = j.select("well_id", "timestamp_lectura", *[v.alias(k) for k, v in flags.items()])
    return out.withColumn(
        "verdict", F.when(F.col("spm_flag") | F.col("power_flag") | F.col("whp_flag"), "FAIL")
        .otherwise("PASS"))


def validate_diagnoses(diagnoses: DataFrame, strokes: DataFrame, keep: bool = False) -> DataFrame:
    """Checks broken by each diagnosis, in a fixed order; valid when none.

    ``keep`` also returns the diagnosis's own columns (for the clean and quarantine
    tables).  Both lookups are aggregates joined back by key: stroke ids are made
    distinct and diagnosis ids counted before joining, so no side multiplies.
    """
    ids = strokes.select("stroke_id").distinct().withColumn("_known", F.lit(True))
    dup = (diagnoses.groupBy("diagnostico_id").agg(F.count(F.lit(1)).alias("_n")))
    j = (diagnoses.join(ids, "stroke_id", "left").join(dup, "diagnostico_id", "left"))
    score = F.col("score")
    checks = F.array_compact(F.array(
        F.when(score.isNull(), F.lit("score_required")),
        F.when((score < 0) | (score > 1), F.lit("score_range")),
        F.when(F.col("_known").isNull(), F.lit("stroke_exists")),
        F.when(F.col("_n") > 1, F.lit("diagnosis_unique"))))
    extra = ([c for c in diagnoses.columns if c not in ("diagnostico_id", "stroke_id")]
             if keep else [])
    return j.select("diagnostico_id", "stroke_id", *extra, (F.size(checks) == 0).alias("valid"),
                    checks.alias("failed"))


def find_orphans(landing: DataFrame, wells: DataFrame, readings: DataFrame,
                 reserves: DataFrame, tag_map: DataFrame) -> DataFrame:
    """References without a parent, and wells without children.

    Each side is aggregated to one row per key before the anti joins, so the large tables
    only meet small ones.
    """
    well_ids = wells.select("well_id")
    by_unit = (landing.where(F.col("unit_id").isNotNull()).groupBy("unit_id")
               .agg(F.count(F.lit(1)).alias("rows")))
    by_tag = landing.groupBy("var_id").agg(F.count(F.lit(1)).alias("rows"))
    by_reserve = reserves.groupBy("well_id").agg(F.count(F.lit(1)).alias("rows"))
    parts = [
        by_unit.join(well_ids, by_unit.unit_id == well_ids.well_id, "left_anti")
        .select(F.lit("landing_unknown_well").alias("kind"), F.col("unit_id").alias("id"), "rows"),
        by_tag.join(tag_map.select("var_id"), "var_id", "left_anti")
        .select(F.lit("landing_unknown_tag").alias("kind"),
                F.col("var_id").cast("long").alias("id"), "rows"),
        by_reserve.join(well_ids, "well_id", "left_anti")
        .select(F.lit("reserve_unknown_well").alias("kind"), F.col("well_id").alias("id"), "rows"),
        well_ids.join(readings.select("well_id").distinct(), "well_id", "left_anti")
        .select(F.lit("well_without_readings").alias("kind"), F.col("well_id").alias("id"),
                F.lit(0).cast("long").alias("rows")),
        well_ids.join(by_reserve.select("well_id"), "well_id", "left_anti")
        .select(F.lit("well_without_reserves").alias("kind"), F.col("well_id").alias("id"),
                F.lit(0).cast("long").alias("rows")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reconcile_layers(wells: DataFrame, readings: DataFrame, reserves: DataFrame) -> DataFrame:
    """Per-well counts per layer, aggregated before joining so none multiplies another."""
    per_day = (readings.select("well_id", F.to_date("timestamp_lectura").alias("day"))
               .groupBy("well_id", "day").agg(F.count(F.lit(1)).alias("n")))
    rd = per_day.groupBy("well_id").agg(F.sum("n").cast("long").alias("readings"),
                                        F.count(F.lit(1)).alias("days"))
    rs = reserves.groupBy("well_id").agg(F.count(F.lit(1)).alias("reserves"))
    j = wells.select("well_id").join(rd, "well_id", "left").join(rs, "well_id", "left")
    readings_n = F.coalesce(F.col("readings"), F.lit(0)).cast("long")
    days = F.coalesce(F.col("days"), F.lit(0)).cast("long")
    return j.select("well_id", readings_n.alias("readings"),
                    F.coalesce(F.col("reserves"), F.lit(0)).cast("long").alias("reserves"),
                    days.alias("days"),
                    F.when((readings_n > 0) & (days > 0), "OK").otherwise("MISSING")
                    .alias("status"))


# Binary logarithm of the registers in a sketch of distinct values: a standard error of about 1 %.
SKETCH_SIZE = 13


def column_profiles(df: DataFrame, day: Column) -> DataFrame:
    """Rows, non-null values and a sketch of the distinct values of every column, one row per day
    and column.

    One aggregate by day fills all columns' sketches, which have a bounded size, so only a row per
    day is shuffled and turned into rows by column.  Profiles of different days can be merged.
    """
    cells = [cell for k, c in enumerate(df.columns) for cell in (
        F.count(c).alias(f"n_{k}"),
        F.hll_sketch_agg(F.when(F.col(c).isNotNull(), F.xxhash64(c)), SKETCH_SIZE).alias(f"sketch_{k}"))]
    days = df.groupBy(day.alias("_day")).agg(F.count(F.lit(1)).alias("_rows"), *cells)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col("_rows").alias("rows"), F.col(f"n_{k}").alias("non_null"),
                     F.col(f"sketch_{k}").alias("sketch")) for k, c in enumerate(df.columns)]
    return days.select(F.col("_day").alias("day"), F.inline(F.array(*rows)))


def profile_completeness(profiles: DataFrame) -> DataFrame:
    """Rows, non-null count, approximate distinct count and coverage of every column over all days
    of its ``column_profiles``."""
    merged = profiles.groupBy("column_name").agg(
        F.sum("rows").alias("rows"), F.sum("non_null").alias("non_null"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_approx"))
    return merged.withColumn("coverage_pct",
                             F.when(F.col("rows") > 0, F.col("non_null") / F.col("rows") * 100))


def tag_coverage(landing: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` busiest landing tags (ties by smaller tag) with wells and time span."""
    from pyspark.sql import Window

    from pumpjack.functions.timefn import event_ts
    per_tag = (landing.withColumn("ts", event_ts(F.col("moddate"), F.col("modtime")))
               .groupBy("var_id").agg(F.count(F.lit(1)).alias("rows"),
                                      F.countDistinct("unit_id").alias("wells"),
                                      F.min("ts").alias("first_seen"),
                                      F.max("ts").alias("last_seen")))
    top = per_tag.orderBy(F.desc("rows"), F.asc("var_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("rows"), F.asc("var_id")))
    return top.select(rank.cast("int").alias("rank"), "var_id", "rows", "wells",
                      "first_seen", "last_seen")


def table_census(tables: dict[str, tuple[DataFrame, str, str]]) -> DataFrame:
    """Rows, distinct wells and time span per table: ``name -> (df, well col, time col)``."""
    out = None
    for name, (df, well, ts) in tables.items():
        part = df.agg(F.count(F.lit(1)).alias("rows"),
                      F.countDistinct(well).alias("wells"),
                      F.min(F.col(ts).cast("timestamp_ntz")).alias("first_ts"),
                      F.max(F.col(ts).cast("timestamp_ntz")).alias("last_ts"))
        part = part.select(F.lit(name).alias("table_name"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def status_distribution(parts: dict[str, DataFrame]) -> DataFrame:
    """Wells per status for each dimension: ``dimension -> frame(well_id, status)``."""
    out = None
    for dim, df in parts.items():
        part = (df.groupBy("status").agg(F.count(F.lit(1)).alias("wells"))
                .select(F.lit(dim).alias("dimension"), "status", "wells"))
        out = part if out is None else out.unionByName(part)
    return out


def broken_rules(rows: DataFrame, required: list[str] = (), unique: list[str] = (),
                 allowed: Column | None = None) -> DataFrame:
    """Add ``broken``: which of the rules ``required``, ``unique`` and ``allowed`` a row breaks.

    ``required`` columns may be neither NULL nor blank.  No two rows may share the ``unique``
    key; if they do, all of them fail, but a key with a NULL never does.  ``allowed`` is a
    condition that must be true.
    """
    checks = []
    if required:
        missing = [F.coalesce(F.trim(F.col(c).cast("string")) == "", F.lit(True)) for c in required]
        checks.append(F.when(reduce(Column.__or__, missing), "required"))
    if unique:
        repeated = (rows.dropna(subset=unique).groupBy(*unique).agg(F.count(F.lit(1)).alias("_n"))
                    .where("_n > 1"))
        rows = rows.join(repeated, unique, "left").select(*rows.columns, "_n")
        checks.append(F.when(F.col("_n").isNotNull(), "unique"))
    if allowed is not None:
        checks.append(F.when(~F.coalesce(allowed, F.lit(False)), "allowed"))
    return rows.withColumn("broken", F.array_compact(F.array(*checks))).drop("_n")


def trace_missing_values(landing: DataFrame, tag_map: DataFrame, wells: DataFrame,
                         readings: DataFrame) -> DataFrame:
    """Where each tag's values get lost: in landing, in the readings, in whole well-days, or
    in the well's current state.

    Only whether a value is there travels through the shuffles.  Readings are counted by
    well-day before they are laid out column by column.
    """
    tags = tag_map.select("var_id", "column_name").distinct()
    known = bounded_broadcast(wells.select(F.col("well_id").alias("unit_id"), F.lit(True).alias("known")).distinct())
    arrived = landing.join(bounded_broadcast(tags), "var_id").join(known, "unit_id", "left")
    lost = ~readable(F.col("column_name"), F.col("measure"))
    in_landing = arrived.groupBy("var_id", "column_name").agg(
        F.count(F.lit(1)).alias("landing_rows"),
        F.count_if(F.col("known").isNull()).alias("landing_no_well"),
        F.count_if(F.col("known") & lost).alias("landing_unreadable"))

    measures = [c for c in readings.columns if c not in KEY]
    present = (readings.select(*KEY, *[F.col(c).isNotNull().alias(c) for c in measures])
               .join(bounded_broadcast(wells.select("well_id").distinct()), "well_id", "left_semi"))
    days = (merge_readings(present).groupBy("well_id", F.to_date("timestamp_lectura").alias("day"))
            .agg(F.count(F.lit(1)).alias("readings"), *[F.count_if(c).alias(c) for c in measures]))

    def by_column(rows: DataFrame, *keep: str) -> DataFrame:
        cells = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("found")) for c in measures]
        return rows.select(*keep, F.inline(F.array(*cells)))

    per_well = by_column(days, "well_id", "readings").groupBy("column_name", "well_id").agg(
        F.sum("readings").alias("readings"), F.sum("found").alias("found"),
        F.count_if(F.col("found") == 0).alias("days_without"))
    now = by_column(snapshot(wells, present), "well_id").withColumnRenamed("found", "current")
    in_readings = (now.join(per_well, ["column_name", "well_id"], "left").groupBy("column_name").agg(
        F.coalesce(F.sum("readings"), F.lit(0)).alias("readings"),
        F.coalesce(F.sum(F.col("readings") - F.col("found")), F.lit(0)).alias("null_readings"),
        F.coalesce(F.sum("days_without"), F.lit(0)).alias("days_without"),
        F.count_if(F.coalesce("found", F.lit(0)) == 0).alias("wells_never"),
        F.count_if((F.col("found") > 0) & ~F.col("current")).alias("wells_lost_now")))
    counts = ["landing_rows", "landing_no_well", "landing_unreadable"]
    return (tag_map.select("column_name", "var_id").join(in_landing, ["var_id", "column_name"], "left")
            .fillna(0, counts).join(in_readings, "column_name", "left")
            .select("column_name", "var_id", *counts, "readings", "null_readings", "days_without",
                    "wells_never", "wells_lost_now"))
