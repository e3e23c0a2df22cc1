"""Reference catalogs built from raw sheets: variables, units, panels, quality rules, rule
links, seeded limits and readable listings.

Sheets arrive as string tables with a ``row_no`` column giving the sheet order, so "first
row wins" rules are explicit.  Every step is a projection, an aggregate or a join with a
small lookup built from the seed values in ``pumpjack.config``.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpjack.config import (CATEGORY_CLASS, CLASS_SOURCE_VOLATILITY, CONSISTENCY_EXCLUDED_FORMS,
                             CONSISTENCY_RULES, CRITICAL_MAX_FACTOR, CRITICAL_MIN_FACTOR,
                             DEFAULT_CLASS, DEFAULT_LATENCY_S, GRADE_THRESHOLDS,
                             OTHER_SOURCE_VOLATILITY, PERCENT_RANGE, POSITIVE_MINIMUM,
                             RANGE_RULES, TRANSVERSAL_PANEL, UNIT_ALIASES, UNIT_PLACEHOLDERS)


def _lookup(mapping: dict) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def form_id(text: Column) -> Column:
    """A sheet's id cell as an int when it is all digits after trimming, else NULL."""
    t = F.trim(text)
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast("int"))


def variable_catalog(sheet: DataFrame) -> DataFrame:
    """Variables from the raw variable sheet (``row_no``, ``ID``, ``Nombre_Variable``,
    ``Categoria_Clasificacion``): ids that are all digits, the first sheet row of each
    id, its logical class (unknown categories are sensors), source table and volatility."""
    rows = sheet.select(form_id(F.col("ID")).alias("form_id"), "row_no",
                        F.trim("Nombre_Variable").alias("name"),
                        F.col("Categoria_Clasificacion").alias("category"))
    first = (rows.where(F.col("form_id").isNotNull()).groupBy("form_id")
             .agg(F.min_by(F.struct("name", "category"), "row_no").alias("f")))
    cls = F.coalesce(_lookup(CATEGORY_CLASS)[F.col("f.category")], F.lit(DEFAULT_CLASS))
    source = _lookup({k: v[0] for k, v in CLASS_SOURCE_VOLATILITY.items()})
    volatility = _lookup({k: v[1] for k, v in CLASS_SOURCE_VOLATILITY.items()})
    out = first.select("form_id", F.col("f.name").alias("name"), cls.alias("class"))
    return out.select(
        "form_id", "name", "class",
        F.coalesce(source[F.col("class")], F.lit(OTHER_SOURCE_VOLATILITY[0])).alias("source_table"),
        F.coalesce(volatility[F.col("class")], F.lit(OTHER_SOURCE_VOLATILITY[1]))
        .alias("volatility"))


def normalize_units(sheet: DataFrame) -> DataFrame:
    """Unit of each variable (``ID``, ``unit``) as a standard symbol.  Placeholder cells
    are dropped; unknown spellings are kept as given and flagged.  Values are never
    converted."""
    raw = F.trim(F.col("unit"))
    rows = sheet.select(form_id(F.split(F.col("ID"), r"\.")[0]).alias("form_id"),
                        F.coalesce(raw, F.lit("")).alias("unit_raw"))
    rows = rows.where(F.col("form_id").isNotNull() & ~F.col("unit_raw").isin(UNIT_PLACEHOLDERS))
    symbol = _lookup(UNIT_ALIASES)[F.col("unit_raw")]
    return rows.select("form_id", "unit_raw", F.coalesce(symbol, F.col("unit_raw")).alias("symbol"),
                       symbol.isNull().alias("unknown_unit"))


def assign_panels(usage: DataFrame) -> DataFrame:
    """Dashboard panel of each variable from its usage rows (``row_no``, ``ID``,
    ``panels``, ``ident``): the transversal panel when mentioned, else the last ``/``
    segment; the first row wins unless a later row is transversal."""
    panels = F.coalesce(F.col("panels"), F.lit(""))
    chosen = F.when(F.lower(panels).contains(TRANSVERSAL_PANEL.lower()), F.lit(TRANSVERSAL_PANEL)) \
        .otherwise(F.trim(F.substring_index(panels, "/", -1)))
    rows = usage.select(form_id(F.regexp_replace(F.col("ID"), r"\.0|\*", "")).alias("form_id"),
                        "row_no", chosen.alias("panel"),
                        F.when(F.trim("ident") != "", F.trim(F.col("ident"))).alias("ident"))
    rank = F.struct((F.col("panel") != TRANSVERSAL_PANEL).alias("not_t"), F.col("row_no"))
    best = (rows.where(F.col("form_id").isNotNull()).groupBy("form_id")
            .agg(F.min_by(F.struct("panel", "ident"), rank).alias("b")))
    return best.select("form_id", F.col("b.panel").alias("panel"), F.col("b.ident").alias("ident"))


def derive_range_rules(rules_sheet: DataFrame, variables: DataFrame,
                       limits: DataFrame) -> DataFrame:
    """Range rules from the quality sheet (``form_id_text``, ``representativeness``,
    ``latency``): ``0-100%`` gives [0, 100], anything else a minimum of 0.0001; latency
    from ``< n``, else 300 s.  A missing maximum takes the variable's positive warning
    maximum from the limits.  Rows naming no catalog variable are skipped."""
    rep = F.trim(F.col("representativeness"))
    lat = F.regexp_extract(F.col("latency"), r"<\s*(\d+)", 1)
    rows = rules_sheet.select(
        form_id(F.regexp_replace(F.col("form_id_text"), r"\*", "")).alias("form_id"),
        F.when(rep == "0-100%", F.lit(PERCENT_RANGE[0])).otherwise(F.lit(POSITIVE_MINIMUM))
        .alias("min_value"),
        F.when(rep == "0-100%", F.lit(PERCENT_RANGE[1])).alias("max_value"),
        F.coalesce(F.when(lat != "", lat.try_cast("int")), F.lit(DEFAULT_LATENCY_S))
        .alias("latency_s"))
    known = rows.join(variables.select("form_id", "name"), "form_id")
    fallback = (limits.where(F.col("max_warning") > 0).groupBy("variable_name")
                .agg(F.max("max_warning").alias("limit_max")))
    j = known.join(fallback, known.name == fallback.variable_name, "left")
    return j.select("form_id", "name", "min_value",
                    F.coalesce("max_value", "limit_max").alias("max_value"), "latency_s")


def link_rules(rules_sheet: DataFrame, variables: DataFrame) -> DataFrame:
    """Distinct (variable, consistency rule) pairs from the sheet's consistency cells
    (``RC-003, RC-004``); codes must name a known rule and excluded forms are skipped."""
    codes = F.explode(F.split(F.coalesce(F.col("consistency"), F.lit("")), ","))
    rows = rules_sheet.select(
        form_id(F.regexp_replace(F.col("form_id_text"), r"\*", "")).alias("form_id"),
        codes.alias("rule_code")).withColumn("rule_code", F.trim("rule_code"))
    rows = rows.where(F.col("rule_code").isin(list(CONSISTENCY_RULES))
                      & ~F.col("form_id").isin(CONSISTENCY_EXCLUDED_FORMS))
    return rows.join(variables.select("form_id"), "form_id").distinct()


def seed_limits(ranges: DataFrame) -> DataFrame:
    """Limits seeded from validation ranges (``well_id``, ``variable_name``, ``range_min``,
    ``range_max``, ``example``): the range is the warning band and the example the
    target; baseline = target; critical minimum = 0.5 x warning minimum when positive
    (0 stays 0, negative gives NULL); critical maximum = 1.5 x warning maximum."""
    lo, hi = F.col("range_min"), F.col("range_max")
    return ranges.select(
        "well_id", "variable_name", F.col("example").alias("target_value"),
        F.col("example").alias("baseline_value"),
        F.when(lo > 0, lo * CRITICAL_MIN_FACTOR).when(lo == 0, F.lit(0.0)).alias("min_critical"),
        lo.alias("min_warning"), hi.alias("max_warning"),
        (hi * CRITICAL_MAX_FACTOR).alias("max_critical"))


def describe_catalog(spark: SparkSession, tag_map: DataFrame) -> DataFrame:
    """Three readable listings as (listing, item, text): active range and consistency
    rules as formulas, each tag with its form id and readings column, and the grading
    thresholds of every metric."""
    tags = tag_map.select(
        F.lit("tags").alias("listing"), F.col("column_name").alias("item"),
        F.concat_ws("", F.lit("tag "), F.col("var_id").cast("string"), F.lit(" / form "),
                    F.col("form_id").cast("string"), F.lit(" -> "), F.col("column_name"),
                    F.lit(" ("), F.col("value_type"), F.lit(")")).alias("text"))
    rules = []
    for col, (lo, hi) in RANGE_RULES.items():
        bounds = (f"{col} BETWEEN {lo:g} AND {hi:g}" if hi is not None else f"{col} >= {lo:g}")
        rules.append(("rules", col, bounds))
    for code, (left, op, right, sev) in CONSISTENCY_RULES.items():
        rules.append(("rules", code, f"{left} {op} {right} [{sev}]"))
    for metric, (ref, direction, t0, t1, t3, t4) in GRADE_THRESHOLDS.items():
        better = "higher" if direction == "H" else "lower"
        rules.append(("thresholds", metric,
                      f"vs {ref}, {better} is better: 0 at {t0:g}, 1 at {t1:g}, "
                      f"3 at {t3:g}, 4 at {t4:g}, else 5"))
    fixed = spark.createDataFrame(rules, "listing string, item string, text string")
    return tags.unionByName(fixed)
