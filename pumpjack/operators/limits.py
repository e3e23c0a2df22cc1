"""Per-well limits and targets, falling back to the template well and fixed defaults."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpjack.config import TEMPLATE_WELL, WELL_DEFAULTS
from pumpjack.functions.joins import attach_row

LIMIT_FIELDS = ["target_value", "baseline_value", "min_critical", "min_warning",
                "max_warning", "max_critical", "tolerancia_variacion_pct"]


def distinct_limits(limits: DataFrame) -> DataFrame:
    """One row per (well, variable); repeated rows are copies, kept once."""
    return limits.groupBy("well_id", "variable_name").agg(
        *[F.max(c).alias(c) for c in LIMIT_FIELDS])


def effective_limits(wells: DataFrame, limits: DataFrame) -> DataFrame:
    """Every well (of ``wells`` or ``limits``) × every variable of the template well.

    Each field is the well's own value when set, else the template's.  The template's
    variables are gathered into one row (a catalog of a few dozen entries) and attached
    to each well, then exploded, so no pairs are formed beyond the output itself.
    """
    lim = distinct_limits(limits)
    template = (lim.where(F.col("well_id") == TEMPLATE_WELL)
                .agg(F.collect_list(F.struct("variable_name", *LIMIT_FIELDS)).alias("tmpl")))
    well_ids = wells.select("well_id").union(limits.select("well_id")).distinct()
    grid = (attach_row(well_ids, template)
            .select("well_id", F.explode("tmpl").alias("t"))
            .select("well_id", "t.*"))
    own = lim.select("well_id", "variable_name",
                     *[F.col(c).alias(f"own_{c}") for c in LIMIT_FIELDS])
    j = grid.join(own, ["well_id", "variable_name"], "left")
    out = [F.coalesce(F.col(f"own_{c}"), F.col(c)).alias(c) for c in LIMIT_FIELDS]
    return (j.select("well_id", "variable_name", *out)
            .withColumnRenamed("tolerancia_variacion_pct", "tolerance_pct"))


# Target variables looked up in the limits: output -> (variable name, uses template).
TARGET_VARIABLES = {
    "spm_target": "spm_promedio_diario_medidor",
    "fill_target": "llenado_bomba_minimo",
    "kwh_bbl_target": "kwh_por_barril",
    "stroke_target": "longitud_carrera_nominal",
}
CONSTANT_TARGETS = ["mtbf_target", "mtbf_baseline", "uptime_target", "kwh_bbl_baseline",
                    "lift_eff_target", "vol_eff_target", "gas_fill_target", "tank_temp_target",
                    "load_low", "load_high"]


def resolve_targets(wells: DataFrame, limits: DataFrame) -> DataFrame:
    """Operating targets of every well: own limit, template limit, then a default.

    The pump stroke target ignores the template and falls back to the well's nominal
    stroke instead.  NULL target values fall through to the next source.
    """
    lim = distinct_limits(limits)
    own = lim.groupBy("well_id").agg(*[
        F.max(F.when(F.col("variable_name") == v, F.col("target_value"))).alias(f"own_{n}")
        for n, v in TARGET_VARIABLES.items()])
    template = own.where(F.col("well_id") == TEMPLATE_WELL).agg(
        *[F.max(f"own_{n}").alias(f"tmpl_{n}") for n in TARGET_VARIABLES])
    j = (wells.select("well_id", "longitud_carrera_nominal_unidad_in")
         .join(own, "well_id", "left").transform(lambda d: attach_row(d, template)))
    cols = [F.coalesce(F.col(f"own_{n}"), F.col(f"tmpl_{n}"), F.lit(WELL_DEFAULTS[n])).alias(n)
            for n in ("spm_target", "fill_target", "kwh_bbl_target")]
    cols.append(F.coalesce(F.col("own_stroke_target"), F.col("longitud_carrera_nominal_unidad_in"),
                           F.lit(WELL_DEFAULTS["stroke_target"])).alias("stroke_target"))
    cols += [F.lit(WELL_DEFAULTS[n]).alias(n) for n in CONSTANT_TARGETS]
    return j.select("well_id", *cols)
