"""Long form sheets (one ``(form, field id, value)`` row per cell) pivoted to wide rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def pivot_forms(cells: DataFrame, fields: list[tuple[int, str, T.DataType]],
                key: str = "well_id") -> DataFrame:
    """One row per form from its cells (``form_no``, ``field_id``, ``value``, ``row_no``,
    ``supplied_id``).

    ``fields`` maps field ids to (column, type) in output order.  A field given twice
    takes its last value in sheet order; text is kept as given; a ``'`` typed before a
    number is stripped and unreadable numbers are NULL.  The ``key`` column, when missing
    or zero, takes the form's supplied id.  The pivot is given its field list, so it needs
    no extra job.
    """
    ids = [fid for fid, _, _ in fields]
    wide = (cells.groupBy("form_no").pivot("field_id", ids)
            .agg(F.max_by("value", "row_no"))
            .join(cells.groupBy("form_no").agg(F.max("supplied_id").alias("_supplied")),
                  "form_no"))
    out = []
    for fid, name, dtype in fields:
        raw = F.col(f"`{fid}`")
        text = F.trim(raw)
        if isinstance(dtype, T.StringType):
            value = raw
        elif isinstance(dtype, T.DateType):
            value = F.try_to_date(text)
        else:
            value = F.regexp_replace(text, "'", "").try_cast(dtype)
        if name == key:
            value = F.when(F.coalesce(value, F.lit(0)) != 0, value).otherwise(
                F.col("_supplied").cast(dtype))
        out.append(value.alias(name))
    return wide.select("form_no", *out)


def form_records(cells: DataFrame, master: list[tuple[int, str, T.DataType]],
                 reserves: list[tuple[int, str, T.DataType]], as_of: str,
                 key: str = "well_id") -> tuple[DataFrame, DataFrame]:
    """The master row and the reserve row of every form, which share the ``key`` field of ``master``.
    Reserve rows are dated ``as_of``; a form without reserve cells gives one without values."""
    shared = [field for field in master if field[1] == key]
    dated = pivot_forms(cells, shared + reserves, key).withColumn("fecha_registro", F.to_date(F.lit(as_of)))
    return pivot_forms(cells, master, key), dated


def reserve_forms(cells: DataFrame, wells: DataFrame, fields: dict[str, T.DataType]) -> DataFrame:
    """One reserve record per hand-typed form, with ``accepted`` and ``uploaded_at``.

    ``cells`` has one entered field per row.  A field's last entry in sheet order counts, even
    an empty one.  Numbers may hold blanks and apostrophes between digits; what is then no
    decimal number is NULL.  A form without a usable ``well_id`` is for the well chosen at its
    upload.  It is accepted if that well is in ``wells``.
    """
    names = ["well_id", *fields]
    wide = (cells.groupBy("form_no").pivot("field", names).agg(F.max_by("value", "line_id"))
            .join(cells.groupBy("form_no").agg(F.max("well_ref").alias("_chosen"),
                                               F.max("uploaded_at").alias("uploaded_at"))
                  .withColumnRenamed("form_no", "_form"), F.col("form_no").eqNullSafe(F.col("_form"))))

    def number(name: str) -> Column:
        text = F.regexp_replace(name, "[ ']", "")
        return F.when(text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"), text.try_cast("double"))

    entered = number("well_id")
    entered = F.when((entered == F.floor(entered)) & (entered != 0), entered.try_cast("long"))
    values = [(F.col(name) if isinstance(kind, T.StringType) else number(name)).alias(name)
              for name, kind in fields.items()]
    records = wide.select("form_no", F.coalesce(entered, "_chosen").alias("well_id"),
                          F.to_date("uploaded_at").alias("fecha_registro"), *values, "uploaded_at")
    known = wells.select("well_id").distinct().withColumn("_known", F.lit(True))
    return (records.join(known, "well_id", "left")
            .select(*[c for c in records.columns if c != "uploaded_at"],
                    F.col("_known").isNotNull().alias("accepted"), "uploaded_at"))


def newest_forms(forms: DataFrame) -> DataFrame:
    """The accepted record of each well and date that was uploaded last, then has the larger number."""
    values = [c for c in forms.columns if c not in ("well_id", "fecha_registro", "accepted")]
    return (forms.where(F.col("accepted") & F.col("fecha_registro").isNotNull())
            .groupBy("well_id", "fecha_registro")
            .agg(F.max_by(F.struct(*values), F.struct("uploaded_at", "form_no")).alias("form"))
            .select("well_id", "fecha_registro", "form.*").drop("form_no", "uploaded_at"))
