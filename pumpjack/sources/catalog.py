"""Readers for catalog sheets and SQL insert dumps.

Sheets are semicolon-separated text exported from spreadsheets: a byte-order mark before
the header, blank padding rows, Latin-1 or UTF-8 text, and the odd malformed line.  Dumps
are multi-row ``INSERT ... VALUES`` scripts with one tuple per line, text quoted with
``'`` and quotes inside text doubled.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The byte-order mark, as read from UTF-8 text and as its three bytes read as Latin-1.
BOM = "^(\ufeff|\u00ef\u00bb\u00bf)"


def read_sheet(spark: SparkSession, path: str, encoding: str = "UTF-8",
               sep: str = ";") -> DataFrame:
    """A sheet as a string table with trimmed header names and a ``row_no`` in sheet
    order.  Malformed lines (wrong number of fields) and rows whose cells are all blank
    are dropped; the byte-order mark is removed from the header."""
    opts = {"header": "true", "sep": sep, "encoding": encoding}
    header = spark.read.options(**opts).csv(path).columns
    names = [re.sub(BOM, "", c).strip() for c in header]
    schema = T.StructType([T.StructField(c, T.StringType()) for c in header])
    df = spark.read.options(**opts, mode="DROPMALFORMED").schema(schema).csv(path).toDF(*names)
    cells = [F.when(F.trim(F.col(f"`{c}`")) != "", F.lit(1)) for c in names]
    # Rows keep file order within a split and splits keep file order, so the id follows
    # the sheet's order.
    return (df.where(F.coalesce(*cells).isNotNull())
            .withColumn("row_no", F.monotonically_increasing_id()))


# ``<table>_<digits>.sql`` or ``<table>.sql``: the file name routes the rows.
DUMP_FILE = r"([A-Za-z0-9_]+?)(?:_[0-9]+)?\.sql$"


def read_sql_dumps(spark: SparkSession, folder: str, table: str,
                   schema: T.StructType) -> DataFrame:
    """Rows of ``table`` from the insert dumps in ``folder`` whose file name routes to it.

    Each tuple line ``(v1, 'text', NULL),`` is parsed as one CSV record with ``'`` as
    quote and escape, so quoted commas stay inside their value and ``''`` is one quote.
    Lines that are not tuples (the ``INSERT`` header, comments) are skipped.
    """
    lines = (spark.read.option("pathGlobFilter", "*.sql").text(folder)
             .select(F.regexp_extract(F.col("_metadata.file_name"), DUMP_FILE, 1).alias("table"),
                     F.trim("value").alias("line")))
    tuples = lines.where((F.col("table") == table) & F.col("line").startswith("("))
    inner = F.regexp_replace(F.regexp_replace(F.col("line"), r"^\(", ""), r"\)\s*[,;]?$", "")
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parsed = F.from_csv(inner, ddl,
                        {"sep": ",", "quote": "'", "escape": "'", "nullValue": "NULL",
                         "ignoreLeadingWhiteSpace": "true", "ignoreTrailingWhiteSpace": "true",
                         "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]"})
    return tuples.select(parsed.alias("r")).select("r.*")
