"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpjack.session import run_dir, shared_dir


def stored(df: DataFrame, job: str, by: Sequence[str] = ()) -> DataFrame:
    """``df`` written as Parquet to a new folder, in one part for each value of ``by``, and read back.

    Later steps read the files, so neither a lost executor nor a second use repeats the
    work behind them.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path, partitionBy=list(by) or None, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once into the checkpoint folder; for small tables inside loops."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def small_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A few rows known to the driver, as a table that needs no Python on the executors."""
    names = [column.split()[0] for column in schema.split(", ")]
    text = json.dumps([dict(zip(names, row)) for row in rows])
    kind = ", ".join(column.replace(" ", ": ", 1) for column in schema.split(", "))
    return spark.range(1).select(F.inline(F.from_json(F.lit(text), f"array<struct<{kind}>>")))
