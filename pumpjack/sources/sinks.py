"""Writing tables: date-partition replacement, insert-only-missing, versioned upserts.

Parquet has no transactions, so every write either adds files (append) or replaces whole
partitions; a table is never overwritten while a plan still reads it.  Readers get the
written table back, which also cuts the lineage of long plans.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpjack.session import run_dir


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a written table (its commit marker or any data file)."""
    return _exists(spark, path) and (
        _exists(spark, os.path.join(path, "_SUCCESS"))
        or bool(spark.read.parquet(path).inputFiles()))


def replace_partitions(df: DataFrame, path: str, partition_cols: list[str],
                       spread: list[str] | None = None) -> DataFrame:
    """Write ``df`` partitioned by ``partition_cols``, replacing only the partitions it
    holds (dynamic overwrite); other partitions stay.  Returns the table as written.

    Rows are first clustered so that each task writes few partition folders: by the
    partition columns, where adaptive execution splits large partitions over several tasks,
    or range-partitioned by the partition columns plus ``spread`` columns, which also keeps
    neighbouring rows in one file.
    """
    if spread:
        df = df.repartitionByRange(*partition_cols, *spread)
    else:
        df = df.hint("rebalance", *partition_cols)
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))
    return df.sparkSession.read.parquet(path)


def insert_missing(rows: DataFrame, path: str, keys: list[str]) -> DataFrame:
    """Append the rows of ``rows`` whose key is not yet in the table at ``path``; existing
    rows win and are never rewritten.  Returns the whole table."""
    spark = rows.sparkSession
    if table_exists(spark, path):
        existing = spark.read.parquet(path).select(*keys)
        new = rows.join(existing, keys, "left_anti")
        new.write.mode("append").parquet(path)
    else:
        rows.write.mode("error").parquet(path)
    return spark.read.parquet(path)


def write_new(df: DataFrame, job: str, path: str | None = None) -> DataFrame:
    """Write ``df`` to ``path`` (a fresh folder of the shared area when not given) and
    read it back."""
    path = path or run_dir(df.sparkSession, job)
    df.write.mode("error").parquet(path)
    return df.sparkSession.read.parquet(path)


def publish(df: DataFrame, path: str, partition_cols: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the newest version of the table at ``path`` and read it back.

    Every version is a folder of its own and counts once it is complete, so a table can be
    rewritten from itself and a failed run leaves the last version in force.
    """
    version = os.path.join(path, f"v{time.time_ns():020d}")
    df.write.mode("error").partitionBy(*partition_cols or []).parquet(version)
    return df.sparkSession.read.parquet(version)


def published(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest complete version of the table at ``path``, if there is one."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(path, "v*", "_SUCCESS"))
    found = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(hpath)
    versions = sorted(str(f.getPath().getParent()) for f in found or [])
    return spark.read.parquet(versions[-1]) if versions else None


def merge_rows(target: DataFrame, updates: DataFrame, keys: list[str],
               update_cols: list[str]) -> DataFrame:
    """``target`` with ``updates`` merged in by ``keys``.

    Keys only in the target keep their row.  Matched keys take the update's values for
    ``update_cols``, even NULL, and the target's for the other columns; new keys take the
    update's row.  One full outer join with presence markers does it, so neither side is
    collected.
    """
    t = target.select(*[F.col(c).alias(f"t_{c}") if c not in keys else F.col(c)
                        for c in target.columns]).withColumn("_in_t", F.lit(True))
    u = updates.select(*[F.col(c).alias(f"u_{c}") if c not in keys else F.col(c)
                         for c in updates.columns]).withColumn("_in_u", F.lit(True))
    j = t.join(u, keys, "full_outer")
    in_u = F.col("_in_u").isNotNull()
    in_t = F.col("_in_t").isNotNull()
    cols = []
    for c in target.columns:
        if c in keys:
            cols.append(F.col(c))
        elif c in update_cols:
            cols.append(F.when(in_u, F.col(f"u_{c}")).otherwise(F.col(f"t_{c}")).alias(c))
        else:
            cols.append(F.when(in_t, F.col(f"t_{c}")).otherwise(F.col(f"u_{c}")).alias(c))
    return j.select(*cols)
