"""Prepare a training corpus from the table ``documents``, stage by stage.

Every stage takes (spark, docs, tables_dir) and returns the documents that go on, each
written before the next one reads it.  Ids may be null or shared: a document is known by its
id and text together.  A null text counts as an empty one, texts of any length are read whole, and
an empty table goes through as one.  All other columns are kept as they are, but for ``position``,
which the last stage sets, and ``_document``, which the stages use.  Run it with
``run(spark, tables_dir)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpjack.functions.joins import bounded_broadcast
from pumpjack.llm import decontaminate, exact_dedup, jobs, mixing, quality, simhash
from pumpjack.llm.stored import stored

# The column by which the stages tell documents apart.
KEY = "_document"


def keep_target_like(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that read like text labelled as junk or toxic."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    sampled = quality.resample(_keyed(docs), jobs.unwanted_kinds(labels), id_column=KEY, label_column="doc_id")
    return _without(docs, sampled.where("not kept"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    groups = simhash.near_duplicates(_keyed(docs), id_column=KEY)
    return _without(docs, groups.where(F.col(KEY) != F.col("component_id")))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold too much benchmark text."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return _without(docs, decontaminate.contamination(_keyed(docs), benchmark, id_column=KEY).where("contaminated"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Set the ``position`` of every document in the mix of sources; null without a source."""
    # Equal rows need places of their own, so here every row gets a stored number.
    rows = stored(docs.drop("position").withColumn(KEY, F.monotonically_increasing_id()), "numbered-documents")
    places = mixing.interleave(rows, mixing.natural_weights(rows), id_column=KEY, order=_key())
    return rows.join(places.select(KEY, "position"), KEY).drop(KEY)


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` less those whose key is in ``dropped``."""
    keys = stored(dropped.select(KEY).distinct(), "dropped-documents")
    return _keyed(docs).join(bounded_broadcast(keys), KEY, "left_anti").select(docs.columns)


def _key() -> Column:
    """The id and a hash of the text; never null itself."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumn(KEY, _key())


STAGES = [
    ("quality", keep_target_like),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark text", drop_benchmark_text),
    ("mix", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
