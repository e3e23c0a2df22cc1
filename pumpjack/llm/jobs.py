"""Corpus jobs ``job(spark, tables_dir)``: each reads its whole tables and applies one operator."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpjack.llm import (centroids, decontaminate, exact_dedup, html_text, language_id, language_model, mixing,
                          quality, secret_scan, simhash, token_counts, url_filter)
from pumpjack.llm.stored import small_table

# Which pages to take: a domain and the start of a path, and the verdict.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near copies it is in."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document stand in 13-word windows of benchmark items."""
    found = decontaminate.contamination(_table(spark, tables_dir, "documents"),
                                        _table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of equal texts of every document, and which document stays."""
    return exact_dedup.duplicate_groups(exact_dedup.digests(_table(spark, tables_dir, "documents")))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents interleaved by source, small sources lifted."""
    docs = _table(spark, tables_dir, "documents")
    return mixing.interleave(docs, mixing.natural_weights(docs))


def unwanted_kinds(labels: DataFrame) -> DataFrame:
    """What each label says of its document: target text, junk or toxic text."""
    kind = (F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "junk")
            .when(F.col("quality") == 1, quality.TARGET))
    return labels.select("doc_id", kind.alias("kind"))


def quality_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weight of every document against junk and toxic text, and whether it is sampled."""
    return quality.resample(_table(spark, tables_dir, "documents"),
                            unwanted_kinds(_table(spark, tables_dir, "labels")))


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets in every document: counts by kind, and all places as ``kind:start:end``."""
    found = secret_scan.scan(_table(spark, tables_dir, "documents"))
    kinds = F.array(*map(F.lit, secret_scan.KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(
        ":", F.get(kinds, x["kind"]), x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long")
    fixed = F.filter("spans", lambda x: x["kind"] < len(secret_scan.RULES))
    return found.select(
        "doc_id", *[count(k).alias(f"n_{name}") for k, name in enumerate(secret_scan.RULES)],
        F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
        count(len(secret_scan.RULES)).alias("n_random"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url")
    return url_filter.judge(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def token_histogram(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Documents and tokens under every context limit.

    ``vocabulary`` is a file of token ranks; by default the byte-level vocabulary for many
    languages in the folder that the environment variable TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = file.read()
    return token_counts.length_histogram(token_counts.encoded_lengths(
        _table(spark, tables_dir, "documents"), ranks))


def _fold(folds: int) -> Column:
    """A fixed fold for every document, from its id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, tables_dir, "documents").withColumn("held_out", _fold(4) == 2)
    prototypes = language_id.fit(docs.where("not held_out"))
    return language_id.predict(docs, prototypes).withColumn("held_out", _fold(4) == 2).select(
        "doc_id", "held_out", "lang_pred", "score")


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log10 probability of every document, learned from nine tenths of them."""
    docs = _table(spark, tables_dir, "documents").withColumn("held_out", _fold(10) == 0)
    scores = language_model.score(docs, train="not held_out")
    return scores.withColumn("held_out", _fold(10) == 0).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every whole embedding, its squared distance, and the sums of those."""
    found = centroids.cluster(_table(spark, tables_dir, "embeddings"))
    sums = {row.cluster: row.inertia for row in
            found.assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in found.centroids]
    clusters = small_table(spark, [(k, sums.get(k, 0), sum(sums.values()), digest) for k, digest in enumerate(digests)],
                           "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.assigned.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract(_table(spark, tables_dir, "pages")).withColumn(
        "n_chars", F.char_length("text").cast("long"))
