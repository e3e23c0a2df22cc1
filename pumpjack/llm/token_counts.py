"""How many tokens a corpus has under every context limit, from one exact histogram."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pumpjack.llm import flat
from pumpjack.llm.stored import checkpointed

# How byte-level vocabularies split a text before they merge bytes.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

# Runs of blanks (Unicode's White_Space) on which the pattern above could run out of stack.
BLANK_RUN = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")


@lru_cache(maxsize=1)
def _encodings(vocabulary: bytes) -> tuple[tiktoken.Encoding, tiktoken.Encoding]:
    """The vocabulary's encoding, and one that takes a text as a single piece."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
    return tuple(tiktoken.Encoding("vocabulary", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
                 for pattern in (SPLIT, r"[\s\S]+"))


def count_tokens(text: str, vocabulary: bytes) -> int:
    """How many tokens a text of any length has."""
    split, whole = _encodings(vocabulary)
    total = at = 0
    for run in BLANK_RUN.finditer(text):
        # A run is one piece, but for its last blank if a word follows, which may belong to that.
        end = run.end() - (run.end() < len(text))
        total += len(split.encode_ordinary(text[at:run.start()])) + len(whole.encode_ordinary(text[run.start():end]))
        at = end
    return total + len(split.encode_ordinary(text[at:]))


def encoded_lengths(docs: DataFrame, vocabulary: bytes, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """One row (id, n_tokens) per row of ``docs``; a null or empty text has no tokens.  Texts of any
    length are encoded whole, and an empty table gives an empty result.

    ``vocabulary`` is the content of a file of ranks: a token in base64 and its rank per line.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in flat.slices(batches):
            lengths = [count_tokens(text or "", vocabulary) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(lengths, pa.int64())],
                                             ["id", "n_tokens"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(task, f"id {kind}, n_tokens bigint").withColumnRenamed("id", id_column)


def length_histogram(lengths: DataFrame, span: int = 1024) -> DataFrame:
    """One row for every length in ``n_tokens`` that occurs, in tokens.

    ``docs`` counts the documents of just that length.  With the length as a context limit,
    ``docs_within`` fit into it whole and hold ``tokens_within`` tokens, ``quantile`` is their
    share, and ``truncated_tokens`` are left if all longer ones are cut to the limit.  Other
    limits follow from the next smaller length.

    Sums run inside spans of ``span`` lengths and over the totals of spans, so the table needs
    no single task.
    """
    counts = checkpointed(lengths.groupBy("n_tokens").agg(F.count("*").alias("docs"))).withColumn(
        "span", F.expr(f"n_tokens div {span}"))
    tokens = F.col("docs") * F.col("n_tokens")
    spans = counts.groupBy("span").agg(F.sum("docs").alias("span_docs"), F.sum(tokens).alias("span_tokens"))
    longer = Window.orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select(
        "span", F.coalesce(F.sum("span_docs").over(longer), F.lit(0)).alias("docs_after"),
        F.coalesce(F.sum("span_tokens").over(longer), F.lit(0)).alias("tokens_after"),
        F.sum("span_docs").over(Window.partitionBy()).alias("all_docs"),
        F.sum("span_tokens").over(Window.partitionBy()).alias("all_tokens"))
    suffix = Window.partitionBy("span").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    longer_docs = F.coalesce(F.sum("docs").over(suffix), F.lit(0)) + F.col("docs_after")
    longer_tokens = F.coalesce(F.sum(tokens).over(suffix), F.lit(0)) + F.col("tokens_after")
    within = F.col("all_tokens") - F.col("longer_tokens")
    return (counts.join(spans, "span").withColumns({"longer_docs": longer_docs, "longer_tokens": longer_tokens})
            .select("n_tokens", "docs", (F.col("all_docs") - F.col("longer_docs")).alias("docs_within"),
                    within.alias("tokens_within"),
                    (1 - F.col("longer_docs") / F.col("all_docs")).alias("quantile"),
                    (within + F.col("longer_docs") * F.col("n_tokens")).alias("truncated_tokens")))
