"""Choose documents that read like a target text, by importance resampling.

Two generative models over hashed n-grams, one of target text and one of raw text that also
holds an unwanted kind, give every document a weight: the ratio of its likelihoods.  N-grams
that tell an unwanted kind by themselves also count alone, passage by passage: no amount of
harmless text makes up for them, and their chance occurrences don't add up over a long one.  Adding
Gumbel noise to the log weights and taking the largest k samples k documents without
replacement in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpjack.functions.joins import bounded_broadcast
from pumpjack.llm import flat
from pumpjack.llm.stored import checkpointed

TARGET = "target"
BUCKETS = 1 << 19
# Occurrences added to each n-gram's counts.
PRIOR = 1.0
# Standard errors by which every log ratio is drawn towards zero, and what each n-gram adds to
# a text's log weight.  Without them the chance differences of thousands of harmless words add
# up, and long clean texts lose their weight.
ERRORS = 1.0
ALLOWANCE = 0.005
# An n-gram tells an unwanted kind if, less one standard error, its log odds against target text
# are this large.
TELLING = 2.0
# Tokens in the passages over which telling n-grams are summed.
PASSAGE = 200
# Bytes in the stem of a word.  Stems find forms of a word that no label has.
STEM = 5

# Kinds of letters for the shape of a token: 0 lower case or beyond ASCII, 1 upper case,
# 2 digit, 3 punctuation that ends clauses, 4 all others.
KIND = np.full(256, 4, dtype=np.int64)
KIND[ord("a"):ord("z") + 1] = 0
KIND[0x80:] = 0
KIND[ord("A"):ord("Z") + 1] = 1
KIND[ord("0"):ord("9") + 1] = 2
KIND[[ord(c) for c in ".,;:"]] = 3


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The buckets of all n-grams: (text numbers, buckets, token numbers).

    N-grams are lower-cased words, the stems of longer words, and the shapes of blank-separated
    tokens: the kinds of their first and last two bytes, and whether a token repeats the one
    before it.  Stems have the upper half of the buckets.
    """
    spread = flat.flatten(texts)
    words = flat.split_words(spread, flat.ALPHANUMERIC)
    tokens = flat.split_words(spread, flat.NOT_BLANK)
    raw = np.frombuffer(b" ".join(texts.cast(pa.large_binary()).fill_null(b"").to_pylist()) + b" ",
                        np.uint8)
    hashes = flat.hash_spans(spread.data, tokens.start, tokens.end)
    repeats = np.zeros(len(hashes), np.int64)
    repeats[1:] = hashes[1:] == hashes[:-1]
    repeats[tokens.first[:-1][np.diff(tokens.first) > 0]] = 0
    shapes = (KIND[raw[tokens.start]] * 5 + KIND[raw[np.maximum(tokens.end - 2, tokens.start)]]
              ) * 5 + KIND[raw[tokens.end - 1]]
    shapes = flat.scrambled((2 * shapes + repeats + 1).astype(np.uint64))
    grams = np.concatenate([flat.hash_spans(spread.data, words.start, words.end), shapes])
    of_words, of_tokens = (np.repeat(np.arange(len(texts)), np.diff(x.first)) for x in (words, tokens))
    longer = words.end - words.start > STEM
    stems = flat.hash_spans(spread.data, words.start[longer], words.start[longer] + STEM)
    buckets = np.concatenate([grams % np.uint64(BUCKETS), stems % np.uint64(BUCKETS) + np.uint64(BUCKETS)])
    # Every word lies in a token.
    token = np.searchsorted(tokens.start, words.start, side="right") - 1
    token = np.concatenate([token, np.arange(len(tokens.start)), token[longer]])
    return np.concatenate([of_words, of_tokens, of_words[longer]]), buckets.astype(np.int64), token


def sketches(texts: pa.Array) -> np.ndarray:
    """The least hash of any three words in a row: mostly equal for near copies, and only for them."""
    spread = flat.flatten(texts)
    words = flat.split_words(spread, flat.ALPHANUMERIC)
    first, last = words.first[:-1], words.first[1:]
    result = np.zeros(len(texts), np.uint64)
    some = last > first
    if some.any():
        text = np.repeat(np.arange(len(texts)), last - first)
        third = np.minimum(np.arange(len(words.start)) + 2, last[text] - 1)
        hashes = flat.hash_spans(spread.data, words.start, words.end[third])
        whole = (np.arange(len(hashes)) + 2 < last[text]) | (np.arange(len(hashes)) == first[text])
        hashes[~whole] = np.iinfo(np.uint64).max
        result[some] = np.minimum.reduceat(hashes, first[some])
    return result.view(np.int64)


def distinct_texts(labelled: DataFrame) -> DataFrame:
    """Of ``labelled`` (``text`` and ``kind``), one text of each kind's near copies.

    Many copies of one text would make its chance words look typical of its kind.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in flat.slices(batches):
            yield pa.RecordBatch.from_arrays(
                [part.column("kind"), part.column("text"), pa.array(sketches(part.column("text")))],
                ["kind", "text", "sketch"])

    rows = labelled.where("kind is not null").select("text", "kind")
    return (rows.mapInArrow(task, "kind string, text string, sketch bigint")
            .groupBy("kind", "sketch").agg(F.min("text").alias("text")).select("text", "kind"))


def fit(labelled: DataFrame) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Of each unwanted kind, two log ratios of target text to others for every bucket.

    ``labelled`` has ``text`` and ``kind``: ``target`` or the name of an unwanted kind.  The
    first ratio compares how often n-grams occur in target text and in raw text, which is the
    target text and that kind together.  A ratio that may be due to chance counts as one.  The
    second compares how many texts have the n-gram, and is zero but for telling n-grams.  The
    counts have a fixed number of buckets, whatever the corpus.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for part in flat.slices(batches):
            text, bucket, _ = features(part.column("text"))
            once = np.unique(text * (2 * BUCKETS) + bucket)
            kinds = np.array(part.column("kind").to_pylist())
            for kind in set(kinds.tolist()):
                own = kinds == kind
                found = np.stack([
                    np.bincount(bucket[own[text]], minlength=2 * BUCKETS),
                    np.bincount(once[own[once // (2 * BUCKETS)]] % (2 * BUCKETS), minlength=2 * BUCKETS)])
                # The bucket after the last one counts all texts.
                counts[kind] = counts.get(kind, 0) + np.pad(found, ((0, 0), (0, 1)), constant_values=own.sum())
        for kind, found in counts.items():
            used = np.flatnonzero(found[0])
            yield pa.RecordBatch.from_arrays(
                [pa.array([kind] * len(used), pa.string()), pa.array(used), *map(pa.array, found[:, used])],
                ["kind", "bucket", "n", "texts"])

    found = (distinct_texts(labelled).mapInArrow(task, "kind string, bucket bigint, n bigint, texts bigint")
             .groupBy("kind", "bucket").agg(F.sum("n").alias("n"), F.sum("texts").alias("texts")).toArrow())
    counts = {}
    for kind in found.column("kind").unique().to_pylist():
        own = found.filter(pc.equal(found.column("kind"), kind))
        counts[kind] = [np.bincount(own.column("bucket").to_numpy(), own.column(name).to_numpy(), 2 * BUCKETS + 1)
                        for name in ("n", "texts")]
    target, target_texts = counts.pop(TARGET, np.zeros((2, 2 * BUCKETS + 1)))
    return {kind: (_overall(target[:BUCKETS], unwanted[:BUCKETS]), _telling(target_texts, texts))
            for kind, (unwanted, texts) in counts.items()}


def _overall(target: np.ndarray, unwanted: np.ndarray) -> np.ndarray:
    raw = target + unwanted
    expected = raw * (target.sum() / max(raw.sum(), 1))
    ratio = np.log((target + PRIOR) / (expected + PRIOR))
    error = ERRORS * np.sqrt(1 / (target + PRIOR) + 1 / (expected + PRIOR))
    shrunk = np.sign(ratio) * np.maximum(np.abs(ratio) - error, 0) + ALLOWANCE
    return np.pad(shrunk, (0, BUCKETS)).astype(np.float32)


def _telling(target: np.ndarray, unwanted: np.ndarray) -> np.ndarray:
    """From the numbers of texts with each n-gram; the last element counts all texts."""
    scale = target[-1] / unwanted[-1]
    expected = unwanted[:-1] * scale
    ratio = np.log((target[:-1] + PRIOR) / (expected + PRIOR))
    error = np.sqrt(1 / (target[:-1] + PRIOR) + scale / (expected + PRIOR))
    return np.where(ratio + error < -TELLING, ratio, 0).astype(np.float32)


def log_weights(docs: DataFrame, ratios: dict[str, tuple[np.ndarray, np.ndarray]], id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """One row (id, log_weight) per row of ``docs``: its least log ratio over all unwanted kinds.

    Of each kind counts the lesser of the whole text's ratio and that of the telling n-grams in its
    worst passage.  Texts of any length are read whole.
    Null and empty texts have no n-grams and the weight of one, as has every text if nothing
    unwanted was labelled.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in flat.slices(batches):
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(weigh(part.column("text"), ratios))], ["id", "log_weight"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(task, f"id {kind}, log_weight double").withColumnRenamed("id", id_column)


def weigh(texts: pa.Array, ratios: dict[str, tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The log weight of every text."""
    if not ratios:
        return np.zeros(len(texts))
    text, bucket, token = features(texts)
    return np.min([found for overall, telling in ratios.values() for found in (
        np.bincount(text, overall[bucket], len(texts)), _worst_passage(text, token, telling[bucket], len(texts)))], axis=0)


def _worst_passage(text: np.ndarray, token: np.ndarray, ratio: np.ndarray, texts: int) -> np.ndarray:
    """The least sum of ratios over ``PASSAGE`` tokens in a row of each text; of each token counts
    its most telling n-gram."""
    some = np.flatnonzero(ratio)
    order = some[np.lexsort((ratio[some], token[some]))]
    first = np.diff(token[order], prepend=-1) > 0
    text, token, ratio = text[order][first], token[order][first], ratio[order][first]
    sums = np.concatenate([[0], np.cumsum(ratio, dtype=np.float64)])
    begin = np.maximum(np.searchsorted(token, token - PASSAGE + 1), np.searchsorted(text, text))
    worst = np.zeros(texts)
    np.minimum.at(worst, text, sums[1:] - sums[begin])
    return worst


def kth_largest(values: DataFrame, column: str, k: int) -> float:
    """The k-th largest value of a column without nulls, by counting ever narrower bins."""
    low, high = values.agg(F.min(column), F.max(column)).first()
    while low < high:
        width = (high - low) / 1024
        own = values.where(F.col(column).between(low, high))
        number = F.least(F.floor((F.col(column) - low) / width), F.lit(1023))
        bins = (own.groupBy(number.alias("bin")).agg(F.count("*").alias("n"), F.min(column).alias("low"),
                                                     F.max(column).alias("high"))
                .orderBy(F.desc("bin")).collect())
        for found in bins:
            if k <= found["n"]:
                break
            k -= found["n"]
        low, high = found["low"], found["high"]
    return high


def resample(docs: DataFrame, labelled: DataFrame, least_log_weight: float = -6.0, seed: int = 0,
             id_column: str = "doc_id", text_column: str = "text", label_column: str | None = None) -> DataFrame:
    """One row (id, log_weight, key, kept) per row of ``docs``.

    ``labelled`` has the ids of some documents and their ``kind`` (see ``fit``); both tables have
    these ids in ``label_column``, by default ``id_column``.  As many
    documents are sampled as have a log weight of ``least_log_weight`` or more: those with the
    largest ``key``, the log weight with Gumbel noise.  The noise follows from ``seed`` and the
    id, so a repeated task draws the same.  Rows with equal ids and texts share their fate.
    Labels without a kind, an id or a document count for nothing, and near copies count once.
    """
    label_column = label_column or id_column
    kinds = labelled.select(F.col(label_column).alias("label_id"), "kind")
    texts = docs.select(F.col(label_column).alias("label_id"), F.col(text_column).alias("text"))
    ratios = fit(texts.join(bounded_broadcast(kinds), "label_id"))
    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_column)), 11) + 0.5) / float(1 << 53)
    keyed = checkpointed(log_weights(docs, ratios, id_column, text_column).withColumn(
        "key", F.col("log_weight") - F.log(-F.log(chance))))
    k = keyed.where(F.col("log_weight") >= least_log_weight).count()
    least = kth_largest(keyed, "key", k) if k else float("inf")
    return keyed.withColumn("kept", F.col("key") >= least)
