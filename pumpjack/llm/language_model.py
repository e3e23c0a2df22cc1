"""Score texts with context-tree weighting over bytes, beside a plain word model.

A byte is eight binary decisions.  For each decision and each context, the bytes before it
back to a depth, a Krichevsky-Trofimov estimate follows from the counts of zeros and ones.
Weighting mixes the estimates of all depths: each context is a leaf of the true tree with
probability one half, or else splits by one more byte.

The corpus is packed into blocks of documents.  A block lists its distinct byte n-grams and
words once; only these lists are shuffled to be counted and priced, and come back to the
block to score its texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pumpjack.llm import flat
from pumpjack.llm.stored import stored

DEPTH = 4  # bytes of context
BLOCK_BYTES = 16 << 20  # text in a block
PART_GRAMS = 1 << 19  # distinct n-grams in one part of the tree
PIECE_GRAMS = 1 << 16  # of them, handled at once; the work arrays take about 1 KB for each
END = 1  # the key of the token that ends every document
WORD, GRAM = 0, 1

_PLACES = np.arange(8)


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of every text with its context: (text numbers, n-grams).

    From the top down, an n-gram has the byte before, the one before that, and so on, and the
    byte itself last.  Texts stand after blank lines and before a zero byte, which is scored too.
    """
    spread = flat.flatten(texts, before=b"\n" * DEPTH, after=b"\0")
    text = np.repeat(np.arange(len(texts)), np.diff(spread.offsets) - DEPTH)
    at = np.arange(len(text)) + DEPTH * (text + 1)
    gram = np.zeros(len(at), np.int64)
    for back in (*range(1, DEPTH + 1), 0):
        gram = (gram << 8) | spread.data[at - back]
    return text, gram


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashed words of every text and one end each: (text numbers, keys)."""
    spread = flat.flatten(texts)
    words = flat.split_words(spread, flat.NOT_BLANK)
    keys = flat.hash_spans(spread.data, words.start, words.end).view(np.int64)
    every = np.arange(len(texts))
    return (np.append(np.repeat(every, np.diff(words.first)), every),
            np.append(keys, np.full(len(texts), END)))


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and the sums of their counts."""
    code, distinct = pd.factorize(keys)
    return distinct, np.bincount(code, counts, len(distinct)).astype(np.int64)


def pack(docs: DataFrame) -> DataFrame:
    """Blocks of documents (``id``, ``text``, ``train``), each with its distinct keys.

    A block has one row for every text, and one of a ``kind`` for every word and n-gram in them:
    the ``key`` and how often it occurs in the block's training texts.  As no row holds more than
    that, Spark reads, writes and shuffles blocks piece by piece.
    """
    names = ["block", "id", "text", "kind", "key", "n"]
    id_type = docs.schema["id"].dataType

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        for block in flat.slices(batches, limit=BLOCK_BYTES):
            found: tuple[list, list] = ([], [])
            for part in flat.slices([block]):
                train = part.column("train").to_numpy(zero_copy_only=False).astype(np.float64)
                for kind, (text, key) in enumerate((tokens(part.column("text")), grams(part.column("text")))):
                    found[kind].append(_summed(key, train[text]))
                n = part.num_rows
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, number)), part.column("id"), part.column("text"), pa.nulls(n, pa.int32()),
                     pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64())], names)
            for kind, parts in enumerate(found):
                keys, counts = _summed(*(np.concatenate(x) for x in zip(*parts)))
                order = np.argsort(keys)  # neighbours compress well
                for some in np.split(order, range(PIECE_GRAMS, len(order), PIECE_GRAMS)):
                    n = len(some)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(n, number)), pa.nulls(n, block.column("id").type),
                         pa.nulls(n, block.column("text").type), pa.array(np.full(n, kind, np.int32)),
                         pa.array(keys[some]), pa.array(counts[some])], names)
            number += 1

    return stored(docs.select("id", "text", "train").mapInArrow(
        task, f"block bigint, id {id_type.simpleString()}, text string, kind int, key bigint, n bigint"),
        "language-model-blocks")


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """The logarithm of the gamma function, by Stirling's series from x + 8 down."""
    shifted = x + 8
    series = (1 / 12 - (1 / 360 - 1 / 1260 / shifted ** 2) / shifted ** 2) / shifted
    product = np.prod([x + k for k in range(8)], axis=0)
    return (shifted - 0.5) * np.log(shifted) - shifted + 0.5 * np.log(2 * np.pi) + series - np.log(product)


def _log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """The logarithm of the Krichevsky-Trofimov probability of a sequence with these counts."""
    return (_log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0)
            - np.log(np.pi))


def _mixed(own: np.ndarray, below: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A context's weighted log probability, and the share in it of being a leaf."""
    weighted = np.logaddexp(own, below) - np.log(2)
    return weighted, np.exp(own - np.log(2) - weighted)


class Level:
    """All decisions at one depth of context, for the nodes ``context * 256 + bits so far``."""

    def __init__(self, node: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None):
        self.zeros, self.ones = zeros, ones
        own = _log_estimate(zeros, ones)
        self.weighted, self.leaf = (own, np.ones(len(own))) if below is None else _mixed(own, below)
        self.node = node

    def chance(self, at: np.ndarray, bit: np.ndarray, deeper: np.ndarray | None,
               deeper_seen: np.ndarray | None) -> np.ndarray:
        """The chance of a bit at nodes ``at``; contexts that training never saw add nothing."""
        zeros, ones = self.zeros[at], self.ones[at]
        own = (np.where(bit, ones, zeros) + 0.5) / (zeros + ones + 1)
        if deeper is None:
            return own
        return np.where(deeper_seen, self.leaf[at] * own + (1 - self.leaf[at]) * deeper, own)


def _bits(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The eight decisions of each n-gram's byte: (a one and the bits so far, the bit)."""
    byte = (gram & 255)[:, None]
    return (byte | 256) >> (8 - _PLACES), (byte >> (7 - _PLACES)) & 1


def deep_chances(gram: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray, Level]:
    """What contexts of two bytes or more say of each n-gram.

    Returns the chances of its eight bits, whether its context of two bytes was seen in
    training there, and the level at that depth.  All n-grams that share the last two bytes
    of context must be given together.
    """
    before, bit = _bits(gram)
    levels, places, below = [], [], None
    for depth in range(DEPTH, 1, -1):
        node = ((gram >> (8 * (DEPTH - depth + 1)))[:, None] << 8) | before
        at, distinct = pd.factorize(node.ravel())
        ones, all_ = (np.bincount(at, np.repeat(count, 8) * x, len(distinct)) for x in (bit.ravel(), 1))
        if levels:  # the weighted probabilities of the split contexts, each taken once
            parent = np.zeros(len(levels[-1].node), np.int64)
            parent[places[-1]] = at
            below = np.bincount(parent, levels[-1].weighted, len(distinct))
        levels.append(Level(distinct, all_ - ones, ones, below))
        places.append(at)
    chance = seen = None
    for level, at in zip(levels, places):
        chance = level.chance(at, bit.ravel(), chance, seen)
        seen = (level.zeros + level.ones)[at] > 0
    return chance.reshape(-1, 8), seen.reshape(-1, 8), levels[-1]


def whole_contexts(batches: Iterable[pa.RecordBatch], most: int = PIECE_GRAMS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted n-grams and their counts in pieces of about ``most``, all that share the last two bytes
    of context in one."""
    gram = count = np.zeros(0, np.int64)
    shift = 8 * (DEPTH - 1)
    for batch in batches:
        gram = np.append(gram, batch.column("key").to_numpy())
        count = np.append(count, batch.column("n").to_numpy())
        if len(gram) >= most:
            cut = np.searchsorted(gram, gram[-1] >> shift << shift)  # the last context may go on
            if cut:
                yield gram[:cut], count[:cut]
                gram, count = gram[cut:], count[cut:]
    if len(gram):
        yield gram, count


def price_grams(counts: DataFrame) -> DataFrame:
    """The log10 probability (``key``, ``value``) of the last byte of each n-gram in ``counts``."""
    counts = stored(counts, "language-model-ngrams")
    parts = counts.count() // PART_GRAMS + 1
    context = F.shiftright("key", 8 * (DEPTH - 1))

    def subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for gram, count in whole_contexts(batches):
            chance, seen, level = deep_chances(gram, count)
            # Unseen contexts are marked by a chance of zero.
            chances = pa.FixedSizeListArray.from_arrays(pa.array(np.where(seen, chance, 0).ravel()), 8)
            yield pa.RecordBatch.from_arrays(
                [pa.array(gram), chances.cast(pa.list_(pa.float64())), *[pa.nulls(len(gram), x) for x in (
                    pa.int64(), pa.float64(), pa.float64(), pa.float64())]], names)
            node = (level.node >> 16 << 8) | (level.node & 255)
            at, distinct = pd.factorize(node)
            sums = [np.bincount(at, x, len(distinct)) for x in (level.zeros, level.ones, level.weighted)]
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(len(distinct), pa.int64()), pa.nulls(len(distinct), pa.list_(pa.float64())),
                 pa.array(distinct), *map(pa.array, sums)], names)

    names = ["key", "chances", "node", "zeros", "ones", "weighted"]
    priced = stored(counts.repartition(parts, context).sortWithinPartitions("key").mapInArrow(
        subtrees, "key bigint, chances array<double>, node bigint, zeros double, ones double, weighted double"),
        "language-model-subtrees")

    # Contexts of one byte and of none: 256 * 256 nodes at most, whatever the corpus.
    top = (priced.where("node is not null").groupBy("node")
           .agg(*[F.sum(x).alias(x) for x in names[3:]]).toPandas())
    sums = [np.bincount(top["node"], top[x], 1 << 16) for x in names[3:]]
    one = Level(np.arange(1 << 16), *sums)
    none = Level(np.arange(256), *[x.reshape(256, 256).sum(axis=0) for x in (*sums[:2], one.weighted)])

    def price(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gram = batch.column("key").to_numpy()
            deep = batch.column("chances").flatten().to_numpy().reshape(-1, 8)
            before, bit = _bits(gram)
            at = ((gram >> (8 * DEPTH))[:, None] << 8) | before
            chance = one.chance(at, bit, deep, deep > 0)
            chance = none.chance(before, bit, chance, (one.zeros + one.ones)[at] > 0)
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(np.log10(chance).sum(axis=1))],
                                             ["key", "value"])

    return priced.where("key is not null").select("key", "chances").mapInArrow(
        price, "key bigint, value double")


def score(docs: DataFrame, train: str = "true", id_column: str = "doc_id",
          text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``, with A-Z lower-cased.

    ``train`` is a condition on ``docs``: the rows to learn from.  ``score`` is the log10
    probability of the whole text, and ``bits_per_byte`` its code length.  ``n_tokens`` counts
    the words and one end, ``n_known`` those that training texts have, ``train_tokens`` all
    tokens there; ``base_score`` is the log10 probability under their frequencies, each count
    raised by 0.1.  Null and empty texts have just an end.
    """
    blocks = pack(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                              F.coalesce(F.expr(train), F.lit(False)).alias("train")))

    def listed(kind: int) -> DataFrame:
        return blocks.where(F.col("kind") == kind).select("block", "key", "n")

    # A word's count goes to all its blocks; the first of them counts the word as distinct.
    same = Window.partitionBy("key")
    total = F.sum("n").over(same)
    words = listed(WORD).select("block", F.lit(WORD).alias("kind"), "key", total.cast("double").alias("value"),
                                ((F.min("block").over(same) == F.col("block")) & (total > 0)).alias("first"))
    prices = price_grams(listed(GRAM).groupBy("key").agg(F.sum("n").alias("n")))
    found = listed(GRAM).join(prices, "key").select(
        "block", F.lit(GRAM).alias("kind"), "key", "value", F.lit(False).alias("first"))

    kind = docs.schema[id_column].dataType.simpleString()
    texts = blocks.where("kind is null").select("block", "id", "text")
    # A task takes a few blocks, however many there are.
    parts = max(1, texts.select("block").distinct().count())
    values = words.union(found).withColumnRenamed("block", "owner")
    scored = stored(texts.repartition(parts, "block").groupBy("block").cogroup(
        values.repartition(parts, "owner").groupBy("owner")).applyInArrow(
            _score_block, f"id {kind}, n_tokens bigint, n_known bigint, known_score double, score double, "
                          "n_bytes bigint, distinct bigint, seen bigint"), "language-model-scores")
    totals = scored.agg(F.coalesce(F.sum("distinct"), F.lit(0)).alias("distinct"),
                        F.coalesce(F.sum("seen"), F.lit(0)).alias("seen")).first()
    mass = float(np.log10(totals["seen"] + 0.1 * (totals["distinct"] + 1)))
    return scored.select(
        F.col("id").alias(id_column), "n_tokens", "n_known", F.lit(totals["seen"]).cast("long").alias("train_tokens"),
        (F.col("known_score") - F.col("n_tokens") * mass).alias("base_score"), "score",
        (-F.col("score") * float(np.log2(10)) / F.col("n_bytes")).alias("bits_per_byte"))


def _score_block(block: pa.Table, values: pa.Table) -> pa.Table:
    """The scores of a block's texts from the values of its keys."""
    kind, key, value = (values.column(x).to_numpy() for x in ("kind", "key", "value"))
    tables = []
    for own in (kind == WORD, kind == GRAM):
        order = np.argsort(key[own])
        tables.append((key[own][order], value[own][order]))

    def lookup(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray) -> np.ndarray:
        code, distinct = pd.factorize(keys)
        return table[1][np.searchsorted(table[0], distinct)][code]

    first = values.column("first").to_numpy()
    new, seen = int(first.sum()), int(value[first].sum())
    results = []
    for part in flat.slices(block.combine_chunks().to_batches()):
        n = part.num_rows
        text, token = tokens(part.column("text"))
        count = lookup(tables[WORD], token)
        place, gram = grams(part.column("text"))
        sums = [np.bincount(text, minlength=n), np.bincount(text, count > 0, n).astype(np.int64),
                np.bincount(text, np.log10(count + 0.1), n),
                np.bincount(place, lookup(tables[GRAM], gram), n), np.bincount(place, minlength=n),
                np.append(new, np.zeros(n - 1, np.int64)), np.append(seen, np.zeros(n - 1, np.int64))]
        new = seen = 0
        results.append(pa.Table.from_arrays([part.column("id"), *map(pa.array, sums)], [
            "id", "n_tokens", "n_known", "known_score", "score", "n_bytes", "distinct", "seen"]))
    return pa.concat_tables(results)
