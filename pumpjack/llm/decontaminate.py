"""Find benchmark passages in training texts with a distributed positional inverted index.

The index is cut by documents into shards.  A shard lists, for every term in its texts, the
positions at which it stands.  It is stored once and can be searched for any number of
benchmarks.  A phrase is looked up from its rarest term: the positions of that term, moved
by its offset in the phrase, are intersected with those of the next rarest, and so on.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpjack.llm import flat
from pumpjack.llm.stored import stored

SHARD_BYTES = 1 << 21  # text in one shard
BENCHMARK_BYTES = 1 << 22  # benchmark text that a search carries to all shards at once
CANDIDATES = 1 << 21  # positions that a task intersects at once


def build_index(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The stored index: one row per shard.

    ``ids`` and ``first`` name the shard's texts and the position of their first words (with
    the end of the last), ``terms`` are sorted 64-bit hashes of the terms, and the positions
    of term i are ``postings[begin[i]:begin[i + 1]]``.  A null text has no words.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 33
        for part in flat.slices(batches, limit=SHARD_BYTES):
            spread = flat.flatten(part.column("text"))
            words = flat.split_words(spread, flat.ALPHANUMERIC)
            hashes = flat.hash_spans(spread.data, words.start, words.end)
            postings = np.argsort(hashes, kind="stable")
            terms, begin = np.unique(hashes[postings], return_index=True)
            arrays = (words.first.astype(np.int32), terms,
                      np.append(begin, len(hashes)).astype(np.int32), postings.astype(np.int32))
            ids = part.column("id")
            yield pa.RecordBatch.from_arrays(
                [pa.array([shard]), pa.ListArray.from_arrays([0, len(ids)], ids),
                 *[pa.array([x.tobytes()], pa.binary()) for x in arrays]],
                ["shard", "ids", "first", "terms", "begin", "postings"])
            shard += 1

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return stored(rows.mapInArrow(task, f"shard bigint, ids array<{kind}>, first binary, "
                                        "terms binary, begin binary, postings binary"),
                  "positional-index")


class Phrases(NamedTuple):
    """Phrase i is ``terms[start[i]:start[i] + length[i]]`` and comes from item ``item[i]``."""

    terms: np.ndarray
    start: np.ndarray
    length: np.ndarray
    item: np.ndarray


def windows(texts: pa.Array, size: int) -> Phrases:
    """All runs of ``size`` words of each text; a text of fewer words, but not none, is one."""
    spread = flat.flatten(texts)
    words = flat.split_words(spread, flat.ALPHANUMERIC)
    count = np.diff(words.first)
    number = np.where(count, np.maximum(count - size + 1, 1), 0)
    before = np.cumsum(number) - number
    start = np.arange(number.sum()) + np.repeat(words.first[:-1] - before, number)
    return Phrases(flat.hash_spans(spread.data, words.start, words.end), start,
                   np.repeat(np.minimum(count, size), number), np.repeat(np.arange(len(texts)), number))


def search(terms: np.ndarray, begin: np.ndarray, postings: np.ndarray, phrases: Phrases,
           slop: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Where phrases stand in a shard: (phrase numbers, positions of their first words).

    With ``slop`` above 0 these are proximity matches: every term stands within ``slop``
    words of its place, counted from the phrase's rarest term.
    """
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    if not len(terms):
        return found[0]
    # (term, position) as one number, in the order in which the index keeps them.
    wide = len(postings) + 2 * slop + 1
    frequency = np.diff(begin).astype(np.int64)
    listed = np.repeat(np.arange(len(terms)) * wide + slop, frequency) + postings
    number = np.minimum(np.searchsorted(terms, phrases.terms), len(terms) - 1)
    rows = np.where(terms[number] == phrases.terms, frequency[number], 0)
    for length in np.unique(phrases.length):
        chosen = np.flatnonzero(phrases.length == length)
        places = phrases.start[chosen, None] + np.arange(length)
        alive = rows[places].all(axis=1)
        chosen, places = chosen[alive], places[alive]
        offsets = np.argsort(rows[places], axis=1, kind="stable")
        places = np.take_along_axis(places, offsets, axis=1)
        rarest = rows[places[:, 0]]
        blocks = np.cumsum(rarest) // CANDIDATES
        for block in np.unique(blocks):
            own = np.flatnonzero(blocks == block)
            phrase = np.repeat(own, rarest[own])
            nth = np.arange(len(phrase)) - np.repeat(np.cumsum(rarest[own]) - rarest[own], rarest[own])
            at = postings[begin[number[places[phrase, 0]]] + nth] - offsets[phrase, 0]
            inside = (at >= 0) & (at + length <= len(postings))
            phrase, at = phrase[inside], at[inside]
            for k in range(1, length):
                least = number[places[phrase, k]] * wide + at + offsets[phrase, k]
                next_one = listed[np.minimum(np.searchsorted(listed, least), len(listed) - 1)]
                near = (next_one >= least) & (next_one <= least + 2 * slop)
                phrase, at = phrase[near], at[near]
            found.append((chosen[phrase], at))
    return tuple(np.concatenate(x) for x in zip(*found))


def find_passages(index: DataFrame, benchmark: DataFrame, window: int = 13, slop: int = 0,
                  id_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """The stretches of indexed texts in which windows of benchmark items occur.

    Returns ``shard`` and ``row`` (the text's place in the index), ``item``, and the word
    positions ``begin`` to ``end`` (exclusive) in the text; overlapping windows of one item
    are one stretch.  Items are searched for in blocks of a fixed size, so that a benchmark
    of any size fits into each task.
    """
    items = benchmark.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BENCHMARK_BYTES + 1
    kind = items.schema["id"].dataType.simpleString()
    found = None
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).toArrow()
        ids, texts = own.column("id").combine_chunks(), own.column("text").combine_chunks()
        matches = index.mapInArrow(_searcher(ids, windows(texts, window), slop),
                                   f"shard bigint, row int, item {kind}, begin int, end int")
        found = matches if found is None else found.union(matches)
    return found


def _searcher(ids: pa.Array, phrases: Phrases, slop: int):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.select(["shard", "first", "terms", "begin", "postings"]).to_pylist():
                first, begin, postings = (np.frombuffer(shard[x], np.int32).astype(np.int64)
                                          for x in ("first", "begin", "postings"))
                phrase, at = search(np.frombuffer(shard["terms"], np.uint64), begin, postings,
                                    phrases, slop)
                row = np.searchsorted(first, at, side="right") - 1
                end = at + phrases.length[phrase]
                whole = end <= first[row + 1]  # not across the border of two texts
                item, row, at, end = (x[whole] for x in (phrases.item[phrase], row, at, end))
                order = np.lexsort((at, row, item))
                item, row, at, end = (x[order] for x in (item, row, at, end))
                # Stretches of an item begin where no earlier window reaches; windows of one
                # item have one length, so their ends are in order too.
                new = np.ones(len(at), bool)
                new[1:] = (item[1:] != item[:-1]) | (row[1:] != row[:-1]) | (at[1:] > end[:-1])
                last = np.append(new[1:], True)[:len(at)]
                item, row = item[new], row[new]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(row), shard["shard"])), pa.array(row.astype(np.int32)),
                     ids.take(pa.array(item)), pa.array((at[new] - first[row]).astype(np.int32)),
                     pa.array((end[last] - first[row]).astype(np.int32))],
                    ["shard", "row", "item", "begin", "end"])

    return task


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13,
                  one_in: int = 20, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: how much of it is benchmark text.

    ``n_words`` counts its words, ``n_hit`` those inside any occurrence of a benchmark
    window, ``items`` are the sorted ids (as text) of the items found.  It is
    ``contaminated`` if one word in ``one_in`` is hit or more, and one at least.
    Null and empty texts have no words and are clean, as is everything if ``benchmark`` is
    empty.  Rows that share an id are judged one by one.
    """
    index = build_index(docs, id_column, text_column)

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                ids = batch.column("ids")[k].values
                words = np.diff(np.frombuffer(batch.column("first")[k].as_py(), np.int32))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ids), batch.column("shard")[k].as_py())),
                     pa.array(np.arange(len(ids), dtype=np.int32)), ids,
                     pa.array(words.astype(np.int64))], ["shard", "row", "id", "n_words"])

    kind = docs.schema[id_column].dataType.simpleString()
    texts = index.select("shard", "ids", "first").mapInArrow(
        sizes, f"shard bigint, row int, id {kind}, n_words bigint")
    hits = find_passages(index, benchmark, window).groupBy("shard", "row").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list(
            F.sequence("begin", F.col("end") - 1))))).cast("long").alias("n_hit"),
        F.array_sort(F.collect_set(F.col("item").cast("string"))).alias("items"))
    hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return texts.join(hits, ["shard", "row"], "left").select(
        F.col("id").alias(id_column), "n_words", hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((hit > 0) & (hit * one_in >= F.col("n_words"))).alias("contaminated"))
