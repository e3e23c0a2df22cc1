"""Group the spelling variants of words: rare forms one letter away from a frequent one.

Every word generates the words one edit away and looks them up in Bloom filters of the
vocabulary, one for each word length.  Only those found there are shuffled and joined with the
vocabulary itself, which removes the filters' false positives.  An insertion is a deletion seen
from the other word, and a replacement is tried from the smaller letter only, so each pair of
near words is found once.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpjack.llm import flat
from pumpjack.llm.stored import checkpointed, stored

LETTERS = "A-Za-zÀ-ÿ"
LOWER = str.maketrans({chr(code): chr(code + 32) for code in range(ord("A"), ord("Z") + 1)})
BREAK = re.compile(f"[^{LETTERS}]")

PIECE = 1 << 20  # letters of a text searched at once
WORDS = 1 << 18  # distinct words that a task counts before it hands them on
SLICE = 1 << 18  # letters of the vocabulary edited at once
LONG = 64  # words from this length on share a filter
BITS = 24  # of a filter, for each word
FILTER_BYTES = 64 << 20  # sent to the tasks at once


class Filters(NamedTuple):
    """Where each word length has its filter, in blocks of 64 bits."""

    first: np.ndarray
    blocks: np.ndarray


class Letters(NamedTuple):
    """Words as one row of letters in Latin-1: their codes, the word of each and its place there."""

    code: np.ndarray
    word: np.ndarray
    place: np.ndarray
    start: np.ndarray
    length: np.ndarray


def count_words(docs: DataFrame, min_length: int = 7, text_column: str = "text") -> DataFrame:
    """How often each run of letters occurs, A-Z lower-cased: columns ``word`` and ``n``."""
    run = re.compile(f"[{LETTERS}]{{{min_length},}}")

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for part in flat.slices(batches):
            for text in part.column("text"):
                for runs in _pieces(text.as_py() or "", run):
                    counts.update(runs)
            if len(counts) >= WORDS:
                yield _counted(counts)
                counts.clear()
        yield _counted(counts)

    return (docs.select(F.col(text_column).alias("text")).mapInArrow(task, "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _pieces(text: str, run: re.Pattern) -> Iterator[list[str]]:
    """The runs of letters in a text, some at a time."""
    at = 0
    while at < len(text):
        gap = BREAK.search(text, at + PIECE)
        end = gap.start() if gap else len(text)
        yield run.findall(text, at, end)
        at = max(end, at + 1)


def _counted(counts: Counter[str]) -> pa.RecordBatch:
    words = pc.ascii_lower(pa.array(counts, pa.string()))
    return pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], ["word", "n"])


def split_letters(words: list[str]) -> Letters:
    length = np.array([len(word) for word in words], np.int64)
    start = np.cumsum(length) - length
    word = np.repeat(np.arange(len(words)), length)
    code = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
    return Letters(code, word, np.arange(len(code)) - start[word], start, length)


def _sums(letters: Letters) -> tuple[np.ndarray, np.ndarray]:
    """Each letter's factor in its word's hash, and the sums of all terms before each letter."""
    factor = flat.powers(int(letters.length.max(initial=0)), flat.BASE)[letters.place]
    before = np.zeros(len(factor) + 1, np.uint64)
    np.cumsum((letters.code.astype(np.uint64) + np.uint64(1)) * factor, out=before[1:])
    return factor, before


def _blocks(value: np.ndarray, length: np.ndarray, filters: Filters) -> np.ndarray:
    """The block of each scrambled word hash."""
    kind = np.minimum(length, LONG)
    block = (value >> np.uint64(32)) * filters.blocks[kind] >> np.uint64(32)
    return (block + filters.first[kind]).astype(np.int64)


def _bits(value: np.ndarray) -> np.ndarray:
    """The four bits of each scrambled word hash in its block."""
    bits = np.zeros(len(value), np.uint64)
    for shift in (0, 6, 12, 18):
        bits |= np.uint64(1) << (value >> np.uint64(shift) & np.uint64(63))
    return bits


def plan_filters(vocabulary: DataFrame) -> Filters:
    """A filter for every word length, with ``BITS`` bits for each word."""
    kind = F.least(F.length("word"), F.lit(LONG)).alias("kind")
    counts = {row.kind: row["count"] for row in vocabulary.groupBy(kind).count().collect()}
    blocks = np.array([-(-counts.get(k, 0) * BITS // 64) for k in range(LONG + 1)], np.uint64)
    return Filters(np.cumsum(blocks) - blocks, blocks)


def _filter_part(cells: DataFrame, first: int, size: int) -> np.ndarray:
    """The blocks of the filters from ``first`` on; ``size`` bounds what the driver takes."""
    found = cells.where(F.col("block").between(first, first + size - 1)).toArrow()
    part = np.zeros(size, np.uint64)
    part[found.column("block").to_numpy() - first] = found.column("bits").to_numpy().view(np.uint64)
    return part


def edits(words: list[str], alphabet: list[int], filters: Filters, first: int,
          part: np.ndarray) -> Iterator[tuple[int, str]]:
    """The words one deletion or replacement away that ``part`` of the filters may hold, each
    with the number of its origin."""
    letters = split_letters(words)
    factor, before = _sums(letters)
    start, end = letters.start[letters.word], letters.start[letters.word] + letters.length[letters.word]
    whole = before[end] - before[start]
    length = letters.length[letters.word]

    def listed(at: np.ndarray, value: np.ndarray, length: np.ndarray, letter: str) -> Iterator[tuple[int, str]]:
        value = flat.scrambled(value)
        block = _blocks(value, length, filters)
        # Most words fail at the first of their bits, so all else is only looked at for the others.
        some = np.flatnonzero(part.take(block - first, mode="clip") >> (value & np.uint64(63)) & np.uint64(1))
        at, block, bits, length = at[some], block[some], _bits(value[some]), length[some]
        here = (block >= first) & (block < first + len(part)) & (filters.blocks[np.minimum(length, LONG)] > 0)
        at, block, bits = at[here], block[here], bits[here]
        for k in at[part[block - first] & bits == bits].tolist():
            word, place = int(letters.word[k]), int(letters.place[k])
            yield word, words[word][:place] + letter + words[word][place + 1:]

    # Of equal letters in a row, deleting any gives the same word.
    last = np.append(letters.word[1:] != letters.word[:-1], True) if len(letters.word) else np.zeros(0, bool)
    at = np.flatnonzero(last | (np.append(letters.code[1:], 0) != letters.code))
    after = (before[end] - before[1:])[at] * np.uint64(flat.BASE_INVERSE)
    yield from listed(at, (before[:-1] - before[start])[at] + after, length[at] - 1, "")
    for code in alphabet:
        at = np.flatnonzero(letters.code < code)
        more = (np.uint64(code) - letters.code[at].astype(np.uint64)) * factor[at]
        yield from listed(at, whole[at] + more, length[at], chr(code))


def near_words(vocabulary: DataFrame, filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """All pairs of words in ``vocabulary`` (``word``, ``n``) that differ by one inserted, deleted
    or replaced letter, each once: ``word``, ``n``, ``near``, ``near_n``.

    At most ``filter_bytes`` of the filters are sent to the tasks at once.  A larger vocabulary
    takes several passes, each over the words whose edits may be in its part.
    """
    filters = plan_filters(vocabulary)

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used = np.zeros(256, bool)
        for batch in batches:
            used[split_letters(batch.column("word").to_pylist()).code] = True
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(used).astype(np.int32))], ["code"])

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            letters = split_letters(batch.column("word").to_pylist())
            _, before = _sums(letters)
            value = flat.scrambled(before[letters.start + letters.length] - before[letters.start])
            block = pa.array(_blocks(value, letters.length, filters))
            yield pa.RecordBatch.from_arrays([block, pa.array(_bits(value).view(np.int64))], ["block", "bits"])

    words = vocabulary.select("word")
    alphabet = sorted(row.code for row in words.mapInArrow(codes, "code int").distinct().collect())
    found = (words.mapInArrow(cells, "block bigint, bits bigint")
             .groupBy("block").agg(F.bit_or("bits").alias("bits")))
    total, size = int(filters.blocks.sum()), filter_bytes // 8
    if total > size:
        found = stored(found, "word-filters")
    candidates = None
    for first in range(0, max(total, 1), size):
        part = _filter_part(found, first, min(size, max(total - first, 1)))
        passed = _candidates(vocabulary, alphabet, filters, first, part)
        candidates = candidates.union(passed) if candidates else passed
    known = vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    return candidates.join(known, "near").select("word", "n", "near", "near_n")


def _candidates(vocabulary: DataFrame, alphabet: list[int], filters: Filters, first: int,
                part: np.ndarray) -> DataFrame:
    shared = vocabulary.sparkSession.sparkContext.broadcast(part)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in flat.slices(batches, "word", SLICE):
            words = batch.column("word").to_pylist()
            found = [*edits(words, alphabet, filters, first, shared.value)]
            own = batch.take(pa.array([word for word, _ in found], pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [own.column("word"), own.column("n"), pa.array([near for _, near in found], pa.string())],
                ["word", "n", "near"])

    return vocabulary.select("word", "n").mapInArrow(task, "word string, n bigint, near string")


def variants(docs: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10,
             text_column: str = "text", filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """One row for every word of the texts with ``min_length`` letters and ``min_count`` uses.

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF, with only A-Z lower-cased; ``n``
    counts their uses.  ``n_near`` words are one inserted, deleted or replaced letter away.  The
    most frequent of them, the first in code-point order among equals, is the word's ``form`` if
    it has ``ratio`` times its uses or more, with ``form_n`` uses; else both are null.  ``root`` is
    the last of the forms reached from a word, or the word itself.

    Null and empty texts have no words, and an empty table gives an empty result.  Repeated rows
    count each.  Texts and words of any length are read whole.  Other columns may have any name.
    """
    vocabulary = stored(count_words(docs, min_length, text_column).where(F.col("n") >= min_count), "vocabulary")
    pairs = near_words(vocabulary, filter_bytes)
    both = pairs.select("word", F.explode(F.array(
        F.struct(F.col("word").alias("own"), (-F.col("near_n")).alias("order"), F.col("near").alias("other")),
        F.struct(F.col("near").alias("own"), (-F.col("n")).alias("order"), F.col("word").alias("other")))).alias("pair"))
    best = both.groupBy(F.col("pair.own").alias("word")).agg(
        F.count("*").alias("n_near"), F.min(F.struct("pair.order", "pair.other")).alias("best"))
    formed = -F.col("best.order") >= ratio * F.col("n")
    found = stored(vocabulary.join(best, "word", "left").select(
        "word", F.when(formed, F.col("best.other")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(formed, -F.col("best.order")).alias("form_n")), "word-forms")
    roots = _roots(found.where("form is not null").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(forms: DataFrame) -> DataFrame:
    """Follow each word's form to the end.  Every pass doubles the steps taken; as each step leads
    to a more frequent word, there are few."""
    roots, moved = checkpointed(forms), True
    while moved:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        step = checkpointed(roots.join(onward, "root", "left").select(
            "word", F.coalesce("onward", "root").alias("root"), F.col("onward").isNotNull().alias("moved")))
        roots, moved = step.select("word", "root"), not step.where("moved").isEmpty()
    return roots
