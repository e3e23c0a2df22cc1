"""SimHash near-duplicates: fingerprints, links by pigeonring filtering, and their groups.

A fingerprint has 64 bits; each is the majority of that bit over the hashes of a text's
word shingles.  Two texts are linked when their fingerprints differ in few bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpjack.llm import flat
from pumpjack.llm.components import connected_components
from pumpjack.llm.stored import checkpointed

BITS = 64

# The multipliers of the XXH64 hash function.
PRIME_1 = np.uint64(0x9E3779B185EBCA87)
PRIME_2 = np.uint64(0xC2B2AE3D27D4EB4F)
PRIME_3 = np.uint64(0x165667B19E3779F9)
PRIME_4 = np.uint64(0x85EBCA77C2B2AE63)
PRIME_5 = np.uint64(0x27D4EB2F165667C5)


def _rotated(value: np.ndarray, by: int) -> np.ndarray:
    return (value << np.uint64(by)) | (value >> np.uint64(64 - by))


def _round(state: np.ndarray | np.uint64, lane: np.ndarray) -> np.ndarray:
    return _rotated(state + lane * PRIME_2, 31) * PRIME_1


def xxh64(data: np.ndarray, start: np.ndarray, end: np.ndarray, seed: int = 42) -> np.ndarray:
    """XXH64 of every ``data[start:end]``."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    fours = np.ndarray(len(data) + 1, "<u4", padded, strides=(1,))
    length = end - start
    at = start.copy()
    with np.errstate(over="ignore"):
        seed = np.uint64(seed)
        value = np.full(len(start), seed + PRIME_5)
        long = np.flatnonzero(length >= 32)
        if len(long):
            state = [np.full(len(long), s) for s in (seed + PRIME_1 + PRIME_2, seed + PRIME_2,
                                                     seed, seed - PRIME_1)]
            left = np.arange(len(long))
            while len(left):
                place = at[long[left]]
                for k in range(4):
                    state[k][left] = _round(state[k][left], eights[place + 8 * k])
                at[long[left]] += 32
                left = left[end[long[left]] - at[long[left]] >= 32]
            mixed = sum(_rotated(s, by) for s, by in zip(state, (1, 7, 12, 18)))
            for s in state:
                mixed = (mixed ^ _round(np.uint64(0), s)) * PRIME_1 + PRIME_4
            value[long] = mixed
        value += length.astype(np.uint64)
        while len(some := np.flatnonzero(end - at >= 8)):
            lane = _round(np.uint64(0), eights[at[some]])
            value[some] = _rotated(value[some] ^ lane, 27) * PRIME_1 + PRIME_4
            at[some] += 8
        some = np.flatnonzero(end - at >= 4)
        lane = fours[at[some]].astype(np.uint64) * PRIME_1
        value[some] = _rotated(value[some] ^ lane, 23) * PRIME_2 + PRIME_3
        at[some] += 4
        while len(some := np.flatnonzero(end > at)):
            lane = padded[at[some]].astype(np.uint64) * PRIME_5
            value[some] = _rotated(value[some] ^ lane, 11) * PRIME_1
            at[some] += 1
        value = (value ^ (value >> np.uint64(33))) * PRIME_2
        value = (value ^ (value >> np.uint64(29))) * PRIME_3
        return value ^ (value >> np.uint64(32))


def _majority(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Of each group ``hashes[first[i]:first[i+1]]``, the bits set in over half its hashes."""
    result = np.zeros(len(first) - 1, dtype=np.uint64)
    full = np.flatnonzero(np.diff(first))
    if not len(full):
        return result
    begin, count = first[full], np.diff(first)[full]
    # One byte of the hash at a time becomes eight counters.
    for byte in range(8):
        column = np.ascontiguousarray(hashes.view(np.uint8).reshape(-1, 8)[:, byte])
        for bit in range(8):
            ones = np.add.reduceat((column >> bit) & 1, begin, dtype=np.int64)
            result[full] |= (2 * ones > count).astype(np.uint64) << np.uint64(8 * byte + bit)
    return result


def text_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """The fingerprint of each text."""
    spread = flat.flatten(texts)
    words = flat.split_words(spread, flat.NOT_BLANK)
    # Close up the blanks: each word is followed by exactly one space.
    kept = flat.NOT_BLANK[spread.data]
    kept[words.end] = True
    data = spread.data[kept]
    data[~flat.NOT_BLANK[data]] = 0x20
    place = np.concatenate([[0], np.cumsum(words.end - words.start + 1)])
    count = np.diff(words.first)
    shingles = np.where(count, np.maximum(count - shingle_words + 1, 1), 0)
    first = np.concatenate([[0], np.cumsum(shingles)])
    begin = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], shingles)
    end = np.minimum(begin + shingle_words, np.repeat(words.first[1:], shingles))
    return _majority(xxh64(data, place[begin], place[end] - 1), first)


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """One row (id, fingerprint) per row of ``docs``, the fingerprint as a signed 64-bit number.

    Words are separated by blanks, A-Z is lower-cased.  A text of fewer words than a shingle
    is one shingle.  A null text or one without words has the fingerprint zero.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in flat.slices(batches):
            found = text_fingerprints(part.column("text"), shingle_words).view(np.int64)
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(found)],
                                             ["id", "fingerprint"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(task, f"id {kind}, fingerprint bigint")
            .withColumnRenamed("id", id_column))


def _segments(distance: int) -> list[tuple[int, int]]:
    """The ring of 2 * distance + 1 segments, each as (first bit, number of bits)."""
    count = 2 * distance + 1
    cuts = [BITS * k // count for k in range(count + 1)]
    return [(low, high - low) for low, high in zip(cuts, cuts[1:])]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _chain_masks(distance: int) -> list[list[int]]:
    """Of each start on the ring, the bits covered by chains of 1, 2, ... segments."""
    ring = _segments(distance)
    chains = []
    for start in range(len(ring)):
        mask, masks = 0, []
        for k in range(len(ring)):
            low, bits = ring[(start + k) % len(ring)]
            mask |= ((1 << bits) - 1) << low
            masks.append(_signed(mask))
        chains.append(masks)
    return chains


# Buckets of more fingerprints than this are linked through their neighbourhoods.
PAIRED_AT_MOST = 64


def similar_links(prints: DataFrame, distance: int = 2,
                  paired_at_most: int = PAIRED_AT_MOST) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints within ``distance`` differing bits.

    ``prints`` has distinct ``fingerprint`` values, each with a ``node`` to name it by.

    The 64 bits form a ring of 2 * distance + 1 segments.  If two fingerprints differ in at
    most ``distance`` bits, then from some segment on every chain of k segments differs in at
    most k * distance / segments bits.  The first two segments of such a chain are therefore
    equal, which makes them a key to join on; longer chains prune the candidates before the
    whole fingerprints are compared.

    Many near copies can share one key.  Where more than ``paired_at_most`` do, pairs would
    grow with the square of their number.  Those fingerprints are instead listed under every
    value within half the distance, and all under one value are linked to the smallest: they
    reach the same fingerprints with a number of rows in proportion.  This needs an even
    distance; with an odd one all buckets are paired.
    """
    chains = _chain_masks(distance)
    keyed = prints.select("fingerprint", "node", F.explode(F.array(*[
        F.struct(F.lit(start).alias("start"),
                 F.col("fingerprint").bitwiseAND(F.lit(masks[min(1, len(masks) - 1)])).alias("key"))
        for start, masks in enumerate(chains)])).alias("bucket")).select(
            "fingerprint", "node", "bucket.*")
    sizes = keyed.groupBy("start", "key").agg(F.count("*").alias("size")).where("size > 1")
    shared = checkpointed(keyed.join(sizes, ["start", "key"]))
    starred = distance == 2

    left = shared.where(F.col("size") <= paired_at_most) if starred else shared
    right = left.select("start", "key", F.col("fingerprint").alias("other"), F.col("node").alias("b"))
    differing = F.col("fingerprint").bitwiseXOR(F.col("other"))
    in_budget = F.lit(True)
    for k in range(2, len(chains)):
        mask = F.element_at(F.array(*[F.lit(masks[k]) for masks in chains]), F.col("start") + 1)
        in_budget &= F.bit_count(differing.bitwiseAND(mask)) <= (k + 1) * distance // len(chains)
    pairs = (left.join(right, ["start", "key"]).where(F.col("fingerprint") < F.col("other"))
             .where(in_budget).where(F.bit_count(differing) <= distance)
             .select(F.col("node").alias("a"), "b"))
    if not starred:
        return pairs

    crowded = shared.where(F.col("size") > paired_at_most).select("fingerprint", "node").distinct()
    near = F.array(F.col("fingerprint"), *[
        F.col("fingerprint").bitwiseXOR(F.lit(_signed(1 << bit))) for bit in range(BITS)])
    listed = crowded.select("node", F.explode(near).alias("value"))
    centres = (listed.groupBy("value").agg(F.min("node").alias("b"), F.count("*").alias("size"))
               .where("size > 1"))
    return pairs.union(listed.join(centres, "value").where("node <> b").select("node", "b"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 2,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row (id, fingerprint, component_id) per row of ``docs``.

    ``component_id`` is the smallest id that a chain of links reaches, the row's own included.
    Rows with the same fingerprint are always linked, also those of null or empty texts, whose
    fingerprint is zero.  Rows with a null id link others too; a group of them alone has a null
    component.  Unlike texts that share an id stay apart, though both components may have its name.
    Texts of any length are read whole, and an empty table gives an empty result.
    """
    prints = checkpointed(fingerprints(docs, shingle_words, id_column, text_column))
    # Fingerprints are the nodes: an id may be null, or shared by unlike texts.
    distinct = checkpointed(prints.groupBy("fingerprint").agg(F.min(id_column).alias("smallest")))
    groups = connected_components(similar_links(distinct.withColumn("node", F.col("fingerprint")), distance))
    members = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "smallest", F.coalesce("component", "fingerprint").alias("group"))
    smallest = members.groupBy("group").agg(F.min("smallest").alias("component_id"))
    labels = members.join(smallest, "group").select("fingerprint", "component_id")
    return prints.join(labels, "fingerprint").select(id_column, "fingerprint", "component_id")
