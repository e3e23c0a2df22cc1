"""Interleave sources so that every stretch of the result has the target mix.

The sources share one sequence of slots as tasks share a processor in Pfair scheduling.  A
source with the weight w has its block k released at slot k / w and due by slot (k + 1) / w.
Always taking the released block that is due first meets every deadline, so at any slot a
source has had its share of blocks, give or take less than one.

The table is cut into a fixed number of blocks, so the schedule stays small however large the
table is, and follows the weights exactly from the first row to the last.  Blocks of a large table
are long.  The blocks of neighbouring slots are therefore laid out in turns, a few rows of each at
a time, which mixes short stretches too and never adds to the deviation.
"""

from __future__ import annotations

import heapq
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumpjack.functions.ordering import global_position
from pumpjack.llm.stored import small_table


# No block is released later, so that places fit into 64 bits however small a weight is.
LAST_RELEASE = 1 << 40


def schedule(blocks: dict[str, int], weights: dict[str, float]) -> dict[str, list[tuple[int, int, int]]]:
    """The (release, deadline, slot) of every block of each source, the earliest deadline first.

    ``blocks`` counts the blocks of each source.  Once a source has no more, its slots may stay
    empty, and the others keep their shares.
    """
    total = sum(map(Fraction, weights.values()))
    every = {name: total / Fraction(weights[name]) for name in blocks}
    coming = sorted((min(k * every[name] // 1, LAST_RELEASE), min(-(-(k + 1) * every[name] // 1), 2 * LAST_RELEASE), name)
                    for name, count in blocks.items() for k in range(count))
    ready: list[tuple[int, str, int]] = []
    result: dict[str, list[tuple[int, int, int]]] = {name: [] for name in blocks}
    slot = at = 0
    while at < len(coming) or ready:
        if not ready:
            slot = max(slot, coming[at][0])
        while at < len(coming) and coming[at][0] <= slot:
            release, due, name = coming[at]
            heapq.heappush(ready, (due, name, release))
            at += 1
        due, name, release = heapq.heappop(ready)
        result[name].append((release, due, slot))
        slot += 1
    return result


def natural_weights(docs: DataFrame, exponent: float = 0.5, source_column: str = "source") -> dict[str, float]:
    """Weights that lift small sources: each source's number of rows to the power ``exponent``."""
    counts = docs.where(F.col(source_column).isNotNull()).groupBy(source_column).count().collect()
    return {row[0]: row[1] ** exponent for row in counts}


def interleave(docs: DataFrame, weights: dict[str, float], blocks: int = 8192, turn_rows: int = 16,
               turn_blocks: int = 256, id_column: str = "doc_id", source_column: str = "source",
               order: Column | None = None) -> DataFrame:
    """One row per row of ``docs``: id, source, and its place in the mix.

    ``weights`` names the sources of the mix; there are far fewer of them than documents.  A block
    has one part in ``blocks`` of all rows, rounded up, and holds rows of one source in a shuffled
    but fixed order, which follows from ``order``, by default the id.  ``slot``, ``release`` and
    ``deadline`` count blocks from the start.  ``position`` orders the documents and has gaps where
    a source has run out: the blocks of ``turn_blocks`` slots are laid out ``turn_rows`` rows at a
    time.

    A row whose source is null or has no positive weight isn't in the mix: its place is null.  Null
    ids and repeated rows have places of their own.  An empty table gives an empty result, and other
    columns may have any name.  Texts aren't read.
    """
    names = docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"),
                        F.xxhash64(F.col(id_column) if order is None else order).alias("shuffled"))
    # All rows in one order, source by source, numbered across partitions: a source may hold
    # most rows, so no task may need a whole one.
    numbered = global_position(names, [F.col("source"), F.col("shuffled"), F.col("id")], "place")
    sources = numbered.groupBy("source").agg(F.count("*").alias("n"), F.min("place").alias("start")).collect()
    mixed = {row.source: row for row in sources if weights.get(row.source, 0) > 0}
    block_rows = max(1, -(-sum(row.n for row in sources) // blocks))
    # Whole turns, so that every turn takes equally many rows of each block.
    turn_rows = min(turn_rows, block_rows)
    block_rows = -(-block_rows // turn_rows) * turn_rows
    slots = schedule({name: -(-row.n // block_rows) for name, row in mixed.items()},
                     {name: weight for name, weight in weights.items() if weight > 0})
    plan = small_table(docs.sparkSession, [(name, mixed[name].start, *map(list, zip(*found))) for name, found in slots.items()],
                       "source string, start long, releases array<long>, deadlines array<long>, slots array<long>")
    number = F.col("place") - F.col("start")
    placed = (numbered.join(F.broadcast(plan), "source", "left").withColumn("row", number % block_rows)
              .withColumn("block", F.expr(f"(place - start) div {block_rows}")))
    at = F.col("block").cast("int")
    placed = placed.select(
        F.col("id").alias(id_column), F.col("source").alias(source_column), "block", "row",
        F.get("releases", at).alias("release"), F.get("deadlines", at).alias("deadline"), F.get("slots", at).alias("slot"))
    group, turn = F.expr(f"slot div {turn_blocks}"), F.expr(f"row div {turn_rows}")
    position = ((group * block_rows + turn * turn_rows) * turn_blocks + F.col("slot") % turn_blocks * turn_rows
                + F.col("row") % turn_rows)
    return placed.withColumn("position", position).drop("row")
