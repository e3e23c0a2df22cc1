"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpjack.llm.stored import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node in ``links`` (columns ``a`` and ``b`` of one type).

    Returns ``node`` and ``component``, the smallest node that it reaches.  Links to
    itself and links with a null end join nothing; such nodes are left out.

    Each pass links the larger neighbours of every node to its smallest neighbour, then the
    smaller ones, until only stars around the smallest nodes are left.  Passes grow with the
    logarithm of the longest path.  A node's neighbours are only ever reduced to a minimum,
    so a node with millions of links needs no room in one task.
    """
    edges = checkpointed(links.where("a <> b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct())
    state = _state(edges)
    while state[0]:
        edges = checkpointed(_small_star(_large_star(edges)))
        before, state = state, _state(edges)
        if state == before:
            break
    found = edges.select("node", F.col("low").alias("component"))
    return found.union(edges.select("low", "low").distinct())


def _state(edges: DataFrame) -> tuple:
    """The number of links and a checksum over them."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("node", F.col("low").alias("other")).union(edges.select("low", "node"))
    smallest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("smallest"))
    return (both.join(smallest, "node").where("other > node")
            .select(F.col("other").alias("node"), F.col("smallest").alias("low")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("node").agg(F.min("low").alias("smallest"))
    moved = edges.join(smallest, "node").where("low <> smallest").select("low", "smallest")
    return smallest.union(moved).toDF("node", "low").distinct()
