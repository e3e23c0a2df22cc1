"""Bloom filters as plain columns, built and read with built-in functions only.

A filter is one row whose column holds its bits in numbers of 64, in chunks.  Read through a
scalar subquery it reaches every task once, without a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumpjack.llm.stored import checkpointed

CHUNK = 1024  # numbers in a chunk
HASHES = 3


def filter_size(keys: int, bits_per_key: int = 16, most: int = 1 << 28) -> int:
    """A power of two: about ``bits_per_key`` bits for each key, ``most`` bits at most."""
    return min(most, max(64, 1 << (max(1, keys) * bits_per_key - 1).bit_length()))


def places(key: Column, bits: int, seed: int = 0, hashes: int = HASHES) -> list[Column]:
    """The bits of a key: its hash stepped by a second hash.  Each seed gives other bits."""
    first, step = F.xxhash64(F.lit(seed), key), F.xxhash64(key, F.lit(seed))
    return [F.pmod(F.shiftright(first, 1) + F.shiftright(step, 4) * k, F.lit(bits))
            for k in range(hashes)]


def with_bits(cells: DataFrame, bits: int) -> Column:
    """The filter of ``bits`` bits in which those named in ``cells.cell`` are set."""
    spark = cells.sparkSession
    number = F.shiftright("cell", 6).alias("number")
    one = F.expr("shiftleft(1L, int(cell & 63)) AS value")
    zeros = spark.range(bits // 64).select(F.col("id").alias("number"), F.lit(0).cast("long").alias("value"))
    numbers = cells.select(number, one).union(zeros).groupBy("number").agg(F.bit_or("value").alias("value"))
    chunks = numbers.groupBy(F.expr(f"number div {CHUNK}").alias("chunk")).agg(
        F.sort_array(F.collect_list(F.struct("number", "value"))).alias("values"))
    whole = chunks.agg(F.sort_array(F.collect_list(F.struct("chunk", F.col("values.value").alias("numbers")))).alias("chunks"))
    return checkpointed(whole.select(F.col("chunks.numbers").alias("filter"))).scalar()


def may_contain(chunks: Column, key: Column, bits: int, seed: int = 0) -> Column:
    """Whether all bits of ``key`` are set."""
    found = F.lit(True)
    for cell in places(key, bits, seed):
        number = F.shiftright(cell, 6)
        chunk = F.get(chunks, F.shiftright(number, 10).cast("int"))
        value = F.get(chunk, number.bitwiseAND(CHUNK - 1).cast("int"))
        found &= F.getbit(value, cell.bitwiseAND(63).cast("int")) == 1
    return found
