"""Exact duplicates: two passes of Bloom filters find the hashes that may repeat, and only those rows shuffle.

The first filter is spread over the cluster: each hash sets one of its many bits, and bits set
more than once are noted.  The second holds only those, is small and goes to every task.  A
text that occurs once passes both only by chance.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumpjack.llm import bloom
from pumpjack.llm.stored import checkpointed, stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# The most bits of a filter that a task holds (32 MB); what needs more is dealt to several filters.
MOST_BITS = 1 << 28
# Groups with over one row in this many are joined without a shuffle; there can't be more of them.
LARGE_GROUPS = 10_000
PART, LOOKUP = "_part", "_lookup"


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with A-Z lower-cased; null counts as empty."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), 256)


class Repeats(NamedTuple):
    """Which digests may occur more than once: the size of the first filter, and the second one
    in parts, each for its share of the first one's cells."""

    cells: int
    filters: list[Column]
    bits: int

    def cell(self, digest: Column) -> Column:
        return bloom.places(digest, self.cells, hashes=1)[0]

    def with_part(self, rows: DataFrame, digest: str) -> DataFrame:
        """``rows`` with the part of the filter that knows their digest."""
        return rows.withColumn(PART, F.pmod(self.cell(F.col(digest)), F.lit(len(self.filters))).cast("int"))

    def pick(self, rows: DataFrame, digest: str, repeated: bool) -> DataFrame:
        """The ``rows``, with their part, whose digest may repeat, or those whose digest can't."""
        picked = []
        for part, chunks in enumerate(self.filters):
            # Through a lambda's argument the cell is computed once, not for each bit looked up.
            found = F.exists(LOOKUP, lambda x: bloom.may_contain(x["filter"], x["cell"], self.bits))
            own = rows.where(F.col(PART) == part) if len(self.filters) > 1 else rows
            picked.append(own.withColumn(LOOKUP, F.array(F.struct(
                self.cell(F.col(digest)).alias("cell"), chunks.alias("filter")))).where(found if repeated else ~found))
        return reduce(DataFrame.union, picked).drop(LOOKUP, PART)


def may_repeat(digests: DataFrame, most_bits: int = MOST_BITS) -> Repeats:
    """Find the digests that may occur more than once.

    Of each row only the number of a cell is shuffled.  About one unique text in 256 shares its
    cell with another; all repeated ones do.  No filter has over ``most_bits`` bits.
    """
    cells = bloom.filter_size(digests.count(), bits_per_key=256, most=1 << 60)
    cell = bloom.places(F.col("text_sha256"), cells, hashes=1)[0]
    repeated = checkpointed(digests.select(cell.alias("repeated")).groupBy("repeated")
                            .agg(F.count("*").alias("n")).where("n > 1").select("repeated"))
    keys = repeated.count()
    parts = max(1, -(-16 * keys // most_bits))
    bits = bloom.filter_size(-(-keys // parts), most=most_bits)
    filters = [bloom.with_bits(repeated.where(F.pmod("repeated", F.lit(parts)) == part).select(
        F.explode(F.array(*bloom.places(F.col("repeated"), bits))).alias("cell")), bits) for part in range(parts)]
    return Repeats(cells, filters, bits)


def duplicate_groups(digests: DataFrame, id_column: str = "doc_id", most_bits: int = MOST_BITS) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to rows with an id and ``text_sha256``.

    Of equal texts the largest id stays.  Rows that share an id and a text share their
    verdict.  A group whose ids are all null keeps its null id.  An empty table gives an empty one.
    """
    repeats = may_repeat(digests, most_bits)
    parted = repeats.with_part(digests, "text_sha256")
    single = repeats.pick(parted, "text_sha256", repeated=False).select(
        id_column, F.col(id_column).alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256")
    several = repeats.pick(parted, "text_sha256", repeated=True)
    groups = checkpointed(several.groupBy("text_sha256").agg(F.max(id_column).alias("keep_id"),
                                                             F.count("*").alias("group_size")))
    is_large = F.col("group_size") * LARGE_GROUPS > digests.count()
    large = F.broadcast(groups.where(is_large))
    joined = several.join(large, "text_sha256").union(
        several.join(large, "text_sha256", "left_anti").join(groups.where(~is_large), "text_sha256"))
    return single.union(joined.select(
        id_column, "keep_id", "group_size", F.col(id_column).eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256"))


def digests(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id and ``text_sha256`` of every row, computed once."""
    return checkpointed(docs.select(id_column, text_digest(F.col(text_column)).alias("text_sha256")))


def drop_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    most_bits: int = MOST_BITS) -> DataFrame:
    """``docs`` with one row of each text, that of the largest id; all columns stay.

    Rows whose text can't repeat pass straight through.  The others are shuffled and joined to
    the ids that stay; of large groups, all other copies go before that.  Of rows that share both
    id and text any one stays.
    """
    known = digests(docs, id_column, text_column)
    repeats = may_repeat(known, most_bits)
    kept_id, large_id, digest = "_kept_id", "_large_id", "_kept_digest"
    kept = checkpointed(
        repeats.pick(repeats.with_part(known, "text_sha256"), "text_sha256", repeated=True)
        .groupBy(F.col("text_sha256").alias(digest)).agg(F.max(id_column).alias(kept_id), F.count("*").alias("_size")))
    large = kept.where(F.col("_size") * LARGE_GROUPS > known.count()).select(digest, F.col(kept_id).alias(large_id))
    parted = repeats.with_part(docs.withColumn(digest, text_digest(F.col(text_column))), digest)
    if len(repeats.filters) > 1:  # each part is then read by itself
        parted = stored(parted, "documents-by-digest", by=[PART])
    several = (repeats.pick(parted, digest, repeated=True).join(F.broadcast(large), digest, "left")
               .where(F.col(large_id).isNull() | (F.col(id_column) == F.col(large_id)))
               .join(kept, digest).where(F.col(id_column).eqNullSafe(F.col(kept_id))).dropDuplicates([digest]))
    return repeats.pick(parted, digest, repeated=False).select(docs.columns).union(several.select(docs.columns))
