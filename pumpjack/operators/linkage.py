"""Record linkage: matching free-text variable names to the catalog.

The catalog is dealt into blocks of bounded size, each gathered into one array.  Every distinct
name meets every block once and scores its entries with array functions inside that row, which
keeps only the best few; the best of all blocks are then compared.  No pair rows are made, and a
catalog of any size gives the same matches.  Names that equal an entry are matched by a plain join
first, and an entry whose words and length rule a match out is never compared letter by letter.

Similarity is ``1 - levenshtein(a, b) / max(len a, len b)`` on lower-cased text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumpjack.config import CASCADE_MIN_SIMILARITY, MATCH_MIN_SCORE, MATCH_WEIGHTS

# Catalog entries in a block, about.
BLOCK_ROWS = 5_000
# Copies of every block, over which the names are spread.
COPIES = 16


def similarity(a: Column, b: Column) -> Column:
    a, b = F.lower(F.coalesce(a, F.lit(""))), F.lower(F.coalesce(b, F.lit("")))
    longest = F.greatest(F.length(a), F.length(b))
    return F.when(longest == 0, F.lit(0.0)).otherwise(
        1 - F.levenshtein(a, b).cast("double") / longest)


def most_similar(length_a: Column, length_b: Column) -> Column:
    """The largest similarity that texts of these lengths can have: every missing letter is an edit."""
    return F.coalesce(F.try_divide(F.least(length_a, length_b), F.greatest(length_a, length_b)), F.lit(0.0))


def text_length(text: Column) -> Column:
    return F.length(F.lower(F.coalesce(text, F.lit(""))))


def words(text: Column) -> Column:
    plain = F.translate(F.lower(F.coalesce(text, F.lit(""))), "áéíóúüñ", "aeiouun")
    return F.array_distinct(F.filter(F.split(plain, r"[^a-z0-9]+"),
                                     lambda w: w != ""))


def _with_blocks(names: DataFrame, catalog: DataFrame, fields: list[str], block_rows: int) -> DataFrame:
    """Every row of ``names`` with each block of the catalog as the array ``cat``."""
    blocks = max(1, -(-catalog.count() // block_rows))
    dealt = (catalog.groupBy(F.pmod(F.xxhash64(*fields), F.lit(blocks)).alias("block"))
             .agg(F.collect_list(F.struct(*fields)).alias("cat"))
             .withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1)))))
    return (names.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
            .withColumn("copy", F.pmod(F.xxhash64("name"), F.lit(COPIES)).cast("int"))
            .join(dealt, ["block", "copy"]))


def _to_all(names: DataFrame, best: DataFrame) -> DataFrame:
    """``names`` with the match of their text, if it has one."""
    best = best.withColumnRenamed("name", "_name")
    return names.join(best, F.col("name").eqNullSafe(F.col("_name")), "left")


def match_weighted(names: DataFrame, catalog: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Best catalog match of each name (``name_id``, ``name``) with two alternates.

    ``catalog`` has ``cat_name`` and ``description``.  Score = 0.5 x shared words /
    larger word set + 0.35 x similarity to the description + 0.15 x similarity to the
    catalog name.  Only scores above 0.25 count; ties go to the smaller catalog name.
    Names without a match stay, with NULLs.
    """
    w_words, w_desc, w_name = MATCH_WEIGHTS
    entries = catalog.withColumns({
        "cat_words": words(F.col("cat_name")), "cat_length": text_length(F.col("cat_name")),
        "text_length": text_length(F.col("description"))})
    texts = names.select("name").distinct().withColumns({
        "name_words": words(F.col("name")), "name_length": text_length(F.col("name"))})
    j = _with_blocks(texts, entries, ["cat_name", "description", "cat_words", "cat_length", "text_length"], block_rows)

    def hopeful(c):
        """Without a common word, only similar texts can score enough."""
        most = (w_desc * most_similar(F.col("name_length"), c["text_length"])
                + w_name * most_similar(F.col("name_length"), c["cat_length"]))
        return (most > MATCH_MIN_SCORE) | F.arrays_overlap("name_words", c["cat_words"])

    def score(c):
        shared = F.size(F.array_intersect(F.col("name_words"), c["cat_words"]))
        larger = F.greatest(F.size(F.col("name_words")), F.size(c["cat_words"]))
        word_score = F.when(larger > 0, shared / larger).otherwise(F.lit(0.0))
        total = (w_words * word_score + w_desc * similarity(F.col("name"), c["description"])
                 + w_name * similarity(F.col("name"), c["cat_name"]))
        return F.struct(F.round(total, 6).alias("score"), c["cat_name"].alias("match"))

    scored = F.filter(F.transform(F.filter("cat", hopeful), score), lambda s: s["score"] > MATCH_MIN_SCORE)

    def first_three(found: Column) -> Column:
        return F.slice(F.array_sort(found, lambda a, b: F.when(a["score"] > b["score"], -1)
                                    .when(a["score"] < b["score"], 1)
                                    .when(a["match"] < b["match"], -1)
                                    .when(a["match"] > b["match"], 1).otherwise(0)), 1, 3)

    best = (j.select("name", first_three(scored).alias("ranked")).groupBy("name")
            .agg(F.flatten(F.collect_list("ranked")).alias("ranked"))
            .select("name", first_three(F.col("ranked")).alias("ranked")))
    pick = [F.get(F.col("ranked"), i) for i in range(3)]
    return _to_all(names, best).select(
        "name_id", "name", pick[0]["match"].alias("match"), pick[0]["score"].alias("score"),
        pick[1]["match"].alias("alternate_1"), pick[2]["match"].alias("alternate_2"))


# Cascade tiers, tried in order: (tier name, catalog field, kind).
CASCADE_TIERS = [
    ("exact_tag", "tag", "exact"), ("exact_column", "column_name", "exact"),
    ("exact_name", "cat_name", "exact"), ("contains_tag", "tag", "contains"),
    ("contains_column", "column_name", "contains"), ("similar_tag", "tag", "similar"),
    ("similar_column", "column_name", "similar"), ("similar_name", "cat_name", "similar"),
]


def _tier_hit(field: str, kind: str):
    def hit(c):
        value = F.lower(F.trim(c[field]))
        if kind == "contains":
            return (F.length("key") > 0) & value.contains(F.col("key"))
        near = most_similar(text_length(F.col("key")), text_length(value)) >= CASCADE_MIN_SIMILARITY
        return near & (similarity(F.col("key"), value) >= CASCADE_MIN_SIMILARITY)
    return hit


def _tier_row(rank: int, tier: str, field: str):
    def row(c):
        return F.struct(F.lit(rank).alias("rank"), F.lit(tier).alias("tier"),
                        (-similarity(F.col("key"), c[field])).alias("neg_sim"),
                        c["column_name"].alias("column_name"), c["tag"].alias("tag"))
    return row


def match_cascade(names: DataFrame, catalog: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Match each name (``name_id``, ``name``) to a catalog entry (``tag``,
    ``column_name``, ``cat_name``) through eight tiers from exact to similar; the first
    tier with a hit wins (a ``contains`` tier
    asks for entries that hold the whole name), and within a tier the best similarity, then the smaller
    column name.  Names with no hit stay, with NULLs."""
    texts = names.select("name").distinct().withColumn("key", F.lower(F.trim(F.col("name"))))
    ranked = [*enumerate(CASCADE_TIERS, start=1)]
    entry = F.struct("tag", "column_name", "cat_name")
    equal = reduce(DataFrame.union, [
        catalog.withColumn("key", F.lower(F.trim(F.col(field)))).select("key", _tier_row(rank, tier, field)(entry).alias("best"))
        for rank, (tier, field, kind) in ranked if kind == "exact"])
    exact = texts.join(equal.groupBy("key").agg(F.min("best").alias("best")), "key").select("name", "best")
    # Only names that equal no entry meet the whole catalog.
    others = texts.where(F.col("name").isNotNull()).join(exact, "name", "left_anti")
    j = _with_blocks(others, catalog, ["tag", "column_name", "cat_name"], block_rows)
    cands = [F.transform(F.filter("cat", _tier_hit(field, kind)), _tier_row(rank, tier, field))
             for rank, (tier, field, kind) in ranked if kind != "exact"]
    best = (j.select("name", F.array_min(F.flatten(F.array(*cands))).alias("best"))
            .groupBy("name").agg(F.min("best").alias("best"))).union(exact)
    return _to_all(names, best).select(
        "name_id", "name", *[F.col(f"best.{c}").alias(c) for c in ("tier", "column_name", "tag")])
