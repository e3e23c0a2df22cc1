"""Find secrets in texts: three fixed patterns, and strings that look random.

Two Markov models over pairs of characters, one of random strings and one of ordinary
identifiers, are compared by the logarithm of their likelihood ratio.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumpjack.llm.stored import checkpointed

# Kind of secret: pattern, the group that holds the secret, and its least length.
RULES = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               2, 6),
    "access": ("AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": ("[0-9a-f]{24,}", 0, 24),
}
RANDOM = "random"
KINDS = [*RULES, RANDOM]

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
IDENTIFIER = "[A-Za-z0-9+/_-]{16,}"
SIZE = len(ALPHABET)

SPANS = "array<struct<start:int,end:int,value:string>>"
CHUNK = 256  # matches gathered at once


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """All matches from left to right: an array of (start, end, value) with ``value`` the group.

    Positions count characters, ``end`` is exclusive.  They follow from the lengths of the
    matches and of the pieces between them.
    """
    regex = F.lit(pattern)
    pieces = F.transform(F.split(text, pattern, -1), F.length)
    found = F.arrays_zip(pieces.alias("gap"), F.regexp_extract_all(text, regex, F.lit(0)).alias("whole"),
                         F.regexp_extract_all(text, regex, F.lit(group)).alias("value"))
    none = F.array().cast(SPANS)

    def add(state: Column, item: Column) -> Column:
        start = state["at"] + item["gap"]
        end = start + F.length(item["whole"])
        span = F.struct(start.alias("start"), end.alias("end"), item["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    def add_chunk(found: Column, state: Column, number: Column) -> Column:
        chunk = F.aggregate(F.slice(found, number * CHUNK + 1, CHUNK),
                            F.struct(state["at"].alias("at"), none.alias("spans")), add)
        return F.transform(F.array(chunk), lambda done: F.struct(done["at"].alias("at"), F.concat(
            state["chunks"], F.array(done["spans"])).alias("chunks")))[0]

    # An array is copied whenever it grows, so spans are gathered in chunks.  The matches go through a
    # lambda's argument, so that they are found once.
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("chunks"))
    spans = F.transform(F.array(F.filter(found, lambda x: x["whole"].isNotNull())), lambda found: F.aggregate(
        F.sequence(F.lit(0), F.floor(F.greatest(F.size(found) - 1, F.lit(0)) / CHUNK).cast("int")), begin,
        lambda state, number: add_chunk(found, state, number), lambda state: F.flatten(state["chunks"])))[0]
    return F.when(text.rlike(pattern), spans).otherwise(none)


def rule_spans(text: Column) -> Column:
    """What the fixed patterns find: an array of (start, kind number, end, value), in order."""
    def of_kind(number: int, pattern: str, group: int, least: int) -> Column:
        long_enough = F.filter(matches(text, pattern, group), lambda x: F.length(x["value"]) >= least)
        return F.transform(long_enough, lambda x: _span(x, number))

    return F.array_sort(F.concat(*[of_kind(k, *rule) for k, rule in enumerate(RULES.values())]))


def _span(match: Column, kind: int) -> Column:
    return F.struct(match["start"].alias("start"), F.lit(kind).alias("kind"), match["end"].alias("end"),
                    match["value"].alias("value"))


def pairs(value: Column) -> Column:
    """The pairs of neighbouring characters, as numbers from 0 to ``SIZE`` squared."""
    places = F.transform(F.split(value, "(?!^)(?!$)"), lambda x: F.instr(F.lit(ALPHABET), x) - 1)
    count = F.length(value) - 1
    return F.zip_with(F.slice(places, 1, count), F.slice(places, 2, count), lambda a, b: a * SIZE + b)


def fit(samples: DataFrame, prior: float = 0.1) -> list[float]:
    """The log likelihood ratio of every pair: random strings against ordinary identifiers.

    ``samples`` has strings over ``ALPHABET`` as ``value`` and whether each is ``random``.
    ``prior`` is added to the count of every pair.
    """
    seen = samples.where(F.length("value") > 1).select("random", F.explode(pairs(F.col("value"))).alias("pair"))
    counts = seen.groupBy("pair").agg(F.count_if("random").alias("yes"), F.count_if(~F.col("random")).alias("no"))
    grid = (samples.sparkSession.range(SIZE * SIZE).withColumnRenamed("id", "pair")
            .join(counts, "pair", "left").na.fill(0).withColumn("first", F.expr(f"pair div {SIZE}")))
    totals = grid.groupBy("first").agg(F.sum("yes").alias("all_yes"), F.sum("no").alias("all_no"))
    share = lambda n, total: (F.col(n) + prior) / (F.col(total) + prior * SIZE)
    ratio = F.log(share("yes", "all_yes") / share("no", "all_no"))
    return [row[0] for row in grid.join(totals, "first").orderBy("pair").select(ratio).collect()]


def scan(docs: DataFrame, samples: DataFrame | None = None, least_ratio: float = -2.0,
         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row (id, spans) per row of ``docs``; a span is (start, kind, end, value), in order.

    ``kind`` counts in ``KINDS``.  Spans of the kind ``random`` are identifiers of 16 or more
    characters, outside all other spans, whose log likelihood ratio is ``least_ratio`` or more.
    The default lies just above the scores of ordinary identifiers, long numbers among them.
    The models are trained from ``samples`` (see ``fit``); without them, from the corpus:
    secrets that the patterns find are random, all other identifiers ordinary.  Null and empty
    texts have no spans, and an empty table gives an empty result.  Texts of any length are read whole,
    in time in proportion to their length.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    found = docs.select(F.col(id_column).alias("id"), rule_spans(text).alias("fixed"),
                        matches(text, IDENTIFIER).alias("other"))
    outside = F.filter("other", lambda x: ~F.exists("fixed", lambda y: (
        y["start"] < x["end"]) & (x["start"] < y["end"])))
    found = checkpointed(found.select("id", "fixed", outside.alias("other")))
    if samples is None:
        known = found.select(F.explode("fixed.value").alias("value"), F.lit(True).alias("random"))
        samples = known.where(~F.col("value").rlike("[.=]")).union(
            found.select(F.explode("other.value"), F.lit(False)))
    ratios = F.lit(fit(samples))
    ratio = lambda value: F.aggregate(pairs(value), F.lit(0.0), lambda total, k: total + F.get(ratios, k))
    random = F.transform(F.filter("other", lambda x: ratio(x["value"]) >= least_ratio),
                         lambda x: _span(x, KINDS.index(RANDOM)))
    return found.select(F.col("id").alias(id_column), F.array_sort(F.concat("fixed", random)).alias("spans"))
