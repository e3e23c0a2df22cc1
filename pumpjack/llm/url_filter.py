"""Allow and block lists of URLs, looked up in cascades of Bloom filters without joins.

The first filter of a cascade holds the listed keys, the second the keys of the corpus that
the first wrongly lets through, the third the listed keys that the second wrongly takes out,
and so on until no key is left.  As the corpus's complete set of keys is known, the answer is
exact for each of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumpjack.llm import bloom
from pumpjack.llm.exact_dedup import LOWER, UPPER
from pumpjack.llm.stored import checkpointed, small_table

Level = tuple[Column, int]


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[Level]:
    """Filters that tell the keys in ``listed`` from all others in ``universe``.

    Both have a column ``key`` without nulls or repeats.  Each level has enough bits that about as
    many other keys pass as it holds, so a huge corpus doesn't make the next one large.  A filter has
    2^28 bits at most; with up to some 50 million listed keys the levels still shrink to nothing.
    """
    inside, outside, levels = listed, universe.join(listed, "key", "left_anti"), []
    count, others = listed.count(), universe.count()
    while True:
        seed = len(levels)
        if not count:
            return levels
        bits = bloom.filter_size(count, bits_per_key=max(16, round(bloom.HASHES * (others / count) ** (1 / bloom.HASHES))))
        cells = inside.select(F.explode(F.array(*bloom.places(F.col("key"), bits, seed))).alias("cell"))
        levels.append((bloom.with_bits(cells, bits), bits))
        passed = checkpointed(outside.where(bloom.may_contain(levels[-1][0], F.col("key"), bits, seed)))
        inside, outside, count, others = passed, inside, passed.count(), count


def is_listed(levels: list[Level], key: Column) -> Column:
    """Whether a key of the universe is listed."""
    found = F.lit(False)
    for seed, (chunks, bits) in reversed(list(enumerate(levels))):
        found = bloom.may_contain(chunks, key, bits, seed) & ~found
    return found


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z lower-cased, and the path; both are empty without ``://`` or a URL."""
    pattern = "://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, k), F.lit("")) for k in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def candidate_keys(host: Column, path: Column, path_lengths: list[int]) -> Column:
    """Every rule of the given path lengths that would fit: a domain of the host, then a path."""
    labels = F.split(host, "[.]")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    starts = F.transform(F.filter(F.array(*map(F.lit, path_lengths)), lambda n: n <= F.length(path)),
                         lambda n: F.substring(path, F.lit(1), n))
    return F.flatten(F.transform(domains, lambda domain: F.transform(
        starts, lambda start: F.concat(domain, start))))


def judge(pages: DataFrame, rules: dict[str, str], url_column: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to ``pages``.

    ``rules`` maps a domain and a start of a path, like ``example.com/en/``, to a verdict.  A
    rule fits the domain with its subdomains.  The longest that fits decides, of equally long
    ones that with the longer domain.  A URL on no list is allowed, and so is a null one or
    one without a host.  Columns of ``pages`` with the same names are replaced.
    """
    spark = pages.sparkSession
    host, path = host_and_path(F.col(url_column))
    lengths = sorted({len(rule) - rule.index("/") for rule in rules})
    if not lengths:
        return pages.withColumns({"host": host, "path": path, "rule": F.lit(None).cast("string"),
                                  "verdict": F.lit("allow")})
    split = pages.withColumns({"_host": host, "_path": path})
    keys = candidate_keys(F.col("_host"), F.col("_path"), lengths)
    universe = checkpointed(split.select("_host", "_path").distinct().select(
        F.explode(keys).alias("key")).distinct())
    cascades = {verdict: build_cascade(small_table(
        spark, [(rule,) for rule, own in rules.items() if own == verdict], "key string"), universe)
        for verdict in sorted(set(rules.values()))}

    def fitting(filters: Column, verdict: str) -> Column:
        """The rules with this verdict among the keys, the deciding one being the largest."""
        levels = [(filters[f"{verdict}{k}"], bits) for k, (_, bits) in enumerate(cascades[verdict])]
        return F.transform(F.filter(keys, lambda key: is_listed(levels, key)), lambda key: F.struct(
            F.length(key).alias("length"), F.instr(key, "/").alias("domain"), key.alias("rule"),
            F.lit(verdict).alias("verdict")))

    # The filters go through a lambda's argument, so that no row holds a copy of them.
    split = split.withColumn("_filters", F.array(F.struct(*[
        chunks.alias(f"{verdict}{k}") for verdict, levels in cascades.items()
        for k, (chunks, _) in enumerate(levels)])))
    best = F.array_max(F.flatten(F.transform("_filters", lambda filters: F.concat(*[
        fitting(filters, verdict) for verdict in cascades]))))
    return (split.withColumn("_best", best).withColumns({
        "host": F.col("_host"), "path": F.col("_path"), "rule": F.col("_best.rule"),
        "verdict": F.coalesce("_best.verdict", F.lit("allow"))}).drop("_host", "_path", "_best", "_filters"))
