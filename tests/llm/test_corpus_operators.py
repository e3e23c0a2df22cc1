"""Corpus operators against brute-force versions, on rows built here.

All texts, secrets among them, are made up for the tests.
"""

import hashlib
import itertools
import json
import math
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from pumpjack.llm import (decontaminate, exact_dedup, flat, language_id, language_model, mixing,
                          quality, secret_scan, simhash, token_counts, url_filter)
from pumpjack.llm.components import connected_components

ODD_TEXTS = [None, "", "   ", "One", "one", "ONE", "a b", "a b", "É é", "é É", "x" * 5000,
             "the same words over and over " * 40, "the same words over and over " * 40 + "end"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Odd texts with repeated rows, a null id, and columns named like those of the operators."""
    rows = [(k, text) for k, text in enumerate(ODD_TEXTS)] + [(3, "One"), (None, "a b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    names = ("id", "n", "key", "kept", "host", "path", "fingerprint", "block", "text_sha256", "lang", "source")
    return docs.withColumns({name: F.lit("x") for name in names}).repartition(3)


@pytest.fixture(scope="module")
def no_docs(odd_docs):
    return odd_docs.where("false")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def fingerprint(text, size=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
    if not words:
        return 0
    shingles = [" ".join(words[k:k + size]) for k in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(nodes, linked):
    label = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_fingerprints_equal_their_definition():
    found = simhash.text_fingerprints(pa.array(ODD_TEXTS), 3)
    assert [int(x) for x in found] == [fingerprint(text) for text in ODD_TEXTS]


@pytest.mark.parametrize("paired_at_most", [1, 64])
def test_links_reach_all_similar_fingerprints(spark, paired_at_most):
    rng = np.random.default_rng(7)
    centres = rng.integers(0, 1 << 63, 12)
    prints = {int(c) ^ sum(1 << int(b) for b in rng.integers(0, 63, rng.integers(0, 4)))
              for c in centres for _ in range(25)}
    prints = {value: k for k, value in enumerate(sorted(prints))}
    table = spark.createDataFrame(list(prints.items()), "fingerprint long, node long")
    links = simhash.similar_links(table, 2, paired_at_most)
    found = {row.node: row.component for row in connected_components(links).collect()}
    near = [(prints[a], prints[b]) for a, b in itertools.combinations(prints, 2) if (a ^ b).bit_count() <= 2]
    want = smallest_reachable(prints.values(), near)
    assert {node: found.get(node, node) for node in want} == want


def test_components_of_long_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {row.node: row.component for row in found} == {
        **{k: 0 for k in range(41)}, **{k: 100 for k in range(100, 160)}}


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    found = simhash.near_duplicates(odd_docs).collect()
    assert len(found) == odd_docs.count()
    groups = {row.doc_id: row.component_id for row in found}
    assert groups[0] == groups[1] == groups[2] == 0 and groups[6] == groups[7] == groups[None] == 6
    assert simhash.near_duplicates(no_docs).count() == 0


@pytest.mark.parametrize("ids, want", [((5, 9, 7), [5, 5, 5]), ((5, None, 7), [5, 5, 5]), ((3, 3, 7), [3, 3, 3])])
def test_chains_through_any_id_are_one_component(spark, monkeypatch, ids, want):
    # Fingerprints in a chain, each two bits from the next, and one far from all that shares an id.
    prints = [(ids[0], 0b0), (ids[1], 0b11), (ids[2], 0b1111), (ids[0], -1)]
    monkeypatch.setattr(simhash, "fingerprints", lambda docs, *args: docs)
    table = spark.createDataFrame(prints, "doc_id long, fingerprint long")
    found = {row.fingerprint: row.component_id for row in simhash.near_duplicates(table).collect()}
    assert found == {0b0: want[0], 0b11: want[1], 0b1111: want[2], -1: ids[0]}


@pytest.mark.parametrize("most_bits", [exact_dedup.MOST_BITS, 64])
def test_exact_duplicates(odd_docs, no_docs, most_bits):
    """With few bits to a filter, several filters share the work and give the same result."""
    odd_docs = odd_docs.union(odd_docs.withColumn("text", F.concat("text", F.lit("!"))))
    assert len(exact_dedup.may_repeat(exact_dedup.digests(odd_docs), most_bits).filters) == (2 if most_bits == 64 else 1)
    found = exact_dedup.duplicate_groups(exact_dedup.digests(odd_docs), most_bits=most_bits).collect()
    groups = {}
    for row in odd_docs.collect():
        groups.setdefault(lowered(row.text), []).append(row.doc_id)
    want = Counter()
    for text, ids in groups.items():
        keep = max((x for x in ids if x is not None), default=None)
        for own in ids:
            want[own, keep, len(ids), own == keep, hashlib.sha256(text.encode()).hexdigest()] += 1
    assert Counter(map(tuple, found)) == want
    kept = exact_dedup.drop_duplicates(odd_docs, most_bits=most_bits)
    assert kept.columns == odd_docs.columns
    assert sorted(lowered(row.text) for row in kept.collect()) == sorted(groups)
    assert exact_dedup.drop_duplicates(no_docs).count() == 0


def test_few_unique_texts_count_as_repeated(spark):
    """One text makes up a third of the rows; however small the filters, few others are taken for repeated."""
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, F.col("id")).cast("string").alias("text"))
    known = exact_dedup.digests(docs)
    for most_bits in (exact_dedup.MOST_BITS, 256):
        repeats = exact_dedup.may_repeat(known, most_bits)
        assert 10_000 <= repeats.pick(repeats.with_part(known, "text_sha256"), "text_sha256", repeated=True).count() < 10_500
    sizes = exact_dedup.duplicate_groups(known).groupBy("keep_id", "group_size").count().where("group_size > 1").collect()
    assert [tuple(row) for row in sizes] == [(29_997, 10_000, 10_000)]
    assert exact_dedup.drop_duplicates(docs).count() == 20_001


def test_contamination(spark, odd_docs, no_docs):
    words = [f"w{k}" for k in range(40)]
    items = [(1, " ".join(words[:20])), (2, "Short item"), (3, None), (4, ""), (10, " ".join(words[10:30]))]
    texts = [" ".join(words[:12]), "x, " + " ".join(words[3:25]), " ".join(words[5:18]) + " y" * 300,
             "a short ITEM; short item", " ".join(["short"] * 50), None, "item short"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.contamination(docs, benchmark).collect()
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    for row in found:
        own, hit, named = pattern.findall(lowered(texts[row.doc_id])), set(), set()
        for item, text in items:
            terms = pattern.findall(lowered(text))
            size = min(13, len(terms))
            windows = {tuple(terms[k:k + size]) for k in range(len(terms) - size + 1)} if size else set()
            for k in range(len(own) - size + 1):
                if tuple(own[k:k + size]) in windows:
                    hit.update(range(k, k + size))
                    named.add(str(item))
        assert (row.n_words, row.n_hit, row["items"]) == (len(own), len(hit), sorted(named))
        assert row.contaminated == (bool(hit) and 20 * len(hit) >= len(own))
    assert decontaminate.contamination(odd_docs, benchmark.where("false")).where("contaminated").count() == 0
    assert decontaminate.contamination(no_docs, benchmark).count() == 0


def test_proximity_search():
    shard = "a x b c d a b c".split()
    codes = {term: np.uint64(k) for k, term in enumerate("abcdx")}
    own = np.array([codes[t] for t in shard])
    order = np.argsort(own, kind="stable")
    terms, begin = np.unique(own[order], return_index=True)
    phrases = decontaminate.Phrases(np.array([codes[t] for t in "abc"]), np.array([0]), np.array([3]), np.array([0]))
    exact = decontaminate.search(terms, np.append(begin, len(own)), order, phrases)
    near = decontaminate.search(terms, np.append(begin, len(own)), order, phrases, slop=1)
    assert exact[1].tolist() == [5] and sorted(near[1].tolist()) == [0, 5]


def test_secret_spans(spark, no_docs):
    texts = ["password=hunter2x, Token : 'abc' é api_key=\"A1b2C3\" AKIA" + "Z9" * 8, None, "",
             "passwd=token: abcdefgh", "AKIA123 " + "0af3" * 6 + " " + "0af3" * 5,
             "key qZ7Kx0vB3nW9tY2mR8sL and internationalization_of_everything"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rng = np.random.default_rng(1)
    letters = list(secret_scan.ALPHABET[:62])
    samples = [("".join(rng.choice(letters, 24)), True) for _ in range(3000)] + [
        (word, False) for word in ["internationalization", "of_everything", "configuration_value"] * 50]
    samples = spark.createDataFrame(samples, "value string, random boolean")
    found = {row.doc_id: [(secret_scan.KINDS[x.kind], texts[row.doc_id][x.start:x.end]) for x in row.spans]
             for row in secret_scan.scan(docs, samples).collect()}
    assert found == {
        0: [("assign", "password=hunter2x"), ("assign", 'api_key="A1b2C3'), ("access", "AKIA" + "Z9" * 8)],
        1: [], 2: [], 3: [], 4: [("hex", "0af3" * 6), ("random", "0af3" * 5)], 5: [("random", "qZ7Kx0vB3nW9tY2mR8sL")]}
    assert secret_scan.scan(no_docs).count() == 0


def test_places_of_many_secrets_in_one_text(spark):
    text = "".join(f"é{'x' * (k % 7)} token={k:06d} AKIA{'B' * (k % 20)} " for k in range(1500)) + "z" * 100_000
    found = secret_scan.scan(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().spans
    for kind, pattern in enumerate((r"token=\d{6}", "AKIAB{16,}")):
        assert [(x.start, x.end) for x in found if x.kind == kind] == [m.span() for m in re.finditer(pattern, text)]


def test_short_random_secrets(spark):
    rng = np.random.default_rng(2)
    letters = list(secret_scan.ALPHABET[:62])
    samples = [("".join(rng.choice(letters, 24)), True) for _ in range(1000)] + [
        (word, False) for word in ["internationalization", "of_everything", "configuration_value"] * 50]
    secrets = ["".join(rng.choice(letters, 16)) for _ in range(300)]
    docs = spark.createDataFrame([(k, text) for k, text in enumerate([*secrets, "configuration_of_everything"])],
                                 "doc_id long, text string")
    found = secret_scan.scan(docs, spark.createDataFrame(samples, "value string, random boolean"))
    found = {row.doc_id for row in found.where("size(spans) > 0").collect()}
    assert len(found) >= 297 and len(secrets) not in found


def test_url_rules(spark, odd_docs):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}
    urls = ["http://example.com/en/1", "https://WWW.Example.com/en/", "http://a.example.com/fr?x", "http://b.com",
            "http://notexample.com/en/", "x.net/es/", "ftp://x.net/es/#a", "http://x.net/es", None, "", "://", "http:///en/"]
    pages = spark.createDataFrame([(k, url, "old") for k, url in enumerate(urls)], "page_id int, url string, host string")
    found = [tuple(row) for row in url_filter.judge(pages, rules).orderBy("page_id").select("rule", "verdict").collect()]
    assert found == [("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("com/", "allow"), (None, "allow"),
                     ("com/", "allow"), (None, "allow"), ("net/es/", "block")] + [(None, "allow")] * 5
    assert url_filter.judge(pages, {}).where("verdict = 'allow'").count() == len(urls)
    assert url_filter.judge(pages.where("false"), rules).count() == 0


def test_cascade_is_exact(spark):
    universe = spark.range(20000).select(F.col("id").cast("string").alias("key"))
    listed = universe.where("int(key) % 7 = 0")
    cascade = url_filter.build_cascade(listed, universe)
    assert len(cascade) > 1
    wrong = universe.where(url_filter.is_listed(cascade, F.col("key")) != (F.col("key").cast("int") % 7 == 0))
    assert wrong.count() == 0
    # The fewer keys are listed, the more bits each gets, and hardly any other passes.
    few = url_filter.build_cascade(universe.where("int(key) % 5000 = 0"), universe)
    assert few[0][1] >= 4 * 3 * (20000 / 4) ** (1 / 3) and len(few) <= 3


@pytest.mark.parametrize("weights", [
    {"a": 5.0, "b": 3.0, "c": 1.5, "d": 0.01}, {"a": 500_000 ** 0.5, **{f"s{k}": 50_000 ** 0.5 for k in range(20)}},
    {"a": 1.0, "b": 1e-12}, {"a": 1 / 3, "b": 2 / 3}])
def test_every_source_keeps_its_share(weights):
    total, blocks = sum(weights.values()), 4000
    slots = mixing.schedule({name: math.ceil(blocks * weight / total) + 1 for name, weight in weights.items()}, weights)
    assert len({slot for found in slots.values() for _, _, slot in found}) == sum(map(len, slots.values()))
    for name, found in slots.items():
        assert all(release <= slot < due for release, due, slot in found)
        share = weights[name] / total
        for k, (_, _, slot) in enumerate(found):  # before and after each of its blocks
            if slot < blocks:
                assert abs(k - share * slot) < 1 + 1e-6 and abs(k + 1 - share * (slot + 1)) < 1 + 1e-6


def test_mix_places_every_row(spark, odd_docs, no_docs):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "big").when(
        F.col("id") % 2 == 0, "small").alias("source"))
    found = mixing.interleave(docs, {"big": 1.0, "small": 2.0}, blocks=60, turn_rows=10, turn_blocks=7).toPandas()
    assert len(found) == 3000 and found["position"].isna().sum() == 500
    mixed = found.dropna().sort_values("position")
    assert mixed["position"].is_unique
    # Blocks have 50 rows, and no stretch from the start is a block away from its share.
    small = (mixed["source"] == "small").to_numpy().cumsum()[9:700:10]
    assert np.abs(small - np.arange(10, 701, 10) * 2 / 3).max() < 50
    assert mixing.interleave(odd_docs, mixing.natural_weights(odd_docs)).count() == odd_docs.count()
    assert mixing.interleave(no_docs, mixing.natural_weights(no_docs)).count() == 0


def test_tokens_of_long_runs():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = file.read()
    split, _ = token_counts._encodings(ranks)
    for blanks in (" " * 5000, "\n" * 3000, " \t\u00a0\u3000\r\n" * 900):
        for text in (blanks, f"one{blanks}two", f"{blanks}!", f"one {blanks}", f"a{blanks}\x1c{blanks}\nb{blanks}"):
            assert token_counts.count_tokens(text, ranks) == len(split.encode_ordinary(text))
    per_blank = token_counts.count_tokens(" " * 2000, ranks) / 2000
    assert token_counts.count_tokens(" " * 1_000_000 + "a", ranks) == pytest.approx(per_blank * 1_000_000, abs=2)
    assert token_counts.count_tokens("a" * 1_000_000, ranks) > 0


def test_token_histogram(spark, odd_docs, no_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = file.read()
    lengths = token_counts.encoded_lengths(odd_docs, ranks)
    own = [row.n_tokens for row in lengths.collect()]
    for row in token_counts.length_histogram(lengths, span=4).collect():
        limit = row.n_tokens
        assert (row.docs, row.docs_within, row.tokens_within, row.truncated_tokens) == (
            own.count(limit), sum(n <= limit for n in own), sum(n for n in own if n <= limit),
            sum(min(n, limit) for n in own))
        assert math.isclose(row.quantile, row.docs_within / len(own))
    assert token_counts.length_histogram(token_counts.encoded_lengths(no_docs, ranks)).count() == 0


def test_language_profiles(spark, sf01, odd_docs, no_docs):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").where("lang is not null and length(text) > 100")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    prototypes = language_id.fit(docs.where(~held_out))
    found = language_id.predict(docs.where(held_out), prototypes).join(docs.select("doc_id", "lang"), "doc_id")
    assert found.where("lang = lang_pred").count() > 0.95 * found.count()
    odd = {row.doc_id: row for row in language_id.predict(odd_docs, prototypes).collect()}
    assert odd[0].lang_pred == odd[2].lang_pred == "und" and 0 <= odd[11].score <= 1
    assert language_id.predict(odd_docs, {}).where("lang_pred <> 'und'").count() == 0
    assert language_id.predict(no_docs, language_id.fit(no_docs)).count() == 0


def weighted_chance(counts, depth=0, context=""):
    """The context-tree probability of all bits at one place, from (context, bit) counts."""
    zeros, ones = (sum(n for (c, b), n in counts.items() if c.endswith(context) and b == bit) for bit in (0, 1))
    own = math.exp(math.lgamma(zeros + .5) + math.lgamma(ones + .5) - math.lgamma(zeros + ones + 1)) / math.pi
    if depth == language_model.DEPTH:
        return own
    deeper = {c[len(c) - depth - 1:] for c, _ in counts if c.endswith(context)}
    return own / 2 + math.prod(weighted_chance(counts, depth + 1, c) for c in deeper) / 2


def test_context_trees_give_the_ratio_of_weighted_probabilities(spark):
    texts = ["abcabcabd" * 3, "bcabba"]
    docs = spark.createDataFrame([(k, text) for k, text in enumerate(texts)], "doc_id long, text string")
    found = language_model.score(docs.limit(1).union(docs.where("doc_id = 0").limit(0))).first()
    # Each bit's chance is the tree's probability with one more such bit over that without.
    whole = "\n" * language_model.DEPTH + texts[0] + "\0"
    seen = {}
    for k in range(language_model.DEPTH, len(whole)):
        for bit in range(8):
            before = (ord(whole[k]) | 256) >> (8 - bit)
            own = seen.setdefault(before, Counter())
            own[whole[k - language_model.DEPTH:k], ord(whole[k]) >> (7 - bit) & 1] += 1
    base = {before: weighted_chance(own) for before, own in seen.items()}
    total = 0.0
    for k in range(language_model.DEPTH, len(whole)):
        for bit in range(8):
            before = (ord(whole[k]) | 256) >> (8 - bit)
            more = seen[before] + Counter([(whole[k - language_model.DEPTH:k], ord(whole[k]) >> (7 - bit) & 1)])
            total += math.log10(weighted_chance(more) / base[before])
    assert math.isclose(found.score, total, rel_tol=1e-6)


def test_language_model_packs_no_row_larger_than_a_text(spark):
    docs = spark.sql("SELECT id, string(id % 7) || ' words' AS text, true AS train FROM range(0, 300, 1, 2)")
    packed = language_model.pack(docs)
    assert not [field.name for field in packed.schema if field.dataType.typeName() == "array"]
    assert packed.where("kind is null").count() == 300
    words = packed.where(packed.kind == language_model.WORD).groupBy("key").sum("n").collect()
    assert len(words) == 9 and sum(row[1] for row in words) == 900


def test_language_model_takes_whole_contexts_in_pieces():
    context, rest = np.divmod(np.arange(5000), 100)
    grams = (context << 24) + rest
    batches = pa.Table.from_arrays([pa.array(grams), pa.array(grams + 1)], ["key", "n"]).to_batches(70)
    pieces = list(language_model.whole_contexts(batches, 250))
    assert max(len(gram) for gram, _ in pieces) <= 400
    assert all(len(gram) % 100 == 0 for gram, _ in pieces)
    assert np.array_equal(np.concatenate([gram for gram, _ in pieces]), grams)
    assert np.array_equal(np.concatenate([count for _, count in pieces]), grams + 1)


def test_language_model_on_odd_rows(odd_docs, no_docs):
    found = language_model.score(odd_docs, train="doc_id < 9").collect()
    assert len(found) == odd_docs.count() and all(math.isfinite(x.score) and x.score < 0 for x in found)
    words = [re.findall(r"[^\x20\x09-\x0D]+", lowered(row.text)) + [None] for row in odd_docs.collect()
             if row.doc_id is not None and row.doc_id < 9]
    counts = Counter(itertools.chain(*words))
    mass = sum(counts.values()) + 0.1 * (len(counts) + 1)
    one = next(x for x in found if x.doc_id == 4)
    assert one.train_tokens == sum(counts.values())
    assert math.isclose(one.base_score, sum(math.log10((counts[w] + 0.1) / mass) for w in ("one", None)))
    assert language_model.score(no_docs).count() == 0


def test_quality_sample(spark, odd_docs, no_docs):
    rng = np.random.default_rng(3)
    words = ["".join(rng.choice(list("abcdefgh"), 5)) for _ in range(300)]
    rows = []
    for k in range(400):
        text = [str(x) for x in rng.choice(words, 80)]
        kind = ("target", "target", "rude", "junk")[k % 4]
        text = [x if rng.random() > 0.15 else "nasty" for x in text] if kind == "rude" else text
        text = [x.upper() + "!!" for x in text] if kind == "junk" else text
        rows.append((k, " ".join(text), kind))
    docs = spark.createDataFrame(rows, "doc_id long, text string, kind string")
    labels = docs.where("doc_id < 200").select("doc_id", "kind")
    found = quality.resample(docs.drop("kind"), labels).join(docs, "doc_id").where("doc_id >= 200")
    assert found.where("kept = (kind = 'target')").count() >= 196
    again = quality.resample(docs.drop("kind"), labels)
    assert again.exceptAll(quality.resample(docs.drop("kind").repartition(5), labels)).count() == 0
    assert quality.resample(odd_docs, labels.where("false")).where("kept").count() == odd_docs.count()
    assert quality.resample(no_docs, labels).count() == 0


def test_few_insults_in_long_texts_weigh_enough(spark):
    rng = np.random.default_rng(5)
    words = ["".join(rng.choice(list("abcdefgh"), 5)) for _ in range(300)]
    text = lambda n, rude=(): " ".join([*map(str, rng.choice(words, n)), *rude])
    rows = [(text(80), "target") for _ in range(300)] + [
        (text(80, [f"nasty{end}" for end in rng.choice(list("klmnop"), 2)]), "rude") for _ in range(60)]
    ratios = quality.fit(spark.createDataFrame(rows, "text string, kind string"))
    # Twenty insults among 20,000 words, in known forms and in a new one.
    found = quality.weigh(pa.array([text(20000), text(20000, ["nastyk"] * 20), text(20000, ["nastyx"] * 20)]), ratios)
    assert found[0] > -5 and max(found[1:]) < -50


def test_long_clean_texts_keep_their_weight(spark):
    rng = np.random.default_rng(6)
    words = ["".join(rng.choice(list("abcdefgh"), 5)) for _ in range(300)]
    text = lambda n: " ".join(rng.choice(words, n))
    rows = [(text(80), "target") for _ in range(300)] + [(text(80) + " nasty", "rude") for _ in range(60)]
    ratios = quality.fit(spark.createDataFrame(rows, "text string, kind string"))
    # A telling word now and then in a long text, and as often in one passage.
    texts = [" nasty ".join(text(1000) for _ in range(30)), text(1000) + " nasty x" * 3, "nasty " + text(1000),
             text(30000), "", None]
    found = quality.weigh(pa.array(texts), ratios)
    assert found[0] == pytest.approx(found[2]) and found[1] < 2 * found[0] < -6 and min(found[3:]) >= 0


def test_near_copies_of_a_labelled_text_count_once(spark):
    long = " ".join(f"w{k}" for k in range(200))
    rows = [(f"{long} end{k}", "rude") for k in range(30)] + [("one two", "rude"), (None, "rude"), (long, "target")]
    found = quality.distinct_texts(spark.createDataFrame(rows, "text string, kind string")).collect()
    assert Counter(row.kind for row in found) == {"rude": 3, "target": 1}


def test_kth_largest(spark):
    values = [0.5, 0.5, -3.0, 1e6, 2.0, 2.0, 2.0, -1e5]
    table = spark.createDataFrame([(x,) for x in values], "x double")
    assert [quality.kth_largest(table, "x", k) for k in range(1, 9)] == sorted(values, reverse=True)


def test_slices_keep_all_rows():
    batch = pa.RecordBatch.from_arrays([pa.array(["ab", None, "", "c" * 50, "d"])], ["text"])
    parts = list(flat.slices([batch, batch.slice(0, 0)], limit=3))
    assert len(parts) > 1 and pa.Table.from_batches(parts).column("text").to_pylist() == batch.column("text").to_pylist()


def test_pipeline_tells_documents_with_null_and_shared_ids_apart(spark, sf01):
    import corpus_pipeline

    rng = np.random.default_rng(11)
    benchmark = spark.read.parquet(f"{sf01}/benchmark.parquet").where("length(text) > 200").first().text
    text = lambda: " ".join("".join(rng.choice(list("abcdefgh"), 5)) for _ in range(60))
    near = text()
    clean = [(None, text()), (None, text()), (1, text()), (1, text()), (2, text()), (3, text()), (4, near)]
    rows = clean + [(1, clean[2][1]), (3, benchmark), (None, benchmark + " end"), (2, near + "."), (5, near + "!")]
    docs = spark.createDataFrame([(*row, "web") for row in rows], "doc_id long, text string, source string")
    docs = docs.withColumns({"position": F.lit(-1), "node": F.lit("x"), "kept": F.lit(False), "id": F.lit(0)})
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where("false"), sf01).count() == 0
        docs = stage(spark, docs, sf01).checkpoint()
    found = docs.collect()
    assert Counter((row.doc_id, row.text.rstrip(".!")) for row in found) == Counter(
        [*clean[:-1], (2, near)])
    assert len({row.position for row in found}) == len(found)
    twins = spark.createDataFrame([(None, "a", "web"), (None, "a", "web"), (1, "b", "web"), (1, "c", None)],
                                  "doc_id long, text string, source string")
    mixed = corpus_pipeline.mix_sources(spark, twins, sf01).collect()
    assert len(mixed) == 4 and len({row.position for row in mixed}) == 4


def test_pipeline_keeps_clean_documents(spark, sf01):
    import corpus_pipeline

    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, sf01)
        assert set(docs.columns) <= set(kept.columns) and 0.7 * docs.count() < kept.count() <= docs.count()
        assert kept.select("doc_id").distinct().count() == kept.count()
        docs = kept.checkpoint()
    assert json.dumps(sorted(docs.columns)) == json.dumps(sorted([
        "doc_id", "text", "lang", "source", "n_chars", "position"]))
