"""Spelling variants against a comparison of all words.  The words are made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from pumpjack.llm import spelling


def near(a, b):
    """Whether one inserted, deleted or replaced letter turns one word into the other."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def plain(texts, ratio=10):
    lower = lambda word: re.sub("[A-Z]", lambda m: m[0].lower(), word)
    counts = Counter(lower(word) for text in texts for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    counts = {word: n for word, n in counts.items() if len(word) >= 7 and n >= 2}
    forms, result = {}, []
    for word, n in counts.items():
        others = sorted((other for other in counts if near(word, other)), key=lambda x: (-counts[x], x))
        forms[word] = others[0] if others and counts[others[0]] >= ratio * n else None
        result.append([word, forms[word], word, n, len(others), counts.get(forms[word])])
    for row in result:
        while forms[row[2]]:
            row[2] = forms[row[2]]
    return sorted(map(tuple, result))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = ["".join(rng.choices("abÀéÿ", k=rng.randint(6, 9))) for _ in range(400)]
    # A chain of forms: each ten times as frequent as the one before.
    chain = ["bakeries"] * 2000 + ["bakerie"] * 200 + ["bakerii"] * 20 + ["akerii"] * 9 + ["bakeriii"] * 2
    long = ["z" * 200_000, "z" * 199_999 + "a", "z" * 199_999]
    odd = [None, "", "123 - _", "Straßełaaaaaa", "AAAAAAA aaaaaaa", " ".join(chain), " ".join(long * 2), "×" * 8 + " " + "×" * 8]
    return odd + [" ".join(rng.choices(words, k=60)).title() for _ in range(80)]


@pytest.mark.parametrize("filter_bytes", [spelling.FILTER_BYTES, 256])
def test_variants_equal_a_comparison_of_all_words(spark, texts, filter_bytes):
    docs = spark.createDataFrame([(text, 1, "x") for text in texts], "text string, n int, word string").repartition(4)
    found = spelling.variants(docs, filter_bytes=filter_bytes)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, found.collect())) == plain(texts)
    row = found.where("word = 'bakeriii'").first()
    assert row.form == "bakerii" and row.root == "bakeries"


def test_no_words(spark):
    docs = spark.createDataFrame([(None,), ("",), ("too few",)], "text string")
    assert spelling.variants(docs).count() == 0
    assert spelling.variants(docs.where("false")).count() == 0


def test_long_texts_are_cut_between_words():
    text = "letters " * 300_000
    run = re.compile("[a-z]{7,}")
    assert sum(map(len, spelling._pieces(text, run))) == 300_000
    assert [*spelling._pieces("x" * 3_000_000, run)] == [["x" * 3_000_000]]


def test_only_ascii_letters_are_lowered_and_all_words_at_once():
    class Word(str):
        def translate(self, table):
            raise AssertionError("words are lowered one by one")

    counts = Counter({Word("ÀBÇDÉFGÿ"): 2, Word("àbçdéfgÿ"): 1, Word("ABCXYZabcxyz"): 3})
    assert spelling._counted(counts).to_pydict() == {"word": ["ÀbÇdÉfgÿ", "àbçdéfgÿ", "abcxyzabcxyz"], "n": [2, 1, 3]}
    assert spelling._counted(Counter()).num_rows == 0


def test_most_edits_are_dropped_at_their_first_bit(monkeypatch):
    words = ["".join(random.Random(k).choices("abcdefgh", k=8)) for k in range(200)]
    filters = spelling.Filters(np.zeros(spelling.LONG + 1, np.uint64), np.full(spelling.LONG + 1, 100, np.uint64))
    looked_at, bits = [], spelling._bits
    monkeypatch.setattr(spelling, "_bits", lambda value: looked_at.extend(value) or bits(value))
    search = lambda part: [*spelling.edits(words, [*b"abcdefgh"], filters, 0, part)]
    assert search(np.zeros(100, np.uint64)) == [] and not looked_at
    every = search(np.full(100, 2**64 - 1, np.uint64))
    assert len(every) == len(looked_at) and all(near(words[k], word) for k, word in every)
