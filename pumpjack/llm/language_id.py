"""Tell the language of texts with hyperdimensional profiles.

Every letter has a fixed random vector of ones and minus ones.  An n-gram's vector binds those
of its letters by multiplication, each permuted by its place; a text's vector bundles those of
its n-grams by addition, and a language's prototype those of its texts.  The language whose
prototype has the largest cosine with a text's vector is chosen.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpjack.llm import flat

DIMENSIONS = 1024
ORDER = 3  # letters in an n-gram
UNKNOWN = "und"
BORDER = 0x20  # stands for whatever isn't a letter
GRAMS = 1 << 13  # n-grams whose vectors are held at once


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(code).isalpha() for code in range(0x110000)])


@lru_cache(maxsize=1 << 14)
def _letter_vector(code: int) -> np.ndarray:
    return np.random.default_rng(code).integers(0, 2, DIMENSIONS, np.int8) * np.int8(2) - np.int8(1)


def text_vectors(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The vector of each text, and whether it has a letter."""
    texts = pc.utf8_lower(texts.cast(pa.large_string()).fill_null(""))
    codes = np.frombuffer(" ".join(["", *texts.to_pylist(), ""]).encode("utf-32-le"), np.uint32)
    text = np.repeat(np.arange(len(texts) + 1), np.append(1, pc.utf8_length(texts).to_numpy() + 1))[1:]
    text = np.append(np.maximum(text - 1, 0), len(texts) - 1)[:len(codes)]
    letter = _letters()[codes]
    # One border between words.
    kept = letter | np.append(True, letter[:-1])
    codes, text, letter = np.where(letter, codes, BORDER)[kept], text[kept], letter[kept]
    has_letter = np.bincount(text[letter], minlength=len(texts)) > 0
    symbol, alphabet = pd.factorize(codes)
    grams = np.zeros(max(0, len(codes) - ORDER + 1), np.int64)
    for k in range(ORDER):
        grams = grams * len(alphabet) + symbol[k:k + len(grams)]
    # Of the n-grams, those with a letter in the middle, which the text owns.
    middle = slice(ORDER // 2, ORDER // 2 + len(grams))
    gram, distinct = pd.factorize(grams[letter[middle]])
    owner = text[middle][letter[middle]]
    vectors = np.zeros((len(texts), DIMENSIONS), np.float32)
    base = np.array([_letter_vector(int(code)) for code in alphabet])
    for low in range(0, len(distinct), GRAMS):
        part, bound = distinct[low:low + GRAMS], 1
        for k in range(ORDER):
            place = part // len(alphabet) ** (ORDER - 1 - k) % len(alphabet)
            bound = bound * np.roll(base, ORDER - 1 - k, axis=1)[place]
        own = (gram >= low) & (gram < low + GRAMS)
        cell = owner[own] * len(part) + gram[own] - low
        counts = np.bincount(cell, minlength=len(texts) * len(part)).reshape(len(texts), -1)
        vectors += counts.astype(np.float32) @ bound.astype(np.float32)
    return vectors, has_letter


def fit(labelled: DataFrame, text_column: str = "text", lang_column: str = "lang") -> dict[str, np.ndarray]:
    """The prototype of every language in ``labelled``; rows without a language count for none."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for part in flat.slices(batches):
            vectors, _ = text_vectors(part.column("text"))
            langs = np.array(part.column("lang").to_pylist())
            for lang in set(langs.tolist()):
                sums[lang] = sums.get(lang, 0) + vectors[langs == lang].sum(axis=0, dtype=np.float64)
        for lang, total in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * DIMENSIONS), pa.array(np.arange(DIMENSIONS, dtype=np.int32)),
                 pa.array(total.astype(np.int64))], ["lang", "dimension", "value"])

    rows = labelled.select(F.col(text_column).alias("text"), F.col(lang_column).alias("lang"))
    found = (rows.where("lang is not null").mapInArrow(task, "lang string, dimension int, value bigint")
             .groupBy("lang", "dimension").agg(F.sum("value").alias("value")).toPandas())
    return {lang: x.sort_values("dimension")["value"].to_numpy(np.float64) for lang, x in found.groupby("lang")}


def predict(docs: DataFrame, prototypes: dict[str, np.ndarray], id_column: str = "doc_id",
            text_column: str = "text") -> DataFrame:
    """One row (id, lang_pred, score) per row of ``docs``; ``score`` is the cosine, 0 at least.

    The language is ``und`` and the score 0 for texts that are null or have no letter, and for
    all if there is no prototype.
    """
    names = np.array([*sorted(prototypes), UNKNOWN])
    known = [prototypes[name] / max(np.linalg.norm(prototypes[name]), 1e-9) for name in names[:-1]]
    known = np.array(known, np.float32).reshape(len(names) - 1, DIMENSIONS)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in flat.slices(batches):
            vectors, has_letter = text_vectors(part.column("text"))
            cosine = vectors @ known.T / np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)[:, None]
            cosine = np.column_stack([cosine, np.full(len(cosine), -2.0)])
            best = np.where(has_letter, cosine.argmax(axis=1), len(names) - 1)
            score = np.clip(cosine[np.arange(len(best)), best], 0, 1).astype(np.float64)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(names[best].tolist(), pa.string()), pa.array(score)],
                ["id", "lang_pred", "score"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(task, f"id {kind}, lang_pred string, score double")
            .withColumnRenamed("id", id_column))
