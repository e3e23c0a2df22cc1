"""Whole columns of text as flat byte arrays, so that NumPy handles a batch at once.

The functions run inside Arrow tasks.  They rely on one property of UTF-8: every byte of
a character outside ASCII is 0x80 or more, so an ASCII separator is found byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes handled at once.  The work arrays take about a hundred times as much.
SLICE_BYTES = 1 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

# Bytes of words that end at blanks only.
NOT_BLANK = np.ones(256, dtype=bool)
NOT_BLANK[[0x20, *range(0x09, 0x0E)]] = False

# Bytes of words made of ASCII digits, lower-case ASCII letters and all other alphabets.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[ord("0"):ord("9") + 1] = True
ALPHANUMERIC[ord("a"):ord("z") + 1] = True
ALPHANUMERIC[0x80:] = True

# An odd multiplier for polynomial hashes modulo 2**64, and its inverse there.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)


class Flat(NamedTuple):
    """Lower-cased bytes of all texts in a row; text i is ``data[offsets[i]:offsets[i+1]]``."""

    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Word i is ``data[start[i]:end[i]]``; text j has the words ``first[j]:first[j+1]``."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``limit`` bytes of text, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        before = np.cumsum(size.to_numpy(zero_copy_only=False).astype(np.int64))
        cuts = np.flatnonzero(np.diff(before // limit)) + 1
        for begin, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            yield batch.slice(begin, end - begin)


def flatten(texts: pa.Array, before: bytes = b"", after: bytes = b" ") -> Flat:
    """Texts as lower-cased bytes (A-Z only), each between ``before`` and ``after``; null is empty."""
    filled = pc.fill_null(texts.cast(pa.large_binary()), b"")
    kind = pa.large_binary()
    joined = pc.binary_join_element_wise(pa.scalar(before, kind), filled, pa.scalar(after, kind),
                                         pa.scalar(b"", kind))
    _, offsets, data = joined.buffers()
    offsets = np.frombuffer(offsets, np.int64)[joined.offset:joined.offset + len(joined) + 1]
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return Flat(LOWER[raw[offsets[0]:offsets[-1]]], offsets - offsets[0])


def split_words(flat: Flat, kept: np.ndarray) -> Words:
    """Maximal runs of the byte classes in ``kept``.  Texts must end with another byte."""
    inside = kept[flat.data]
    change = np.diff(inside.view(np.int8), prepend=np.int8(0))
    start, end = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    return Words(start, end, np.searchsorted(start, flat.offsets))


def powers(n: int, base: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64."""
    steps = np.full(n + 1, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


def scrambled(value: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits; a bijection."""
    value = (value ^ (value >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return value ^ (value >> np.uint64(29))


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every ``data[start:end]``, equal for equal bytes wherever they stand."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(len(data), BASE)[:-1], out=sums[1:])
    return scrambled((sums[end] - sums[start]) * powers(len(data), BASE_INVERSE)[start])
