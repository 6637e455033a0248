"""Words of whole texts as 64-bit hashes, found in numpy over Arrow buffers.

Texts are read as UTF-8 bytes, so a word's characters are given as a table
of 256 booleans.  ASCII letters are lower-cased first.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

#: Separated by space, tab and line ends only.
UNSPACED = np.ones(256, bool)
UNSPACED[[0x20, *range(0x09, 0x0E)]] = False

#: Digits, letters and everything outside ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64, kept for the next call."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        factors = np.full(max(n, 1 << 16), base, np.uint64)
        factors[0] = 1
        have = _powers[base] = np.multiply.accumulate(factors)
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Rolling:
    """Hashes of any stretches of some bytes, from one running sum."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * _power(_BASE, len(data)), out=self.sums[1:])
        self.shift = _power(_INVERSE, len(data) + 1)

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.shift[start] + (end - start).astype(np.uint64))


class Words(NamedTuple):
    """Words of several texts in a row; text i has words[first[i]:first[i + 1]]."""

    hashes: np.ndarray  # uint64
    first: np.ndarray
    start: np.ndarray  # byte positions within the text that holds the word
    end: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each text begins; NULL is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def scan(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    data, at = text_bytes(texts)
    data = LOWER[data]
    inside = np.concatenate(([False], word_bytes[data], [False]))
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    cut = at[1:-1][(at[1:-1] > 0) & (at[1:-1] < len(data))]  # words never run on into the next text
    begins[cut] |= inside[1:-1][cut]
    ends[cut - 1] |= inside[1:-1][cut - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes = Rolling(data).hashes(start, end)
    first = np.searchsorted(start, at)
    own = np.repeat(at[:-1], np.diff(first))
    return Words(hashes, first, start - own, end - own)


def shingles(words: Words, size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``size`` words.

    A text with fewer words, but some, has its whole word sequence as one run.
    """
    h = words.hashes
    rolled = np.zeros(len(h), np.uint64)
    for k in range(size):
        rolled[:len(h) - k] += mix(h[k:] + np.uint64(k + 1))
    rolled = mix(rolled + np.uint64(size))
    out = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= size:
            own = np.sort(rolled[a:b - size + 1])
            out.append(own[np.concatenate(([True], own[1:] != own[:-1]))])
        elif b > a:
            short = mix(h[a:b] + np.arange(1, b - a + 1, dtype=np.uint64)).sum(dtype=np.uint64, keepdims=True)
            out.append(mix(short + np.uint64(b - a)))
        else:
            out.append(h[:0])
    return out


def small_slices(batches: Iterable[pa.RecordBatch], column: str = "text", most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a slice holds about ``most`` bytes of text, or one longer text."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(size, dtype=np.int64)
        a = 0
        while a < len(size):
            b = max(a + 1, int(np.searchsorted(total, (total[a - 1] if a else 0) + most, "right")))
            yield batch.slice(a, b - a)
            a = b


def whole_groups(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """From batches sorted by an integer column: tables of whole groups, and where each group begins."""
    held: list[pa.RecordBatch] = []

    def table(last: bool):
        whole = pa.Table.from_batches(held).combine_chunks()
        key = whole.column(column).to_numpy()
        edges = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
        if last:
            return whole, np.append(edges, len(key)), None
        return whole.slice(0, edges[-1]), edges, whole.slice(edges[-1])

    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        key = batch.column(column)
        if held[0].column(column)[0] == key[-1]:
            continue  # still one group
        whole, edges, rest = table(last=False)
        held = rest.to_batches()
        yield whole, edges
    if held:
        whole, edges, _ = table(last=True)
        yield whole, edges


def lists(rows: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    """One Arrow list for each numpy array."""
    at = np.concatenate(([0], np.cumsum([len(x) for x in rows]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(at), pa.array(np.concatenate(rows) if rows else [], kind))
