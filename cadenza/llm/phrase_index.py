"""A full-text index of word sequences that counts and locates many phrases at once.

The text is kept as its Burrows-Wheeler transform in a wavelet matrix.
Backward search narrows the rows that begin with a phrase one word at a time,
and every eighth suffix position is kept, from which the others are found by
walking back.  All steps work on numpy arrays of phrases or rows.
"""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 8


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Order of all suffixes, by prefix doubling; a 0 ends a suffix and sorts by position."""
    n = len(text)
    ends = text == 0
    rank = text.astype(np.int64) + np.count_nonzero(ends)
    rank[ends] = np.arange(np.count_nonzero(ends))
    order = np.argsort(rank, kind="stable")
    rank, tied = _rank(rank[order], order, n)
    width = 1
    while len(tied):
        # Only rows that still share a rank with a neighbour move, within their own stretch.
        rows = order[tied]
        after = rank[np.minimum(rows + width, n - 1)]
        best = np.lexsort((after, rank[rows]))
        order[tied] = rows = rows[best]
        own, after = rank[rows], after[best]
        new = np.concatenate(([True], (own[1:] != own[:-1]) | (after[1:] != after[:-1])))
        first = np.maximum.accumulate(np.where(new, tied, 0))
        rank[rows] = first
        alone = new & np.append(new[1:], True)
        tied = tied[~alone]
        width *= 2
    return order


def _rank(keys: np.ndarray, order: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    new = np.concatenate(([True], keys[1:] != keys[:-1]))
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    return rank, np.flatnonzero(~(new & np.append(new[1:], True)))


class WaveletMatrix:
    def __init__(self, symbols: np.ndarray, highest: int):
        self.ones, self.zeros = [], []
        begin = np.zeros(highest + 1, np.int64)
        every = np.arange(highest + 1)
        self.bits = range(max(1, int(highest).bit_length()) - 1, -1, -1)
        for bit in self.bits:
            one = (symbols >> bit & 1).astype(bool)
            ones = np.concatenate(([0], np.cumsum(one)))
            zeros = len(symbols) - int(ones[-1])
            begin = np.where(every >> bit & 1, zeros + ones[begin], begin - ones[begin])
            symbols = np.concatenate((symbols[~one], symbols[one]))
            self.ones.append(ones)
            self.zeros.append(zeros)
        self.begin = begin

    def rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each row."""
        for bit, ones, zeros in zip(self.bits, self.ones, self.zeros):
            row = np.where(symbol >> bit & 1, zeros + ones[row], row - ones[row])
        return row - self.begin[symbol]

    def read(self, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbol at each row, and how often it occurs before."""
        symbol = np.zeros(len(row), np.int64)
        for ones, zeros in zip(self.ones, self.zeros):
            one = ones[row + 1] - ones[row]
            row = np.where(one, zeros + ones[row], row - ones[row])
            symbol = symbol << 1 | one
        return symbol, row - self.begin[symbol]


class PhraseIndex:
    """Index of ``text``, symbols from 1 to ``highest`` in stretches that each end in a 0."""

    def __init__(self, text: np.ndarray, highest: int):
        order = suffix_order(text)
        before = text[order - 1]  # what precedes the very first word is the final 0
        self.n = len(text)
        self.matrix = WaveletMatrix(before, highest)
        self.below = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=highest + 1))))
        self.kept = np.where((order % SAMPLE_EVERY == 0) | (before == 0), order, -1)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last row (exclusive) of each phrase; rows of ``phrases`` are padded with 0 in front."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.n)
        for symbol in phrases.T[::-1]:
            live = np.flatnonzero((symbol > 0) & (low < high))
            word = symbol[live]
            low[live] = self.below[word] + self.matrix.rank(word, low[live])
            high[live] = self.below[word] + self.matrix.rank(word, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Where in the text the suffix of each row begins."""
        at, steps, walking = self.kept[rows].copy(), 0, np.arange(len(rows))
        while len(walking := walking[at[walking] < 0]):
            steps += 1
            symbol, nth = self.matrix.read(rows[walking])
            rows = rows.copy() if steps == 1 else rows
            rows[walking] = self.below[symbol] + nth
            found = self.kept[rows[walking]]
            at[walking] = np.where(found < 0, -1, found + steps)
        return at
