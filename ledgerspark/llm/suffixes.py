"""Suffix arrays in numpy, and an index for counting and finding phrases in one."""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order (a shorter suffix sorts before its extensions).

    Larsson-Sadakane refinement: suffixes are grouped by their first symbol;
    each round doubles the compared length by ranking on the group of the
    suffix that follows, and only groups of more than one are sorted again.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    rank = np.zeros(n, np.int64)
    todo = np.arange(n)
    keys = symbols[order]
    compared = 0
    while len(todo):
        if compared:
            suffixes = order[todo]
            after = suffixes + compared
            keys = rank[suffixes] * (n + 1) + np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
            sort = np.argsort(keys, kind="stable")
            keys, order[todo] = keys[sort], suffixes[sort]
        first = np.ones(len(todo), bool)
        first[1:] = keys[1:] != keys[:-1]
        rank[order[todo]] = np.maximum.accumulate(np.where(first, todo, 0))
        alone = first & np.append(first[1:], True)
        todo = todo[~alone]
        compared = max(1, 2 * compared)
    return order


class PhraseIndex:
    """An FM-index: phrases are found by backward search through the ranks of a wavelet matrix.

    Symbols are integers from 0; ``step`` is the distance of the text positions
    whose suffix position is kept.
    """

    def __init__(self, symbols: np.ndarray, step: int = 8):
        symbols = np.append(symbols + 1, 0)  # a last symbol of its own, below all others
        order = suffix_array(symbols)
        last = symbols[order - 1]  # the symbol before each suffix, in suffix order
        count = np.bincount(symbols)
        self.before = np.concatenate(([0], np.cumsum(count)))
        self.bits = max(1, int(len(count) - 1).bit_length())
        self.n = len(symbols)
        self.ones, self.zeros = [], []
        level = last
        for b in reversed(range(self.bits)):
            bit = (level >> b & 1).astype(bool)
            self.ones.append(np.concatenate(([0], np.cumsum(bit, dtype=np.int32))))
            self.zeros.append(self.n - int(self.ones[-1][-1]))
            level = np.concatenate((level[~bit], level[bit]))
        self.last = last
        sampled = order % step == 0
        self.samples = np.where(sampled, order, -1).astype(np.int64)

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol occurs among the first ``end`` symbols before suffixes."""
        begin = np.zeros_like(end)
        for level, b in enumerate(reversed(range(self.bits))):
            ones, bit = self.ones[level], (symbol >> b & 1).astype(bool)
            begin = np.where(bit, self.zeros[level] + ones[begin], begin - ones[begin])
            end = np.where(bit, self.zeros[level] + ones[end], end - ones[end])
        return end - begin

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that start with each row of ``phrases`` (all of one length)."""
        phrases = phrases + 1
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), self.n, np.int64)
        known = (phrases < len(self.before) - 1).all(axis=1)
        high[~known] = 0
        for column in reversed(range(phrases.shape[1])):
            open_ = np.flatnonzero(low < high)
            if not len(open_):
                break
            symbol = phrases[open_, column]
            low[open_] = self.before[symbol] + self.rank(symbol, low[open_])
            high[open_] = self.before[symbol] + self.rank(symbol, high[open_])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: walk back from each to the next kept position."""
        rows = rows.copy()
        found = self.samples[rows]
        steps = 0
        open_ = np.flatnonzero(found < 0)
        while len(open_):
            steps += 1
            symbol = self.last[rows[open_]]
            rows[open_] = self.before[symbol] + self.rank(symbol, rows[open_])
            position = self.samples[rows[open_]]
            done = position >= 0
            found[open_[done]] = position[done] + steps
            open_ = open_[~done]
        return found
