"""A compressed full-text index: backward search over a wavelet matrix, for many patterns at once."""

from __future__ import annotations

import numpy as np


class Bits:
    """Packed bits with counts before each word of 64, to rank positions in constant time."""

    def __init__(self, bits: np.ndarray):
        padded = np.pad(bits, (0, 64 - len(bits) % 64))
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int32)[:-1]]).astype(np.int32)

    def rank(self, at: np.ndarray) -> np.ndarray:
        """Number of set bits before each position."""
        word = at >> 6
        low = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & low)


class FmIndex:
    """Index of a sequence of symbols from 0 to ``size``, each position with an owner.

    Symbol 0 separates passages. Suffixes are sorted by their first eight symbols, which is as far as
    patterns of up to seven look.
    """

    def __init__(self, symbols: np.ndarray, owners: np.ndarray, size: int):
        n = len(symbols)
        rank = symbols.astype(np.int64)
        for step in (1, 2, 4):
            key = rank * (max(n, size) + 1) + np.concatenate([rank[step:] + 1, np.zeros(min(step, n), np.int64)])
            order = np.argsort(key, kind="stable")
            rank = np.empty(n, np.int64)
            rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[:1]]) > 0)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=size + 1))])
        self.owners = owners[order]
        last = symbols[order - 1]
        self.levels = []
        for bit in reversed(range(int(size).bit_length())):
            one = (last >> bit & 1).astype(bool)
            self.levels.append((bit, Bits(one), int(len(one) - one.sum())))
            last = np.concatenate([last[~one], last[one]])
        self.start = self._descend(np.arange(size + 1), np.zeros(size + 1, np.int64))

    def _descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, bits, zeros in self.levels:
            ones = bits.rank(at)
            at = np.where(symbol >> bit & 1, zeros + ones, at - ones)
        return at

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each pattern (a row), the range of sorted suffixes that start with it; empty if there is none."""
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), len(self.owners))
        live = np.arange(len(patterns))
        for column in reversed(range(patterns.shape[1])):
            symbol = patterns[live, column]
            base = self.first[symbol] - self.start[symbol]
            low[live] = base + self._descend(symbol, low[live])
            high[live] = base + self._descend(symbol, high[live])
            live = live[low[live] < high[live]]
        return low, high

    def least_owner(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The least owner in each range that is not empty."""
        out, span = np.zeros(len(low), self.owners.dtype), high - low
        table, width = self.owners, 1
        while len(low) and width <= span.max():
            here = (span >= width) & (span < 2 * width)
            out[here] = np.minimum(table[low[here]], table[high[here] - width])
            table = np.minimum(table[:-width], table[width:]) if len(table) > width else table
            width *= 2
        return out
