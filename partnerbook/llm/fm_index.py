"""A full-text index over a sequence of small integers, built and searched in numpy.

The index holds the Burrows-Wheeler transform of the sequence in a wavelet tree, so that
phrases can be searched from their last symbol to their first, many at a time. Places of
occurrence come from suffix positions kept for every ``SAMPLE_EVERY``-th symbol.
"""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 16


class RankBits:
    """A bit vector that tells how many ones come before an index."""

    def __init__(self, bits: np.ndarray) -> None:
        octets = np.packbits(bits, bitorder="little")
        self.blocks = np.zeros(len(bits) // 64 + 1, np.uint64)
        self.blocks.view(np.uint8)[: len(octets)] = octets
        counts = np.bitwise_count(self.blocks)
        self.before = np.cumsum(counts, dtype=np.int64) - counts

    def ones(self, index: np.ndarray) -> np.ndarray:
        """Ones before each index."""
        block = index >> 6
        mask = (np.uint64(1) << (index & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[block] + np.bitwise_count(self.blocks[block] & mask)

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        return (self.blocks[index >> 6] >> (index & 63).astype(np.uint64)) & np.uint64(1) != 0


class WaveletTree:
    """Symbols by their bits, highest first; zeros of each level lie before its ones."""

    def __init__(self, symbols: np.ndarray) -> None:
        self.levels: list[tuple[int, RankBits, int]] = []
        for bit in reversed(range(int(symbols.max(initial=1)).bit_length())):
            ones = (symbols >> bit) & 1 == 1
            self.levels.append((bit, RankBits(ones), int(len(ones) - ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: np.ndarray, index: np.ndarray) -> np.ndarray:
        """How often each symbol comes before each index."""
        start = np.zeros_like(index)
        for bit, ones, zeros in self.levels:
            right = (symbol >> bit) & 1 == 1
            at_start, at_index = ones.ones(start), ones.ones(index)
            start = np.where(right, zeros + at_start, start - at_start)
            index = np.where(right, zeros + at_index, index - at_index)
        return index - start

    def symbol(self, index: np.ndarray) -> np.ndarray:
        """The symbol at each index."""
        found = np.zeros_like(index)
        for bit, ones, zeros in self.levels:
            right, before = ones[index], ones.ones(index)
            found |= right.astype(found.dtype) << bit
            index = np.where(right, zeros + before, index - before)
        return found


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, comparing twice as many symbols each round."""
    n = len(symbols)
    rank, width = symbols.astype(np.int64) + 1, 1
    while True:
        following = np.zeros(n, np.int64)
        following[: n - width] = rank[width:]
        key = rank * (max(n, int(rank.max(initial=0))) + 2) + following
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.concatenate([[1], 1 + np.cumsum(ordered[1:] != ordered[:-1])])
        if rank[order[-1]] == n or width >= n:
            return order
        width *= 2


class FMIndex:
    """Finds phrases in a sequence of symbols from 0 up."""

    def __init__(self, symbols: np.ndarray) -> None:
        # A last symbol below all others makes the transform cyclic.
        text = np.append(symbols.astype(np.int64) + 1, 0)
        order = suffix_order(text)
        self.tree = WaveletTree(text[order - 1])
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(text))])
        sampled = order % SAMPLE_EVERY == 0
        self.sampled, self.positions = RankBits(sampled), order[sampled]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that begin with each phrase.

        ``phrases`` has a phrase in each row, filled up with -1 on the left.
        """
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), self.starts[-1])
        for column in reversed(range(phrases.shape[1])):
            symbol = phrases[:, column] + 1
            live = np.flatnonzero((symbol > 0) & (low < high))
            known = symbol[live] < len(self.starts) - 1
            high[live[~known]] = low[live[~known]]
            live = live[known]
            wanted = symbol[live]
            low[live] = self.starts[wanted] + self.tree.rank(wanted, low[live])
            high[live] = self.starts[wanted] + self.tree.rank(wanted, high[live])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Where in the sequence the suffix of each row starts: step back to a kept position."""
        found = np.empty(len(rows), np.int64)
        open_, at, steps = np.arange(len(rows)), rows.copy(), 0
        while len(open_):
            kept = self.sampled[at]
            found[open_[kept]] = self.positions[self.sampled.ones(at[kept])] + steps
            open_, at = open_[~kept], at[~kept]
            symbol = self.tree.symbol(at)
            at = self.starts[symbol] + self.tree.rank(symbol, at)
            steps += 1
        return found
