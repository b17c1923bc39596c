"""A compressed full-text index over word sequences.

The index holds the Burrows-Wheeler transform of the text in a wavelet tree of packed
bits.  A backward search step prepends one word to many patterns at once; each pattern
is a range of the sorted suffixes.  Suffixes are sorted by their first ``depth`` words,
which is enough for patterns up to that length.
"""

from __future__ import annotations

import numpy as np


class WaveletTree:
    """Rank queries over a sequence of symbols, one packed bit row per symbol bit."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.rows = []
        for bit in range(bits - 1, -1, -1):
            ones = (symbols >> bit & 1).astype(bool)
            packed = np.packbits(np.append(ones, np.zeros(64 + -len(ones) % 64, bool)),
                                 bitorder="little").view("<u8")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            zeros = len(ones) - int(ones.sum())
            self.rows.append((bit, packed, before, zeros))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
        first = np.flatnonzero(np.diff(symbols, prepend=-1))
        self.begin = np.zeros(1 << bits, np.int64)
        self.begin[symbols[first]] = first

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each position."""
        one = np.uint64(1)
        for bit, packed, before, zeros in self.rows:
            word = at >> 6
            below = (one << (at & 63).astype(np.uint64)) - one
            ones = before[word] + np.bitwise_count(packed[word] & below)
            at = np.where(symbol >> bit & 1, zeros + ones, at - ones)
        return at - self.begin[symbol]


class FMIndex:
    """Counts patterns in weighted pieces of text.

    ``symbols`` are the pieces' words as positive numbers, each piece followed by 0;
    ``weights`` say how often the piece that a word belongs to stands for."""

    def __init__(self, symbols: np.ndarray, weights: np.ndarray, depth: int):
        n = len(symbols)
        place, step = symbols.astype(np.int64), 1
        order = np.argsort(place, kind="stable")
        while step < depth:
            later = np.zeros(n, np.int64)
            later[:-step or None] = place[step:] + 1
            both = place * (n + 2) + later
            order = np.argsort(both)
            place = np.empty(n, np.int64)
            place[order] = np.cumsum(np.diff(both[order], prepend=both[order[0]]) != 0)
            step *= 2
            if place[order[-1]] == n - 1:
                break
        self.size, self.symbols = n, symbols
        self.first = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        self.tree = WaveletTree(symbols[order - 1], int(symbols.max(initial=0)).bit_length() or 1)
        self.weight = np.concatenate([[0], np.cumsum(weights[order])])

    def prepend(self, word: np.ndarray, low: np.ndarray, high: np.ndarray):
        """The suffix ranges after putting a word before each pattern."""
        both = self.tree.rank(np.concatenate([word, word]), np.concatenate([low, high]))
        return self.first[word] + both[:len(word)], self.first[word] + both[len(word):]

    def repeated_windows(self, start: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
        """For each position, whether a window of ``size`` words that starts there, inside
        one of the pieces ``start:end``, occurs at least twice in the weighted text.

        A search runs backward from a window's end for as long as the pattern repeats.
        All windows inside a long match repeat; all that hold a failed pattern don't.
        After a failure at word m, a short pattern around m is tried first: if it is
        unique too, it decides every window that holds it."""
        edges = np.zeros(self.size + 1, np.int64)
        live = end - start >= size
        start, top = start[live], end[live]
        last, at = top.copy(), top.copy()
        floor = np.full(len(start), -1)
        low, high = np.zeros(len(start), np.int64), np.full(len(start), self.size)
        while len(start):
            inside = at > start
            new_low, new_high = self.prepend(self.symbols[np.maximum(at - 1, 0)], low, high)
            fits = inside & (self.weight[new_high] - self.weight[new_low] >= 2)
            at = at - fits
            low, high = np.where(fits, new_low, low), np.where(fits, new_high, high)
            # A trial that passes the word of the last failure has decided nothing.
            void = fits & (at <= floor)
            ends = ~fits
            long = np.flatnonzero(ends & (last - at >= size))
            np.add.at(edges, at[long], 1)
            np.add.at(edges, last[long] - size + 1, -1)
            missed = at - 1
            next_top = np.minimum(last - 1, missed + size)
            top = np.where(ends, next_top, top)
            last = np.where(ends, np.minimum(next_top, missed + 4), np.where(void, top, last))
            floor = np.where(ends & (last < top), missed, np.where(ends | void, -1, floor))
            again = ends | void
            at = np.where(again, last, at)
            low, high = np.where(again, 0, low), np.where(again, self.size, high)
            keep = ~(ends & ((~inside) | (top - start < size)))
            start, top, last, at, floor, low, high = (
                x[keep] for x in (start, top, last, at, floor, low, high))
        return np.cumsum(edges[:-1]) > 0
