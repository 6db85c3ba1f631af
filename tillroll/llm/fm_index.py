"""A compressed full-text index over word codes: backward search on a wavelet matrix."""

from __future__ import annotations

import numpy as np


class BitRank:
    """A bit vector that counts the set bits before any position; one bit and an eighth per entry."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.concatenate([packed, np.zeros(8 + -len(packed) % 8, np.uint8)]).view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.uint32)])

    def __call__(self, place: np.ndarray) -> np.ndarray:
        word = place >> 6
        below = (np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word].astype(np.int64) + np.bitwise_count(self.words[word] & below)


class WaveletMatrix:
    """Counts any symbol before any position, one bit vector per bit of the largest symbol."""

    def __init__(self, symbols: np.ndarray, count: int):
        self.levels = []
        order = symbols
        for bit in range(max(1, int(count - 1).bit_length()) - 1, -1, -1):
            ones = (order >> bit & 1).astype(bool)
            self.levels.append((bit, BitRank(ones), int((~ones).sum())))
            order = np.concatenate([order[~ones], order[ones]])
        self.first = self._follow(np.arange(count), np.zeros(count, np.int64))

    def _follow(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        for bit, rank, zeros in self.levels:
            ones = rank(place)
            place = np.where(symbol >> bit & 1, zeros + ones, place - ones)
        return place

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        return self._follow(symbol, place) - self.first[symbol]


class FMIndex:
    """Finds where runs of up to `depth` symbols occur in a sequence of codes from 0 up."""

    def __init__(self, symbols: np.ndarray, depth: int):
        self.depth = depth
        self.places = self._sort(symbols, depth)
        count = int(symbols.max()) + 1
        self.bwt = WaveletMatrix(symbols[self.places - 1], count)
        self.bucket = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=count))])

    @staticmethod
    def _sort(symbols: np.ndarray, depth: int) -> np.ndarray:
        """Positions ordered by their next depth symbols, by doubling the compared length."""
        rank, length = symbols.astype(np.int64), 1
        order = np.argsort(rank, kind="stable")
        while length < depth:
            after = np.concatenate([rank[length:] + 1, np.zeros(min(length, len(rank)), np.int64)])
            key = rank * (int(after.max()) + 1) + after
            order = np.argsort(key, kind="stable")
            ordered = key[order]
            rank = np.empty_like(rank)
            rank[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
            length *= 2
        return order

    def earliest_repeated(self, symbols: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Of the runs of width symbols at the given starts, those that the index holds twice or more, each with its earliest place.

        All runs are extended backwards from their last symbol at once. One whose
        match has become unique is done.
        """
        last = symbols[starts + width - 1]
        low, high = self.bucket[last], self.bucket[last + 1]
        for step in range(width - 2, -1, -1):
            several = high - low > 1
            starts, low, high = starts[several], low[several], high[several]
            symbol = symbols[starts + step]
            low, high = (self.bucket[symbol] + self.bwt.rank(symbol, edge) for edge in (low, high))
        several = high - low > 1
        starts, low, high = starts[several], low[several], high[several]
        if not len(starts):
            return starts, starts
        found, which = np.unique(low, return_inverse=True)
        end = np.zeros(len(found), np.int64)
        end[which] = high
        size = end - found
        ends = np.cumsum(size)
        inside = self.places[np.arange(ends[-1]) + np.repeat(found - (ends - size), size)]
        return starts, np.minimum.reduceat(inside, ends - size)[which]
