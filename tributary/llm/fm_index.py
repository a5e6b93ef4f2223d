"""Compressed full-text index of word segments: a Burrows-Wheeler transform in a wavelet matrix."""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """Symbols stored bit by bit, highest first; counts a symbol in any prefix in a step per bit."""

    def __init__(self, symbols: np.ndarray, largest: int):
        self.shifts = range(int(largest).bit_length() - 1, -1, -1)
        self.levels = []
        for shift in self.shifts:
            bits = (symbols >> shift & 1).astype(bool)
            packed = np.packbits(np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little").view("<u8")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.levels.append((packed, before, len(bits) - int(bits.sum())))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])
        self.first = np.zeros(largest + 1, np.int64)
        self.first = self.descend(np.arange(largest + 1), self.first)

    def descend(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        for shift, (packed, before, zeros) in zip(self.shifts, self.levels, strict=True):
            word, bit = ends >> 6, (ends & 63).astype(np.uint64)
            ones = before[word] + np.bitwise_count(packed[word] & ((np.uint64(1) << bit) - np.uint64(1)))
            ends = np.where(symbols >> shift & 1, zeros + ones, ends - ones)
        return ends

    def count(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each end."""
        return self.descend(symbols, ends) - self.first[symbols]


class SegmentIndex:
    """FM-index of segments of words, for windows of a fixed length.

    ``symbols`` has all segments end to end, each word a number from 1 on and each segment closed
    by a 0. Suffixes are compared up to the end of their segment.
    """

    def __init__(self, symbols: np.ndarray, window: int):
        n, ends = len(symbols), symbols == 0
        rank = np.where(ends, np.cumsum(ends) - 1, symbols + ends.sum())
        width, order = 1, np.argsort(rank, kind="stable")
        shared = rank
        while True:
            if width <= window:
                shared, shared_width = rank, width
            sorted_rank = rank[order]
            if (sorted_rank[1:] != sorted_rank[:-1]).all():
                break
            key = rank * (int(rank.max()) + 2) + np.append(rank[width:] + 1, np.zeros(min(width, n), np.int64))[:n]
            order = np.argsort(key)
            rank = np.empty(n, np.int64)
            rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[:1]]) != 0)
            width *= 2
        self.window, self.suffixes = window, order
        self.matrix = WaveletMatrix(symbols[order - 1], int(symbols.max(initial=0)))
        self.before = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        # Suffixes that share a whole window are neighbours; groups of them start here.
        later = np.minimum(order + window - shared_width, n - 1)
        new = (np.diff(shared[order], prepend=-1) != 0) | (np.diff(shared[later], prepend=-1) != 0)
        self.group, self.group_start = np.cumsum(new) - 1, np.append(np.flatnonzero(new), n)

    def window_groups(self, symbols: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Matching statistics up to a window's length of texts from ``first`` to before ``last`` in ``symbols``.

        For each place where a whole window starts, the number of its group of suffixes; else -1.
        All texts are searched backwards side by side. Their windows must be in the index. A match
        longer than a window is shortened by widening its interval to the window's whole group.
        """
        found = np.full(len(symbols), -1, np.int64)
        longest_first = np.argsort(first - last, kind="stable")
        first, at = first[longest_first], last[longest_first] - 1
        low, high = np.zeros(len(at), np.int64), np.full(len(at), len(self.suffixes))
        for length in range(1, int((last - first[np.argsort(longest_first)]).max(initial=0)) + 1):
            active = int(np.searchsorted(-(at - first), 0, "right"))
            at, first, low, high = at[:active], first[:active], low[:active], high[:active]
            word = symbols[at]
            low = self.before[word] + self.matrix.count(word, low)
            high = self.before[word] + self.matrix.count(word, high)
            if length >= self.window:
                group = self.group[low]
                found[at] = group
                low, high = self.group_start[group], self.group_start[group + 1]
            at = at - 1
        return found
