"""A level of an n-gram trie in memory-mapped arrays: word or word pair -> preceding word -> quantised value."""

from __future__ import annotations

import os

import numpy as np

CODES = 1 << 16


class MonotonePointers:
    """An increasing sequence in Elias-Fano form: low bytes as they are, the rest as gaps in a bit vector."""

    def __init__(self, values: np.ndarray):
        self.shift = 8 * (int(max(values[-1], 1) // len(values)).bit_length() // 8)
        self.low = (values & ((1 << self.shift) - 1)).astype(np.min_scalar_type((1 << self.shift) - 1))
        ones = (values >> self.shift) + np.arange(len(values))
        bits = np.zeros((ones[-1] // 64 + 1) * 64, bool)
        bits[ones] = True
        self.words = np.packbits(bits, bitorder="little").view("<u8")
        self.before = np.cumsum(np.bitwise_count(self.words), dtype=np.int64) - np.bitwise_count(self.words)

    def __getitem__(self, i: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.before, i, "right") - 1
        rest, left = self.words[at], i - self.before[at]
        bit = np.zeros(len(i), np.int64)
        for half in (32, 16, 8, 4, 2, 1):
            below = np.bitwise_count(rest & np.uint64((1 << half) - 1)).astype(np.int64)
            over = left >= below
            left = np.where(over, left - below, left)
            bit += over * half
            rest = np.where(over, rest >> np.uint64(half), rest)
        return ((at * 64 + bit - i) << self.shift) | self.low[i]


class Trie:
    """Values of word pairs or triples. ``keys`` are sorted: number of the word or pair times 2^40 plus up to 40 bits of the preceding word's hash."""

    def __init__(self, folder: str, keys: np.ndarray, values: np.ndarray, n_words: int):
        self.pointers = MonotonePointers(np.searchsorted(keys, np.arange(n_words + 1, dtype=np.uint64) << np.uint64(40)))
        self.unit = max(float(values.max(initial=0)), 1e-9) / (CODES - 1)
        levels = {"low": keys.astype(np.uint32), "high": (keys >> np.uint64(32)).astype(np.uint8), "codes": np.rint(values / self.unit).astype(np.uint16)}
        for name, level in levels.items():
            path = os.path.join(folder, f"{name}.npy")
            np.save(path, level)
            setattr(self, name, np.load(path, mmap_mode="r") if len(level) else level)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Values of pairs, 0 for unknown ones: a successor search among the pairs of the same word."""
        word = (keys >> np.uint64(40)).astype(np.int64)
        begin, end = self.pointers[word], self.pointers[word + 1]
        want = keys & np.uint64((1 << 40) - 1)
        out, live, stop = np.zeros(len(keys)), np.flatnonzero(begin < end), end.copy()
        while len(live):
            middle = (begin[live] + end[live]) >> 1
            have = self.high[middle].astype(np.uint64) << np.uint64(32) | self.low[middle]
            less = have < want[live]
            begin[live[less]] = middle[less] + 1
            end[live[~less]] = middle[~less]
            live = live[begin[live] < end[live]]
        inside = np.flatnonzero(begin < stop)
        at = begin[inside]
        same = (self.high[at].astype(np.uint64) << np.uint64(32) | self.low[at]) == want[inside]
        out[inside[same]] = self.codes[at[same]] * self.unit
        return out
