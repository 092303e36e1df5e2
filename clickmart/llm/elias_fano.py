"""Elias-Fano coded sets of integers in memory-mapped files, searched in batches.

The keys of a sorted set are cut into high and low bits. High parts, which never fall, are one
string of bits: a 1 for each key, a 0 after the keys of each high value. The position of the
zeros thus points to the keys with a given high part; their low bits are stored as bytes.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np


class EliasFano:
    """A sorted set of keys, each with its rank."""

    def __init__(self, folder: str | Path):
        load = lambda name: np.load(Path(folder) / f"{name}.npy", mmap_mode="r")
        self.low, self.high, self.zeros = load("low"), load("high"), load("zeros")
        self.n, (self.most, self.bits) = self.low.shape[1], load("most").tolist()

    @staticmethod
    def write(folder: str | Path, keys: np.ndarray) -> None:
        """Store rising, non-negative ``keys`` (at least one)."""
        n, most = len(keys), int(keys[-1])
        # About one key for each high part; a byte of which low parts would use one bit isn't worth it.
        bits = max((most // n).bit_length() - 1, 0)
        bits -= bits % 8 == 1
        low = (keys & ((1 << bits) - 1)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :max(-(-bits // 8), 1)].T
        high = keys >> bits
        ones = np.zeros(-(-(n + int(high[-1]) + 2) // 64) * 64, np.uint8)
        ones[high + np.arange(n)] = 1
        words = np.packbits(ones, bitorder="little").view("<u8")
        zeros = np.concatenate(([0], np.cumsum(64 - np.bitwise_count(words).astype(np.int64))[:-1]))
        for name, value in (("low", np.ascontiguousarray(low)), ("high", words), ("zeros", zeros.astype(np.uint32)), ("most", np.array([most, bits]))):
            np.save(Path(folder) / f"{name}.npy", value)

    def _keys_up_to(self, high: np.ndarray) -> np.ndarray:
        """How many keys have this high part or a lower one: the ones before the zero that ends it."""
        word = np.searchsorted(self.zeros, high.astype(np.uint32), "right") - 1
        left = high - self.zeros[word]
        rest, place = ~self.high[word], word * 64
        for half in (32, 16, 8, 4, 2, 1):
            n = np.bitwise_count(rest & np.uint64((1 << half) - 1)).astype(np.int64)
            beyond = left >= n
            left -= n * beyond
            rest = rest >> (np.uint64(half) * beyond.astype(np.uint64))
            place += half * beyond
        return place - high

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The rank of each key, or -1 if it isn't in the set."""
        out = np.full(len(keys), -1)
        asked = np.flatnonzero((keys >= 0) & (keys <= self.most))
        if not len(asked):
            return out
        high, low = keys[asked] >> self.bits, keys[asked] & ((1 << self.bits) - 1)
        end = self._keys_up_to(high)
        start = np.where(high > 0, self._keys_up_to(np.maximum(high - 1, 0)), 0)
        some = start < end
        asked, low, start, end = asked[some], low[some], start[some], end[some]
        while len(asked):
            middle = (start + end) // 2
            value = np.zeros(len(asked), np.int64)
            for i, plane in enumerate(self.low):
                value |= plane[middle].astype(np.int64) << (8 * i)
            equal = value == low
            out[asked[equal]] = middle[equal]
            start, end = np.where(value < low, middle + 1, start), np.where(value < low, end, middle)
            open_ = ~equal & (start < end)
            asked, low, start, end = asked[open_], low[open_], start[open_], end[open_]
        return out
