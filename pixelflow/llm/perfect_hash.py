"""Minimal perfect hashing: distinct 64-bit keys numbered from 0 without storing them."""

from __future__ import annotations

import numpy as np

from pixelflow.llm.words import mix

#: Bits per key of each level; more bits mean fewer levels.
ROOM = 2


class PerfectHash:
    """Numbers n distinct keys 0 to n - 1, with about four bits per key.

    Each level has a bitmap with room for all keys that are left. Keys that are alone on their bit
    set it; the others go on to the next level. A key's number is how many bits are set before its own.
    """

    def __init__(self, keys: np.ndarray):
        left = keys.astype(np.uint64)
        self.first_bits, maps = [0], []
        while len(left):
            at = self._bit(left, len(maps), ROOM * len(left) + 64 - ROOM * len(left) % 64)
            met = np.bincount(at, minlength=ROOM * len(left) + 64 - ROOM * len(left) % 64)
            maps.append(np.packbits(met == 1, bitorder="little").view("<u8"))
            self.first_bits.append(self.first_bits[-1] + len(met))
            left = left[met[at] > 1]
        self.bits = np.concatenate(maps) if maps else np.empty(0, np.uint64)
        self.before = np.append(0, np.cumsum(np.bitwise_count(self.bits), dtype=np.int64))

    @staticmethod
    def _bit(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64((level + 1) << 56)) % np.uint64(size)).astype(np.int64)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; other values get -1 or the number of some key."""
        found = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        keys = keys.astype(np.uint64)
        for level, first in enumerate(self.first_bits[:-1]):
            bit = first + self._bit(keys[left], level, self.first_bits[level + 1] - first)
            word, shift = self.bits[bit >> 6], (bit & 63).astype(np.uint64)
            hit = (word >> shift) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << shift) - np.uint64(1)))
            found[left[hit]] = (self.before[bit >> 6] + below)[hit]
            left = left[~hit]
        return found
