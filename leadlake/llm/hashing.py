"""Exact lookup of 64-bit keys for whole arrays at once."""

from __future__ import annotations

import numpy as np


class KeyTable:
    """Finds the position of 64-bit keys in a fixed array of distinct keys.

    Keys that share a slot of the first hash table go to a second one, and so on.
    """

    def __init__(self, keys: np.ndarray):
        self.keys = keys.astype(np.uint64)
        self.shift = np.uint64(64 - max(4, int(len(keys) * 4).bit_length()))
        self.levels, left, factor = [], np.arange(len(keys)), 0x9E3779B97F4A7C15
        while len(left):
            slots = np.full(1 << (64 - int(self.shift)), -1, np.int32)
            slots[self._slot(self.keys[left], factor)] = left
            self.levels.append((factor, slots))
            left = left[slots[self._slot(self.keys[left], factor)] != left]
            factor = (factor * 0xD6E8FEB86659FD93 + 2) % (1 << 64) | 1

    def _slot(self, keys: np.ndarray, factor: int) -> np.ndarray:
        keys = keys * np.uint64(factor)
        return ((keys ^ (keys >> np.uint64(32))) * np.uint64(0xC2B2AE3D27D4EB4F)) >> self.shift

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The position of each key, or the number of keys in the table where it isn't in it."""
        found = np.full(keys.shape, len(self.keys), np.int32)
        for factor, slots in self.levels:
            at = slots[self._slot(keys, factor)]
            np.copyto(found, at, where=(at >= 0) & (self.keys[at] == keys))
        return found
