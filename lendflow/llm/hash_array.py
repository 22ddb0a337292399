"""A compact read-only map for models that are broadcast to tasks."""

from __future__ import annotations

from collections.abc import Callable
from copy import copy

import numpy as np


class HashArray:
    """A fixed map from 64-bit keys to numbers: hashes in ascending order, found through their leading bits."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        hashes = self._hash(np.asarray(keys).astype(np.uint64))
        order = np.argsort(hashes)
        self.hashes = np.append(hashes[order], np.uint64(2**64 - 1))
        self.values = np.append(values[order], values.dtype.type(0))
        self.bits = max(1, len(hashes).bit_length() + 1)
        heads = self.hashes[:-1] >> np.uint64(64 - self.bits)
        self.first = np.searchsorted(heads, np.arange(1 << self.bits, dtype=np.uint64)).astype(np.int32)

    @staticmethod
    def _hash(keys: np.ndarray) -> np.ndarray:
        keys = keys * np.uint64(0x9E3779B97F4A7C15)
        return (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which keys are held, and their values; 0 for the others."""
        hashes = self._hash(keys)
        at = self.first[hashes >> np.uint64(64 - self.bits)]
        behind = np.flatnonzero(self.hashes[at] < hashes)
        while len(behind):
            at[behind] += 1
            behind = behind[self.hashes[at[behind]] < hashes[behind]]
        held = self.hashes[at] == hashes
        return held, np.where(held, self.values[at], self.values.dtype.type(0))

    def map(self, change: Callable[[np.ndarray], np.ndarray]) -> HashArray:
        """The same keys with changed values."""
        out = copy(self)
        out.values = change(self.values)
        return out
