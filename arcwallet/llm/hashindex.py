"""A growing map from 64-bit hashes to numbers, read and filled by whole arrays."""

from __future__ import annotations

import numpy as np


class HashIndex:
    """Open addressing over numpy arrays; ``get`` gives -1 for unknown keys."""

    def __init__(self, room: int = 1 << 12):
        self.size = 0
        self._make(room)

    def _make(self, slots: int) -> None:
        self.keys = np.zeros(slots, np.uint64)
        self.values = np.full(slots, -1, np.int64)
        self.mask = np.uint64(slots - 1)

    def get(self, keys: np.ndarray) -> np.ndarray:
        at = (keys & self.mask).astype(np.int64)
        out = self.values[at]
        todo = np.flatnonzero((self.keys[at] != keys) & (out >= 0))
        at = at[todo]
        while len(todo):
            at = (at + 1) & int(self.mask)
            value = self.values[at]
            out[todo] = value
            again = (self.keys[at] != keys[todo]) & (value >= 0)
            todo, at = todo[again], at[again]
        return out

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Add distinct keys that are not in the map yet; values are not negative."""
        slots = len(self.keys)
        if (self.size + len(keys)) * 2 > slots:
            while (self.size + len(keys)) * 2 > slots:
                slots *= 4
            used = self.values >= 0
            old = self.keys[used], self.values[used]
            self._make(slots)
            self._put(*old)
        self._put(keys, values)
        self.size += len(keys)

    def _put(self, keys: np.ndarray, values: np.ndarray) -> None:
        at = (keys & self.mask).astype(np.int64)
        while len(keys):
            free = self.values[at] < 0
            self.keys[at[free]] = keys[free]
            self.values[at[free]] = values[free]
            lost = self.keys[at] != keys
            keys, values, at = keys[lost], values[lost], (at[lost] + 1) & int(self.mask)
