"""A fixed map from integers to positions, looked up for whole arrays at once."""

from __future__ import annotations

import numpy as np

_EMPTY = np.int64(-1)


class IntegerMap:
    """Finds the place of each of many non-negative keys in the array the map was built from."""

    def __init__(self, keys: np.ndarray):
        keys = np.asarray(keys, np.int64)
        self.bits = max(4, int(len(keys) * 1.5).bit_length())
        self.slots = np.full(1 << self.bits, _EMPTY)
        self.places = np.zeros(1 << self.bits, np.int32)
        waiting, at = np.arange(len(keys), dtype=np.int32), self._first_slot(keys)
        while len(waiting):
            free = self.slots[at] == _EMPTY
            self.slots[at[free]] = keys[waiting[free]]
            won = self.slots[at] == keys[waiting]
            self.places[at[won]] = waiting[won]
            waiting, at = waiting[~won], (at[~won] + 1) & (len(self.slots) - 1)

    def _first_slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, or -1."""
        at = self._first_slot(keys)
        held = self.slots[at]
        found = np.where(held == keys, self.places[at], np.int32(-1))
        open_ = np.flatnonzero((held != keys) & (held != _EMPTY))
        while len(open_):
            at[open_] = (at[open_] + 1) & (len(self.slots) - 1)
            held = self.slots[at[open_]]
            hit = held == keys[open_]
            found[open_[hit]] = self.places[at[open_[hit]]]
            open_ = open_[~hit & (held != _EMPTY)]
        return found
