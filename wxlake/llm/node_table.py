"""A table of digests without empty places: a minimal perfect hash in numpy."""

from __future__ import annotations

import numpy as np

from wxlake.llm.words import scramble


class NodeTable:
    """Gives each of ``n`` distinct 16-byte digests its own slot from 0 to n - 1.

    On every level the digests left over are hashed into a bitmap; those alone
    in their place stay there, the others go one level down.  A slot is the
    number of places taken before it.  As a perfect hash maps unknown digests
    to slots too, each slot keeps its digest to compare with.
    """

    def __init__(self, digests: np.ndarray):
        """``digests`` is an array of shape (n, 2) of unsigned 64-bit halves."""
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = len(digests)
        left, taken = digests, 0
        while len(left):
            width = 2 * len(left) + 1
            places = self._places(left, len(self.levels), width)
            alone = np.bincount(places, minlength=width) == 1
            self.levels.append((alone, taken - 1 + np.cumsum(alone)))
            taken += int(alone.sum())
            left = left[~alone[places]]
        self.held = np.zeros((self.size, 2), np.uint64)
        self.held[self._slots(digests)] = digests

    @staticmethod
    def _places(digests: np.ndarray, level: int, width: int) -> np.ndarray:
        mixed = scramble(digests[:, 0] + scramble(digests[:, 1] + np.uint64(level)))
        return (mixed % np.uint64(width)).astype(np.int64)

    def _slots(self, digests: np.ndarray) -> np.ndarray:
        slots = np.full(len(digests), -1)
        open_ = np.arange(len(digests))
        for level, (alone, ranks) in enumerate(self.levels):
            places = self._places(digests[open_], level, len(alone))
            here = alone[places]
            slots[open_[here]] = ranks[places[here]]
            open_ = open_[~here]
        return slots

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest, -1 for those that the table does not hold."""
        slots = self._slots(digests)
        known = slots >= 0
        known[known] = (self.held[slots[known]] == digests[known]).all(axis=1)
        return np.where(known, slots, -1)
