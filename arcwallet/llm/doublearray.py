"""A double-array trie that is built and walked with whole arrays.

A state is a place in two arrays.  The child of state ``s`` by letter ``c`` is
place ``base[s] + c``, if ``check`` there names ``s``.  Place 0 is nowhere: it has
no children, so what leaves the trie stays out.
"""

from __future__ import annotations

import numpy as np

ROOT = 1
TRIED = 128         # places looked at together for a node's children


class DoubleArray:
    """Holds the distinct rows of ``spelled``, all of one length; letters are small numbers from 0."""

    def __init__(self, spelled: np.ndarray):
        self.width = int(spelled.max(initial=0)) + 1
        self.base = np.zeros(4 * self.width + 2, np.int32)
        self.check = np.full(len(self.base), -1, np.int32)
        self.check[:ROOT + 1] = np.iinfo(np.int32).max   # taken, and nobody's children
        self.start = ROOT + 1
        order = np.lexsort(spelled.T[::-1])
        rows, state = spelled[order], np.full(len(spelled), ROOT, np.int64)
        for letters in rows.T:
            new = np.ones(len(rows), bool)
            new[1:] = (state[1:] != state[:-1]) | (letters[1:] != letters[:-1])
            child = self._place(state[new], letters[new])
            state = child[np.cumsum(new) - 1]
        self.ends = np.empty(len(rows), np.int64)       # state of each row
        self.ends[order] = state
        room = int(self.base.max()) + self.width        # places that a step can reach
        self._grow(room)
        self.base, self.check = self.base[:room], self.check[:room]

    def _grow(self, size: int) -> None:
        if size > len(self.base):
            more = max(size, 2 * len(self.base)) - len(self.base)
            self.base = np.concatenate([self.base, np.zeros(more, np.int32)])
            self.check = np.concatenate([self.check, np.full(more, -1, np.int32)])

    def _place(self, parents: np.ndarray, letters: np.ndarray) -> np.ndarray:
        """Find room for all children (grouped by parent) and return their places.

        Nodes with many children come first; those with one take what is left.
        """
        _, at, size = np.unique(parents, return_index=True, return_counts=True)
        places = np.empty(len(letters), np.int64)
        for g in np.argsort(-size, kind="stable")[:np.count_nonzero(size > 1)].tolist():
            lo, hi = int(at[g]), int(at[g] + size[g])
            own = letters[lo:hi]
            while True:
                self._grow(self.start + TRIED + self.width)
                free = (self.check[(self.start + np.arange(TRIED))[:, None] + own] < 0).all(axis=1)
                found = int(free.argmax())
                if free[found]:
                    break
                self.start += TRIED
            self.base[parents[lo]] = self.start + found
            places[lo:hi] = self.start + found + own
            self.check[places[lo:hi]] = parents[lo]
        one = at[size == 1]
        if len(one):
            self._grow(int(np.count_nonzero(self.check >= 0)) + len(one) + 2 * self.width + 2)
            free = np.flatnonzero(self.check[self.width:] < 0)[:len(one)] + self.width      # no base falls below 0
            self.base[parents[one]] = free - letters[one]
            self.check[free] = parents[one]
            places[one] = free
        return places

    def step(self, states: np.ndarray, letters: np.ndarray) -> np.ndarray:
        """Where each state goes by its letter; nowhere is 0."""
        to = self.base[states] + letters
        return np.where(self.check[to] == states, to, 0)
