"""Double-array tries: a trie's transitions in two arrays, BASE and CHECK.

State ``s`` moves over the id ``c`` to ``t = base[s] + c``, if ``check[t] == s``.
State 0 is the root. The children of a state lie at the distances that their
ids have, and different states share the gaps between them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

FREE, ROOT = -1, -2
#: Slots that are tried for a state with several children before later ones start further on.
TRIES = 50


class DoubleArray:
    """The trie of the sequences ``ids[first[i]:first[i + 1]]``; ids count from 0 without large gaps."""

    def __init__(self, ids: np.ndarray, first: np.ndarray):
        self.ids, self.first = ids, first
        self.base, self.check = np.zeros(1024, np.int64), np.full(1024, FREE, np.int64)
        self.check[0] = ROOT
        self.low = self.open = 1
        width = int(ids.max()) + 1 if len(ids) else 1
        state, live, depth = np.zeros(len(first) - 1, np.int64), *self._longer(np.arange(len(first) - 1), 0)
        while len(live):
            code = ids[first[live] + depth]
            parent, kid = np.divmod(np.unique(state[live] * width + code), width)
            heads = np.flatnonzero(np.diff(parent, prepend=-1))
            many = np.diff(heads, append=len(parent))
            for at, n in zip(heads[many > 1].tolist(), many[many > 1].tolist()):
                self._place_several(parent[at], kid[at : at + n])
            alone = heads[many == 1]
            slots = self._lowest_free(len(alone))
            self.base[parent[alone]], self.check[slots] = slots - kid[alone], parent[alone]
            state[live] = self.base[state[live]] + code
            live, depth = self._longer(live, depth + 1)

    def _longer(self, rows: np.ndarray, depth: int) -> tuple[np.ndarray, int]:
        return rows[self.first[rows + 1] - self.first[rows] > depth], depth

    def _grow(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
            self.check = np.concatenate([self.check, np.full(more, FREE, np.int64)])

    def _lowest_free(self, n: int) -> np.ndarray:
        width = n + 64
        while True:
            self._grow(self.low + width)
            free = self.low + np.flatnonzero(self.check[self.low : self.low + width] == FREE)
            if len(free) >= n:
                self.low = int(free[n - 1]) + 1 if n else self.low
                return free[:n]
            width *= 2

    def _place_several(self, parent: int, kids: np.ndarray) -> None:
        at, tries, places = self.open, 0, kids - kids[0]
        while True:
            self._grow(at + int(places[-1]) + 1025)
            if (self.check[at + places] == FREE).all():
                break
            after = self.check[at + 1 : at + 1025] == FREE
            at += int(after.argmax()) + 1 if after.any() else 1025
            tries += 1
        self.base[parent], self.check[at + places] = at - kids[0], parent
        if tries > TRIES:
            self.open = at

    def walk(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Follow all sequences at once: those of at least 0, 1, 2... ids, and the state each has reached."""
        rows, depth = np.arange(len(self.first) - 1), 0
        state = np.zeros(len(rows), np.int64)
        while len(rows):
            yield rows, state[rows]
            rows, _ = self._longer(rows, depth)
            to = self.base[state[rows]] + self.ids[self.first[rows] + depth]
            if (self.check[to] != state[rows]).any():
                raise AssertionError("a sequence is missing from its own trie")
            state[rows] = to
            depth += 1
