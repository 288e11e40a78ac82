"""A cuckoo filter: a compact set of 128-bit keys that also forgets them.

A key's 16-bit mark lies in one of two buckets of four slots, and either bucket leads to the other
through the mark alone, so marks can move to make room. A key that was added is always found; one
that was not is found by chance about once in 8,000 times. Only keys that were added may be removed.
"""

from __future__ import annotations

import numpy as np

SLOTS = 4
#: Rounds of moving marks before a table counts as full and another is put beside it.
MOST_MOVES = 200


class CuckooFilter:
    """Marks in one or more tables of equal size, so a mark may lie in any of them."""

    def __init__(self, tables: np.ndarray):
        self.tables = tables  # (tables, buckets, slots), 0 where free

    @classmethod
    def for_keys(cls, n: int) -> CuckooFilter:
        """An empty filter with room for about ``n`` keys in its first table."""
        buckets = 1 << max(4, int(n * 1.25 / SLOTS).bit_length())
        return cls(np.zeros((1, buckets, SLOTS), np.uint16))

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each key's mark and first bucket; ``keys`` are 64-bit halves in rows of two."""
        marks = (keys[:, 0].view(np.uint64) >> np.uint64(48)).astype(np.uint16)
        return np.maximum(marks, 1), (keys[:, 1] & (self.tables.shape[1] - 1)).astype(np.int64)

    def _other(self, buckets: np.ndarray, marks: np.ndarray) -> np.ndarray:
        return buckets ^ ((marks.astype(np.int64) * 0x5BD1E995 >> 7) & (self.tables.shape[1] - 1))

    def contains(self, keys: np.ndarray) -> np.ndarray:
        marks, first = self._places(keys)
        found = np.zeros(len(keys), bool)
        for table in self.tables:
            for at in (first, self._other(first, marks)):
                found |= (table[at] == marks[:, None]).any(axis=1)
        return found

    def add(self, keys: np.ndarray) -> None:
        """Add distinct keys that are not in the filter yet."""
        marks, at = self._places(keys)
        for table in self.tables:
            marks, at = self._fill(table, marks, at)
        while len(marks):
            self.tables = np.concatenate([self.tables, np.zeros_like(self.tables[:1])])
            marks, at = self._fill(self.tables[-1], marks, at)

    def _fill(self, table: np.ndarray, marks: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Put marks into a table; return those that found no room."""
        chance = np.random.default_rng(1)
        for move in range(MOST_MOVES):
            if not len(marks):
                break
            order = np.argsort(at, kind="stable")
            marks, at = marks[order], at[order]
            turn = np.arange(len(at)) - np.searchsorted(at, at)  # place in the queue for a bucket
            taken = table[at] != 0
            fits = turn < SLOTS - taken.sum(axis=1)
            slot = np.argsort(taken, axis=1, kind="stable")[np.flatnonzero(fits), turn[fits]]
            table[at[fits], slot] = marks[fits]
            marks, at, turn = marks[~fits], at[~fits], turn[~fits]
            if move:
                # The first left at each bucket takes a slot by force; what lay there moves on.
                first = np.flatnonzero(np.diff(at, prepend=-1))
                slot = chance.integers(0, SLOTS, len(first))
                moved = table[at[first], slot]
                table[at[first], slot] = marks[first]
                marks[first] = moved
                at[first] = self._other(at[first], moved)
            else:
                at = self._other(at, marks)
        return marks, at

    def remove(self, keys: np.ndarray) -> None:
        """Remove keys that are in the filter, each once."""
        marks, first = self._places(keys)
        while len(marks):
            # Keys with equal marks and buckets can't be told apart: one of them a round.
            low = np.minimum(first, self._other(first, marks))
            now = np.unique(low * (1 << 16) + marks, return_index=True)[1]
            left = np.ones(len(now), bool)
            for table in self.tables:
                for at in (first[now], self._other(first[now], marks[now])):
                    same = (table[at] == marks[now][:, None]) & left[:, None]
                    hit = np.flatnonzero(same.any(axis=1))
                    table[at[hit], same[hit].argmax(axis=1)] = 0
                    left[hit] = False
            rest = np.ones(len(marks), bool)
            rest[now] = False
            marks, first = marks[rest], first[rest]
