"""Hashes of all words of many texts at once, by array operations on their bytes."""

from __future__ import annotations

import numpy as np

ODD = 0x9E3779B97F4A7C15  # any odd number: its powers have inverses modulo 2**64


def random_values() -> np.ndarray:
    """A fixed random 64-bit value for each byte; set those that separate words to 0."""
    return np.random.default_rng(8).integers(1, 2**63, 256, np.uint64)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all others."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out, out=out)


class WordScan:
    """The words of a piece: runs of bytes with a value, none of which crosses a text's end.

    ``begins`` and ``ends`` are the positions of each word's first and last byte; ``starts`` says
    which word each text starts with, and is one longer than there are texts.
    """

    def __init__(self, data: np.ndarray, text_starts: np.ndarray, values: np.ndarray):
        inside = (values != 0)[data]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        edges = text_starts[(text_starts > 0) & (text_starts < len(data))]
        begins[edges] = inside[edges]
        ends[edges - 1] = inside[edges - 1]
        self.begins, self.ends = np.flatnonzero(begins), np.flatnonzero(ends)
        self.starts = np.searchsorted(self.begins, text_starts)
        # A word's polynomial is a difference of running sums, shifted back to position 0.
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * powers(ODD, len(data)), out=self._sums[1:])
        self._shift = powers(pow(ODD, -1, 1 << 64), len(data))[self.begins]

    def __len__(self) -> int:
        return len(self.begins)

    def hashes(self, first_bytes: int | None = None) -> np.ndarray:
        """Hash each word, or its first bytes; shorter words are hashed whole."""
        ends = self.ends if first_bytes is None else np.minimum(self.ends, self.begins + (first_bytes - 1))
        return mixed((self._sums[ends + 1] - self._sums[self.begins]) * self._shift)
