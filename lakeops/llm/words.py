"""Plain words of texts, as columns and as hashed shingles of many texts at once."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

BASE = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xD6E8FEB86659FD93)


def plain_words(text: Column) -> Column:
    """Lower-case runs of letters and digits, joined by single blanks; null becomes the empty text."""
    return F.trim(F.regexp_replace(F.lower(F.coalesce(text.cast("string"), F.lit(""))), r"[^\p{L}\p{M}\p{N}]+", " "))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    factors = np.full(n, base)
    factors[0] = 1
    return np.multiply.accumulate(factors)


class ShingleHasher:
    """Hashes of n-word shingles of whole texts, computed over blocks of texts."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def words(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Hash and text number of every word of blank-separated texts."""
        data = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
        if len(data) > len(self.up):
            self.up = _powers(BASE, 2 * len(data))
            self.down = _powers(np.uint64(pow(int(BASE), -1, 1 << 64)), 2 * len(data))
        blanks = np.flatnonzero(data == 32)
        sums = np.cumsum(data * self.up[: len(data)], dtype=np.uint64)
        real = np.diff(blanks) > 1
        start, end = blanks[:-1][real], blanks[1:][real] - 1
        hashes = (sums[end] - sums[start]) * self.down[start]
        hashes = (hashes ^ hashes >> np.uint64(32)) * MIX
        ends = np.cumsum([len(t) + 1 for t in texts])
        return hashes ^ hashes >> np.uint64(29), np.searchsorted(ends, start, "right")

    @staticmethod
    def shingles(words: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash and text number of every run of ``n`` words within one text."""
        if len(words) < n:
            return words[:0], owner[:0]
        last = len(words) - n + 1
        out = np.zeros(last, np.uint64)
        for i in range(n):
            out = out * BASE + words[i : i + last]
        whole = owner[:last] == owner[n - 1 :]
        return (out ^ out >> np.uint64(31))[whole] * MIX, owner[:last][whole]
