"""Hashes of word runs of any length, for NumPy code inside tasks."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
INVERSE = pow(BASE, -1, 1 << 64)

# Words a worker remembers hashes of; a bound on memory that changes no result.
CACHED_WORDS = 1_000_000


class WordHashes(dict):
    """Hash by word, computed on first use."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = xxh3_64_intdigest(word)
        return value


_words = WordHashes()
_powers = {BASE: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}


def powers(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        steps = np.full(2 * n, base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Runs:
    """The words of a text, for hashing any run of them.

    ASCII white space separates words: the space and controls 9 to 13."""

    def __init__(self, text: bytes):
        words = text.split()
        self.n = len(words)
        hashed = np.fromiter(map(_words.__getitem__, words), np.uint64, self.n)
        self.sums = np.zeros(self.n + 1, np.uint64)
        np.cumsum(hashed * powers(BASE, self.n), out=self.sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray | int) -> np.ndarray:
        """Hash of the words from each start up to its end; equal runs of words
        have equal hashes wherever they are."""
        return mix((self.sums[ends] - self.sums[starts]) * powers(INVERSE, self.n + 1)[starts])
