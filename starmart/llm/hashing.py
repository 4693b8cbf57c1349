"""Hashed word windows of texts as numpy arrays, for use inside tasks."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)  # 2^64 divided by the golden ratio, odd


class _WordHashes(dict):
    """64-bit hashes of words, kept for repeated words and emptied before it grows large."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_known = _WordHashes()


def split_words(text: str | None) -> list[bytes]:
    """Words in lower case (A-Z only), separated by blanks, tabs and line ends."""
    return (text or "").encode().lower().split()


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(_known.__getitem__, words), np.uint64, len(words))


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (one-to-one)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every window of ``size`` words; a shorter non-empty sequence is one window as a whole."""
    if len(hashes) == 0:
        return hashes
    n = max(1, len(hashes) - size + 1)
    total = np.zeros(n, np.uint64)
    for i in range(min(size, len(hashes))):
        total = total * _MULTIPLIER + hashes[i : i + n]
    return scramble(total)


def window_set(words: Sequence[bytes], size: int) -> np.ndarray:
    """Distinct window hashes in ascending order."""
    return np.unique(windows(word_hashes(words), size))
