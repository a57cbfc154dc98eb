"""Hashed words of a text, the input of fingerprints and shingles."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import xxhash


class _WordHashes(dict):
    """64-bit hash of a word; short words are remembered while few are held, in some 15 MB."""

    def __missing__(self, word: str) -> int:
        found = xxhash.xxh3_64_intdigest(word)
        if len(word) <= 64:
            if len(self) >= 100_000:
                self.clear()
            self[word] = found
        return found


_hashes = _WordHashes()


def hash_words(words: Iterable[str]) -> np.ndarray:
    """64-bit hashes of words, the same in every process."""
    return np.fromiter(map(_hashes.__getitem__, words), np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers, so that any of their bits can serve as a hash."""
    values = values * np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(29)
    return values * np.uint64(0xBF58476D1CE4E5B9)


def shingles(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` words; a shorter text is one run."""
    length = max(min(length, len(words)), 1)
    count = max(len(words) - length + 1, 0)
    found = np.zeros(count, np.uint64)
    for n in range(length):
        found = mixed(found + words[n:n + count])
    return found


def labelled(values: np.ndarray) -> np.ndarray:
    """Make repeated shingles distinct by how often they occurred before."""
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    fresh = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    if fresh.all():
        return values
    place = np.arange(len(values))
    earlier = np.empty(len(values), np.uint64)
    earlier[order] = place - np.maximum.accumulate(np.where(fresh, place, 0))
    return values + mixed(earlier)  # a first occurrence keeps its hash
