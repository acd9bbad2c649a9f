"""Word shingles of a text as sets of hashes, and their MinHash signatures."""

from __future__ import annotations

import numpy as np

WORDS = 5
HASHES = 512

_random = np.random.default_rng(5)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE = _random.integers(1, 2**64, 256, dtype=np.uint64)
_BYTE[_SPACE] = 0  # white space after a word adds nothing to the word's hash
_PLACE = _random.integers(0, 2**63, 4096, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_WORD = _random.integers(0, 2**63, WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MASKS = _random.integers(0, 2**32, HASHES, dtype=np.uint32)
_FACTORS = _random.integers(0, 2**31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's runs of five words, lower-cased within A to Z.

    Words are separated by ASCII white space.  A text of fewer words gives one
    shingle, the whole sequence; a null or blank text gives none.
    """
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass").lower(), np.uint8)
    space = _SPACE[data]
    starts = np.flatnonzero(~space & np.concatenate(([True], space[:-1]))) if len(data) else np.empty(0, int)
    if not len(starts):
        return np.empty(0, np.uint64)
    data = data[starts[0]:]
    starts = starts - starts[0]
    place = np.arange(len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
    words = _mixed(np.add.reduceat(_BYTE[data] * _PLACE[place % len(_PLACE)], starts))
    if len(words) < WORDS:
        return _mixed((words * _WORD[: len(words)]).sum(keepdims=True) + np.uint64(len(words)))
    runs = len(words) - WORDS + 1
    return np.unique(_mixed(sum(words[i : i + runs] * _WORD[i] for i in range(WORDS))))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set (not empty) under each of 512 hash functions."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
    smallest = np.full(HASHES, 2**32 - 1, np.uint32)
    for i in range(0, len(low), 256):  # small blocks stay in the processor's cache
        hashed = low[i : i + 256] ^ _MASKS
        hashed *= _FACTORS
        np.minimum(smallest, hashed.min(axis=0), out=smallest)
    return smallest


def similarity_at_least(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether the shared part of two sets is at least ``percent`` of their union."""
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= percent * (len(a) + len(b) - shared)
