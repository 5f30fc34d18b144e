"""Hashes of words and of runs of words, as NumPy arrays."""

from __future__ import annotations

import numpy as np

_FACTOR = 0x9E3779B97F4A7C15


def word_hashes(text: bytes | None) -> np.ndarray:
    """A 64-bit hash of each word; words are what ASCII white space separates, unchanged."""
    import xxhash

    words = (text or b"").split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def run_hashes(words: np.ndarray, size: int, factor: int = _FACTOR) -> np.ndarray:
    """A hash of the ``size`` words that start at each place; runs double until they add up to ``size``."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    total, covered = None, 0
    run, length = words, 1
    while True:
        if size & length:
            if total is None:
                total = run
            else:
                n = len(words) - covered - length + 1
                total = total[:n] * np.uint64(pow(factor, length, 1 << 64)) + run[covered : covered + n]
            covered += length
        if covered == size:
            return mixed(total[: len(words) - size + 1])
        n = len(words) - 2 * length + 1
        run = run[:n] * np.uint64(pow(factor, length, 1 << 64)) + run[length : length + n]
        length *= 2
