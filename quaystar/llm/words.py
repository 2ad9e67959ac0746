"""Hashes of the words of many texts at once.

A word is a run of bytes other than blank, tab and line breaks (0x20, 0x09 to
0x0D). All these are single bytes in UTF-8, so words are found without decoding.
"""

from __future__ import annotations

import numpy as np

_random = np.random.default_rng(1729)
_BYTE = _random.integers(1, 1 << 62, 256, np.int64).astype(np.uint64)
_BYTE[[0x20, *range(0x09, 0x0E)]] = 0
#: The same values with A to Z taken as a to z.
_LOWER_BYTE = _BYTE.copy()
_LOWER_BYTE[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
_PLACE = _random.integers(1, 1 << 62, 4096, np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; distinct values stay distinct."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(32))


def word_hashes(data: np.ndarray, starts: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of each word in order, and the index of each text's first word (one more entry than texts).

    ``data`` holds the texts' bytes and ``starts`` where each begins. ``lower`` takes
    A to Z as a to z.
    """
    value = (_LOWER_BYTE if lower else _BYTE)[data]
    visible = value != 0
    begins = visible.copy()
    begins[1:] &= ~visible[:-1]
    edges = starts[(starts < len(data))]
    begins[edges] = visible[edges]
    first = np.flatnonzero(begins)
    word_starts = np.searchsorted(first, starts)
    if not len(first):
        return np.empty(0, np.uint64), word_starts
    place = np.arange(first[0], len(data)) - np.repeat(first, np.diff(np.r_[first, len(data)]))
    factor = _PLACE[place & 4095]
    if place.max() > 4095:
        factor = factor * (place >> 12 << 1 | 1).astype(np.uint64)
    return mixed(np.add.reduceat(value[first[0] :] * factor, first - first[0])), word_starts


def shingle_sets(data: np.ndarray, starts: np.ndarray, size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``size`` lower-cased words.

    A text with fewer words has one shingle of all its words; one without words has none.
    """
    words, at = word_hashes(data, starts, lower=True)
    factors = mixed(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    runs = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for i, factor in enumerate(factors if len(runs) else ()):
        runs += words[i : len(words) - size + 1 + i] * factor
    runs = mixed(runs)
    sets = []
    for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
        if b - a >= size:
            sets.append(np.unique(runs[a : b - size + 1]))
        elif b > a:
            sets.append(mixed(np.array([(words[a:b] * factors[: b - a]).sum() + np.uint64(b - a)], np.uint64)))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets
