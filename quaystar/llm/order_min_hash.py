"""Order MinHash fingerprints of texts.

For each of several hash functions the smallest k-mers are selected, where a k-mer
that occurs again counts as another one by its occurrence number. The selected
k-mers keep their order in the text and are hashed together, so a fingerprint
changes when content moves, as the edit distance does (Marçais et al., "Locality-
sensitive hashing for the edit distance", 2019).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

K = 8
SELECTED = 2
HASHES = 32
DIGITS = 4
BLOCK = 1 << 14
_MIX = np.uint64(0xD6E8FEB86659FD93)
_ODD = np.random.default_rng(20190711).integers(1 << 30, 1 << 31, HASHES, np.uint32) * np.uint32(2) + np.uint32(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(32))


def _numbered(kmers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of (k-mer, occurrence number) and their positions in the text.

    The hashes do not depend on the length of the text, so texts of any lengths compare.
    """
    low = np.uint64((1 << len(kmers).bit_length()) - 1)
    keyed = np.sort(kmers & ~low | np.arange(len(kmers), dtype=np.uint64))  # faster than sorting an index
    places, upper = keyed & low, keyed & ~low
    kmer = kmers[places]
    changed = kmer[1:] != kmer[:-1]
    if (changed & (upper[1:] == upper[:-1])).any():  # k-mers that differ in their low bits only may be mixed up
        places = np.argsort(kmers, kind="stable").astype(np.uint64)
        kmer = kmers[places]
        changed = kmer[1:] != kmer[:-1]
    at = np.arange(len(kmer))
    first = np.maximum.accumulate(np.where(np.r_[True, changed], at, 0))
    return _mixed(kmer + (at - first).astype(np.uint64)), places


def signature(text: bytes) -> str:
    """Fingerprint of one text: ``HASHES`` groups of ``DIGITS`` hexadecimal digits."""
    if len(text) < K:
        kmers = _mixed(np.array([int.from_bytes(text.ljust(K, b"\xff"), "little")], np.uint64))
    else:
        kmers = _mixed(np.ndarray(len(text) - K + 1, "<u8", text, strides=(1,)).astype(np.uint64))
    hashes, places = _numbered(kmers)
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    least, chosen = [], []
    for start in range(0, len(hashes), BLOCK):  # long texts in blocks, so memory stays bounded
        order = short[start : start + BLOCK] * _ODD[:, None]
        for _ in range(min(SELECTED, order.shape[1])):
            at = order.argmin(1)
            least.append(order[np.arange(HASHES), at])
            chosen.append(at + start)
            order[np.arange(HASHES), at] = np.uint32(0xFFFFFFFF)
    best = np.argsort(np.stack(least), 0, kind="stable")[:SELECTED]
    chosen = np.take_along_axis(np.stack(chosen), best, 0)
    chosen = np.take_along_axis(chosen, np.argsort(places[chosen], 0), 0)
    combined = np.zeros(HASHES, np.uint64)
    for row in hashes[chosen]:
        combined = _mixed(combined * _MIX + row)
    return (combined >> np.uint64(64 - 4 * DIGITS)).astype(">u2").tobytes().hex()


@F.arrow_udf(StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """Order MinHash of each text. NULL counts as empty; equal texts have equal fingerprints."""
    return pa.array([signature(str(text).encode() if text.is_valid else b"") for text in texts], pa.string())


def likeness(left: Column, right: Column) -> Column:
    """Share of hash functions in which two fingerprints agree, from 0 to 1: an estimate of how alike texts and their order are."""
    same = [F.substring(left, i * DIGITS + 1, DIGITS) == F.substring(right, i * DIGITS + 1, DIGITS) for i in range(HASHES)]
    return sum((s.cast("int") for s in same), F.lit(0)) / F.lit(float(HASHES))
