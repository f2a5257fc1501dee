"""Word shingle sets and MinHash signatures of whole texts, as numpy arrays.

Words are maximal runs of characters other than ASCII white space, with A-Z lower-cased.  A
text's set holds its distinct ``width``-word shingles; a shorter text gives one shingle, its
whole word sequence; a text without words gives the empty set.  Shingles are 64-bit hashes.
"""

from __future__ import annotations

import numpy as np
import xxhash

_MIX = np.uint64(0x9E3779B97F4A7C15)
_ODD = np.uint64(0xC2B2AE3D27D4EB4F)


def words(text: str | None) -> list[bytes]:
    """The words as UTF-8; bytes.lower and bytes.split touch ASCII letters and white space only."""
    return [] if not text else text.encode("utf-8", "surrogatepass").lower().split()


def word_hashes(text: str | None) -> np.ndarray:
    found = words(text)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct shingle hashes of the whole text."""
    each = word_hashes(text)
    n = len(each)
    if n == 0:
        return each
    span = min(width, n)
    out = each[: n - span + 1].copy()
    for k in range(1, span):
        out = (out ^ (out >> np.uint64(29))) * _MIX + each[k: n - span + 1 + k]
    if span < width:                     # a short sequence never equals a full-width shingle
        out = out + np.uint64(span)
    out = (out ^ (out >> np.uint64(32))) * _ODD
    out ^= out >> np.uint64(29)
    return np.unique(out)


class MinHasher:
    """``hashes`` minima under 2-universal functions (a * x + b) mod 2^64, upper 32 bits."""

    def __init__(self, hashes: int, seed: int = 20):
        rng = np.random.default_rng(seed)
        self.a = rng.integers(0, 2**64, (hashes, 1), np.uint64, endpoint=False) | np.uint64(1)
        self.b = rng.integers(0, 2**64, (hashes, 1), np.uint64, endpoint=False)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """uint32 minima of a non-empty set, computed in cache-sized blocks."""
        low = np.full(len(self.a), np.iinfo(np.uint64).max, np.uint64)
        x = (shingles >> np.uint64(32))[None, :]
        for at in range(0, x.shape[1], 512):
            block = self.a * x[:, at: at + 512]
            block += self.b
            np.minimum(low, block.min(axis=1), out=low)
        return (low >> np.uint64(32)).astype(np.uint32)
