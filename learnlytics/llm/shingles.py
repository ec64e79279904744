"""Sets of word shingles, and min-max signatures of them, for blocks of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from learnlytics.llm.words import GOLDEN, lower_not_space, mix, split, windows

#: Bits that tell a shingle from others. Two of a text's 20,000 shingles share them
#: once in a million texts; the other bits number the texts that are sorted together.
SHINGLE_BITS = 48
MAX_TEXTS = 1 << (64 - SHINGLE_BITS)


@dataclass
class Sets:
    """Distinct shingles of each text, ascending; those of text i are ``values[first[i]:first[i + 1]]``."""

    values: np.ndarray
    first: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.first)


def shingle_sets(texts: pa.Array, size: int) -> Sets:
    """Sets of ``size``-word shingles, A-Z read as a-z.

    A text with fewer words, but not none, has its whole word sequence as its
    only shingle. Texts without words, and nulls, have empty sets.
    """
    if len(texts) > MAX_TEXTS:
        parts = [shingle_sets(texts.slice(at, MAX_TEXTS), size) for at in range(0, len(texts), MAX_TEXTS)]
        sizes = np.concatenate([part.sizes for part in parts])
        return Sets(np.concatenate([part.values for part in parts]), np.concatenate([[0], np.cumsum(sizes)]))
    words = split(texts, lower_not_space())
    h, doc, counts = words.hashes(), words.doc(), np.diff(words.first)
    shingles = windows(h, size)
    inside = doc[: len(shingles)] == doc[size - 1 :] if len(shingles) else np.empty(0, bool)
    shingles, owner = shingles[inside], doc[: len(inside)][inside]
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        whole = counts[short].astype(np.uint64)
        for k in range(size - 1):
            has = counts[short] > k
            whole[has] = whole[has] * GOLDEN + h[words.first[short[has]] + k]
        shingles, owner = np.concatenate([shingles, mix(whole)]), np.concatenate([owner, short])
    bits = np.uint64(SHINGLE_BITS)
    keys = np.sort((owner.astype(np.uint64) << bits) | (shingles >> np.uint64(64 - SHINGLE_BITS)))
    if len(keys):
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    first = np.searchsorted(keys >> bits, np.arange(len(texts) + 1, dtype=np.uint64))
    return Sets(keys & np.uint64((1 << SHINGLE_BITS) - 1), first)


def min_max_bands(sets: Sets, bands: int, rows: int) -> np.ndarray:
    """Band hashes of every non-empty set, one row per set.

    Each of ``bands * rows / 2`` permutations gives two signature values, the
    smallest and the largest permuted shingle. Half of the bands hold minima
    and half hold maxima, so that the values of one band are independent.
    """
    full = np.flatnonzero(sets.sizes)
    starts, half = sets.first[full], bands // 2
    scattered = mix(sets.values.copy())
    out = np.zeros((len(full), bands), np.uint64)
    factors = mix(np.arange(1, half * rows + 1, dtype=np.uint64) * GOLDEN) | np.uint64(1)
    for k, factor in enumerate(factors) if len(full) else ():
        permuted = scattered * factor
        band = k // rows
        for column, values in ((band, np.minimum.reduceat(permuted, starts)), (half + band, np.maximum.reduceat(permuted, starts))):
            out[:, column] = out[:, column] * GOLDEN + (values ^ (values >> np.uint64(29)))
    # The band's number keeps equal values in different bands apart.
    return mix(out + np.arange(bands, dtype=np.uint64))
