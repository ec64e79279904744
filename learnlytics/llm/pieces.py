"""Encoding of text blocks through a table of already encoded pre-tokens.

Most pre-tokens of a text have been seen before. A worker keeps the ids of the
pre-tokens it met (up to a bound), so the merge rules only run on new ones and
the rest of the work is vectorised.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa

from learnlytics.llm.pretokens import pretokens
from learnlytics.llm.words import hash_spans


#: Pre-tokens that are encoded before their ids are packed.
PIECES = 10_000


def ragged(at: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Indices of runs ``at[i] .. at[i] + size[i]``, one run after the other."""
    ends = np.cumsum(size)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(at - (ends - size), size)


class PieceIds:
    """Ids of pre-tokens by hash. ``encode`` turns new pre-tokens into lists of ids."""

    def __init__(self, encode: Callable[[list[bytes]], list[list[int]]], limit: int = 1_000_000):
        self.encode, self.limit = encode, limit
        self.clear()

    def clear(self) -> None:
        self.key = np.empty(0, np.uint64)
        self.at = self.size = np.empty(0, np.int64)
        self.flat = np.empty(0, np.uint32)

    def add(self, keys: np.ndarray, pieces: list[bytes]) -> None:
        if len(self.key) + len(keys) > self.limit:
            self.clear()
        sizes, flat = [np.empty(0, np.int64)], [self.flat]
        for first in range(0, len(pieces), PIECES):
            ids = self.encode(pieces[first : first + PIECES])
            sizes.append(np.fromiter(map(len, ids), np.int64, len(ids)))
            flat.append(np.fromiter(chain.from_iterable(ids), np.uint32, int(sizes[-1].sum())))
        size = np.concatenate(sizes)
        at = len(self.flat) + np.cumsum(size) - size
        self.flat = np.concatenate(flat)
        key = np.concatenate([self.key, keys])
        order = np.argsort(key)
        self.key, self.at, self.size = key[order], np.concatenate([self.at, at])[order], np.concatenate([self.size, size])[order]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Position of each key in the table, and whether it is there."""
        if not len(self.key):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
        found = np.minimum(np.searchsorted(self.key, keys), len(self.key) - 1)
        return found, self.key[found] == keys

    def texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a block of texts, and the number of ids of each text. Nulls are empty."""
        return self.spans(*pretokens(texts))

    def spans(self, data: np.ndarray, bounds: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """As :meth:`texts`, for texts that are split already: ``bounds`` in ``data``, and each text's first span."""
        if len(bounds) < 2:
            return np.empty(0, np.uint32), np.zeros(len(first) - 1, np.int64)
        coded = pa.array(hash_spans(data, bounds[:-1], bounds[1:])).dictionary_encode()
        distinct, code = coded.dictionary.to_numpy(), coded.indices.to_numpy()
        new = ~self.find(distinct)[1]
        if new.any():
            if len(self.key) + new.sum() > self.limit:
                self.clear()
                new[:] = True
            example = np.empty(len(distinct), np.int64)
            example[code] = np.arange(len(code))
            example, raw = example[new], data.tobytes()
            self.add(distinct[new], [raw[a:b] for a, b in zip(bounds[example].tolist(), bounds[example + 1].tolist())])
        row = self.find(distinct)[0][code]
        size = self.size[row]
        total = np.concatenate([[0], np.cumsum(size)])
        return self.flat[ragged(self.at[row], size)], np.diff(total[first])


def binary(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Runs of ``values`` as one binary value each, little-endian."""
    ends = np.concatenate([[0], np.cumsum(counts)]) * values.itemsize
    if ends[-1] >= 2**31:
        raise ValueError("a batch of texts holds more than 2 GB of ids; lower spark.sql.execution.arrow.maxRecordsPerBatch")
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])
