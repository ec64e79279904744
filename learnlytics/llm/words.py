"""Vectorised word splitting and hashing of whole texts, shared by the text operators.

Everything works on the raw UTF-8 buffer of an Arrow string column, so a batch
of documents is split into words and hashed without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Odd multipliers of the hash mixing below (the golden ratio and two well-known finalisers).
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
MIX1 = np.uint64(0xBF58476D1CE4E5B9)
MIX2 = np.uint64(0x94D049BB133111EB)

#: Byte classes: which bytes belong to words, and what each byte is read as.
SPACES = np.array([9, 10, 11, 12, 13, 32])


def not_space() -> np.ndarray:
    """Words are runs of anything but ASCII white space; bytes stay as they are."""
    table = np.arange(256, dtype=np.uint8)
    table[SPACES] = 0
    table[0] = 1  # NUL is a word character; 0 marks a gap
    return table


def lower_not_space() -> np.ndarray:
    """As :func:`not_space`, with A-Z read as a-z."""
    table = not_space()
    table[65:91] = np.arange(97, 123)
    return table


def alphanumeric() -> np.ndarray:
    """Words are runs of 0-9, a-z and non-ASCII characters, with A-Z read as a-z."""
    table = np.zeros(256, np.uint8)
    for lo, hi in ((48, 58), (97, 123), (128, 256)):
        table[lo:hi] = np.arange(lo, hi)
    table[65:91] = np.arange(97, 123)
    return table


@dataclass
class Words:
    """Words of a block of texts: byte spans in ``data`` and the first word of each text."""

    data: np.ndarray  # uint8, the block's bytes, padded by 8
    start: np.ndarray  # int64 per word
    end: np.ndarray  # int64 per word
    first: np.ndarray  # int64 per text, plus the total: words of text i are first[i]:first[i + 1]

    def doc(self) -> np.ndarray:
        """Index of each word's text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word's bytes."""
        return hash_spans(self.data, self.start, self.end)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values in place, so that every input bit reaches every output bit."""
    h ^= h >> np.uint64(30)
    h *= MIX1
    h ^= h >> np.uint64(27)
    h *= MIX2
    h ^= h >> np.uint64(31)
    return h


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash byte spans, eight bytes at a time; only longer spans take part in later steps.

    ``data`` must have eight bytes more than the last span needs.
    """
    eight = np.lib.stride_tricks.as_strided(data[:8].view(np.uint64), (max(len(data) - 7, 1),), (1,))
    size = end - start
    left = np.minimum(size, 8).astype(np.uint64)
    keep = np.uint64(64) - (left << np.uint64(3))
    block = eight[start]
    block <<= keep % np.uint64(64)  # little-endian: drops the bytes after the span
    h = mix(block + left * GOLDEN)
    rest = np.flatnonzero(size > 8)
    at = 8
    while len(rest):
        left = np.minimum(size[rest] - at, 8).astype(np.uint64)
        block = eight[start[rest] + at] << ((np.uint64(64) - (left << np.uint64(3))) % np.uint64(64))
        h[rest] = mix(h[rest] * GOLDEN + block + left)
        at += 8
        rest = rest[size[rest] > at]
    return h


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and value bounds of an Arrow string or binary column; nulls become empty values."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split(texts: pa.Array, table: np.ndarray) -> Words:
    """Find the words of a block of texts. ``table`` maps bytes; 0 is a gap between words."""
    raw, bounds = buffers(texts)
    # A gap after every text keeps words of neighbours apart.
    n = len(bounds) - 1
    data = np.zeros(len(raw) + n + 9, np.uint8)
    data[1 : 1 + len(raw) + n] = np.insert(table[raw], bounds[1:], 0)
    inside = data != 0
    edge = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    start, end = edge[::2], edge[1::2]
    first = np.searchsorted(start, bounds + np.arange(n + 1) + 1)
    return Words(data, start, end, first)


def windows(h: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` neighbouring values (runs may cross texts)."""
    n = len(h) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out *= GOLDEN
        out += h[k : k + n]
    return mix(out)


def slices(batch: pa.RecordBatch, column: str, max_bytes: int, max_rows: int = 50_000) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of at most ``max_rows`` rows and about ``max_bytes`` of text, one row at least."""
    if not batch.num_rows:
        return
    _, bounds = buffers(batch.column(column))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + max_bytes, side="right")) - 1)
        to = min(to, at + max_rows)
        yield batch.slice(at, to - at)
        at = to
