"""Runs of words are packed small on their way to the subtrees."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from learnlytics.llm.repeated_passages import WINDOW, packed, subtree, unpacked


def test_packed_runs_are_small_and_come_back_whole():
    rng = np.random.default_rng(5)
    symbols = rng.integers(0, 1 << 32, 5000, dtype=np.uint32)
    words = symbols[np.minimum(rng.zipf(1.3, 60_000), 5000) - 1]
    runs = np.lib.stride_tricks.sliding_window_view(words, WINDOW)
    runs = runs[subtree(runs)[0]]
    data = packed(runs.T)
    assert (unpacked(data, runs.size, np.uint32).reshape(WINDOW, -1).T == runs).all()
    assert len(data) < 0.95 * len(pa.compress(np.ascontiguousarray(runs.T).tobytes(), codec="zstd", asbytes=True))
