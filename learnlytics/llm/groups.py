"""Groups of sorted rows that run on from one Arrow batch to the next."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """Regroup batches that are sorted by an integer column, so that no group is split between two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(column).to_numpy()
        start = int(np.searchsorted(keys, keys[-1]))
        if start or held and held[-1].column(column)[-1].as_py() != keys[-1]:
            yield pa.Table.from_batches([*held, batch.slice(0, start)])
            held = []
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)


def bounds(keys: np.ndarray) -> list[int]:
    """First row of every group of equal neighbours, and the number of rows."""
    return [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
