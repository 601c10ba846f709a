"""Groups of rows inside Arrow tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def grouped(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each group together, from batches that are sorted by the whole numbers in ``keys``."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        codes = np.stack([batch.column(c).to_numpy().astype(np.int64) for c in keys], axis=1)
        if kept:
            last = [kept[-1].column(c)[-1].as_py() for c in keys]
            if (codes[0] != last).any():
                yield pa.Table.from_batches(kept)
                kept = []
        cuts = np.flatnonzero((codes[1:] != codes[:-1]).any(axis=1)) + 1
        for a, b in zip(np.r_[0, cuts], np.r_[cuts, batch.num_rows]):
            kept.append(batch.slice(a, b - a))
            if b < batch.num_rows:
                yield pa.Table.from_batches(kept)
                kept = []
    if kept:
        yield pa.Table.from_batches(kept)
