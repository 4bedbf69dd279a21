"""Walking through partitions whose rows are sorted by a group key."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], rows: int = 1 << 20) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that hold only complete groups, with the first row of each group, from
    batches sorted by their first column (integers). At most one group and `rows` more
    rows are held."""
    kept: list[pa.RecordBatch] = []
    for batch in (batch.slice(at, rows) for batch in batches for at in range(0, batch.num_rows, rows)):
        keys = batch.column(0).to_numpy(zero_copy_only=False)
        last = int(np.searchsorted(keys, keys[-1]))
        if last or kept and kept[-1].column(0)[-1].as_py() != keys[0]:
            held = pa.Table.from_batches([*kept, batch.slice(0, last)])
            yield held, starts_of(held)
            kept = []
        kept.append(batch.slice(last))
    if kept:
        held = pa.Table.from_batches(kept)
        yield held, starts_of(held)


def starts_of(rows: pa.Table) -> np.ndarray:
    keys = rows.column(0).to_numpy()
    return np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
