"""Groups of rows from sorted Arrow batches, one bounded buffer at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def changes(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Positions at which a new group of equal ``keys`` begins, then the row count."""
    new = np.zeros(table.num_rows, bool)
    new[:1] = True
    for key in keys:
        column = table.column(key).combine_chunks().to_numpy(zero_copy_only=False)
        new[1:] |= column[1:] != column[:-1]
    return np.append(np.flatnonzero(new), table.num_rows)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that hold whole groups of rows with equal ``keys``, with the
    groups' bounds, from batches sorted by ``keys``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        if held and all(held[-1].column(k)[-1].equals(batch.column(k)[batch.num_rows - 1]) for k in keys):
            held.append(batch)
            continue
        table = pa.Table.from_batches([*held, batch])
        bounds = changes(table, keys)
        if len(bounds) > 2:
            yield table.slice(0, bounds[-2]), bounds[:-1]
        rest = table.slice(bounds[-2]).combine_chunks()
        held = rest.to_batches()
    if held:
        table = pa.Table.from_batches(held)
        yield table, changes(table, keys)
