"""Whole groups of sorted rows inside a ``mapInArrow`` step."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that end where a group ends, each with the ``n + 1`` bounds of its groups.

    The first column numbers the groups and holds no null; rows of a group follow one another.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        key = batch.column(0).to_numpy()
        last = int(np.flatnonzero(key != key[-1])[-1]) + 1 if key[0] != key[-1] else 0
        if held and (last or held[-1].column(0)[-1].as_py() != key[0]):
            yield _bounded([*held, batch.slice(0, last)] if last else held)
            held = []
        elif last:
            yield _bounded([batch.slice(0, last)])
        held.append(batch.slice(last))
    if held:
        yield _bounded(held)


def _bounded(parts: list[pa.RecordBatch]) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches(parts).combine_chunks()
    key = table.column(0).to_numpy()
    return table, np.append(np.flatnonzero(np.append(True, key[1:] != key[:-1])), len(key))
