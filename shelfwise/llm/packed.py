"""Packing many small entries into few rows, for steps that shuffle a number per word or byte.

A row for every word would cost far more than the word. Entries that go to the
same task are put side by side in binary columns instead, and the documents they
belong to are named once per run.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def runs(x: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.flatnonzero(np.append(True, x[1:] != x[:-1])) if len(x) else np.zeros(0, int)


def packed(group: np.ndarray, **columns: np.ndarray) -> dict[str, pa.Array]:
    """One row per value of ``group``: it, and the entries of each column as bytes, in their order."""
    order = np.argsort(group, kind="stable")
    group = group[order]
    start = runs(group)
    end = np.append(start, len(group))[1:]
    out = {"group": pa.array(group[start])}
    for name, values in columns.items():
        data = np.ascontiguousarray(values[order])
        out[name] = pa.array([data[a:b].tobytes() for a, b in zip(start, end, strict=True)], pa.binary())
    return out


def packed_by_owner(group: np.ndarray, owner: np.ndarray, **columns: np.ndarray) -> dict[str, pa.Array]:
    """As ``packed``, with the owner of the entries in ``owners`` and ``times``, once for each run of entries."""
    order = np.lexsort((owner, group))
    group, owner = group[order], owner[order]
    out = packed(group, **{name: values[order] for name, values in columns.items()})
    start = runs(group)
    end = np.append(start, len(group))[1:]
    owners, times = [], []
    for a, b in zip(start, end, strict=True):
        at = runs(owner[a:b])
        owners.append(owner[a:b][at].tobytes())
        times.append(np.diff(np.append(at, b - a)).astype(np.uint32).tobytes())
    return out | {"owners": pa.array(owners, pa.binary()), "times": pa.array(times, pa.binary())}


def unpacked(column: pa.ChunkedArray | pa.Array, dtype: type) -> np.ndarray:
    """The entries of all rows of a packed column."""
    return np.frombuffer(b"".join(x for x in column.to_pylist() if x), dtype)


def owners(rows: pa.Table) -> np.ndarray:
    """The owner of each entry of rows that ``packed_by_owner`` made."""
    return np.repeat(unpacked(rows["owners"], np.int64), unpacked(rows["times"], np.uint32))


def entries_per_row(column: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """The row number and value of each entry of a column of lists of packed entries, or of packed entries."""
    rows, values = [], []
    for i, x in enumerate(column.to_pylist()):
        data = b"".join(x) if isinstance(x, list) else x
        if data:
            values.append(np.frombuffer(data, dtype))
            rows.append(np.full(len(values[-1]), i))
    return np.concatenate([np.zeros(0, int), *rows]), np.concatenate([np.zeros(0, dtype), *values])
