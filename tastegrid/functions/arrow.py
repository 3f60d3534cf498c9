"""Helpers for converting between Arrow batches and NumPy arrays inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowData = pa.RecordBatch | pa.Table


def _get_array(batch: ArrowData, name: str) -> pa.Array:
    values = batch.column(name)
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values


def vector(batch: ArrowData, name: str) -> np.ndarray:
    """Convert a column without nulls to a NumPy array. The result may be read-only."""
    return _get_array(batch, name).to_numpy(zero_copy_only=False)


def column_to_matrix(batch: ArrowData, name: str) -> np.ndarray:
    """Convert equal-length lists or a `packed_column` to a matrix, one row per value. The result may be read-only."""
    column = _get_array(batch, name)
    if not pa.types.is_binary(column.type):
        return column.flatten().to_numpy().reshape(batch.num_rows, -1)
    _, offsets, data = column.buffers()
    start, end = np.frombuffer(offsets, np.int32)[
        [column.offset, column.offset + len(column)]
    ].tolist()
    return np.frombuffer(data[start:end]).reshape(batch.num_rows, -1)


def entries(batch: ArrowData, name: str) -> tuple[np.ndarray, pa.Array]:
    """Explode a list column into the row index and value of each element. Null lists produce no elements."""
    lists = _get_array(batch, name)
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return np.repeat(np.arange(batch.num_rows), lengths), lists.flatten()


def list_column(values: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column with one list per row."""
    offsets = np.arange(len(values) + 1) * values.shape[1]
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.array(values.ravel())
    )


def packed_column(values: np.ndarray) -> pa.BinaryArray:
    """Pack the rows of a matrix of doubles into a binary column, which Spark copies in bulk instead of per element."""
    offsets = np.arange(len(values) + 1, dtype=np.int32) * (8 * values.shape[1])
    data = pa.py_buffer(np.ascontiguousarray(values, float).ravel())
    return pa.Array.from_buffers(
        pa.binary(), len(values), [None, pa.py_buffer(offsets), data]
    )


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_start = np.zeros(len(keys[0]), dtype=bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_start)


def scatter_add_rows(
    target: np.ndarray, row_indices: np.ndarray, values: np.ndarray
) -> None:
    """Apply `target[row_indices] += values` to contiguous matrices, accumulating over duplicate indices."""
    if target.shape[1] % 2 == 0:
        # Viewing each pair of doubles as one complex number gives the same sums with half the indexing work.
        target = target.view(complex)
        values = values.view(complex)
    width = target.shape[1]
    np.add.at(
        target.reshape(-1),
        (row_indices[:, None] * width + np.arange(width)).ravel(),
        values.ravel(),
    )


def sum_sorted_groups(
    batches: Iterable[pa.RecordBatch],
    keys: Sequence[str],
    sum_cols: Sequence[str],
    concat_cols: Sequence[str] = (),
) -> Iterator[pa.RecordBatch]:
    """Aggregate batches sorted by `keys` to one row per key, providing the vector sum that Spark SQL lacks.

    Lists in `sum_cols` are summed element-wise, lists in `concat_cols` are concatenated, and all other columns keep
    their first value. Only a partial aggregate is carried between batches, so a full group is never buffered.
    """

    def aggregate_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        starts = find_run_starts(*(vector(batch, key) for key in keys))
        columns = []
        for name, values in zip(batch.schema.names, batch.columns):
            if name in sum_cols:
                to_column = (
                    packed_column if pa.types.is_binary(values.type) else list_column
                )
                columns.append(
                    to_column(np.add.reduceat(column_to_matrix(batch, name), starts))
                )
            elif name in concat_cols:
                offsets = values.offsets.take(np.append(starts, batch.num_rows))
                columns.append(pa.ListArray.from_arrays(offsets, values.values))
            else:
                columns.append(values.take(starts))
        return pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    partial_agg = None
    for batch in filter(len, batches):
        totals = aggregate_batch(
            batch if partial_agg is None else pa.concat_batches([partial_agg, batch])
        )
        partial_agg = totals.slice(totals.num_rows - 1)
        if totals.num_rows > 1:
            yield totals.slice(0, totals.num_rows - 1)
    if partial_agg is not None:
        yield partial_agg
