"""Helpers for running NumPy kernels over Arrow batches that are limited by byte size as well as row count."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from tastegrid.functions.arrow import find_run_starts, vector
from tastegrid.session import set_defaults

Batches = Iterable[pa.RecordBatch]
ColumnKernel = Callable[[Iterator[pa.Array]], Iterator[pa.Array]]

# Text kernels use many times their input size in memory, so default to small batches unless the session overrides it.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def map_batches(
    df: DataFrame, kernel: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `kernel` with `mapInArrow`, using small batches by default."""
    set_defaults(df.sparkSession, _SMALL_BATCH_CONF)
    return df.mapInArrow(kernel, schema)


def map_column(
    spark: SparkSession, column: Column | str, kernel: ColumnKernel, data_type: str
) -> Column:
    """Apply `kernel` to one column as an Arrow UDF over small batches. All other columns stay in the JVM."""
    set_defaults(spark, _SMALL_BATCH_CONF)

    def evaluate(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return kernel(arrays)

    # The kernels are deterministic, but declaring that would let the optimizer rerun one for each use of its result.
    return arrow_udf(evaluate, data_type).asNondeterministic()(column)


def align_batches_to_groups(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `key` so that no group spans two batches. The caller must limit group size."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = vector(batch, key)
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (buffered and vector(buffered[-1], key)[-1] != keys[0]):
            yield pa.concat_batches([*buffered, batch.slice(0, last_group_start)])
            buffered = []
        buffered.append(batch.slice(last_group_start))
    if buffered:
        yield pa.concat_batches(buffered)


def iter_groups(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group from input sorted by `key`."""
    for batch in align_batches_to_groups(batches, key):
        for start, end in pairwise(
            [*find_run_starts(vector(batch, key)), batch.num_rows]
        ):
            yield batch.slice(start, end - start)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    ends = np.cumsum(lengths)
    return np.arange(lengths.sum()) + np.repeat(starts - (ends - lengths), lengths)


def to_binary_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and zero-based value offsets of a string or binary column without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_binary_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array from a data buffer and offsets. Inverse of `to_binary_buffers`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
