"""Run SGD epochs with the parameters cached on the executors, co-located with their ratings.

Most users belong to a single shard, so their parameter rows are `private` to it and are never shuffled. Only the
`shared` rows (items and hot users) are merged after each epoch: each task sums its shards' updates, a small shuffle
combines the partial sums, and the result is broadcast. The caller must ensure that it fits within the broadcast
threshold. The shards are stored as an RDD because a chain of cached RDDs keeps its lineage, and so can recover from
executor loss, without growing a query plan.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from functools import partial
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from tastegrid.functions.arrow import list_column, column_to_matrix, vector
from tastegrid.models.sgd_steps import (
    ID_SORT_KEYS,
    KEY_COLUMNS,
    MERGED_SCHEMA,
    Shard,
    build_merged_rows,
    find_row_indices,
    compute_shard_update,
)
from tastegrid.models.shards import ShardedRatings
from tastegrid.operators.ordering import repartition_groups_evenly
from tastegrid.settings import SgdSettings

IS_SHARED_SQL = "size(shards) > 1"

# Approximate size of the slices in which shared rows are merged.
_SLICE_BYTES = 1 << 20

# Records are (kind, plain tuple): the package is serialized to executors by value, so `pickle` can't reference its classes.
_Record = tuple[str, tuple]
_HELD, _SUMS = "held", "sums"


class _CachedShard(NamedTuple):
    """A `Shard` with the values of its `private` rows and the indices (`places`) of its other rows in the shared matrix."""

    shard: tuple
    is_shared: np.ndarray
    places: np.ndarray
    private: np.ndarray


def _serialize_shard(
    mean: float,
    width: int,
    shared_keys: Broadcast,
    ratings: pa.Table,
    parameters: pa.Table,
) -> pa.Table:
    parameters = parameters.sort_by(ID_SORT_KEYS)
    shard = Shard.of(mean, ratings, parameters)
    is_shared = vector(parameters, "is_shared")
    shared_indices = find_row_indices(
        shared_keys.value, shard.is_item[is_shared], vector(parameters, "id")[is_shared]
    )
    private_values = (
        np.empty((0, width))
        if is_shared.all()
        else column_to_matrix(parameters.filter(~is_shared), "values")
    )
    return pa.table(
        {
            "held": [
                pickle.dumps((tuple(shard), is_shared, shared_indices, private_values))
            ]
        }
    )


def _iter_cached_shards(records: Iterable[_Record]) -> Iterator[_CachedShard]:
    return (_CachedShard(*fields) for kind, fields in records if kind == _HELD)


def _train_partition(
    settings: SgdSettings, epoch: int, shared: Broadcast, records: Iterable[_Record]
) -> Iterator[_Record]:
    """Train and yield each shard, then yield the partition's summed shared-row updates and squared error."""
    partial_sums = np.zeros_like(shared.value)
    squared_error = 0.0
    for cached_shard in _iter_cached_shards(records):
        values = np.empty((len(cached_shard.is_shared), partial_sums.shape[1]))
        is_private = ~cached_shard.is_shared
        values[cached_shard.is_shared], values[is_private] = (
            shared.value[cached_shard.places],
            cached_shard.private,
        )
        updates = compute_shard_update(
            settings, epoch, Shard(*cached_shard.shard), values
        )
        partial_sums[cached_shard.places] += updates[cached_shard.is_shared, :-1]
        squared_error += updates[:, -1].sum()
        yield _HELD, tuple(cached_shard._replace(private=updates[is_private, :-1]))
    yield _SUMS, (partial_sums, squared_error)


def _slice_partial_sums(
    n_slices: int, records: Iterable[_Record]
) -> Iterator[tuple[int, np.ndarray | float]]:
    """Yield a task's partial sums keyed by slice index, followed by its squared error under key `n_slices`."""
    for partial_sums, squared_error in (
        fields for kind, fields in records if kind == _SUMS
    ):
        yield from enumerate([*np.array_split(partial_sums, n_slices), squared_error])


def _serialize_private_rows(records: Iterable[_Record]) -> Iterator[tuple[bytes]]:
    for cached_shard in _iter_cached_shards(records):
        if len(cached_shard.private):
            shard = Shard(*cached_shard.shard)
            shards = list_column(
                np.full((len(cached_shard.private), 1), shard.number, np.int32)
            )
            keys = shard.keys.filter(~cached_shard.is_shared).append_column(
                "shards", shards
            )
            yield (pickle.dumps(build_merged_rows(keys, cached_shard.private)),)


def _deserialize_private_rows(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for serialized in batch["rows"]:
            yield from pickle.loads(serialized.as_py()).to_batches()


class ResidentEpochs:
    """Runs epochs starting from `state`, whose rows have `width` values. `exit_stack` releases its cluster resources.

    The `values` expression initializes private rows after they are shuffled to their shard. If it depends only on the
    key columns, only the keys are shuffled.
    """

    def __init__(
        self,
        shards: ShardedRatings,
        settings: SgdSettings,
        width: int,
        state: DataFrame,
        values: Column,
        exit_stack: ExitStack,
    ) -> None:
        self._spark = state.sparkSession
        self._settings = settings
        self._cleanup = exit_stack
        shared = state.filter(IS_SHARED_SQL).toArrow().sort_by(ID_SORT_KEYS)
        self._shared_keys = shared.select([*KEY_COLUMNS, "shards"])
        self._values = (
            column_to_matrix(shared, "values") if len(shared) else np.empty((0, width))
        )

        serialize_fn = partial(
            _serialize_shard,
            shards.mean,
            width,
            self._broadcast(shared.select(["is_item", "id"])),
        )
        replicas = state.selectExpr(
            *KEY_COLUMNS,
            "shards",
            f"{IS_SHARED_SQL} AS is_shared",
            f"if({IS_SHARED_SQL}, NULL, values) AS values",
        ).selectExpr("explode(shards) AS shard", *KEY_COLUMNS, "is_shared", "values")
        partitioned = repartition_groups_evenly(
            replicas, "shard", shards.n_tasks
        ).withColumn("values", when(~col("is_shared"), values))
        self._held = (
            shards.rows.groupBy("shard")
            .cogroup(partitioned.groupBy("shard"))
            .applyInArrow(
                lambda ratings, parameters: serialize_fn(ratings, parameters),
                "held binary",
            )
            .rdd.map(lambda row: (_HELD, pickle.loads(row.held)))
        )
        exit_stack.callback(lambda: self._held.unpersist())

    def _broadcast(self, value: pa.Table | np.ndarray) -> Broadcast:
        """Broadcast `value` and keep it until cleanup, since recomputing a lost shard replays every epoch from `state`."""
        broadcast = self._spark.sparkContext.broadcast(value)
        self._cleanup.callback(broadcast.destroy)
        return broadcast

    def run(self, epoch: int) -> float:
        """Train one epoch and return the sum of squared errors accumulated during it."""
        train_fn = partial(
            _train_partition, self._settings, epoch, self._broadcast(self._values)
        )
        previous_rdd, self._held = self._held, self._held.mapPartitions(
            train_fn
        ).persist(StorageLevel.MEMORY_AND_DISK)
        n_slices = 1 + self._values.nbytes // _SLICE_BYTES
        merged = self._held.mapPartitions(
            partial(_slice_partial_sums, n_slices)
        ).reduceByKey(add, n_slices, int)
        try:
            totals = merged.collectAsMap()
        finally:
            previous_rdd.unpersist()
        merged.cleanShuffleDependencies()
        self._values = np.concatenate(
            [totals[slice_index] for slice_index in range(n_slices)]
        )
        return float(totals[n_slices])

    def state(self) -> DataFrame:
        """Return the parameters after the latest epoch as `MERGED_SCHEMA` rows."""
        private_rows = self._spark.createDataFrame(
            self._held.mapPartitions(_serialize_private_rows), "rows binary"
        )
        private_rows = private_rows.mapInArrow(_deserialize_private_rows, MERGED_SCHEMA)
        if not len(self._values):
            return private_rows
        shared_rows = build_merged_rows(self._shared_keys, self._values)
        return private_rows.union(
            self._spark.createDataFrame(shared_rows, MERGED_SCHEMA).coalesce(1)
        )
