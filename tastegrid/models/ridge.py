"""Exact ridge regression for the biases and factors of all users, or all items, with the other side held fixed.

Pairs are hash-partitioned into blocks, and each fixed vector is shuffled once per block that needs it rather than once
per pair. An id with few pairs is solved within a single block. A heavy (skewed) id is split across blocks: each block
pre-aggregates its part of the id's normal equations, and only these fixed-size partial sums are merged in one task.
Heavy ids are split by slices of the fixed side, each as large as a task can hold, which limits both the number of
partial sums per id and the number of blocks each vector is replicated to.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, expr, lit

from tastegrid.functions.arrow import (
    ArrowData,
    list_column,
    column_to_matrix,
    packed_column,
    find_run_starts,
    sum_sorted_groups,
    vector,
)
from tastegrid.functions.sizes import NARROW_ROW_BYTES
from tastegrid.operators.joins import join_lookup
from tastegrid.operators.labels import union_all
from tastegrid.operators.ordering import repartition_groups_evenly
from tastegrid.session import (
    compute_partition_count,
    get_rows_per_task,
    compute_shard_count,
)
from tastegrid.sources.scratch import cached, checkpoint_with_metrics

_SOLUTION_SCHEMA = (
    "id long, n_ratings long, bias double, factors array<double>, squared_error double"
)
_MOMENTS_SCHEMA = "id long, moments binary"
_PAIR_SORT_KEYS = [("id", "ascending"), ("other_id", "ascending")]

# An id is a heavy key if its pairs would fill more than this fraction of a block.
_HEAVY_KEY_FRACTION = 1 / 64
# With at least this many pairs per block, a heavy id's partial sums are smaller than the vectors they replace.
_MIN_PAIRS_TO_PREAGGREGATE = 64
# Vectors are wide, so each one counts as this many rows toward a task's row budget.
_ROWS_PER_VECTOR = 8
_MOMENTS_BATCH_SIZE = 128


class _Solution(NamedTuple):
    id: int
    n_ratings: int
    coefficients: np.ndarray
    squared_error: float


def _solutions_to_batch(solutions: list[_Solution]) -> pa.RecordBatch:
    ids, counts, coefficients, errors = map(np.array, zip(*solutions))
    columns = [
        ids,
        counts,
        coefficients[:, 0],
        list_column(coefficients[:, 1:]),
        errors,
    ]
    return pa.record_batch(
        columns, ["id", "n_ratings", "bias", "factors", "squared_error"]
    )


class _FixedFactors(NamedTuple):
    """The fixed side of a block: sorted `ids` and their row indices (`places`) into `terms` [1, vector, -bias]."""

    ids: np.ndarray
    places: np.ndarray
    terms: np.ndarray

    @classmethod
    def of(cls, fixed: pa.Table) -> _FixedFactors:
        terms = np.ones((len(fixed), len(fixed["factors"][0]) + 2))
        start = 0
        for batch in filter(len, fixed.to_batches()):
            terms[start : start + len(batch), 1:-1] = column_to_matrix(batch, "factors")
            start += len(batch)
        terms[:, -1], ids = -vector(fixed, "bias"), vector(fixed, "fixed_id")
        sort_indices = np.argsort(ids)
        return cls(ids[sort_indices], sort_indices, terms)

    def equations(self, pairs: ArrowData) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each id in the sorted `pairs` with its rows [1, fixed vector, target], weighted by sqrt(n_ratings)."""
        ids = vector(pairs, "id")
        fixed_indices = self.places[
            np.searchsorted(self.ids, vector(pairs, "other_id"))
        ]
        residuals = vector(pairs, "residual")
        weights = np.sqrt(vector(pairs, "n_ratings"))
        for start, stop in pairwise([*find_run_starts(ids), len(ids)]):
            rows = self.terms[fixed_indices[start:stop]]
            rows[:, -1] += residuals[start:stop]
            rows *= weights[start:stop, None]
            yield ids[start], rows


def _solve_from_moments(
    entity_id: int, moments: np.ndarray, penalty: float
) -> _Solution:
    """Solve the normal equations from an id's moment matrix, `rows.T @ rows`."""
    n_ratings = round(moments[0, 0])
    gram = moments[:-1, :-1]
    coefficients = np.linalg.solve(
        gram + penalty * n_ratings * np.eye(len(gram)), moments[:-1, -1]
    )
    augmented_coefficients = np.append(coefficients, -1)
    return _Solution(
        entity_id,
        n_ratings,
        coefficients,
        max(augmented_coefficients @ moments @ augmented_coefficients, 0.0),
    )


def _solve_from_rows(entity_id: int, rows: np.ndarray, penalty: float) -> _Solution:
    """Solve from an id's equation rows, using the smaller dual system when there are fewer rows than unknowns."""
    design, target = rows[:, :-1], rows[:, -1]
    if len(design) >= design.shape[1]:
        return _solve_from_moments(entity_id, rows.T @ rows, penalty)
    n_ratings = round(design[:, 0] @ design[:, 0])
    coefficients = (
        np.linalg.solve(
            design @ design.T + penalty * n_ratings * np.eye(len(design)), target
        )
        @ design
    )
    return _Solution(
        entity_id,
        n_ratings,
        coefficients,
        np.square(design @ coefficients - target).sum(),
    )


def _solve_block(penalty: float, pairs: pa.Table, fixed: pa.Table) -> pa.Table:
    equations = _FixedFactors.of(fixed).equations(pairs.sort_by(_PAIR_SORT_KEYS))
    return pa.table(
        _solutions_to_batch(
            [
                _solve_from_rows(entity_id, rows, penalty)
                for entity_id, rows in equations
            ]
        )
    )


def _compute_block_moments(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute per-id moments for each block, whose vectors must precede its pairs. Only the vectors are buffered."""

    def iter_partial_moments() -> Iterator[pa.RecordBatch]:
        vector_batches, fixed_factors = [], None
        for batch in filter(len, batches):
            is_pair = vector(batch, "is_pair")
            for start, stop in pairwise([*find_run_starts(is_pair), len(batch)]):
                run = batch.slice(start, stop - start)
                if not is_pair[start]:
                    vector_batches, fixed_factors = [*vector_batches, run], None
                    continue
                if vector_batches:
                    vector_batches, fixed_factors = [], _FixedFactors.of(
                        pa.Table.from_batches(vector_batches)
                    )
                upper = np.triu_indices(fixed_factors.terms.shape[1])
                moments = {
                    entity_id: (rows.T @ rows)[upper]
                    for entity_id, rows in fixed_factors.equations(
                        run.sort_by(_PAIR_SORT_KEYS)
                    )
                }
                yield pa.record_batch(
                    {
                        "id": list(moments),
                        "moments": packed_column(np.stack(list(moments.values()))),
                    }
                )

    return sum_sorted_groups(iter_partial_moments(), ["id"], ["moments"])


def _merge_and_solve_moments(
    penalty: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    small_batches = (
        batch.slice(offset, _MOMENTS_BATCH_SIZE)
        for batch in batches
        for offset in range(0, len(batch), _MOMENTS_BATCH_SIZE)
    )
    for batch in sum_sorted_groups(small_batches, ["id"], ["moments"]):
        triangles = column_to_matrix(batch, "moments")
        size = math.isqrt(2 * triangles.shape[1])
        upper, unpack_indices = np.triu_indices(size), np.empty((size, size), dtype=int)
        unpack_indices[upper] = unpack_indices.T[upper] = np.arange(triangles.shape[1])
        id_moments = zip(vector(batch, "id"), triangles)
        yield _solutions_to_batch(
            [
                _solve_from_moments(entity_id, triangle[unpack_indices], penalty)
                for entity_id, triangle in id_moments
            ]
        )


class _BlockedPairs:
    """Pairs assigned to a `block`, with a cached routing table of the fixed vectors that each block needs."""

    def __init__(self, pairs: DataFrame, n_blocks: int, exit_stack: ExitStack) -> None:
        self.n_blocks, self._pairs = n_blocks, pairs
        self._needs = exit_stack.enter_context(
            cached(pairs.selectExpr("block", "other_id").distinct())
        )

    def _vectors(self, fixed: DataFrame) -> DataFrame:
        routes = self._needs.toDF("to_block", "fixed_id")
        return routes.join(
            fixed.selectExpr("id AS fixed_id", "bias", "factors"), "fixed_id"
        )

    def meet(
        self,
        fixed: DataFrame,
        kernel: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup pairs and fixed vectors by block, and apply `kernel` to each complete block."""
        grouped_vectors = repartition_groups_evenly(
            self._vectors(fixed), "to_block", self.n_blocks
        ).groupBy("to_block")
        return (
            self._pairs.groupBy("block")
            .cogroup(grouped_vectors)
            .applyInArrow(lambda pairs, vectors: kernel(pairs, vectors), schema)
        )

    def sums(self, fixed: DataFrame) -> DataFrame:
        """Return per-id partial moments for each block. Pairs are streamed, so a block can have any number of them."""
        vectors = (
            self._vectors(fixed)
            .withColumnRenamed("to_block", "block")
            .withColumn("is_pair", lit(False))
        )
        # Use empty arrays: Spark is many times slower at transferring long runs of null arrays to Python.
        pairs = self._pairs.selectExpr(
            "*", "true AS is_pair", "CAST(array() AS array<double>) AS factors"
        )
        rows = union_all([vectors, pairs])
        partitioned = rows.repartitionById(
            compute_partition_count(fixed.sparkSession, self.n_blocks), "block"
        )
        # A single numeric sort key enables radix sort. Within a block, vectors come first, then pairs clustered by id.
        sort_key = expr(
            "shiftleft(bigint(block), 32) + if(is_pair, 1L + pmod(hash(id), 2147483647), 0)"
        )
        return partitioned.sortWithinPartitions(sort_key).mapInArrow(
            _compute_block_moments, _MOMENTS_SCHEMA
        )


class RidgeSolver(NamedTuple):
    """Reusable solver for one side, backed by pairs that are already assigned to blocks."""

    light: _BlockedPairs
    heavy: _BlockedPairs | None

    def solve(self, fixed: DataFrame, penalty: float) -> DataFrame:
        """Return `id, n_ratings, bias, factors, squared_error`, given the fixed side's `id, bias, factors`.

        For each id, minimize the squared error plus `penalty * n_ratings` times the squared L2 norm of its bias and
        factors. The error is measured against each pair's mean rating, weighted by its rating count.
        """
        solutions = self.light.meet(
            fixed, partial(_solve_block, penalty), _SOLUTION_SCHEMA
        )
        if self.heavy is None:
            return solutions
        n_partitions = compute_partition_count(fixed.sparkSession, self.heavy.n_blocks)
        moments = self.heavy.sums(fixed).repartition(n_partitions, "id")
        return solutions.union(
            moments.sortWithinPartitions("id").mapInArrow(
                partial(_merge_and_solve_moments, penalty), _SOLUTION_SCHEMA
            )
        )


@contextmanager
def ridge_solver(pairs: DataFrame, n_pairs: int, side: str) -> Iterator[RidgeSolver]:
    """Partition the distinct pairs `user_id, item_id, n_ratings, residual` and yield a solver for the user or item `side`."""
    spark = pairs.sparkSession
    fixed_side = "item" if side == "user" else "user"
    rows = pairs.selectExpr(
        f"{side}_id AS id", f"{fixed_side}_id AS other_id", "n_ratings", "residual"
    )
    split_size, max_vectors = (
        math.ceil(get_rows_per_task(spark) * fraction)
        for fraction in (_HEAVY_KEY_FRACTION, 1 / _ROWS_PER_VECTOR)
    )
    n_slices = math.ceil(
        rows.agg(approx_count_distinct("other_id")).first()[0] / max_vectors
    )
    n_blocks = compute_shard_count(spark, n_pairs)
    columns = rows.columns
    heavy = None
    with ExitStack() as exit_stack:
        # If the entire fixed side fits in one block, no id needs to be split.
        if n_slices > 1:
            slice_threshold = _MIN_PAIRS_TO_PREAGGREGATE * n_slices
            counts = rows.groupBy("id").agg(expr("count(*) AS n_rows"))
            heavy_ids, metrics = checkpoint_with_metrics(
                counts.filter(f"n_rows > {min(split_size, slice_threshold)}"),
                n_sliced=f"coalesce(sum(if(n_rows > {slice_threshold}, n_rows, 0)), 0)",
            )
            # Size blocks for the worst case, where every unsliced pair needs a different vector.
            n_blocks = compute_shard_count(
                spark, (n_pairs - metrics["n_sliced"]) * _ROWS_PER_VECTOR
            )
            if metrics["n_rows"]:
                rows = join_lookup(
                    rows,
                    heavy_ids,
                    ["id"],
                    metrics["n_rows"] * NARROW_ROW_BYTES,
                    "left",
                    heavy_ids,
                )
                # With fewer slices than cores, replicate the slices and hash the ids across the replicas.
                n_replicas = max(1, spark.sparkContext.defaultParallelism // n_slices)
                sliced_sql = f"pmod(xxhash64(other_id), {n_slices}) + {n_slices} * pmod(xxhash64(id), {n_replicas})"
                salted_sql = f"pmod(xxhash64(id, pmod(xxhash64(other_id), ceil(n_rows / {split_size}))), {n_blocks})"
                block_sql = f"int(if(n_rows > {slice_threshold}, {sliced_sql}, {n_slices * n_replicas} + {salted_sql})) AS block"
                n_heavy_blocks = n_slices * n_replicas + (
                    n_blocks if split_size < slice_threshold else 0
                )
                heavy = _BlockedPairs(
                    rows.filter("n_rows IS NOT NULL").selectExpr(block_sql, *columns),
                    n_heavy_blocks,
                    exit_stack,
                )
                rows = rows.filter("n_rows IS NULL")
        light = rows.selectExpr(
            f"int(pmod(xxhash64(id), {n_blocks})) AS block", *columns
        )
        light = exit_stack.enter_context(
            cached(repartition_groups_evenly(light, "block", n_blocks))
        )
        yield RidgeSolver(_BlockedPairs(light, n_blocks, exit_stack), heavy)
