"""Approximate nearest neighbours by cross-polytope hashing (Andoni et al., "Practical and Optimal LSH", NIPS 2015).

Each hash applies a pseudo-random rotation to a unit vector and returns the nearest signed axis. A bucket id
concatenates one or more such hashes. A query probes the buckets of its closest axes in each table, and the candidates
found there are scored exactly. Buckets are the shuffle keys, so a query is compared only with the rows that it probes.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    dense_rank,
    desc,
    explode,
    lit,
    xxhash64,
)

from tastegrid.functions.arrow import list_column, vector
from tastegrid.functions.sizes import NARROW_ROW_BYTES
from tastegrid.functions.tiles import split_into_tiles
from tastegrid.llm.batches import Batches, iter_groups, map_batches
from tastegrid.llm.cells import copartition_by_cell
from tastegrid.llm.vectors import (
    VectorTable,
    top_k_match_indices,
    to_dense_matrix,
    get_valid_vectors,
)
from tastegrid.operators.joins import join_lookup
from tastegrid.operators.ordering import top_k_per_group
from tastegrid.settings import require
from tastegrid.sources.scratch import checkpoint, materialize, materialize_with_metrics

_log = logging.getLogger(__name__)

# Smaller buckets would cost more in probing than they save in scoring.
_ROWS_PER_BUCKET = 256
_MAX_PROBES = 128


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column in O(d log d). The height must be a power of 2."""
    height = len(columns)
    for level in range(height.bit_length() - 1):
        halves = columns.reshape(1 << level, 2, -1)
        columns = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
    return columns.reshape(height, -1) / math.sqrt(height)


def _top_n_indices(values: np.ndarray, n: int) -> np.ndarray:
    return (
        values.argmax(axis=1)[:, None]
        if n == 1
        else np.argsort(-values, axis=1, kind="stable")[:, :n]
    )


@dataclass(frozen=True)
class HashTables:
    """`n_tables` LSH tables with `2 ** bits` buckets each. `dimensions` must be a power of 2."""

    dimensions: int
    n_tables: int
    bits: int
    seed: int

    def buckets(self, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Return the buckets most likely to hold neighbours, as `[vector, table, probe]`, own bucket first."""
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True).clip(
            min=np.finfo(float).tiny
        )
        normalized = (
            scaled / np.linalg.norm(scaled, axis=1, keepdims=True).clip(min=1)
        ).T.astype(np.float32, order="C")
        return np.stack(
            [
                self._probe(normalized, table, n_probes)
                for table in range(self.n_tables)
            ],
            axis=1,
        )

    def _probe(self, unit_vectors: np.ndarray, table: int, n_probes: int) -> np.ndarray:
        """Return the codes of the signed axis combinations (one axis per hash) with the largest summed projections."""
        codes = np.full((unit_vectors.shape[1], 1), table)
        scores = np.zeros((unit_vectors.shape[1], 1))
        bits_per_hash = self.dimensions.bit_length()
        for used_bits in range(0, self.bits, bits_per_hash):
            rotated = unit_vectors
            for signs in np.random.default_rng([self.seed, table, used_bits]).choice(
                [-1, 1], (3, len(unit_vectors), 1)
            ):
                rotated = hadamard_transform(rotated * signs.astype(np.float32))
            # The last hash uses fewer axes if fewer bits remain.
            rotated = rotated[: 1 << min(bits_per_hash, self.bits - used_bits) - 1].T
            projections = np.hstack([rotated, -rotated])
            axes = _top_n_indices(projections, n_probes)
            scores = (
                scores[:, :, None] + np.take_along_axis(projections, axes, 1)[:, None]
            ).reshape(len(axes), -1)
            codes = (codes[:, :, None] * projections.shape[1] + axes[:, None]).reshape(
                len(axes), -1
            )
            top_indices = _top_n_indices(scores, n_probes)
            codes = np.take_along_axis(codes, top_indices, 1)
            scores = np.take_along_axis(scores, top_indices, 1)
        return codes


def approximate_neighbours(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = 0.96,
    n_tables: int = 8,
    sample_size: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate top `k` rows by inner product, as `query_id, rank, vec_id, score`.

    Both inputs have `vec_id, embedding` columns, and a query never matches its own id. Every row is indexed. Up to
    `sample_size` queries are first answered by brute force, to choose the finest buckets and fewest probes that reach
    the target `recall`. Queries with too few candidates fall back to brute force, so a query has fewer than `k`
    results only if the table is too small. Scores are exact, in double precision, and ties go to the smaller `vec_id`.
    Duplicate vectors tie for every query, so only their `k + 1` smallest ids are indexed, which changes no results.

    Rows with a null id are ignored, as are vectors that are null, empty, all zero or contain a null, NaN or infinity.
    Duplicate ids are deduplicated by keeping the greatest vector. Shorter vectors are zero-padded. Other columns are
    ignored, and the result is empty if either input is empty.
    """
    require(
        min(k, n_tables, sample_size) >= 1,
        "k, n_tables and sample_size must be at least 1",
    )
    require(0 < recall <= 1, "recall must be above 0 and at most 1")
    indexed, query_set = (
        get_valid_vectors(df.filter("exists(embedding, x -> x != 0)"))
        for df in (rows, queries)
    )
    indexed = _prune_duplicate_vectors(indexed, k)
    sample = checkpoint(
        query_set.table.orderBy(xxhash64(lit(seed), "vec_id")).limit(sample_size)
    )
    tables, n_probes = _calibrate(indexed, sample, k, recall, n_tables, seed)

    members = _assign_buckets(indexed.table, tables, 1)
    probes = _assign_buckets(query_set.table, tables, n_probes)
    neighbours = materialize(
        _top_k_in_buckets(members, probes, indexed.dimensions, k), "neighbours"
    )
    complete_ids = neighbours.filter(col("rank") == k).selectExpr("query_id AS vec_id")
    incomplete, metrics = materialize_with_metrics(
        query_set.table.join(complete_ids, "vec_id", "left_anti"), "starved"
    )
    if not metrics["n_rows"]:
        return neighbours
    incomplete_ids = incomplete.selectExpr("vec_id AS query_id")
    complete = join_lookup(
        neighbours,
        incomplete_ids,
        ["query_id"],
        metrics["n_rows"] * NARROW_ROW_BYTES,
        "left_anti",
    )
    return complete.unionByName(_brute_force_search(indexed, incomplete, k))


def _prune_duplicate_vectors(rows: VectorTable, k: int) -> VectorTable:
    """Keep the `k + 1` smallest ids per distinct vector: `k` possible results, plus one in case the query is one.

    Each task prunes its duplicates before the shuffle, so a hot vector is never sent in full to one task or scored
    pairwise.
    """
    pruned = top_k_per_group(rows.table, ["vector"], ["vec_id"], k + 1).drop("rank")
    table, metrics = materialize_with_metrics(pruned, "contenders")
    return VectorTable(table, metrics["n_rows"], rows.dimensions)


def _calibrate(
    indexed: VectorTable,
    sample: DataFrame,
    k: int,
    recall: float,
    n_tables: int,
    seed: int,
) -> tuple[HashTables, int]:
    """Return hash tables and a per-table probe count that reach `recall` on the sampled queries."""
    ground_truth = _brute_force_search(indexed, sample, k).select("query_id", "vec_id")
    neighbours = indexed.table.join(broadcast(ground_truth), "vec_id").toArrow()
    queries = sample.toArrow().sort_by("vec_id")
    dimensions = 1 << (indexed.dimensions - 1).bit_length()
    bits = max(
        dimensions.bit_length(), (indexed.n_rows // _ROWS_PER_BUCKET).bit_length() - 1
    )
    if not neighbours.num_rows:
        return HashTables(dimensions, n_tables, bits, seed), 1
    query_indices = np.searchsorted(
        vector(queries, "vec_id"), vector(neighbours, "query_id")
    )
    # Guaranteed to terminate, since the probes eventually cover a whole table.
    while True:
        tables = HashTables(dimensions, n_tables, bits, seed)
        probed = tables.buckets(
            to_dense_matrix(queries, "vector", dimensions, float), _MAX_PROBES
        )
        hits = probed[query_indices] == tables.buckets(
            to_dense_matrix(neighbours, "vector", dimensions, float), 1
        )
        recalls = np.logical_or.accumulate(hits.any(axis=1), axis=1).mean(axis=0)
        if recalls[-1] >= recall:
            last = int(np.searchsorted(recalls, recall))
            _log.info(
                "%d probes in each table of 2^%d buckets reach a recall of %.3f",
                last + 1,
                bits,
                recalls[last],
            )
            return tables, last + 1
        bits -= 1


def _assign_buckets(vectors: DataFrame, tables: HashTables, n_probes: int) -> DataFrame:
    """Hash the vectors and explode them into one row per assigned `bucket`."""

    def add_buckets(batches: Batches) -> Batches:
        for tile in split_into_tiles(batches, n_probes**2 + 4 * tables.dimensions):
            buckets = tables.buckets(
                to_dense_matrix(tile, "vector", tables.dimensions, float), n_probes
            )
            yield tile.append_column(
                "buckets", list_column(buckets.reshape(len(buckets), -1))
            )

    hashed = materialize(
        map_batches(
            vectors, add_buckets, f"{vectors.schema.toDDL()}, buckets array<long>"
        ),
        "hashed",
    )
    return hashed.select("vec_id", "vector", explode("buckets").alias("bucket"))


def _brute_force_search(indexed: VectorTable, queries: DataFrame, k: int) -> DataFrame:
    """Return the exact top `k` by assigning all rows to a single bucket, which is searched in blocks."""
    members, probes = (
        df.withColumn("bucket", lit(0)) for df in (indexed.table, queries)
    )
    return _top_k_in_buckets(members, probes, indexed.dimensions, k)


def _top_k_in_buckets(
    members: DataFrame, probes: DataFrame, dimensions: int, k: int
) -> DataFrame:
    def score(batches: Batches) -> Batches:
        for cell in iter_groups(batches, "cell"):
            yield from _top_k_in_cell(cell, dimensions, k)

    matches = map_batches(
        copartition_by_cell(members, probes, "vec_id"),
        score,
        "query_id long, vec_id long, score double",
    )
    # A row matched in several hash tables has the same score in each, so its duplicates share a dense rank.
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        matches.select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(f"rank <= {k}")
        .distinct()
    )


def _top_k_in_cell(
    cell: pa.RecordBatch, dimensions: int, k: int
) -> Iterator[pa.RecordBatch]:
    n_members = int(np.searchsorted(vector(cell, "is_probe"), True))
    if n_members in (0, cell.num_rows):
        return
    ids = vector(cell, "vec_id")[:n_members]
    members = to_dense_matrix(cell.slice(0, n_members), "vector", dimensions, float)
    for tile in split_into_tiles([cell.slice(n_members)], n_members):
        query_ids = vector(tile, "vec_id")
        queries = to_dense_matrix(tile, "vector", dimensions, float)
        not_self = query_ids[:, None] != ids
        approx_scores = np.where(not_self, queries @ members.T, -np.inf)
        # Matrix product rounding depends on row position, so candidates are rescored in a fixed summation order.
        tolerance = 1e-12 * np.abs(queries).sum(axis=1) * np.abs(members).max()
        kth_index = max(0, n_members - k)
        threshold = (
            np.partition(approx_scores, kth_index, axis=1)[:, kth_index] - tolerance
        )
        rows, columns = np.nonzero(not_self & (approx_scores >= threshold[:, None]))
        scores = np.zeros(len(rows))
        for query_axis, member_axis in zip(queries.T.copy(), members.T.copy()):
            scores += query_axis[rows] * member_axis[columns]
        top_k = top_k_match_indices(rows, ids[columns], scores, k)
        yield pa.record_batch(
            {
                "query_id": query_ids[rows[top_k]],
                "vec_id": ids[columns[top_k]],
                "score": scores[top_k],
            }
        )
