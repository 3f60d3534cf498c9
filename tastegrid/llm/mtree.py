"""Exact top-k search by integer inner product, using M-trees (Ciaccia, Patella and Zezula, VLDB 1997).

The inner product is not a metric, so each vector x is augmented with the component sqrt(M - x.x), where M is the
largest x.x, and each query q with a 0. Their squared distance is then q.q + M - 2 q.x, so the nearest neighbour has
the highest score.

A tree is stored as a table of entries grouped into pages. A routing entry points to a `child` page whose subtree lies
within its covering `radius`; a leaf entry is an indexed row. Every entry stores `parent_distance`, the distance to its
parent routing entry.

Distance cannot prune duplicate vectors, so each row also stores `copies_before`, the number of duplicates with a
smaller id, and each routing entry stores the minimum over its subtree. A top-k search skips entries where it exceeds k.
"""

from __future__ import annotations

import heapq
import math
from collections import deque
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, expr, floor, transform, when

from tastegrid.functions.arrow import find_run_starts, vector
from tastegrid.llm.vectors import (
    top_k_match_indices,
    to_dense_matrix,
    is_finite,
    get_valid_vectors,
)
from tastegrid.operators.ordering import top_k_per_group
from tastegrid.session import compute_shard_count
from tastegrid.settings import require
from tastegrid.sources.scratch import materialize

ENTRY_SCHEMA = """
    shard long, vec_id long, vector array<long>,
    page long, child long, radius double, parent_distance double, copies_before long
"""

# Sentinel `child` value for leaf entries. Page 0 is the root, so it is never a child.
_NO_CHILD = 0
_NO_SCORE = -np.iinfo(np.int64).max
_COMPONENTS_PER_TASK = 1 << 21
_QUERY_BATCH_SIZE = 2048
# Distances have rounding error, so bounds are widened by this fraction of the vector norms. Scores stay exact.
_PRUNING_TOLERANCE = 1e-6


def quantise_embedding(embedding: Column | str, scale: float) -> Column:
    """Return `floor(scale * x)` for each component, or null if the vector is null or contains a null, NaN or infinity."""
    return when(
        is_finite(embedding),
        transform(embedding, lambda value: floor(value.cast("double") * scale)),
    )


@dataclass(frozen=True)
class MTreeIndex:
    """One M-tree per shard, stored as `ENTRY_SCHEMA` rows. Sharding by id hash spreads out duplicate vectors."""

    entries: DataFrame
    n_shards: int
    dimensions: int

    @classmethod
    def build(cls, df: DataFrame, page_size: int = 256) -> MTreeIndex:
        """Build an index from `vec_id, embedding`, where the embedding holds integer values.

        Rows with a null id, vector or component are dropped. Duplicate ids keep only their greatest vector.
        Shorter vectors, including empty ones, are zero-padded. Other columns are ignored.
        """
        require(page_size >= 2, "page_size must be at least 2")
        sharded, n_shards, dimensions = _shard_vectors(df, "shard")

        def build_tree(shard: pa.Table) -> pa.Table:
            return bulk_load(shard, dimensions, page_size)

        return cls(
            materialize(
                sharded.groupBy("shard").applyInArrow(build_tree, ENTRY_SCHEMA), "mtree"
            ),
            n_shards,
            dimensions,
        )

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return `query_id, rank, vec_id, score` for each query's top `k` matches, excluding its own id.

        Queries are cleaned like the indexed rows. Ties are broken by the smaller `vec_id`, and a query gets fewer than
        `k` matches if there are too few rows. An empty index or query set gives an empty result. Fails if a score
        could overflow a bigint.
        """
        require(k >= 1, "k must be at least 1")
        query_vectors, n_blocks, _ = _shard_vectors(queries, "block")
        dimensions = self.dimensions

        def search_shard(entries: pa.Table, block: pa.Table) -> pa.Table:
            results = [(np.zeros(0, np.int64),) * 3]
            if entries.num_rows:
                tree = MTree(entries, dimensions)
                for batch in block.combine_chunks().to_batches(_QUERY_BATCH_SIZE):
                    results.append(
                        tree.search(
                            vector(batch, "vec_id"),
                            to_dense_matrix(batch, "vector", dimensions, np.int64),
                            k,
                        )
                    )
            return pa.table(
                [np.concatenate(column) for column in zip(*results)],
                ["query_id", "vec_id", "score"],
            )

        trees = self.entries.withColumn(
            "block", expr(f"explode(sequence(0L, {n_blocks - 1}))")
        )
        blocks = query_vectors.withColumn(
            "shard", expr(f"explode(sequence(0L, {self.n_shards - 1}))")
        )
        cogrouped = trees.groupBy("shard", "block").cogroup(
            blocks.groupBy("shard", "block")
        )
        matches = cogrouped.applyInArrow(
            search_shard, "query_id long, vec_id long, score long"
        )
        top_k = top_k_per_group(matches, ["query_id"], [desc("score"), "vec_id"], k)
        return top_k.select("query_id", "rank", "vec_id", "score")


def _shard_vectors(df: DataFrame, shard_column: str) -> tuple[DataFrame, int, int]:
    """Assign valid vectors to task-sized shards. Return the sharded vectors, shard count and dimensions."""
    valid_df, n_rows, dimensions = get_valid_vectors(df)
    n_shards = max(
        compute_shard_count(df.sparkSession, n_rows),
        math.ceil(n_rows * dimensions / _COMPONENTS_PER_TASK),
    )
    columns = [
        f"pmod(xxhash64(vec_id), {n_shards}) AS {shard_column}",
        "vec_id",
        "CAST(vector AS array<long>) AS vector",
    ]
    return valid_df.selectExpr(*columns), n_shards, dimensions


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors, dtype=float).sum(axis=1)


def _copies_before(vectors: np.ndarray) -> np.ndarray:
    """Count the duplicates that precede each vector."""
    row_bytes = np.ascontiguousarray(vectors).view(f"V{vectors[0].nbytes}").ravel()
    order = np.argsort(row_bytes, kind="stable")
    counts = np.empty(len(order), np.int64)
    counts[order] = np.arange(len(order)) - np.searchsorted(
        row_bytes[order], row_bytes[order]
    )
    return counts


def bulk_load(rows: pa.Table, dimensions: int, page_size: int) -> pa.Table:
    """Build a tree top-down, clustering the rows around sampled pivots whenever they exceed the page size."""
    rows = rows.sort_by("vec_id")
    vectors = to_dense_matrix(rows, "vector", dimensions, np.int64)
    max_squared_norm = _squared_norms(vectors).max()
    copies_before = _copies_before(vectors)
    points = np.column_stack(
        [vectors, np.sqrt(max_squared_norm - _squared_norms(vectors))]
    )

    def compute_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.sqrt(
            (2 * max_squared_norm - 2 * points[left] @ points[right].T).clip(min=0)
        )

    pages, page_ids = [], count(1)
    queue = deque([(0, np.arange(len(points)), np.zeros(len(points)))])
    while queue:
        page, members, parent_distances = queue.popleft()
        selected = np.arange(len(members))
        children = np.full(len(members), _NO_CHILD)
        radii = np.zeros(len(members))
        min_copies_before = copies_before[members]
        if len(members) > page_size:
            selected, clusters = _cluster(
                points[members], min(page_size, math.ceil(2 * len(members) / page_size))
            )
            children = children[selected]
            radii = radii[selected]
            min_copies_before = np.array(
                [copies_before[members[cluster]].min() for cluster in clusters]
            )
            for i, (pivot, cluster) in enumerate(zip(selected, clusters)):
                pivot_distances = compute_distances(members[cluster], members[pivot])
                children[i], radii[i] = next(page_ids), pivot_distances.max()
                queue.append((children[i], members[cluster], pivot_distances))
        pages.append(
            (
                members[selected],
                np.full(len(selected), page),
                children,
                radii,
                parent_distances[selected],
                min_copies_before,
            )
        )
    row_indices, *columns = map(np.concatenate, zip(*pages))
    entries = rows.take(row_indices)
    names = ["page", "child", "radius", "parent_distance", "copies_before"]
    return pa.table([*entries.columns, *columns], [*entries.column_names, *names])


def _cluster(
    points: np.ndarray, n_clusters: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the pivot indices and the point indices in each pivot's cluster. All points must have the same norm."""
    pivots = np.random.default_rng(len(points)).choice(
        len(points), n_clusters, replace=False
    )
    batches = np.array_split(points, math.ceil(len(points) / _QUERY_BATCH_SIZE))
    nearest = np.concatenate(
        [(batch @ points[pivots].T).argmax(axis=1) for batch in batches]
    )
    used_pivots, sizes = np.unique(nearest, return_counts=True)
    if sizes.max() > 0.9 * len(points):
        # Duplicate points all map to the same pivot. Split evenly instead to keep the tree shallow.
        clusters = np.array_split(
            np.argsort(points @ points[pivots[0]], kind="stable"), n_clusters
        )
        return np.array([cluster[0] for cluster in clusters]), clusters
    return pivots[used_pivots], np.split(
        np.argsort(nearest, kind="stable"), sizes.cumsum()[:-1]
    )


class MTree:
    """In-memory M-tree for one shard. `n_scored` counts the inner products computed across searches."""

    def __init__(self, entries: pa.Table, dimensions: int) -> None:
        entries = entries.sort_by("page")
        self._ids = vector(entries, "vec_id")
        self._children = vector(entries, "child")
        self._radii = vector(entries, "radius")
        self._parent_distances = vector(entries, "parent_distance")
        self._copies_before = vector(entries, "copies_before")
        self._vectors = to_dense_matrix(entries, "vector", dimensions, np.int64)
        self._largest = _squared_norms(self._vectors).max()
        self._pages = np.split(
            np.arange(entries.num_rows), find_run_starts(vector(entries, "page"))[1:]
        )
        self.n_scored = 0

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query ids, vector ids and scores of each query's top `k` matches.

        Queries are batched so that a page is read once and scored with one matrix product. A priority queue orders
        the pending pages by distance lower bound. Each query's greedy descent through its nearest pivots takes
        precedence, to shrink its `search_radius` (the distance to its k-th best match) early.
        """
        query_squared_norms = _squared_norms(queries)
        score_bound = math.sqrt(query_squared_norms.max(initial=0) * self._largest)
        require(
            score_bound < 0.999 * 2**63,
            "the vectors are too long for their inner products to fit into a bigint",
        )
        exact_dtype = float if score_bound < 2**52 else np.int64
        queries = queries.astype(exact_dtype)
        tolerance = _PRUNING_TOLERANCE * np.sqrt(query_squared_norms + self._largest)
        top_k = _TopKBuffer(query_ids, k)
        search_radius = np.full(len(queries), np.inf)

        def scores_to_distances(
            query_indices: np.ndarray, scores: np.ndarray
        ) -> np.ndarray:
            return np.sqrt(
                (
                    query_squared_norms[query_indices] + self._largest - 2.0 * scores.T
                ).clip(min=0)
            ).T

        pages = [entries[self._copies_before[entries] <= k] for entries in self._pages]
        tiebreaker = count()
        queue = [
            (
                False,
                0.0,
                next(tiebreaker),
                (0, np.inf, np.arange(len(queries)), np.zeros(len(queries))),
            )
        ]
        while queue:
            is_deferred, _, _, (page, radius, query_indices, pivot_distances) = (
                heapq.heappop(queue)
            )
            in_range = pivot_distances - radius <= search_radius[query_indices]
            query_indices, pivot_distances, entries = (
                query_indices[in_range],
                pivot_distances[in_range],
                pages[page],
            )
            # Prune entries by applying the triangle inequality to distances that are already known.
            lower_bounds = (
                np.abs(pivot_distances[:, None] - self._parent_distances[entries])
                - self._radii[entries]
            )
            is_candidate = lower_bounds <= search_radius[query_indices, None]
            query_indices, entries = (
                query_indices[is_candidate.any(axis=1)],
                entries[is_candidate.any(axis=0)],
            )
            if not len(query_indices):
                continue
            scores = (
                queries[query_indices] @ self._vectors[entries].astype(exact_dtype).T
            )
            self.n_scored += scores.size
            if self._children[entries[0]] == _NO_CHILD:
                filled = top_k.offer(query_indices, self._ids[entries], scores)
                search_radius[filled] = (
                    scores_to_distances(filled, top_k.scores[filled, -1])
                    + tolerance[filled]
                )
                continue
            nearest = (
                np.full(len(query_indices), -1)
                if is_deferred
                else entries[scores.argmax(axis=1)]
            )
            for entry, entry_distances in zip(
                entries, scores_to_distances(query_indices, scores).T
            ):
                child = self._children[entry]
                radius = self._radii[entry]
                for defer, mask in (
                    (False, nearest == entry),
                    (True, nearest != entry),
                ):
                    if mask.any():
                        visit = (
                            child,
                            radius,
                            query_indices[mask],
                            entry_distances[mask],
                        )
                        heapq.heappush(
                            queue,
                            (
                                defer,
                                entry_distances[mask].min() - radius,
                                next(tiebreaker),
                                visit,
                            ),
                        )
        return top_k.matches()


class _TopKBuffer:
    """The running top `k` matches of each query, in descending score order."""

    def __init__(self, query_ids: np.ndarray, k: int) -> None:
        self._query_ids, self._k = query_ids, k
        self._ids = np.zeros((len(query_ids), k), np.int64)
        self.scores = np.full((len(query_ids), k), _NO_SCORE)

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> np.ndarray:
        """Merge in a leaf's `scores[query, row]`. Return the indices of affected queries that have `k` matches."""
        rows, columns = np.nonzero(
            scores >= self.scores[query_indices, -1:].astype(scores.dtype)
        )
        not_self_match = self._query_ids[query_indices[rows]] != ids[columns]
        rows = rows[not_self_match]
        columns = columns[not_self_match]
        affected = query_indices[np.unique(rows)]
        all_ids = np.append(self._ids[affected], ids[columns])
        all_scores = np.append(
            self.scores[affected], scores[rows, columns].astype(np.int64)
        )
        top_indices = top_k_match_indices(
            np.append(affected.repeat(self._k), query_indices[rows]),
            all_ids,
            all_scores,
            self._k,
        )
        top_indices = top_indices.reshape(-1, self._k)
        self._ids[affected], self.scores[affected] = (
            all_ids[top_indices],
            all_scores[top_indices],
        )
        return affected[self.scores[affected, -1] > _NO_SCORE]

    def matches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        has_match = self.scores > _NO_SCORE
        return (
            self._query_ids.repeat(has_match.sum(axis=1)),
            self._ids[has_match],
            self.scores[has_match],
        )
