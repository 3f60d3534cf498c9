from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from tastegrid.llm import queries, queries_sql
from tastegrid.llm.cross_polytope import (
    HashTables,
    approximate_neighbours,
    hadamard_transform,
)
from tastegrid.llm.mtree import MTree, MTreeIndex, bulk_load, quantise_embedding
from tests.llm.support import given, run_duckdb_query, add_conflicting_columns
from tests.support import assert_same_rows, create_df, get_test_data_dir, rows_of

INVALID_VECTOR_ROWS = [
    (None, [1.0]),
    (900, None),
    (901, [1.0, None]),
    (902, [math.nan, 1.0]),
    (903, [-math.inf]),
]


def embeddings(spark, rows) -> DataFrame:
    return add_conflicting_columns(
        create_df(spark, rows, "vec_id long, embedding array<double>").repartition(3)
    )


def brute_force_knn(vectors: dict[int, list], query_ids, k: int) -> list[tuple]:
    neighbours = []
    for query_id in query_ids:
        scored = [
            (-sum(a * b for a, b in zip(vectors[query_id], vectors[vec_id])), vec_id)
            for vec_id in vectors
            if vec_id != query_id
        ]
        neighbours += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scored)[:k], 1)
        ]
    return neighbours


def make_clustered_vectors(
    n_rows: int, dimensions: int, n_clusters: int, noise_std: float
) -> np.ndarray:
    rng = np.random.default_rng(n_rows)
    centroids = rng.normal(size=(n_clusters, dimensions))
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    return centroids[rng.integers(n_clusters, size=n_rows)] + noise_std * rng.normal(
        size=(n_rows, dimensions)
    )


def build_mtree(points: np.ndarray, page_size: int) -> tuple[MTree, pa.Table]:
    table = pa.table({"vec_id": np.arange(len(points)), "vector": points.tolist()})
    entries = bulk_load(table, points.shape[1], page_size)
    return MTree(entries, points.shape[1]), entries


def assert_valid_neighbors(
    actual: list[tuple], vectors: dict[int, list], query_ids, k: int
) -> None:
    """Assert that neighbour lists are complete and correctly ranked, with exact scores and recall of at least 0.9."""
    expected = brute_force_knn(vectors, query_ids, k)
    assert [row[:2] for row in actual] == sorted(row[:2] for row in expected)
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    for query_id, _, vec_id, score in actual:
        assert vec_id != query_id and score == pytest.approx(
            sum(a * b for a, b in zip(vectors[query_id], vectors[vec_id])), 1e-12
        )
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.9 * len(expected)


@pytest.mark.parametrize("scale", [2, 64, 3e8])
def test_mtree_is_exact_with_ties_duplicates_and_scores_beyond_double_precision(scale):
    points = np.floor(make_clustered_vectors(600, 6, 5, 0.3) * scale).astype(np.int64)
    points[::3] = points[0]
    tree, entries = build_mtree(points, page_size=8)
    assert np.bincount(entries["page"]).max() <= 8
    query_ids = np.arange(0, 600, 20)
    expected = brute_force_knn(dict(enumerate(points.tolist())), query_ids.tolist(), 7)
    assert np.column_stack(tree.search(query_ids, points[query_ids], 7)).tolist() == [
        [row[0], *row[2:]] for row in expected
    ]


def test_mtree_prunes_most_candidates_on_clustered_data():
    points = np.floor(make_clustered_vectors(20_000, 16, 60, 0.01) * 256).astype(
        np.int64
    )
    tree, _ = build_mtree(points, page_size=128)
    _, _, scores = tree.search(np.full(200, -1), points[:200], 5)
    assert np.array_equal(
        scores.reshape(200, 5), -np.sort(-(points[:200] @ points.T))[:, :5]
    )
    assert tree.n_scored < 0.15 * 200 * len(points)


def test_mtree_indexes_all_duplicates_but_scores_only_lowest_ids():
    points = np.floor(make_clustered_vectors(9000, 16, 60, 0.01) * 256).astype(np.int64)
    points[::3] = 2 * points[0]
    tree, entries = build_mtree(points, page_size=32)
    assert sorted(
        row["vec_id"] for row in entries.to_pylist() if not row["child"]
    ) == list(range(9000))
    query_ids = np.arange(0, 9000, 30)
    _, neighbour_ids, _ = tree.search(query_ids, points[query_ids], 5)
    assert neighbour_ids.reshape(-1, 5).tolist() == [
        [3, 6, 9, 12, 15],
        *[[0, 3, 6, 9, 12]] * 299,
    ]
    assert tree.n_scored < 0.1 * len(query_ids) * 3000


def test_exact_search_with_many_shards_and_edge_case_rows(huge):
    vectors = dict(enumerate(make_clustered_vectors(450, 5, 4, 0.2).tolist())) | {
        500: [0.0] * 5,
        501: [],
        502: [3.0],
        -1: [-0.01],
    }
    df = embeddings(
        huge, [*vectors.items(), (0, vectors[0]), (502, [2.0]), *INVALID_VECTOR_ROWS]
    )
    df = df.withColumn("embedding", quantise_embedding("embedding", 4))
    neighbours_df = MTreeIndex.build(df, page_size=10).search(
        df.filter("vec_id % 3 = 0 OR vec_id IS NULL"), 4
    )
    quantised = {
        vec_id: [math.floor(4 * x) for x in vector]
        for vec_id, vector in vectors.items()
    }
    assert_same_rows(
        neighbours_df,
        brute_force_knn(
            quantised, [vec_id for vec_id in vectors if vec_id % 3 == 0], 4
        ),
    )


def test_raises_if_scores_would_overflow():
    points = np.full((2, 2), 1 << 40)
    with pytest.raises(ValueError, match="bigint"):
        build_mtree(points, 4)[0].search(np.arange(2), points, 1)


def test_exact_query_matches_reference_sql(spark):
    expected = run_duckdb_query(
        queries_sql.EXACT_NEIGHBOURS_SQL, embeddings=given("embeddings", "sf0.1")
    )
    assert_same_rows(
        queries.exact_neighbours(spark, get_test_data_dir("sf0.1")), expected
    )


def test_hadamard_transform_matches_matrix_product():
    hadamard_matrix = (-1.0) ** np.bitwise_count(np.arange(16)[:, None] & np.arange(16))
    columns = np.random.default_rng(0).normal(size=(16, 5))
    assert np.allclose(hadamard_transform(columns), hadamard_matrix @ columns / 4)


def test_probe_sequence_starts_at_query_bucket_and_covers_all_buckets():
    hash_tables = HashTables(dimensions=8, n_tables=3, bits=6, seed=0)
    points = make_clustered_vectors(50, 8, 50, 1)
    probes = hash_tables.buckets(points, 64)
    assert np.array_equal(probes[:, :, :1], hash_tables.buckets(points * 2.0**-900, 1))
    assert np.array_equal(probes[:, :, :5], hash_tables.buckets(points, 5))
    assert all(
        sorted(point_probes.ravel()) == list(range(3 * 64)) for point_probes in probes
    )


def test_approximate_search_with_varying_norms_duplicates_and_edge_case_rows(huge):
    points = make_clustered_vectors(900, 20, 30, 0.15) * np.random.default_rng(
        0
    ).uniform(0.5, 2, (900, 1))
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist())) | {1000: [1.0, 2.0]}
    df = embeddings(
        huge,
        [
            *vectors.items(),
            (10, vectors[10]),
            (910, [0.0] * 20),
            (920, []),
            *INVALID_VECTOR_ROWS,
        ],
    )
    neighbours = rows_of(
        approximate_neighbours(
            df, df.filter("vec_id % 10 = 0"), 8, n_tables=4, sample_size=60
        )
    )
    assert_valid_neighbors(
        neighbours, vectors, [vec_id for vec_id in vectors if vec_id % 10 == 0], 8
    )


def test_small_table_returns_all_candidates_and_breaks_ties_by_lowest_id(spark):
    vectors = {4: [1.0, 0.0], 3: [1.0, 0.0], 2: [1.0, 0.0], 1: [-1.0, 0.0]}
    df = embeddings(spark, vectors.items())
    assert_same_rows(
        approximate_neighbours(df, df, 20, recall=0.1),
        brute_force_knn(vectors, vectors, 20),
    )


def test_duplicate_vectors_get_k_neighbours_for_low_and_high_query_ids(huge):
    vectors = {vec_id: [2.0, -0.0 if vec_id % 2 else 0.0] for vec_id in range(300)} | {
        300: [1.0, 1.0],
        301: [-1.0, 3.0],
    }
    df = embeddings(huge, vectors.items())
    assert_same_rows(
        approximate_neighbours(df, df, 3, recall=1, sample_size=302),
        brute_force_knn(vectors, vectors, 3),
    )


def test_empty_inputs(spark):
    empty_df = embeddings(spark, [])
    non_empty_df = embeddings(spark, [(1, [1.0]), (2, [2.0])])
    for corpus_df, queries_df in ((empty_df, non_empty_df), (non_empty_df, empty_df)):
        assert MTreeIndex.build(corpus_df).search(queries_df, 3).isEmpty()
        assert approximate_neighbours(corpus_df, queries_df, 3).isEmpty()


def test_approximate_query_meets_recall_target(spark):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in given("embeddings", "sf0.1").to_pylist()
    }
    neighbours = rows_of(
        queries.approximate_neighbours(spark, get_test_data_dir("sf0.1"))
    )
    assert_valid_neighbors(
        neighbours, vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
