"""Tests for the core operators that keep work evenly distributed across partitions."""

from __future__ import annotations

from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import desc, spark_partition_id

from tastegrid.functions.arrow import sum_sorted_groups
from tastegrid.functions.scores import dot
from tastegrid.functions.tiles import EXCLUDED_SCORE, select_top_k_cells
from tastegrid.operators.joins import join_lookup
from tastegrid.operators.ordering import add_row_numbers, top_k_per_group
from tastegrid.queries import content, content_sql, serving, serving_sql
from tastegrid.queries.inputs import load_saved_model
from tastegrid.sources.scratch import new_scratch_path, get_shared_folder
from tests.made_up_tables import generate_edge_case_tables
from tests.support import (
    LARGE_SCALE_CONF,
    assert_matches_sql,
    assert_same_rows,
    create_df,
    new_session,
    get_physical_plan,
    write_tables,
)

TIE_PRONE_SCORES = st.sampled_from([EXCLUDED_SCORE, -2, 0, 1e-12, 1e-8, 3])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(huge, how):
    df = huge.range(3000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE id END AS key", "id % 5 AS value"
    )
    lookup_df = huge.range(0, 3000, 2).selectExpr(
        "id AS key", "explode(array('a', 'b')) AS name"
    )
    assert_same_rows(
        join_lookup(df, lookup_df, ["key"], 10**9, how), df.join(lookup_df, "key", how)
    )


def test_salted_join_distributes_hot_key_across_partitions(spark):
    session = new_session(
        spark, LARGE_SCALE_CONF | {"spark.sql.shuffle.partitions": 20}
    )
    df = session.range(30_000).selectExpr("if(id % 3 = 0, 0, id) AS key", "id AS value")
    joined_df = join_lookup(df, session.range(30_000).toDF("key"), ["key"], 10**9)
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 3000


def test_broadcasts_only_within_size_threshold(spark, huge, awkward_dir):
    df = huge.range(10).toDF("key")
    assert "SortMergeJoin" not in get_physical_plan(
        join_lookup(df, df.limit(3), ["key"], 100)
    )
    assert "SortMergeJoin" in get_physical_plan(
        join_lookup(df, df.limit(3), ["key"], 10**9)
    )
    assert load_saved_model(spark, awkward_dir).catalog.n_blocks == 1
    assert load_saved_model(huge, awkward_dir).catalog.n_blocks == 3


def test_row_numbers_are_consecutive_across_partitions(huge):
    df = huge.range(1000).selectExpr("id", "id % 2 AS label")
    numbered = add_row_numbers(df, [desc("id")], "place", start=0, within=["label"])
    assert numbered.n_rows == 1000
    assert_same_rows(
        numbered.table, [(key, key % 2, (999 - key) // 2) for key in range(1000)]
    )


@pytest.mark.parametrize("k", [3, 1200])
def test_top_k_per_group_applies_partial_limit_before_final_shuffle(spark, k):
    top_k_df = top_k_per_group(
        spark.range(9000).selectExpr("id % 2 AS label", "id"), ["label"], ["id"], k
    )
    assert_same_rows(top_k_df, [(key % 2, key, key // 2 + 1) for key in range(2 * k)])
    assert "row_number(), 3, Partial" in get_physical_plan(
        top_k_df
    ) or "SPARK_PARTITION_ID" in get_physical_plan(top_k_df)


def test_neighbours_are_exact_when_most_items_have_identical_features(huge, tmp_path):
    tables = generate_edge_case_tables()
    tables["title_metadata"] += [
        (item_id, "Action,Drama", "East", "TV") for item_id in range(-150, 0)
    ]
    tables["item_factors"] += [
        (item_id, 0.0, [0.5, 0.0, -0.25, 1.0], 7.0) for item_id in range(1000, 1150)
    ]
    data_dir = write_tables(tmp_path, tables)
    assert_matches_sql(
        content.similar_items_by_content(huge, data_dir),
        content_sql.SIMILAR_ITEMS_BY_CONTENT,
        data_dir,
    )
    assert_matches_sql(
        serving.similar_items_by_factors(huge, data_dir),
        serving_sql.SIMILAR_ITEMS_BY_FACTORS,
        data_dir,
    )


@pytest.mark.parametrize("length", [1, 100, 200])
def test_dot_product_supports_any_vector_length(spark, length):
    left, right = np.random.default_rng(0).normal(size=(2, length))
    df = create_df(
        spark,
        [(list(left), list(right)), (None, list(right))],
        "a array<double>, b array<double>",
    )
    assert_same_rows(
        df.repartition(2).select(dot("a", "b", length)),
        [(float(left @ right),), (None,)],
    )


@settings(deadline=None, database=None, derandomize=True)
@given(
    arrays(
        float,
        st.tuples(st.integers(1, 4), st.integers(1, 90)),
        elements=TIE_PRONE_SCORES,
    ),
    st.integers(1, 12),
)
def test_top_k_cells_match_full_sort(scores, k):
    expected = []
    for row, row_scores in enumerate(scores):
        ranked = sorted(
            (-round(score, 9), column)
            for column, score in enumerate(row_scores)
            if score != EXCLUDED_SCORE
        )
        expected += [
            (row, column, rank) for rank, (_, column) in enumerate(ranked[:k], 1)
        ]
    cells, ranks = select_top_k_cells(scores, k)
    assert list(zip(*cells, ranks)) == expected


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(0, 3), min_size=1).map(sorted), st.integers(1, 5))
def test_group_sums_are_independent_of_batch_boundaries(keys, batch_size):
    table = pa.table(
        {
            "key": keys,
            "sums": [[1.0, key] for key in keys],
            "places": [[n] for n in range(len(keys))],
        }
    )
    totals = pa.Table.from_batches(
        sum_sorted_groups(table.to_batches(batch_size), ["key"], ["sums"], ["places"])
    )
    indices_by_key = {
        key: [n for n, row_key in enumerate(keys) if row_key == key] for key in keys
    }
    assert_same_rows(
        totals,
        [
            (key, [len(indices), key * len(indices)], indices)
            for key, indices in indices_by_key.items()
        ],
    )


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_path(spark, "test")


def test_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
