"""Tests that samples, sketches and approximate recommendations stay within their error bounds."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from tastegrid.operators.sampling import sample_exact
from tastegrid.plans.experiments import evaluate_on_sample
from tastegrid.queries import evaluation, preparation, profiling, serving
from tastegrid.queries.inputs import load_saved_model
from tests.brute_force import (
    LocalModel,
    group_items_by_user,
    compute_recall_and_ndcg,
    read_rows,
)
from tests.support import (
    assert_same_rows,
    create_df,
    get_test_data_dir,
    rows_of,
    write_tables,
)


def test_sample_has_exact_size_and_matches_source_distribution(spark):
    data_dir = get_test_data_dir("sf0.1")
    ratings = read_rows(data_dir, "ratings")
    sample = rows_of(preparation.sample_ratings(spark, data_dir))
    assert len(sample) == 200_000 and Counter(sample) <= Counter(ratings)
    for population, sampled in zip(
        map(np.sort, zip(*ratings)), map(np.sort, zip(*sample))
    ):
        cdfs = [
            np.searchsorted(values, population, "right") / len(values)
            for values in (population, sampled)
        ]
        assert np.abs(cdfs[0] - cdfs[1]).max() <= 0.01


@pytest.mark.parametrize("size", [0, 1, 600, 1999, 2000, 5000])
def test_duplicate_rows_are_sampled_individually(spark, size):
    counts = Counter(
        rows_of(
            sample_exact(
                create_df(spark, [(1, 1, 1.0), (2, 2, 2.0)] * 1000), size, seed=1
            )
        )
    )
    assert counts.total() == min(size, 2000)
    assert abs(counts[1, 1, 1.0] - counts[2, 2, 2.0]) <= 100


def test_keyed_sample_does_not_depend_on_partitioning(spark):
    single_partition, multi_partition = (
        sample_exact(spark.range(3000, numPartitions=n), 500, 1, "id") for n in (1, 7)
    )
    assert_same_rows(single_partition, multi_partition)


def test_distinct_counts_are_within_five_percent(spark, awkward_dir, empty_dir):
    for data_dir in (get_test_data_dir("sf0.01"), awkward_dir, empty_dir):
        ratings = read_rows(data_dir, "ratings")
        scopes = {"all": ratings, "positive": [row for row in ratings if row[2] >= 8]}
        profile = rows_of(profiling.approx_ratings_profile(spark, data_dir))
        assert [row[:2] for row in profile] == [
            (scope, len(rows)) for scope, rows in scopes.items()
        ]
        for scope, _, *estimates in profile:
            exact = [
                len({row[index] for row in scopes[scope]}) for index in (0, 1, slice(2))
            ]
            assert estimates == pytest.approx(exact, rel=0.05, abs=2)


def test_percentiles_are_within_half_a_percent(spark, awkward_dir, empty_dir):
    assert profiling.approx_activity_quantiles(spark, empty_dir).isEmpty()
    for data_dir in (get_test_data_dir("sf0.01"), awkward_dir):
        measures = {
            name: Counter() for name in ("user_rows", "user_positives", "item_rows")
        }
        for user, item, rating in read_rows(data_dir, "ratings"):
            measures["user_rows"][user] += 1
            measures["user_positives"][user] += rating >= 8
            measures["item_rows"][item] += 1
        estimates = rows_of(profiling.approx_activity_quantiles(spark, data_dir))
        assert len(estimates) == 18
        for measure, percent, estimate in estimates:
            values = np.sort(list(measures[measure].values()))
            positions = np.flatnonzero(values == estimate) + 1
            assert (
                np.abs(positions - percent * len(values) / 100).min()
                <= 0.005 * len(values) + 1
            )


def validate_and_measure_precision(session, data_dir: str) -> float:
    """Validate the structure and scores of the approximate recommendations and return their precision against the exact top-k."""
    model = LocalModel.saved_in(data_dir)
    train = read_rows(data_dir, "train_ratings")
    exact = rows_of(model.best_lists(model.users, train))
    approx = rows_of(serving.approx_mf_recommend(session, data_dir))
    assert [row[:2] for row in approx] == [row[:2] for row in exact]
    assert approx == sorted(approx, key=lambda row: (row[0], -round(row[3], 9), row[2]))
    assert len(
        {(user, item) for user, _, item, _ in approx} - {row[:2] for row in train}
    ) == len(approx)
    assert_same_rows(
        approx,
        [
            (user, rank, item, model.predict(user, item))
            for user, rank, item, _ in approx
        ],
    )
    cutoff_scores = {user: score for user, _, _, score in exact}
    return np.mean(
        [score >= cutoff_scores[user] - 1e-9 for user, _, _, score in approx]
    )


def test_approx_recommendations_have_high_precision(
    spark, huge, awkward_dir, empty_dir
):
    assert validate_and_measure_precision(spark, get_test_data_dir("sf0.01")) >= 0.98
    assert validate_and_measure_precision(spark, awkward_dir) >= 0.98
    assert validate_and_measure_precision(huge, awkward_dir) == 1
    assert serving.approx_mf_recommend(spark, empty_dir).isEmpty()


def test_approx_recommendations_stay_accurate_with_random_factors(spark, tmp_path):
    rng = np.random.default_rng(3)
    users = [(key, 0.0, rng.normal(size=30).tolist()) for key in range(300)]
    items = [(key, 0.0, rng.normal(size=30).tolist(), 7.0) for key in range(1000)]
    data_dir = write_tables(
        tmp_path, {"user_factors": users, "item_factors": items, "train_ratings": []}
    )
    assert validate_and_measure_precision(spark, data_dir) >= 0.98


@pytest.mark.parametrize("scale", ["awkward", "sf0.001", "sf0.01"])
def test_sampled_metrics_approximate_full_evaluation(spark, awkward_dir, scale):
    data_dir = awkward_dir if scale == "awkward" else get_test_data_dir(scale)
    truth = group_items_by_user(read_rows(data_dir, "test_ratings"))
    recs = rows_of(
        LocalModel.saved_in(data_dir).best_lists(
            truth, read_rows(data_dir, "train_ratings")
        )
    )
    scores = np.array(
        [
            compute_recall_and_ndcg(
                [row[2] for row in recs if row[0] == user], truth[user]
            )
            for user in truth
        ]
    )
    ((*counts, recall, ndcg),) = rows_of(evaluation.sampled_evaluation(spark, data_dir))
    n_sampled = min(len(truth), 100)
    assert counts == [len(truth), n_sampled]
    tolerance = (
        1e-12
        if n_sampled == len(truth)
        else 4 * scores.std(axis=0) / np.sqrt(n_sampled)
    )
    assert np.all(np.abs([recall, ndcg] - scores.mean(axis=0)) <= tolerance)


def test_large_holdout_samples_ten_percent_of_users_rounded_up(spark, awkward_dir):
    holdout = spark.range(1501).selectExpr("id AS user_id", "10L AS item_id")
    assert evaluate_on_sample(
        load_saved_model(spark, awkward_dir), holdout, 10
    ).first()[:2] == (1501, 151)


def test_sampled_metrics_are_null_for_empty_input(spark, empty_dir):
    assert_same_rows(
        evaluation.sampled_evaluation(spark, empty_dir), [(0, 0, None, None)]
    )
