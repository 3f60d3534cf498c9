from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from tastegrid.operators.metrics import GroundTruth, mean_scores, user_scores
from tastegrid.operators.outside_lists import OutsideLists
from tastegrid.queries.outside_lists import bootstrap_metric_intervals
from tastegrid.queries.outside_lists_sql import PER_USER_METRICS
from tastegrid.sources.tables import SCHEMAS
from tests.support import (
    assert_same_rows,
    create_df,
    get_test_data_dir,
    rows_of,
    run_duckdb_sql,
)


def create_recommendations_and_truth(
    spark, recs_by_user: dict[int, list[int]], truth: dict[int, list[int]]
):
    rec_rows = [
        (user, rank, item)
        for user, items in recs_by_user.items()
        for rank, item in enumerate(items, 1)
    ]
    holdout = create_df(
        spark, [(user, item, 9.0) for user, items in truth.items() for item in items]
    )
    return create_df(
        spark, rec_rows, "user_id long, rank int, item_id long"
    ), GroundTruth.of({"test": holdout})


def test_metrics_are_averaged_over_held_out_users(spark):
    recs, truth = create_recommendations_and_truth(
        spark,
        {1: [10, 20, 30], 2: [40, 50, 60, 70], 4: [10]},
        {1: [10, 30, 30], 2: [50, 70, 80, 90], 3: [10]},
    )
    per_user = user_scores(recs, truth, 3).select(
        "user_id", "first_hit", "recall", "ndcg"
    )
    assert_same_rows(
        per_user,
        [(1, 1, 1.0, 0.919721), (2, 2, 0.25, 0.296082), (3, None, 0.0, 0.0)],
        1e-6,
    )
    assert_same_rows(
        mean_scores(recs, truth, [3]), [("test", 3, 3, 0.416667, 0.405268)], 1e-6
    )


def test_duplicate_item_counts_once_for_recall_and_each_time_for_ndcg(spark):
    recs, truth = create_recommendations_and_truth(spark, {1: [10, 10]}, {1: [10]})
    assert_same_rows(
        mean_scores(recs, truth, [3]).select("recall", "ndcg"), [(1.0, 1.630930)], 1e-6
    )


def test_all_reports_support_more_than_1000_models(spark):
    """The 501 even-numbered models have a hit at rank 1 for user 1. No model has recommendations for user 2."""
    recs = OutsideLists(
        create_df(
            spark,
            [(1, f"m{n:04d}", 1, 10 + n % 2) for n in range(1001)],
            SCHEMAS["rec_lists"],
        )
    )
    train = create_df(spark, [(3, 10, 8.0), (3, 11, 8.0)])
    test = create_df(spark, [(1, 10, 9.0), (2, 10, 9.0)])
    truth = GroundTruth.of({"test": test})

    def count_and_sum(report, expr):
        return tuple(report.selectExpr("count(*)", f"sum({expr})").first())

    assert count_and_sum(recs.mean_scores(truth, [10]), "recall + ndcg") == (1001, 501)
    assert count_and_sum(recs.user_scores(truth, 10), "ndcg") == (2002, 501)
    assert count_and_sum(recs.scores_by_activity(truth, train, 10), "ndcg") == (
        1001,
        250.5,
    )
    assert count_and_sum(recs.paired_comparison(test, 10), "wins + losses") == (
        1001 * 500,
        501 * 500,
    )
    assert count_and_sum(
        recs.confidence_intervals(test, 10, n_resamples=20), "estimate"
    ) == (2002, 501)
    assert count_and_sum(recs.problems(train, test, 10), "n") == (2002, 1001 * (1 + 9))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1", "awkward"])
def test_bootstrap_intervals_are_close_to_normal_approximation(
    spark, awkward_dir, scale
):
    data_dir = awkward_dir if scale == "awkward" else get_test_data_dir(scale)
    scores = defaultdict(list)
    for model, *_, recall, ndcg in rows_of(run_duckdb_sql(PER_USER_METRICS, data_dir)):
        scores[model, "recall"].append(recall)
        scores[model, "ndcg"].append(ndcg)
    intervals = rows_of(bootstrap_metric_intervals(spark, data_dir))
    assert [row[:2] for row in intervals] == sorted(scores)
    for model, metric, estimate, low, high in intervals:
        values = np.array(scores[model, metric])
        std_error = values.std() / np.sqrt(len(values))
        assert (
            estimate == pytest.approx(values.mean(), abs=1e-12)
            and 0 <= low <= estimate <= high
        )
        assert [low, high] == pytest.approx(
            [estimate - 1.96 * std_error, estimate + 1.96 * std_error],
            abs=1.2 * std_error,
        )


def test_bootstrap_does_not_depend_on_partitioning(spark, huge, awkward_dir, empty_dir):
    assert_same_rows(
        bootstrap_metric_intervals(huge, awkward_dir),
        bootstrap_metric_intervals(spark, awkward_dir),
    )
    assert bootstrap_metric_intervals(spark, empty_dir).isEmpty()
