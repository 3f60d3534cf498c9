from __future__ import annotations

import pytest

from tastegrid.models.popularity import ItemRanking, bayesian_scores
from tastegrid.models.registry import RECOMMENDERS, ModelComponents
from tastegrid.settings import Settings
from tests.support import assert_same_rows, create_df

TRAIN = [
    (1, 10, 4.0),
    (2, 10, 4.0),
    (3, 10, 4.0),
    (4, 10, 4.0),
    (1, 20, 9.0),
    (2, 20, 9.0),
    (1, 30, 10.0),
]


def entries(recs_by_user: dict[int, list[int]]) -> list[tuple]:
    return [
        (user, rank, item)
        for user, items in recs_by_user.items()
        for rank, item in enumerate(items, 1)
    ]


def test_bayesian_prior_is_mean_of_item_means(spark):
    scores = bayesian_scores(create_df(spark, TRAIN), 2).select("item_id", "score")
    assert_same_rows(scores, [(30, 8.444444), (20, 8.333333), (10, 5.222222)], 1e-6)


@pytest.mark.parametrize(
    "model, expected",
    {
        "popularity_unfiltered": dict.fromkeys([1, 2, 3, 99], [10, 20]),
        "popularity_filtered": {2: [30], 3: [20, 30], 99: [10, 20]},
        "bayesian_unfiltered": dict.fromkeys([1, 2, 3, 99], [30, 20]),
        "bayesian_filtered": {2: [30], 3: [30, 20], 99: [30, 20]},
    }.items(),
)
def test_recommendations_for_known_users_cold_start_users_and_users_who_rated_all_items(
    spark, model, expected
):
    recommender = RECOMMENDERS[model](
        ModelComponents(create_df(spark, TRAIN), Settings(prior_weight=2))
    )
    recs = recommender.recommend(
        create_df(spark, zip([1, 2, 3, 99]), "user_id long"), 2
    )
    assert_same_rows(recs.select("user_id", "rank", "item_id"), entries(expected))


@pytest.mark.parametrize("k", [1, 10, 70])
def test_top_unrated_searches_beyond_top_ranked_items(huge, k):
    """Cover boundary cases where users have just enough, or just too few, unrated items among the top 128 or 192."""
    items = range(400)
    histories = {
        n: set(range(n))
        for n in (0, 63, 64, 65, 118, 119, 122, 123, 127, 128, 129, 395, 400)
    }
    histories |= {
        1000: set(items) - {0, 63, 64, 127, 128, 399},
        1001: set(range(0, 400, 2)),
        1002: set(range(1, 300)),
    }
    rated = [
        (user, item)
        for user, seen in histories.items()
        for item in [*seen, *seen, 9999]
    ] + [(7777, 0)]
    item_ranking = ItemRanking(
        create_df(
            huge,
            [(item, float(-(item // 3))) for item in items],
            "item_id long, score double",
        )
    )
    users = create_df(huge, zip(histories), "user_id long")
    recs = item_ranking.top_unrated(
        users, k, create_df(huge, rated, "user_id long, item_id long")
    )
    expected = {
        user: [item for item in items if item not in seen][:k]
        for user, seen in histories.items()
    }
    assert_same_rows(recs.select("user_id", "rank", "item_id"), entries(expected))


def test_scores_equal_to_nine_decimals_are_tied(spark):
    item_ranking = ItemRanking(
        create_df(
            spark,
            [(3, 1 + 1e-12), (2, 1.0), (9, 1 + 1e-8)],
            "item_id long, score double",
        )
    )
    expected = [(9, 1), (2, 2), (3, 3)]
    assert_same_rows(item_ranking.ranking().select("item_id", "rank"), expected)
    assert_same_rows(
        item_ranking.top(create_df(spark, [(1,)], "user_id long"), 5).select(
            "item_id", "rank"
        ),
        expected,
    )
