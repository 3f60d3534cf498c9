"""Test queries against hand-computed results that are independent of both the library and its reference SQL."""

from __future__ import annotations

from datetime import date, datetime
from math import log2, sqrt

import pytest

from tastegrid.queries import content, outside_lists, serving, streams
from tests.support import assert_same_rows, write_tables

# Discounted gain of a hit at rank 2.
RANK_2_DISCOUNT = 1 / log2(3)
FIRST_DAY = datetime(2024, 2, 1)
SECOND_DAY = datetime(2024, 2, 2)

# User 1 rated items 1 and 2, giving genre weights A = 1 and B = 1/4. The model predicts 7, 9 and 5 for items 3, 4 and 5.
TABLES = {
    "title_metadata": [
        (item, genres, None, None)
        for item, genres in enumerate(["A", "A, B", "A", "B", "C"], 1)
    ],
    "train_ratings": [(1, 1, 6.0), (1, 2, 2.0)],
    "test_ratings": [(1, 3, 9.0), (1, 5, 9.0), (2, 4, 9.0)],
    "user_factors": [(1, 1.0, [1.0, 2.0])],
    "item_factors": [
        (1, 9.0, [0.0, 0.0], 5.0),
        (2, 9.0, [0.0, 0.0], 5.0),
        (3, 0.0, [1.0, 0.0], 5.0),
        (4, 0.0, [1.0, 1.0], 5.0),
        (5, 1.0, [0.0, -1.0], 5.0),
    ],
    "rec_lists": [
        (1, "a", 1, 3),
        (1, "a", 2, 5),
        (1, "b", 1, 1),
        (1, "b", 2, 3),
        (1, "b", 3, 1),
        (2, "b", 1, 4),
    ],
    "rating_events": [
        (1, 1, 3, 10.0, FIRST_DAY, FIRST_DAY),
        (1, 1, 3, 10.0, FIRST_DAY, FIRST_DAY),
        (2, 2, 3, 4.0, FIRST_DAY, FIRST_DAY),
        (3, 2, 4, 8.0, FIRST_DAY, SECOND_DAY),
        (4, 2, 3, 0.0, SECOND_DAY, SECOND_DAY),
    ],
}

# NDCG difference (model a minus model b) for user 1. For user 2, the difference is -1.
RANK_1_HIT_NDCG = 1 - RANK_2_DISCOUNT / (1 + RANK_2_DISCOUNT)
DAY = date(2024, 2, 1)

CASES = {
    content.content_profiles: [(1, "genre", "A", 1.0), (1, "genre", "B", 0.25)],
    content.content_recommend: [
        (1, 1, 3, 4 / sqrt(17)),
        (1, 2, 4, 1 / sqrt(17)),
        (1, 3, 5, 0.0),
    ],
    content.hybrid_recommend: [
        (1, 1, 4, 1.0, 0.25, 0.775),
        (1, 2, 3, 0.5, 1.0, 0.65),
        (1, 3, 5, 0.0, 0.0, 0.0),
    ],
    content.similar_items_by_content: [
        *[
            (1, 1, 3, 1.0),
            (1, 2, 2, sqrt(0.5)),
            (3, 1, 1, 1.0),
            (3, 2, 2, sqrt(0.5)),
            (4, 1, 2, sqrt(0.5)),
        ],
        *[(2, 1, 1, sqrt(0.5)), (2, 2, 3, sqrt(0.5)), (2, 3, 4, sqrt(0.5))],
    ],
    serving.similar_items_by_factors: [
        *[
            (3, 1, 4, sqrt(0.5)),
            (3, 2, 5, 0.0),
            (4, 1, 3, sqrt(0.5)),
            (4, 2, 5, -sqrt(0.5)),
        ],
        *[(5, 1, 3, 0.0), (5, 2, 4, -sqrt(0.5))],
    ],
    serving.mf_recommend: [(1, 1, 4, 9.0), (1, 2, 3, 7.0), (1, 3, 5, 5.0)],
    serving.mf_heldout_ranks: [(1, 3, 2, 3), (1, 5, 3, 3), (2, 4, None, 0)],
    outside_lists.compare_models_paired: [
        ("a", "b", 1, 1, 0, (RANK_1_HIT_NDCG - 1) / 2, (RANK_1_HIT_NDCG + 1) / 2)
    ],
    outside_lists.metrics_by_activity: [
        *[
            ("a", 0, 1, 0.0, 0.0),
            ("a", 2, 1, 1.0, 1.0),
            ("b", 0, 1, 1.0, 1.0),
            ("b", 2, 1, 0.5, 1 - RANK_1_HIT_NDCG),
        ],
    ],
    outside_lists.validate_rec_lists: [
        *[
            ("a", 1, "short", 8),
            ("a", 1, "unknown", 2),
            ("a", 2, "missing", 1),
            ("b", 2, "short", 9),
        ],
        *[
            ("b", 1, "short", 7),
            ("b", 1, "repeated", 1),
            ("b", 1, "rated", 2),
            ("b", 1, "unknown", 1),
        ],
        ("b", 2, "unknown", 1),
    ],
    outside_lists.catalog_coverage: [("a", 2, 2, 0.0, 0.0), ("b", 4, 3, 0.5, 0.5)],
    streams.stream_latest_ratings: [(1, 3, 10.0, 1), (2, 4, 8.0, 3)],
    streams.stream_item_scores: [
        (3, 1, 10.0, (10 + 524 * 9) / 525),
        (4, 1, 8.0, (8 + 524 * 9) / 525),
    ],
    streams.stream_daily_top_items: [(DAY, 1, 3, 2), (DAY, 2, 4, 1)],
    streams.stream_model_error: [(DAY, 3, 1, 3.0)],
    streams.stream_list_hits: [("a", DAY, 1, 1, 1.0), ("b", DAY, 2, 2, 1.0)],
    streams.stream_refresh_recs: [(1, 1, 4, 9.0), (1, 2, 5, 5.0)],
}


@pytest.mark.parametrize("query", CASES, ids=lambda query: query.__name__)
def test_query_matches_hand_computed_result(spark, tmp_path, query):
    assert_same_rows(query(spark, write_tables(tmp_path, TABLES)), CASES[query])
