"""Tests for how serving scans the ratings and excludes already-rated items."""

from __future__ import annotations

from collections import Counter

import pytest

from tastegrid.models.content import ContentModel
from tastegrid.models.factors import FactorModel
from tastegrid.models.hybrid import HybridModel
from tastegrid.operators.pairs import prefilter_by_users
from tastegrid.queries import content
from tastegrid.session import ROWS_PER_TASK
from tastegrid.sources.tables import SCHEMAS
from tests.support import (
    create_df,
    get_test_data_dir,
    generate_user_ratings,
    new_session,
    get_physical_plan,
    rows_of,
)


@pytest.mark.parametrize("query", [content.content_recommend, content.hybrid_recommend])
def test_profiles_and_rated_items_share_one_scan_of_training_data(spark, query):
    plan = get_physical_plan(query(spark, get_test_data_dir("sf0.001")))
    assert plan.count("ReadSchema: struct<user_id:bigint,item_id:bigint") == 1


def test_ratings_are_prefiltered_only_when_users_can_be_broadcast(huge):
    ratings = create_df(huge, [(user, 1, 5.0) for user in range(100)])
    assert rows_of(prefilter_by_users(ratings, huge.range(2).toDF("user_id"))) == [
        (0, 1, 5.0),
        (1, 1, 5.0),
    ]
    assert prefilter_by_users(ratings, huge.range(50).toDF("user_id")) is ratings


@pytest.mark.parametrize(
    "other_rated, expected", [(None, [3, 4]), ([(1, 4, 9.0)], [1, 2, 3])]
)
def test_hybrid_excludes_factor_model_rated_items_with_or_without_metadata(
    spark, other_rated, expected
):
    train = create_df(spark, [(1, 1, 9.0), (1, 2, 9.0), (1, 2, 3.0), (1, 99, 9.0)])
    factor_model = FactorModel(
        create_df(spark, [(1, 0.0, [1.0])], SCHEMAS["user_factors"]),
        create_df(
            spark,
            [(item, 0.0, [float(item)], 5.0) for item in range(1, 5)],
            SCHEMAS["item_factors"],
        ),
        create_df(spark, other_rated) if other_rated else train,
    )
    metadata = create_df(
        spark, [(1, "A", None, None), (3, "A", None, None)], SCHEMAS["title_metadata"]
    )
    recs = HybridModel(factor_model, ContentModel(train, metadata)).recommend(
        create_df(spark, [(1,)], "user_id long"), 10
    )
    assert sorted(row.item_id for row in recs.collect()) == expected


@pytest.mark.parametrize("step", ["profiles", "content", "factors", "hybrid", "blends"])
def test_users_per_partition_are_bounded_regardless_of_compression(spark, step):
    session = new_session(spark, {ROWS_PER_TASK: 1000})
    train = generate_user_ratings(session, 400, 10)
    users = session.range(400).toDF("user_id")
    metadata = create_df(
        session,
        [(item, "A,B", "S", "TV") for item in range(40)],
        SCHEMAS["title_metadata"],
    )
    factor_model = FactorModel(
        users.selectExpr("user_id", "0D AS bias", "array(1D) AS factors"),
        create_df(
            session,
            [(item, 0.0, [float(item)], 5.0) for item in range(40)],
            SCHEMAS["item_factors"],
        ),
        train,
    )
    content_model = ContentModel(train, metadata)
    result = {
        "profiles": content_model.profiles,
        "content": lambda: content_model.recommend(users, 2),
        "factors": lambda: factor_model.recommend(users, 2),
        "hybrid": lambda: HybridModel(factor_model, content_model).recommend(users, 2),
        "blends": lambda: HybridModel(factor_model, content_model).recommend_by_alpha(
            users, 2, [0, 1]
        ),
    }[step]()
    partition_by_user = dict(
        rows_of(result.selectExpr("user_id", "spark_partition_id()"))
    )
    assert (
        len(partition_by_user) == 400
        and max(Counter(partition_by_user.values()).values()) < 150
    )
