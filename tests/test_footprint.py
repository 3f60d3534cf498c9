"""Tests for the shuffle volume, disk usage and per-task data size of training and serving."""

from __future__ import annotations

from tastegrid.functions.draws import random_normal_vector
from tastegrid.models.content import ContentModel
from tastegrid.models.factors import FactorModel
from tastegrid.models.hybrid import HybridModel
from tastegrid.models.sgd import fit_sgd
from tastegrid.models.shards import sharded
from tastegrid.session import BROADCAST_BYTES, EPOCHS_PER_CHECKPOINT
from tastegrid.settings import SgdSettings
from tastegrid.sources.scratch import checkpoint
from tastegrid.sources.tables import SCHEMAS
from tests.support import (
    assert_same_rows,
    create_df,
    generate_user_ratings,
    new_session,
    stages_run,
)

# The broadcast threshold fits 40 items with their vectors, but not the ids of 2,000 users.
BROADCAST_ITEMS_ONLY_CONF = {
    BROADCAST_BYTES: 100_000,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def create_random_model(train, n_users):
    def create_factors(id_col, n_ids):
        ids = train.sparkSession.range(n_ids).selectExpr(
            f"id AS {id_col}", "0D AS bias"
        )
        return checkpoint(
            ids.withColumn("factors", random_normal_vector(100, 0.1, id_col))
        )

    return FactorModel(
        create_factors("user_id", n_users),
        create_factors("item_id", 40).selectExpr("*", "5D AS global_mean"),
        train,
    )


def test_additional_epochs_do_not_shuffle_or_write_user_vectors(spark):
    def measure_bytes_written(epochs):
        with stages_run(spark) as stages:
            fit_sgd(
                generate_user_ratings(spark, 2000, 2),
                SgdSettings(epochs=epochs, shards=2),
            )
        return sum(stage.shuffleWriteBytes() + stage.outputBytes() for stage in stages)

    assert measure_bytes_written(4) - measure_bytes_written(1) < 2000 * 100 * 8


def test_sharding_shuffles_unskewed_ratings_once(spark):
    with stages_run(spark) as stages, sharded(
        generate_user_ratings(spark, 500, 40), 2
    ) as shards:
        assert shards.rows.count() == shards.n_ratings == 20_000
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 1.1 * 20_000


def test_user_vectors_are_initialized_within_their_shards(spark):
    with stages_run(spark) as stages:
        fit_sgd(generate_user_ratings(spark, 2000, 2), SgdSettings(epochs=1, shards=2))
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 2000 * 100 * 8 / 2


def test_implicit_feedback_does_not_reshuffle_ratings(spark):
    with stages_run(spark) as stages:
        fit_sgd(
            generate_user_ratings(spark, 500, 40),
            SgdSettings(n_factors=2, epochs=1, shards=2),
            implicit=True,
        )
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 1.3 * 20_000


def test_broadcast_and_shuffle_paths_produce_same_model(spark):
    settings = SgdSettings(n_factors=3, epochs=3, shards=11)
    broadcast, shuffled = (
        fit_sgd(
            generate_user_ratings(new_session(spark, conf), 200, 5),
            settings,
            implicit=True,
        )
        for conf in ({EPOCHS_PER_CHECKPOINT: 2}, {BROADCAST_BYTES: 1})
    )
    assert_same_rows(broadcast, shuffled, 1e-12)


def test_serving_many_users_shuffles_their_vectors_once(spark):
    session = new_session(spark, BROADCAST_ITEMS_ONLY_CONF)
    recs = create_random_model(generate_user_ratings(session, 2000, 2), 2000).recommend(
        generate_user_ratings(session, 1900, 2), 1
    )
    with stages_run(spark) as stages:
        assert sorted(row.user_id for row in recs.collect()) == list(range(1900))
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 1.5 * 2000 * 100 * 8


def test_hybrid_user_filter_adds_no_shuffle_of_ratings_or_vectors(spark):
    session = new_session(spark, BROADCAST_ITEMS_ONLY_CONF)
    train = generate_user_ratings(session, 2000, 20)
    metadata = create_df(
        session,
        [(item, "A,B", "S", "TV") for item in range(40)],
        SCHEMAS["title_metadata"],
    )
    hybrid = HybridModel(
        create_random_model(train, 2000), ContentModel(train, metadata)
    )
    recs = hybrid.recommend(generate_user_ratings(session, 1900, 2), 1)
    with stages_run(spark) as stages:
        assert sorted(row.user_id for row in recs.collect()) == list(range(1900))
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 2.5 * 40_000
    assert sum(stage.shuffleWriteBytes() > 1900 * 100 * 8 for stage in stages) == 1
