from __future__ import annotations

import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tastegrid.models import sgd_steps
from tastegrid.models.biases import fit_biases
from tastegrid.models.factors import FactorModel
from tastegrid.models.sgd import TrainingDiverged, fit_sgd
from tastegrid.models.shards import sharded, shards_for
from tastegrid.settings import SgdSettings
from tests.brute_force import LocalModel, group_items_by_user, read_rows, fit_serial_sgd
from tests.made_up_tables import generate_edge_case_tables, generate_low_rank_ratings
from tests.support import (
    assert_same_rows,
    create_df,
    get_test_data_dir,
    new_session,
    rows_of,
)

EDGE_CASE_RATINGS = generate_edge_case_tables()["train_ratings"]
SMALL_SGD_SETTINGS = SgdSettings(n_factors=3, epochs=4, shards=5)


def test_single_sgd_step_matches_update_rule():
    rating = pa.table(
        {"shard": [0], "user_id": [5], "item_id": [5], "rating": [9.0], "copies": [1]}
    )
    param_metadata = {
        "shard": [0, 0],
        "is_item": [False, True],
        "id": [5, 5],
        "n_ratings": [1, 1],
        "n_pairs": [1, 1],
    }
    shard_params = pa.table(
        param_metadata | {"values": [[0.0, 0.1, 0.2], [0.0, 0.3, -0.1]]}
    )
    updates = sgd_steps.train_shard(
        SgdSettings(n_factors=2, learning_rate=0.1), 7.0, 1, rating, shard_params
    )
    merged = list(sgd_steps.merge_parts(updates.to_batches()))
    user, item = pa.Table.from_batches(sgd_steps.unpack_values(merged)).to_pylist()
    assert user["values"] == pytest.approx([0.199, 0.1595, 0.1797])
    assert item["values"] == pytest.approx([0.199, 0.3193, -0.06])
    assert merged[0]["squared_error"][0].as_py() == pytest.approx(1.99**2)


@pytest.fixture(scope="module")
def serial_run():
    ratings = read_rows(get_test_data_dir("sf0.01"), "train_ratings")
    return ratings, fit_serial_sgd(ratings, n_factors=8, epochs=8)


@pytest.mark.parametrize("shards", [1, 8, 32])
def test_sharded_sgd_approximates_serial_sgd_at_default_learning_rate(
    spark, serial_run, shards
):
    ratings, serial_model = serial_run
    params_df = fit_sgd(
        create_df(spark, ratings), SgdSettings(n_factors=8, epochs=8, shards=shards)
    )
    model = LocalModel.of_parameters(params_df)
    assert model.rmse(ratings) == pytest.approx(serial_model.rmse(ratings), rel=0.005)
    for actual, expected in (
        (model.users, serial_model.users),
        (model.items, serial_model.items),
    ):
        assert (
            np.sqrt(
                np.mean([(actual[key][0] - expected[key][0]) ** 2 for key in actual])
            )
            < 0.02
        )


def test_sharding_preserves_rows_and_balances_skewed_keys(spark):
    with sharded(create_df(spark, EDGE_CASE_RATINGS), 5) as shards:
        rows = shards.rows.selectExpr("*", "spark_partition_id() AS task").collect()
    row_counts, partition_sizes = Counter(), Counter()
    for row in rows:
        row_counts[row.user_id, row.item_id, row.rating] += row.copies
        partition_sizes[row.task] += row.copies
    assert row_counts == Counter(EDGE_CASE_RATINGS)
    assert (
        len(
            {
                row.shard
                for row in rows
                if (row.user_id, row.item_id, row.rating) == (1, 10, 9.0)
            }
        )
        == shards.count
    )
    assert (
        len(partition_sizes) == shards.count == 5
        and max(partition_sizes.values()) < 1.5 * len(EDGE_CASE_RATINGS) / 5
    )


def test_epoch_processes_each_row_once_across_shards(spark):
    """With a tiny learning rate, each bias equals the learning rate times the sum of its ratings' residuals."""
    learning_rate = 1e-9
    global_mean = np.mean([rating for _, _, rating in EDGE_CASE_RATINGS])
    params_df = fit_sgd(
        create_df(spark, EDGE_CASE_RATINGS),
        SgdSettings(learning_rate=learning_rate, epochs=1, shards=5),
    )
    model = LocalModel.of_parameters(params_df)
    residual_sums = Counter()
    for user, item, rating in EDGE_CASE_RATINGS:
        residual = rating - global_mean - model.users[user][1:] @ model.items[item][1:]
        residual_sums.update({("user", user): residual, ("item", item): residual})
    assert_same_rows(
        params_df.selectExpr("side", "id", f"bias / {learning_rate}"),
        [(*k, v) for k, v in residual_sums.items()],
        1e-4,
    )
    initial_factors = np.stack(list(model.items.values()))[:, 1:]
    assert (
        initial_factors.std() == pytest.approx(0.01, rel=0.05)
        and abs(initial_factors.mean()) < 0.001
    )


@pytest.mark.parametrize("rate, epochs", [(0.05, 6), (0.02, 15)])
def test_merged_updates_do_not_overshoot_on_hot_keys(spark, rate, epochs):
    ratings = create_df(spark, EDGE_CASE_RATINGS)
    settings = SgdSettings(n_factors=3, learning_rate=rate, epochs=epochs, shards=5)
    bias_baseline = LocalModel.of_parameters(
        fit_biases(ratings).selectExpr("*", "array(0D) AS factors")
    )
    assert LocalModel.of_parameters(fit_sgd(ratings, settings)).rmse(
        EDGE_CASE_RATINGS
    ) < 1.02 * bias_baseline.rmse(EDGE_CASE_RATINGS)


def test_resuming_with_different_parallelism_yields_same_model(
    spark, tmp_path, monkeypatch
):
    def interrupt_after_second_epoch(epoch, _):
        if epoch == 2:
            raise InterruptedError

    ratings = read_rows(get_test_data_dir("sf0.01"), "train_ratings") * 3
    settings = replace(SMALL_SGD_SETTINGS, shards=None)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
        low_parallelism_session = new_session(
            spark, {"spark.sql.shuffle.partitions": 2}
        )
        fit_sgd(
            create_df(low_parallelism_session, ratings),
            settings,
            state_dir=str(tmp_path),
            on_epoch=interrupt_after_second_epoch,
        )
    epochs = []
    reordered_df = create_df(
        spark, random.Random(1).sample(ratings, len(ratings))
    ).repartition(3)
    resumed_df = fit_sgd(
        reordered_df,
        settings,
        state_dir=str(tmp_path),
        on_epoch=lambda epoch, _: epochs.append(epoch),
    )
    assert epochs == [3, 4]
    assert_same_rows(
        resumed_df, rows_of(fit_sgd(create_df(spark, ratings), settings)), 1e-12
    )


def test_cache_eviction_does_not_change_model(spark):
    def unpersist_all_rdds(*_):
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)

    ratings = create_df(spark, EDGE_CASE_RATINGS)
    assert_same_rows(
        fit_sgd(ratings, SMALL_SGD_SETTINGS, on_epoch=unpersist_all_rdds),
        fit_sgd(ratings, SMALL_SGD_SETTINGS),
        1e-12,
    )


def test_checkpoints_are_not_reused_when_ratings_or_settings_change(spark, tmp_path):
    def fit_and_record_epochs(rows, settings):
        epochs = []
        fit_sgd(
            create_df(spark, rows),
            settings,
            state_dir=str(tmp_path),
            on_epoch=lambda epoch, _: epochs.append(epoch),
        )
        return epochs

    one_epoch_settings = replace(SMALL_SGD_SETTINGS, epochs=1)
    assert fit_and_record_epochs(EDGE_CASE_RATINGS, one_epoch_settings) == [1]
    assert fit_and_record_epochs(EDGE_CASE_RATINGS, one_epoch_settings) == []
    assert fit_and_record_epochs(
        EDGE_CASE_RATINGS + EDGE_CASE_RATINGS[:1], one_epoch_settings
    ) == [1]
    assert fit_and_record_epochs(
        EDGE_CASE_RATINGS, replace(one_epoch_settings, penalty=0.5)
    ) == [1]


def test_only_latest_checkpoint_is_retained(spark, tmp_path):
    fit_sgd(
        create_df(spark, EDGE_CASE_RATINGS), SMALL_SGD_SETTINGS, state_dir=str(tmp_path)
    )
    assert [epoch_dir.name for epoch_dir in tmp_path.glob("*/epoch-*")] == [
        "epoch-00004"
    ]


def test_raises_when_training_diverges(spark):
    with pytest.raises(TrainingDiverged):
        fit_sgd(
            create_df(spark, EDGE_CASE_RATINGS),
            replace(SMALL_SGD_SETTINGS, learning_rate=5.0, epochs=1),
        )


def test_user_implicit_sum_counts_each_distinct_item_once(spark):
    params_df = fit_sgd(
        create_df(spark, EDGE_CASE_RATINGS),
        replace(SMALL_SGD_SETTINGS, epochs=1),
        implicit=True,
    )
    implicit_factors = {
        (row.side, row.id): np.array(row.implicit) for row in params_df.collect()
    }
    for user, items in group_items_by_user(EDGE_CASE_RATINGS).items():
        total = sum(implicit_factors["item", item] for item in items)
        assert implicit_factors["user", user] == pytest.approx(
            total / len(items) ** 0.5
        )


@pytest.fixture(scope="module")
def error_of_biases_alone(spark):
    train, holdout = generate_low_rank_ratings()
    return LocalModel.of_parameters(
        fit_biases(create_df(spark, train)).selectExpr("*", "array(0D) AS factors")
    ).rmse(holdout)


@pytest.mark.parametrize("implicit", [False, True])
def test_factor_model_outperforms_bias_baseline_on_holdout(
    spark, error_of_biases_alone, implicit
):
    train, holdout = generate_low_rank_ratings()
    ratings = create_df(spark, train)
    params_df = fit_sgd(
        ratings,
        SgdSettings(n_factors=6, learning_rate=0.05, epochs=15, shards=4),
        implicit,
    )
    model = FactorModel.from_parameters(params_df, ratings)
    assert (
        LocalModel.of_tables(rows_of(model.users), rows_of(model.items)).rmse(holdout)
        < 0.5 * error_of_biases_alone
    )


@pytest.mark.parametrize("implicit", [False, True])
def test_empty_ratings_return_empty_parameters(spark, implicit):
    assert fit_sgd(
        create_df(spark, []), replace(SMALL_SGD_SETTINGS, epochs=2), implicit
    ).isEmpty()


def test_shard_count_rounds_up_to_full_task_waves_except_for_small_inputs():
    sizes = [0, 10_000, 25_000, 220_000, 4_000_000, 4_000_001, 8_700_000]
    assert list(map(shards_for, sizes)) == [1, 1, 3, 8, 8, 16, 24]
