"""Tests for the evaluate, tune, publish and end-to-end jobs and their CLI."""

from __future__ import annotations

import csv
import hashlib
import logging
from dataclasses import replace
from pathlib import Path
from statistics import fmean

import pytest

from tastegrid import cli
from tastegrid.models.content import DEFAULT_KINDS, LENGTH, extract_item_features
from tastegrid.models.factors import FactorModel
from tastegrid.models.registry import RECOMMENDERS, TRAINERS, ModelComponents
from tastegrid.plans import end_to_end
from tastegrid.plans.evaluate import evaluate
from tastegrid.plans.experiments import predict_heldout_pairs
from tastegrid.plans.publish import publish
from tastegrid.queries.content_sql import HYBRID_RECOMMEND
from tastegrid.queries.inputs import load_requested_users, load_saved_model, table
from tastegrid.settings import (
    AlsSettings,
    PrepareSettings,
    Settings,
    SgdSettings,
    SplitSettings,
    load_settings,
    apply_overrides,
)
from tastegrid.sources.tables import VersionedFolder
from tests.brute_force import (
    LocalModel,
    group_items_by_user,
    compute_recall_and_ndcg,
    read_rows,
)
from tests.made_up_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    rows_of,
    write_tables,
)

FAST_SGD_SETTINGS = SgdSettings(n_factors=2, epochs=1)


@pytest.fixture
def ratings_csv(tmp_path: Path) -> str:
    with open(tmp_path / "ratings.csv", "w", encoding="utf-8", newline="") as file:
        csv.writer(file).writerows(
            [
                ("user_id", "anime_id", "rating"),
                *generate_edge_case_tables()["raw_ratings"],
            ]
        )
    return str(tmp_path / "ratings.csv")


@pytest.mark.parametrize(
    "arguments, message",
    [
        ({"models": ["psychic"]}, "unknown model"),
        ({"models": ["mf"], "splits": ["train"]}, "unknown split"),
        ({"models": ["hybrid"]}, "need title metadata"),
        ({"models": ["content"], "load_path": "somewhere"}, "only a factor model"),
        ({"models": ["mf", "als"], "save_path": "somewhere"}, "exactly one"),
    ],
)
def test_evaluate_rejects_invalid_arguments(spark, awkward_dir, arguments, message):
    with pytest.raises(ValueError, match=message):
        evaluate(spark, awkward_dir, **arguments)


def test_any_registered_recommender_can_be_evaluated(spark, awkward_dir, monkeypatch):
    class OracleRecommender:
        def recommend(self, users, k):
            return (
                table(spark, awkward_dir, "val_ratings")
                .groupBy("user_id")
                .min("item_id")
                .selectExpr("user_id", "1 AS rank", "`min(item_id)` AS item_id")
            )

    monkeypatch.setitem(RECOMMENDERS, "clairvoyant", lambda _: OracleRecommender())
    assert (
        evaluate(spark, awkward_dir, ["clairvoyant"], ["val"], Settings(k=1))
        .summary()
        .first()
        .ndcg
        == 1
    )


def test_loaded_model_matches_trained_model_metrics(spark, awkward_dir, tmp_path):
    settings = Settings(k=3, svdpp=FAST_SGD_SETTINGS)
    trained = evaluate(
        spark, awkward_dir, ["svdpp"], settings=settings, save_path=str(tmp_path)
    )
    loaded = evaluate(
        spark, awkward_dir, ["svdpp"], settings=settings, load_path=str(tmp_path)
    )
    assert_same_rows(loaded.per_user(), trained.per_user())
    assert (
        VersionedFolder(spark, str(tmp_path))
        .current()
        .read("settings")
        .first()
        .n_factors
        == 2
    )


@pytest.mark.parametrize("trainer", TRAINERS)
def test_trained_model_recommendations_match_brute_force(spark, awkward_dir, trainer):
    settings = Settings(
        mf=FAST_SGD_SETTINGS,
        svdpp=FAST_SGD_SETTINGS,
        als=AlsSettings(n_factors=2, sweeps=1),
    )
    evaluation = evaluate(spark, awkward_dir, [trainer], settings=settings)
    model = evaluation.models[trainer]
    truth = group_items_by_user(read_rows(awkward_dir, "test_ratings"))
    local_model = LocalModel.of_tables(rows_of(model.users), rows_of(model.items))
    rec_rows = local_model.best_lists(truth, read_rows(awkward_dir, "train_ratings"))
    recs_by_user = {
        user: [item for rec_user, _, item, _ in rec_rows if rec_user == user]
        for user in truth
    }
    expected = [
        (
            user,
            recs_by_user[user],
            *compute_recall_and_ndcg(recs_by_user[user], truth[user]),
        )
        for user in truth
    ]
    assert_same_rows(
        evaluation.per_user().select("user_id", "item_ids", "recall", "ndcg"), expected
    )


def test_fitted_hybrid_matches_reference_sql_on_saved_factors(
    spark, awkward_dir, tmp_path
):
    train = table(spark, awkward_dir, "train_ratings")
    metadata = table(spark, awkward_dir, "title_metadata")
    hybrid = RECOMMENDERS["hybrid"](
        ModelComponents(train, Settings(mf=FAST_SGD_SETTINGS), metadata)
    )
    factor_tables = {
        "user_factors": rows_of(hybrid.factors.users),
        "item_factors": rows_of(hybrid.factors.items),
    }
    recs = hybrid.recommend(load_requested_users(spark, awkward_dir), 10)
    assert_matches_sql(
        recs,
        HYBRID_RECOMMEND,
        write_tables(tmp_path, generate_edge_case_tables() | factor_tables),
    )


def test_held_out_ratings_do_not_leak_into_predictions(spark):
    def is_held_out(user, item):
        return hashlib.md5(f"{user}:{item}:42".encode()).hexdigest()[-1] in "01"

    def predict(rows):
        predicted = predict_heldout_pairs(
            create_df(spark, rows), settings=Settings(mf=FAST_SGD_SETTINGS)
        )
        return {
            (row.user_id, row.item_id): row.prediction for row in predicted.collect()
        }

    cold_start_pair = next(
        (key, key) for key in range(5000, 6000) if is_held_out(key, key)
    )
    ratings = [*generate_edge_case_tables()["train_ratings"], (*cold_start_pair, 2.0)]
    predicted = predict(ratings)
    assert set(predicted) == {
        (user, item) for user, item, _ in ratings if is_held_out(user, item)
    }
    assert predicted[cold_start_pair] == pytest.approx(
        fmean(rating for *pair, rating in ratings if not is_held_out(*pair))
    )
    perturbed = [
        (*pair, 99.0 if is_held_out(*pair) else rating) for *pair, rating in ratings
    ]
    assert predict(perturbed) == pytest.approx(predicted, abs=1e-12)


def test_save_overwrites_model_and_load_needs_no_training_data(
    spark, awkward_dir, tmp_path
):
    users = load_requested_users(spark, awkward_dir)
    model = load_saved_model(spark, awkward_dir)
    model.save(str(tmp_path))
    loaded = FactorModel.load(spark, str(tmp_path))
    assert_same_rows(loaded.recommend(users, 5), model.recommend(users, 5))
    loaded.for_users(users.filter("user_id = 1")).save(str(tmp_path))
    assert [
        row.user_id for row in FactorModel.load(spark, str(tmp_path)).users.collect()
    ] == [1]


def test_republishing_leaves_no_stale_rows(spark, awkward_dir, tmp_path):
    model = load_saved_model(spark, awkward_dir)
    ratings = table(spark, awkward_dir, "ratings")
    items = create_df(spark, [], "item_id long, title string")
    publish(model, ratings, items, str(tmp_path), 3)
    publish(model, ratings.filter("user_id = -7"), items, str(tmp_path), 1)
    assert_same_rows(
        table(spark, str(tmp_path), "recommendations").select(
            "user_id", "rank", "title"
        ),
        [(-7, 1, None)],
    )


def test_extracts_episode_count_feature(spark):
    rows = [
        (1, None, None, "TV", 13),
        (2, None, None, None, 0),
        (3, None, None, None, 1),
    ]
    metadata = create_df(
        spark,
        rows,
        "anime_id long, genres string, studio string, media_type string, episodes int",
    )
    expected = [(1, "type", "TV"), (1, "episodes", "8"), (3, "episodes", "1")]
    assert_same_rows(
        extract_item_features(metadata, [*DEFAULT_KINDS, LENGTH]), expected
    )


def test_restart_reruns_only_incomplete_or_stale_stages(
    spark, ratings_csv, tmp_path, monkeypatch, caplog
):
    def run(settings=Settings()):
        caplog.clear()
        with caplog.at_level(logging.INFO, end_to_end.logger.name):
            work_dir = str(tmp_path / "work")
            rows = rows_of(
                end_to_end.run_metrics_pipeline(
                    spark, ratings_csv, work_dir, settings, ["bayesian_unfiltered"]
                )
            )
        return rows, [
            record.args[0] for record in caplog.records if "up to date" in record.msg
        ]

    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(end_to_end, "split_dataset", None)
        run()
    scores, skipped_stages = run()
    assert skipped_stages == ["prepare"]
    assert run() == (scores, ["prepare", "split", "evaluate"])

    next((tmp_path / "work" / "train_ratings.parquet").glob("part-*")).unlink()
    recomputed_scores, skipped_stages = run()
    assert skipped_stages == ["prepare"]
    assert_same_rows(recomputed_scores, scores)
    assert run(Settings(k=3))[1] == ["prepare", "split"]
    assert run(Settings(k=3, split=SplitSettings(seed="7")))[1] == ["prepare"]


def test_hybrid_pipeline_runs_from_ratings_and_titles_csvs(spark, tmp_path):
    """Each user likes all six titles of one studio, so their two held-out titles rank highest by content similarity."""
    titles = [
        (
            item,
            f"Title {item}",
            "",
            f"Studio {item % 2}",
            "TV",
            ["Unknown", 12][item % 2],
        )
        for item in range(12)
    ]
    ratings = [
        (f"fan {user}", item, 9) for user in range(8) for item in range(user % 2, 12, 2)
    ]
    exports = {
        "r.csv": [("user_id", "anime_id", "rating"), *ratings],
        "t.csv": [
            ("anime_id", "title", "genres", "Made by", "Format", "Parts"),
            *titles,
        ],
    }
    for name, rows in exports.items():
        with open(tmp_path / name, "w", encoding="utf-8", newline="") as file:
            csv.writer(file).writerows(rows)
    prepare_settings = PrepareSettings(
        studio_col="Made by", type_col="Format", episodes_col="Parts"
    )
    settings = Settings(
        k=2,
        alpha=0.1,
        prepare=prepare_settings,
        split=SplitSettings(min_positive=6, holdout_size=1),
        mf=FAST_SGD_SETTINGS,
    )
    work_dir = str(tmp_path / "work")

    result = end_to_end.run_hybrid_pipeline(
        spark, str(tmp_path / "r.csv"), str(tmp_path / "t.csv"), work_dir, settings
    )
    expected = [(user + 1, f"fan {user}", 1.0, 1.0) for user in range(8)]
    assert_same_rows(
        result.select("user_id", "user_key", "content_recall", "hybrid_recall"),
        expected,
    )
    expected_metadata = [
        (0, None, "Studio 0", "TV", None),
        (1, None, "Studio 1", "TV", 12),
    ]
    assert rows_of(table(spark, work_dir, "item_metadata"))[:2] == expected_metadata


def test_settings_are_loaded_from_file_and_validated(tmp_path):
    (tmp_path / "settings.toml").write_text(
        "k = 5\n[svdpp]\nepochs = 3\n[als]\nsweeps = 9\n"
    )
    expected = Settings(
        k=5, svdpp=replace(Settings().svdpp, epochs=3), als=AlsSettings(sweeps=9)
    )
    assert load_settings(str(tmp_path / "settings.toml")) == expected
    for overrides in (
        {"k": 0},
        {"k": "ten"},
        {"alpha": 1.5},
        {"split": {"size": 1}},
        {"mf": {"epochs": 0}},
        {"mf": 3},
    ):
        with pytest.raises(ValueError):
            apply_overrides(Settings(), overrides)


def test_cli_runs_end_to_end_from_csv_to_metrics(spark, ratings_csv, tmp_path, capsys):
    data_dir = str(tmp_path / "data")
    cli.main(
        [
            "prepare",
            ratings_csv,
            data_dir,
            "--set",
            "prepare.user_col=user_id",
            "--set",
            "prepare.sample_size=7",
        ]
    )
    assert table(spark, data_dir, "ratings_sample").count() == 7
    cli.main(["inspect", f"{data_dir}/ratings.parquet"])
    cli.main(["split", f"{data_dir}/ratings.parquet", data_dir])
    cli.main(
        [
            "evaluate",
            data_dir,
            "--model",
            "popularity_unfiltered",
            "--split",
            "val",
            "--set",
            "k=3",
        ]
    )
    cli.main(["query", "profiling.ratings_summary", data_dir])
    stdout = capsys.readouterr().out
    assert all(
        word in stdout
        for word in ("active_users", "popularity_unfiltered", "rating_mean")
    )


def test_cli_reports_invalid_input(spark, awkward_dir, ratings_csv, tmp_path, capsys):
    error_cases = {
        "input not found": ["inspect", str(tmp_path / "nothing.parquet")],
        "lacks the columns ['rating']": ["inspect", f"{awkward_dir}/rec_lists.parquet"],
        "lacks the columns ['show']": [
            "prepare",
            ratings_csv,
            str(tmp_path),
            "--set",
            "prepare.item_col=show",
        ],
    }
    for message, arguments in error_cases.items():
        with pytest.raises(SystemExit):
            cli.main(arguments)
        assert message in capsys.readouterr().err


def test_narrower_column_types_are_widened(spark, tmp_path):
    narrow_df = create_df(
        spark, [(8.5, 1, 2)], "rating float, user_id int, item_id int"
    )
    narrow_df.write.parquet(str(tmp_path / "ratings.parquet"))
    assert_same_rows(table(spark, str(tmp_path), "ratings"), [(1, 2, 8.5)])
