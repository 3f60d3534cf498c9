from __future__ import annotations

from collections import Counter

from tastegrid.models import ridge
from tastegrid.models.als import fit_als, fold_in_users
from tastegrid.models.factors import FactorModel
from tastegrid.plans.train import refresh_model
from tastegrid.queries import serving
from tastegrid.queries.inputs import load_saved_model, table
from tastegrid.session import ROWS_PER_TASK
from tastegrid.settings import AlsSettings
from tests.brute_force import LocalModel, read_rows
from tests.made_up_tables import generate_low_rank_ratings
from tests.support import (
    assert_same_rows,
    create_df,
    get_test_data_dir,
    new_session,
    rows_of,
)


def reference_fold_in(model: LocalModel, ratings: list[tuple]) -> list[tuple]:
    new_user_ratings = [
        row for row in ratings if row[0] not in model.users and row[1] in model.items
    ]
    counts = Counter(user_id for user_id, _, _ in new_user_ratings)
    return [
        (user_id, counts[user_id], params[0], list(params[1:]))
        for user_id, params in model.solve("user", new_user_ratings).items()
    ]


def reference_refresh(model: LocalModel, ratings: list[tuple]) -> list[tuple]:
    """Run three ALS iterations on the model in place and return its `(iteration, loss, rmse)` history."""
    matched_ratings = [
        row for row in ratings if row[0] in model.users and row[1] in model.items
    ]
    history = [(0, model.loss(matched_ratings), model.rmse(matched_ratings))]
    for iteration in (1, 2, 3):
        model.users |= model.solve("user", matched_ratings)
        model.items |= model.solve("item", matched_ratings)
        history.append(
            (iteration, model.loss(matched_ratings), model.rmse(matched_ratings))
        )
    return history


def test_fold_in_matches_least_squares_solution(spark):
    data_dir = get_test_data_dir("sf0.001")
    expected = reference_fold_in(
        LocalModel.saved_in(data_dir), read_rows(data_dir, "ratings")
    )
    assert_same_rows(serving.mf_fold_in_users(spark, data_dir), expected)


def test_fold_in_merges_partial_aggregates_for_skewed_users(huge, awkward_dir):
    saved_model = load_saved_model(huge, awkward_dir)
    local_model = LocalModel.saved_in(awkward_dir)
    local_model.users = {
        user_id: params for user_id, params in local_model.users.items() if user_id < 0
    }
    model = FactorModel(
        saved_model.users.filter("user_id < 0"), saved_model.items, saved_model.rated
    )
    expected = reference_fold_in(local_model, read_rows(awkward_dir, "ratings"))
    assert_same_rows(
        fold_in_users(model, table(huge, awkward_dir, "ratings")), expected
    )


def test_refresh_saves_new_model_without_overwriting_previous_version(
    huge, awkward_dir, tmp_path
):
    load_saved_model(huge, awkward_dir).save(str(tmp_path))
    old_model = FactorModel.load(huge, str(tmp_path))
    local_model = LocalModel.saved_in(awkward_dir)
    history = refresh_model(
        old_model, table(huge, awkward_dir, "ratings"), str(tmp_path)
    )
    assert_same_rows(
        history, reference_refresh(local_model, read_rows(awkward_dir, "ratings"))
    )
    new_model = FactorModel.load(huge, str(tmp_path))
    assert_same_rows(
        new_model.users,
        [
            (user_id, params[0], list(params[1:]))
            for user_id, params in local_model.users.items()
        ],
    )
    assert_same_rows(
        new_model.items,
        [
            (item_id, v[0], list(v[1:]), local_model.means[item_id])
            for item_id, v in local_model.items.items()
        ],
    )
    assert_same_rows(old_model.items, read_rows(awkward_dir, "item_factors"))


def test_als_recovers_low_rank_structure(spark):
    train, holdout = generate_low_rank_ratings()
    model = LocalModel.of_parameters(
        fit_als(create_df(spark, train), AlsSettings(n_factors=3, sweeps=6))
    )
    assert model.rmse(holdout) < 0.2


def test_vectors_per_task_are_bounded_regardless_of_user_count(spark, monkeypatch):
    def solve_item_factors(session):
        item_expr = "if(id % 2 = 0, id % 6, 10 + pmod(hash(id), 400)) AS item_id"
        pairs_df = session.range(24_000).selectExpr(
            "id DIV 2 AS user_id", item_expr, "1L AS n_ratings", "sin(id) AS residual"
        )
        users_df = session.range(12_000).selectExpr(
            "id", "0.1D AS bias", "array(cos(id), sin(2 * id)) AS factors"
        )
        with ridge.ridge_solver(pairs_df, 24_000, "item") as solver:
            return rows_of(solver.solve(users_df, 0.02))

    def solve_block_with_size_limit(penalty, pairs, fixed_vectors):
        if len(fixed_vectors) > 1200:
            raise MemoryError(f"{len(fixed_vectors)} vectors in one block")
        return original_solve_block(penalty, pairs, fixed_vectors)

    expected = solve_item_factors(spark)
    original_solve_block = ridge._solve_block
    monkeypatch.setattr(ridge, "_solve_block", solve_block_with_size_limit)
    assert_same_rows(
        solve_item_factors(
            new_session(spark, {ROWS_PER_TASK: 5000, "spark.sql.shuffle.partitions": 4})
        ),
        expected,
    )
