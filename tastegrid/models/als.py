"""Fit, refresh and fold users into a factor model with alternating least squares (ALS).

The loss is the same one that `sgd` minimizes: the sum over all ratings of the squared error plus `penalty` times the
squared L2 norms of the user and item biases and factors. Biases and factors are solved jointly, which MLlib's ALS
can't do because it has no bias terms. Each sweep solves exactly for users and then items, so the loss never increases.
"""

from __future__ import annotations

import logging
import math
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, expr, lit

from tastegrid.functions.draws import random_normal_vector
from tastegrid.functions.scores import SQUARED_NORM_SQL
from tastegrid.models.factors import FactorModel
from tastegrid.models.ridge import RidgeSolver, ridge_solver
from tastegrid.operators.joins import join_lookup
from tastegrid.operators.labels import union_all, union_with_label
from tastegrid.operators.pairs import PAIR_KEYS
from tastegrid.settings import AlsSettings, require
from tastegrid.sources.scratch import checkpoint, checkpoint_with_metrics

logger = logging.getLogger(__name__)

_INIT_STDDEV = 0.1


class FitMetrics(NamedTuple):
    loss: float
    rmse: float | None


class RefreshResult(NamedTuple):
    """The refreshed model and its `sweep, loss, rmse` history, where sweep 0 is the original model."""

    model: FactorModel
    history: DataFrame


class _RatingPairs(NamedTuple):
    """Distinct user-item pairs with `n_ratings` and `residual` (the pair's mean rating minus the global mean).

    `scatter` is the sum of squared deviations of repeated ratings from their pair's mean: the irreducible error.
    """

    table: DataFrame
    n_rows: int
    n_ratings: int
    scatter: float

    def fit(self, squared_error: float, reg_loss: float) -> FitMetrics:
        squared_error += self.scatter
        return FitMetrics(
            squared_error + reg_loss,
            math.sqrt(squared_error / self.n_ratings) if self.n_ratings else None,
        )


def _aggregate_pairs(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy(PAIR_KEYS).agg(
        expr("count(*) AS n_ratings"),
        expr("avg(rating) AS rating"),
        expr("var_pop(rating) * count(*) AS scatter"),
    )


def _compute_pair_stats(pairs: DataFrame) -> _RatingPairs:
    table, metrics = checkpoint_with_metrics(
        pairs.withColumn("residual", expr("rating - global_mean")).drop("global_mean"),
        n_ratings="coalesce(sum(n_ratings), 0)",
        scatter="coalesce(sum(scatter), 0)",
    )
    return _RatingPairs(table, **metrics)


def _get_known_item_pairs(
    model: FactorModel, ratings: DataFrame, user_join_type: str
) -> _RatingPairs:
    pairs = model.join_users(_aggregate_pairs(ratings), user_join_type)
    means = model.items.select("item_id", "global_mean")
    return _compute_pair_stats(
        join_lookup(pairs, means, ["item_id"], model.catalog.n_bytes)
    )


def _run_als_sweeps(
    pairs: _RatingPairs, items: DataFrame, penalty: float, sweeps: int
) -> tuple[DataFrame, DataFrame, list[FitMetrics]]:
    """Run ALS from the initial item `id, bias, factors`. Return the final users and items, and per-sweep metrics."""

    def solve(
        solver: RidgeSolver, fixed_side: DataFrame
    ) -> tuple[DataFrame, dict[str, float]]:
        return checkpoint_with_metrics(
            solver.solve(fixed_side, penalty),
            squared_error="coalesce(sum(squared_error), 0)",
            size=f"coalesce(sum(n_ratings * ({SQUARED_NORM_SQL})), 0)",
        )

    sweep_metrics = []
    with (
        ridge_solver(pairs.table, pairs.n_rows, "user") as user_solver,
        ridge_solver(pairs.table, pairs.n_rows, "item") as item_solver,
    ):
        for sweep in range(1, sweeps + 1):
            users, user_metrics = solve(user_solver, items)
            items, item_metrics = solve(item_solver, users)
            sweep_metrics.append(
                pairs.fit(
                    item_metrics["squared_error"],
                    penalty * (user_metrics["size"] + item_metrics["size"]),
                )
            )
            logger.info(
                "sweep %d of %d: loss %s, RMSE %s", sweep, sweeps, *sweep_metrics[-1]
            )
    return users, items, sweep_metrics


def fit_als(train: DataFrame, settings: AlsSettings = AlsSettings()) -> DataFrame:
    """Fit from random item factors. Return `side, id, n_ratings, mu, bias, factors` per user and item in `train`."""
    mu = lit(train.agg(avg("rating")).first()[0]).cast("double")
    pairs = _compute_pair_stats(_aggregate_pairs(train).withColumn("global_mean", mu))
    init_items = pairs.table.selectExpr("item_id AS id", "0D AS bias").distinct()
    init_items = init_items.withColumn(
        "factors",
        random_normal_vector(
            settings.n_factors, _INIT_STDDEV, "id", lit(settings.seed)
        ),
    )
    users, items, _ = _run_als_sweeps(
        pairs, init_items, settings.penalty, settings.sweeps
    )
    parameters = union_with_label("side", {"user": users, "item": items})
    return parameters.select(
        "side", "id", "n_ratings", mu.alias("mu"), "bias", "factors"
    )


def fold_in_users(
    model: FactorModel, ratings: DataFrame, penalty: float = AlsSettings.penalty
) -> DataFrame:
    """Return `user_id, n_ratings, bias, factors` for users not in the model, fitted to their ratings of known items."""
    require(
        penalty > 0, "penalty must be above 0, or the least-squares fit is not unique"
    )
    pairs = _get_known_item_pairs(model, ratings, "left_anti")
    with ridge_solver(pairs.table, pairs.n_rows, "user") as solver:
        users = solver.solve(model.items.withColumnRenamed("item_id", "id"), penalty)
        return checkpoint(
            users.selectExpr("id AS user_id", "n_ratings", "bias", "factors")
        )


def _compute_fit_metrics(
    model: FactorModel, pairs: _RatingPairs, penalty: float
) -> FitMetrics:
    loss_terms = [
        model.predict(pairs.table).selectExpr(
            "n_ratings * pow(rating - prediction, 2) AS squared_error"
        )
    ]
    for join_key, factors_df in (("user_id", model.users), ("item_id", model.items)):
        counts = pairs.table.groupBy(join_key).agg(expr("sum(n_ratings) AS n_ratings"))
        loss_terms.append(
            factors_df.join(counts, join_key).selectExpr(
                f"n_ratings * ({SQUARED_NORM_SQL}) AS size"
            )
        )
    squared_error, squared_norm = (
        union_all(loss_terms).agg(F.sum("squared_error"), F.sum("size")).first()
    )
    return pairs.fit(squared_error or 0.0, penalty * (squared_norm or 0.0))


def refresh(
    model: FactorModel, ratings: DataFrame, settings: AlsSettings = AlsSettings()
) -> RefreshResult:
    """Warm-start ALS from a model, training on the ratings whose user and item are both in the model.

    The global mean and ids without such ratings are unchanged. The new pairs are also excluded from recommendations.
    """
    pairs = _get_known_item_pairs(model, ratings, "left_semi")
    init_items = model.items.withColumnRenamed("item_id", "id")
    users, items, sweep_metrics = _run_als_sweeps(
        pairs, init_items, settings.penalty, settings.sweeps
    )

    def apply_updates(
        current: DataFrame, updates: DataFrame, join_key: str
    ) -> DataFrame:
        joined = current.join(
            updates.selectExpr(
                f"id AS {join_key}", "bias AS new_bias", "factors AS new_factors"
            ),
            join_key,
            "left",
        )
        merged_cols = {
            name: coalesce(f"new_{name}", name) for name in ("bias", "factors")
        }
        return joined.withColumns(merged_cols).select(current.columns)

    losses, rmses = zip(
        _compute_fit_metrics(model, pairs, settings.penalty), *sweep_metrics
    )
    history = pa.table({"sweep": range(len(losses)), "loss": losses, "rmse": rmses})
    return RefreshResult(
        FactorModel(
            apply_updates(model.users, users, "user_id"),
            apply_updates(model.items, items, "item_id"),
            model.rated.select(PAIR_KEYS).union(ratings.select(PAIR_KEYS)),
        ),
        ratings.sparkSession.createDataFrame(
            history, "sweep int, loss double, rmse double"
        ),
    )
