"""Evaluations that build their own holdout or user sample."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, expr, lit

from tastegrid.functions.scores import dcg_discount
from tastegrid.models.factors import FactorModel
from tastegrid.models.popularity import ItemRanking
from tastegrid.models.registry import (
    RECOMMENDERS,
    ModelComponents,
    fit_parameters,
    validate_model_names,
)
from tastegrid.operators.labels import union_with_label
from tastegrid.operators.metrics import GroundTruth, mean_scores
from tastegrid.operators.pairs import PAIR_KEYS, distinct_users
from tastegrid.operators.sampling import build_key_sample_filter
from tastegrid.operators.split import (
    hold_out_pairs,
    split_ratings,
    split_ratings_by_seed,
)
from tastegrid.plans.report import report
from tastegrid.settings import Settings, require
from tastegrid.sources.scratch import checkpoint, checkpoint_with_metrics


def leave_one_out(
    ratings: DataFrame,
    model: str = "popularity_filtered",
    settings: Settings = Settings(),
) -> DataFrame:
    """Hold out one positive rating per user for each of val and test, and look up its rank in their recommendations.

    Returns `split, user_id, item_id, rank, ndcg`, where a miss has a null rank, and logs each split's hit rate
    and mean NDCG.
    """
    validate_model_names([model])
    split = split_ratings(ratings, replace(settings.split, holdout_size=1))
    holdout = union_with_label("split", {"val": split.val, "test": split.test})
    recs = RECOMMENDERS[model](ModelComponents(split.train, settings)).recommend(
        distinct_users(holdout), settings.k
    )
    ndcg = coalesce(dcg_discount(col("rank")), lit(0.0))
    ranks = checkpoint(
        holdout.join(recs, PAIR_KEYS, "left").select(
            "split", *PAIR_KEYS, "rank", ndcg.alias("ndcg")
        )
    )
    metrics = ranks.groupBy("split").agg(
        expr("count(rank) / count(*) AS hit_rate"), expr("avg(ndcg) AS ndcg")
    )
    report("leave-one-out", metrics)
    return ranks


def evaluate_seed_stability(
    ratings: DataFrame, seeds: Sequence[int | str], settings: Settings = Settings()
) -> DataFrame:
    """Evaluate filtered popularity on each seed's test split, returning `seed, train_rows, n_users, recall, ndcg`."""
    split = split_ratings_by_seed(ratings, settings.split, seeds)
    labels = {"seed": seeds}
    item_counts = checkpoint(
        split.train.groupBy("seed", "item_id").agg(expr("sum(n_ratings) AS score"))
    )
    truth = GroundTruth(split.test, seeds, "seed")
    recs = ItemRanking(item_counts, labels).top_unrated(
        truth.users(), settings.k, split.train
    )
    train_sizes = item_counts.groupBy("seed").agg(expr("sum(score) AS train_rows"))
    metrics = mean_scores(recs, truth, [settings.k]).join(train_sizes, "seed", "left")
    return metrics.selectExpr(
        "seed", "coalesce(train_rows, 0) AS train_rows", "n_users", "recall", "ndcg"
    )


def evaluate_on_sample(
    model: FactorModel,
    holdout: DataFrame,
    k: int,
    one_in: int = 10,
    min_users: int = 100,
    seed: int = 42,
) -> DataFrame:
    """Evaluate on a uniform sample of the holdout users, returning one row of `n_users, n_sampled, recall, ndcg`."""
    require(one_in >= 1, "one_in must be at least 1")
    users, user_stats = checkpoint_with_metrics(distinct_users(holdout))
    n_users = user_stats["n_rows"]
    is_sampled = build_key_sample_filter(
        users, n_users, max(min_users, math.ceil(n_users / one_in)), seed
    )
    truth = GroundTruth.of({"sample": holdout.filter(is_sampled)})
    sampled_model = FactorModel(
        model.users.filter(is_sampled), model.items, model.rated.filter(is_sampled)
    )
    metrics = mean_scores(sampled_model.recommend(truth.users(), k), truth, [k])
    return metrics.selectExpr(
        f"{n_users}L AS n_users", "n_users AS n_sampled", "recall", "ndcg"
    )


def predict_heldout_pairs(
    ratings: DataFrame, trainer: str = "mf", settings: Settings = Settings()
) -> DataFrame:
    """Hold out an eighth of the pairs and predict them, returning `user_id, item_id, n_ratings, rating, prediction`.

    Users and items unseen in training get a zero bias and factor vector. Logs the RMSE on the held-out rows
    alongside that of a global-mean baseline.
    """
    train, holdout = hold_out_pairs(ratings, seed=str(settings.split.seed))
    model = FactorModel.from_parameters(fit_parameters(train, trainer, settings), train)
    global_mean = train.agg(avg("rating")).first()[0] or 0.0
    pairs = holdout.groupBy(PAIR_KEYS).agg(
        expr("count(*) AS n_ratings"),
        expr("avg(rating) AS rating"),
        expr("var_pop(rating) AS spread"),
    )
    predictions = checkpoint(model.predict(pairs, default_mean=global_mean))
    rmse_exprs = (
        f"sqrt(sum(n_ratings * (pow(rating - {prediction_sql}, 2) + spread)) / sum(n_ratings)) AS {name}"
        for name, prediction_sql in {
            "model_rmse": "prediction",
            "mean_rmse": f"{global_mean!r}D",
        }.items()
    )
    report("held-out error", predictions.selectExpr(*rmse_exprs))
    return predictions.select(*PAIR_KEYS, "n_ratings", "rating", "prediction")
