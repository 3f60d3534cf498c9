"""Queries that evaluate the built-in recommenders by Recall@10 and NDCG@10."""

from pyspark.sql import DataFrame, SparkSession

from tastegrid.plans import experiments
from tastegrid.plans.evaluate import BASELINES, HOLDOUTS, evaluate
from tastegrid.plans.report import report
from tastegrid.queries.inputs import DEFAULTS, load_saved_model, table, table_path
from tastegrid.sources.scratch import checkpoint, new_scratch_path


def evaluate_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate both popularity baselines on both holdouts."""
    return evaluate(
        spark, data_dir, ["popularity_unfiltered", "popularity_filtered"], HOLDOUTS
    ).summary()


def evaluate_bayesian(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate both Bayesian-average baselines on both holdouts."""
    return evaluate(
        spark, data_dir, ["bayesian_unfiltered", "bayesian_filtered"], HOLDOUTS
    ).summary()


def evaluate_model(
    spark: SparkSession,
    data_dir: str,
    model: str = "popularity_filtered",
    split: str = "test",
) -> DataFrame:
    """Evaluate a single named model on one holdout."""
    metadata_path = (
        table_path(spark, data_dir, "title_metadata")
        if model in ("content", "hybrid")
        else None
    )
    summary = evaluate(
        spark, data_dir, [model], [split], metadata_path=metadata_path
    ).summary()
    return summary.selectExpr(
        "model", "split", f"{DEFAULTS.k} AS k", "n_users", "recall", "ndcg"
    )


def evaluate_mf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the factor model, log its mean metrics, and return each test user's recommendations and metrics."""
    evaluation = evaluate(
        spark, data_dir, ["mf"], save_path=new_scratch_path(spark, "model")
    ).checkpointed()
    known_users = evaluation.models["mf"].users.selectExpr("user_id", "true AS known")
    user_metrics = checkpoint(
        evaluation.per_user()
        .join(known_users, "user_id", "left")
        .fillna(False, ["known"])
    )
    agg_exprs = [
        "count(*) AS n_users",
        "count_if(known) AS known_users",
        "avg(recall) AS recall",
        "avg(ndcg) AS ndcg",
    ]
    report("mf on test", user_metrics.selectExpr(*agg_exprs))
    return user_metrics.select("user_id", "known", "item_ids", "recall", "ndcg")


def evaluate_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the saved factor model on both holdouts without refitting, and count the users it covers."""
    evaluation = evaluate(spark, data_dir, ["mf"], HOLDOUTS, load_path=data_dir)
    return evaluation.overlap("mf").join(
        evaluation.summary().select("split", "recall", "ndcg"), "split"
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate seven recommenders on the same holdouts and rank them by validation NDCG."""
    models = [*BASELINES, "mf", "content", "hybrid"]
    metadata_path = table_path(spark, data_dir, "title_metadata")
    return evaluate(
        spark,
        data_dir,
        models,
        HOLDOUTS,
        metadata_path=metadata_path,
        load_path=data_dir,
    ).leaderboard()


def evaluate_leave_one_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rank of each user's single held-out test item and validation item under filtered popularity."""
    return experiments.leave_one_out(table(spark, data_dir, "ratings"))


def split_seed_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split, fit and evaluate with five seeds to measure how much a baseline's metrics vary across splits."""
    return experiments.evaluate_seed_stability(
        table(spark, data_dir, "ratings"), seeds=range(42, 47)
    )


def sampled_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the saved model's metrics from a 10% random sample of the test users, for quick checks."""
    test = table(spark, data_dir, "test_ratings")
    return experiments.evaluate_on_sample(
        load_saved_model(spark, data_dir), test, DEFAULTS.k
    )
