"""Queries that validate and evaluate recommendation lists from external recommenders."""

from pyspark.sql import DataFrame, SparkSession

from tastegrid.operators.outside_lists import OutsideLists
from tastegrid.queries.inputs import DEFAULTS, table, load_ground_truth

_CUTOFFS = (1, 5, 10, 20)


def _lists(spark: SparkSession, data_dir: str) -> OutsideLists:
    return OutsideLists(table(spark, data_dir, "rec_lists"))


def recall_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recall@k on the validation and test splits at several cutoffs."""
    return (
        _lists(spark, data_dir)
        .mean_scores(load_ground_truth(spark, data_dir, "val", "test"), _CUTOFFS)
        .drop("ndcg")
    )


def ndcg_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute NDCG@k on the validation and test splits at several cutoffs."""
    return (
        _lists(spark, data_dir)
        .mean_scores(load_ground_truth(spark, data_dir, "val", "test"), _CUTOFFS)
        .drop("recall")
    )


def per_user_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hits, recall and NDCG per test user and recommender, for error analysis."""
    return (
        _lists(spark, data_dir)
        .user_scores(load_ground_truth(spark, data_dir, "test"), DEFAULTS.k)
        .drop("split")
    )


def metrics_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each recommender's metrics by user activity bucket, from cold-start to highly active users."""
    ground_truth = load_ground_truth(spark, data_dir, "test")
    train = table(spark, data_dir, "train_ratings")
    return (
        _lists(spark, data_dir)
        .scores_by_activity(ground_truth, train, DEFAULTS.k)
        .drop("split")
    )


def compare_models_paired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-user NDCG for each pair of recommenders, to distinguish real improvements from noise."""
    return _lists(spark, data_dir).paired_comparison(
        table(spark, data_dir, "test_ratings"), DEFAULTS.k
    )


def bootstrap_metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for each recommender's recall and NDCG."""
    return _lists(spark, data_dir).confidence_intervals(
        table(spark, data_dir, "test_ratings"), DEFAULTS.k
    )


def validate_rec_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recommendation lists that are missing, too short, or contain duplicate, already-rated or unknown items."""
    train = table(spark, data_dir, "train_ratings")
    test = table(spark, data_dir, "test_ratings")
    return _lists(spark, data_dir).problems(train, test, DEFAULTS.k)


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each recommender's catalog coverage and popularity bias."""
    return _lists(spark, data_dir).coverage(
        table(spark, data_dir, "train_ratings"), DEFAULTS.k
    )
