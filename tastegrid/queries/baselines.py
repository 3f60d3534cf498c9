"""Queries for the popularity and Bayesian-average recommenders."""

from pyspark.sql import DataFrame, SparkSession

from tastegrid.models import content
from tastegrid.models.registry import RECOMMENDERS, ModelComponents
from tastegrid.plans.tune import tune_prior_weight
from tastegrid.queries.inputs import DEFAULTS, load_requested_users, table


def _load_components(spark: SparkSession, data_dir: str) -> ModelComponents:
    return ModelComponents(table(spark, data_dir, "train_ratings"))


def _lists(spark: SparkSession, data_dir: str, model: str, score_col: str) -> DataFrame:
    recs = RECOMMENDERS[model](_load_components(spark, data_dir)).recommend(
        load_requested_users(spark, data_dir), DEFAULTS.k
    )
    return recs.select("user_id", "rank", "item_id", score_col)


def item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all items by rating count."""
    return _load_components(spark, data_dir).popularity.ranking().drop("score")


def bayesian_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all items by their mean rating, shrunk toward a global prior."""
    return _load_components(spark, data_dir).bayesian.ranking()


def rec_popularity_unfiltered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the same ten most-rated items to every requested user."""
    return _lists(spark, data_dir, "popularity_unfiltered", "n_ratings")


def rec_popularity_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the ten most-rated items that each requested user hasn't rated."""
    return _lists(spark, data_dir, "popularity_filtered", "n_ratings")


def rec_bayesian_unfiltered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the same top ten items by Bayesian average to every requested user."""
    return _lists(spark, data_dir, "bayesian_unfiltered", "score")


def rec_bayesian_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top ten items by Bayesian average that each requested user hasn't rated."""
    return _lists(spark, data_dir, "bayesian_filtered", "score")


def tune_bayesian_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation metrics of the filtered Bayesian recommender for six prior weights."""
    return tune_prior_weight(
        table(spark, data_dir, "train_ratings"),
        table(spark, data_dir, "val_ratings"),
        DEFAULTS.k,
    )


def genre_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten items per genre by Bayesian average, for browsing and cold-start users."""
    scores = _load_components(spark, data_dir).bayesian.scores
    return content.top_items_by_genre(
        scores, table(spark, data_dir, "title_metadata"), DEFAULTS.k
    )
