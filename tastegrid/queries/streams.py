"""Queries that run each streaming job over the entire rating event feed and return its final result."""

from pyspark.sql import DataFrame, SparkSession

from tastegrid.operators.outside_lists import OutsideLists
from tastegrid.queries.inputs import load_saved_model, table, table_path
from tastegrid.sources.scratch import new_scratch_path
from tastegrid.streaming.activity import DailyTopItems, EligibleUsers
from tastegrid.streaming.job import FeedJob, read_feed
from tastegrid.streaming.monitoring import ListHits, ModelError
from tastegrid.streaming.ratings import ItemScores, LatestRatings
from tastegrid.streaming.recommendations import FreshRecommendations


def _run(
    spark: SparkSession, data_dir: str, job_cls: type[FeedJob], *job_args: object
) -> DataFrame:
    event_stream = read_feed(spark, table_path(spark, data_dir, "rating_events"))
    return job_cls(spark, new_scratch_path(spark, "stream"), *job_args).catch_up(
        event_stream
    )


def stream_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rating for each user-item pair."""
    return _run(spark, data_dir, LatestRatings)


def stream_item_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each item's popularity and Bayesian average as ratings are inserted, updated and deleted."""
    return _run(spark, data_dir, ItemScores)


def stream_daily_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most-rated items per day, a trending variant of the popularity baseline."""
    return _run(spark, data_dir, DailyTopItems)


def stream_eligible_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users with enough positive ratings for the split, and the date each became eligible."""
    return _run(spark, data_dir, EligibleUsers)


def stream_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the saved model's daily coverage and prediction error to detect model drift."""
    return _run(
        spark, data_dir, ModelError, load_saved_model(spark, data_dir, rated=None)
    )


def stream_list_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each external recommender's daily hit rate on positive ratings."""
    return _run(
        spark, data_dir, ListHits, OutsideLists(table(spark, data_dir, "rec_lists"))
    )


def stream_refresh_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the saved model's recommendations for users with rating events, excluding newly rated items."""
    return _run(
        spark, data_dir, FreshRecommendations, load_saved_model(spark, data_dir)
    )
