"""Queries that profile the prepared ratings."""

from pyspark.sql import DataFrame, SparkSession

from tastegrid.operators import profile
from tastegrid.operators.split import positives
from tastegrid.plans.inspect import inspect
from tastegrid.queries.inputs import DEFAULTS, table, table_path

_POSITIVE_THRESHOLD = DEFAULTS.split.positive_threshold


def ratings_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the row count, distinct user and item counts, and rating range and mean."""
    return profile.ratings_summary(table(spark, data_dir, "ratings"))


def inspect_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count positive ratings and their distinct users and items."""
    return inspect(spark, table_path(spark, data_dir, "ratings"))


def positive_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count positive ratings, reading a single column and avoiding a shuffle by key."""
    return positives(table(spark, data_dir, "ratings"), DEFAULTS.split).selectExpr(
        "count(*) AS positive_rows"
    )


def positive_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct users and items with a positive rating."""
    return inspect_ratings(spark, data_dir).select("positive_users", "positive_items")


def active_user_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users with at least three positive ratings."""
    return inspect_ratings(spark, data_dir).select("active_users")


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating statistics and split eligibility for each user."""
    return profile.compute_user_activity(table(spark, data_dir, "ratings"))


def eligibility_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the eligible users, rows and items over a grid of rating thresholds and minimum positive counts."""
    return profile.eligibility_sweep(
        table(spark, data_dir, "ratings"), thresholds=(7, 8, 9), minimums=(3, 15, 20)
    )


def repeated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate user-item pairs in the ratings."""
    return profile.find_duplicate_pairs(
        table(spark, data_dir, "ratings"), _POSITIVE_THRESHOLD
    )


def approx_ratings_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user, item and pair counts, for tables where exact counts are too slow."""
    return profile.approximate_profile(
        table(spark, data_dir, "ratings"), _POSITIVE_THRESHOLD
    )


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of rating counts per user and per item, to tune the eligibility minimum and prior weight."""
    return profile.compute_activity_percentiles(
        table(spark, data_dir, "ratings"), _POSITIVE_THRESHOLD, (10, 25, 50, 75, 90, 99)
    )
