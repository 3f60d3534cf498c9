"""Profile the prepared ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastegrid.operators.profile import profile_positive_ratings
from tastegrid.settings import Settings
from tastegrid.sources.tables import read_ratings


def inspect(
    spark: SparkSession, ratings_path: str, settings: Settings = Settings()
) -> DataFrame:
    """Return one row with counts of positive ratings, their users and items, and active users."""
    ratings = read_ratings(spark, ratings_path)
    return profile_positive_ratings(
        ratings, settings.split.positive_threshold, settings.active_minimum
    )
