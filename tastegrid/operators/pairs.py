"""Deduplication and aggregation of ratings to one row per user-item pair.

This is the library's first defence against skew. Grouping by pair combines duplicates before the shuffle and
spreads a hot user over all tasks. Afterwards no user has more rows than there are items, however skewed the
input was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tastegrid.functions.sizes import NARROW_ROW_BYTES
from tastegrid.session import get_broadcast_threshold, compute_shard_count

PAIR_KEYS = ["user_id", "item_id"]


def distinct_pairs(ratings: DataFrame, *labels: str) -> DataFrame:
    return ratings.select(*labels, *PAIR_KEYS).distinct()


def distinct_users(df: DataFrame) -> DataFrame:
    return df.select("user_id").distinct()


def prefilter_by_users(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Filter `ratings` to `users` before any shuffle if `users` can be broadcast. Otherwise return all ratings."""
    if users.count() * NARROW_ROW_BYTES > get_broadcast_threshold(users.sparkSession):
        return ratings
    return ratings.join(broadcast(users.select("user_id")), "user_id", "left_semi")


def estimate_user_partitions(ratings: DataFrame, rows_per_rating: int = 1) -> int:
    """Estimate the user partitions needed to bound rows per task, if each rating yields about `rows_per_rating` rows.

    By default Spark sizes partitions by compressed bytes, which greatly underestimates the pairs' size once grouped.
    Returns at least 2, since Spark reshuffles a single partition for a join whose size it can't estimate.
    """
    return max(
        2, compute_shard_count(ratings.sparkSession, ratings.count() * rows_per_rating)
    )


def filter_and_partition_by_user(
    df: DataFrame, users: DataFrame | None, n_partitions: int
) -> DataFrame:
    """Repartition `df` by user into `n_partitions` and filter it to `users`, if given, shuffling `df` only once.

    A semi join would cost a second shuffle, since Spark pushes it below the repartition.
    """
    df = df.repartition(n_partitions, "user_id")
    if users is None:
        return df
    return df.join(
        users.select("user_id").repartition(n_partitions, "user_id").distinct(),
        "user_id",
    )


def aggregate_pair_totals(ratings: DataFrame) -> DataFrame:
    """Compute `n_ratings` and `rating_sum` for each user-item pair."""
    return ratings.groupBy(PAIR_KEYS).agg(
        expr("count(*) AS n_ratings"), expr("sum(rating) AS rating_sum")
    )


def collect_item_sets(ratings: DataFrame, *labels: str) -> DataFrame:
    """Collect each user's distinct items into the array `item_ids`, sorted ascending."""
    pairs = distinct_pairs(ratings, *labels)
    return pairs.groupBy(*labels, "user_id").agg(
        expr("sort_array(collect_list(item_id)) AS item_ids")
    )
