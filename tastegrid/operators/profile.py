"""Descriptive statistics for a ratings table. Row counts include duplicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from tastegrid.functions.scores import is_positive
from tastegrid.functions.sizes import NARROW_ROW_BYTES
from tastegrid.operators.joins import join_lookup
from tastegrid.operators.labels import cross_join_labels, build_label_table, union_all
from tastegrid.operators.pairs import PAIR_KEYS
from tastegrid.settings import SplitSettings
from tastegrid.sources.scratch import checkpoint_with_metrics

# 2**14 registers per HyperLogLog sketch: a standard error of about 0.8%.
_HLL_PRECISION_BITS = 14
# Bounds the rank error of a percentile to 1/10,000 of the values.
_PERCENTILE_ACCURACY = 10_000


def ratings_summary(ratings: DataFrame) -> DataFrame:
    """Return one row with the exact row, user and item counts and the min, max and mean rating."""
    return ratings.selectExpr(
        "count(*) AS n_rows",
        "count(DISTINCT user_id) AS n_users",
        "count(DISTINCT item_id) AS n_items",
        "min(rating) AS rating_min",
        "max(rating) AS rating_max",
        "avg(rating) AS rating_mean",
    )


def _aggregate_by_user_and_item(ratings: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate per user (null `item_id`) and per item (null `user_id`) in a single scan."""
    return ratings.groupingSets([["user_id"], ["item_id"]], *PAIR_KEYS).agg(*aggregates)


def profile_positive_ratings(
    ratings: DataFrame, threshold: float, min_positive: int
) -> DataFrame:
    """Return one row counting positive ratings, their users and items, and users with at least `min_positive`."""
    counts = _aggregate_by_user_and_item(
        ratings.filter(is_positive(threshold)), expr("count(*) AS n_rows")
    )
    return counts.selectExpr(
        "coalesce(sum(n_rows) FILTER (WHERE user_id IS NOT NULL), 0) AS positive_rows",
        "count(user_id) AS positive_users",
        "count(item_id) AS positive_items",
        f"count(user_id) FILTER (WHERE n_rows >= {min_positive:d}) AS active_users",
    )


def _profile_pairs(ratings: DataFrame, threshold: float) -> DataFrame:
    return ratings.groupBy(PAIR_KEYS).agg(
        expr("count(*) AS n_rows"),
        count_if(is_positive(threshold)).alias("n_positive"),
        expr("min(rating) AS rating_min"),
        expr("max(rating) AS rating_max"),
        expr("sum(rating) AS rating_sum"),
    )


def find_duplicate_pairs(ratings: DataFrame, threshold: float) -> DataFrame:
    """Return user-item pairs with more than one row, which inflate popularity and can leak between holdouts."""
    return _profile_pairs(ratings, threshold).filter("n_rows > 1").drop("rating_sum")


def compute_user_activity(
    ratings: DataFrame, settings: SplitSettings = SplitSettings()
) -> DataFrame:
    """Compute each user's counts, mean rating and eligibility for the split."""
    return (
        _profile_pairs(ratings, settings.positive_threshold)
        .groupBy("user_id")
        .agg(
            expr("sum(n_rows) AS n_ratings"),
            expr("sum(n_positive) AS n_positive"),
            expr("count(*) AS n_items"),
            expr("sum(rating_sum) / sum(n_rows) AS mean_rating"),
        )
        .withColumn("eligible", col("n_positive") >= settings.min_positive)
    )


def eligibility_sweep(
    ratings: DataFrame, thresholds: Sequence[float], minimums: Sequence[int]
) -> DataFrame:
    """Count the users, rows and items that the split would keep for each threshold and minimum.

    An item is kept if its rater with the most positive ratings is eligible, so the ratings can be aggregated to
    one row per user and one per item before the cross join with the parameter grid.
    """
    count_cols = [f"positives_{i}" for i in range(len(thresholds))]
    users, stats = checkpoint_with_metrics(
        ratings.groupBy("user_id").agg(
            expr("count(*) AS n_rows"),
            *(
                count_if(is_positive(threshold)).alias(name)
                for threshold, name in zip(thresholds, count_cols)
            ),
        )
    )
    n_bytes = stats["n_rows"] * (NARROW_ROW_BYTES + 8 * len(count_cols))
    pairs_with_counts = join_lookup(
        ratings.select(PAIR_KEYS), users, ["user_id"], n_bytes, key_counts=users
    )
    items = pairs_with_counts.groupBy("item_id").agg(
        *(F.max(name).alias(name) for name in count_cols)
    )

    structs = (
        struct(lit(t).alias("threshold"), col(name).alias("n"))
        for t, name in zip(thresholds, count_cols)
    )
    per_threshold = union_all([users, items]).select(
        *PAIR_KEYS, "n_rows", inline(array(*structs))
    )
    eligible_df = cross_join_labels(per_threshold, {"min_positive": minimums}).filter(
        "n >= min_positive"
    )
    grid = build_label_table(
        ratings.sparkSession, {"threshold": thresholds, "min_positive": minimums}
    )
    return (
        union_all([eligible_df, grid])
        .groupBy("threshold", "min_positive")
        .agg(
            expr("count(user_id) AS n_users"),
            expr("sum(if(user_id IS NULL, 0, n)) AS positive_rows"),
            expr("coalesce(sum(n_rows), 0) AS all_rows"),
            expr("count(item_id) AS n_items"),
        )
    )


def approximate_profile(ratings: DataFrame, threshold: float) -> DataFrame:
    """Compute exact row counts and approximate distinct users, items and pairs, for all and for positive ratings.

    Runs in a single scan; each task shuffles only six small HyperLogLog sketches and no keys.
    """
    keys = {
        "n_users": col("user_id"),
        "n_items": col("item_id"),
        "n_pairs": xxhash64(*PAIR_KEYS),
    }

    def build_scope_stats(scope: str, condition: Column) -> Column:
        estimates = (
            hll_sketch_estimate(
                hll_sketch_agg(when(condition, key), _HLL_PRECISION_BITS)
            ).alias(name)
            for name, key in keys.items()
        )
        return struct(
            lit(scope).alias("scope"), count_if(condition).alias("n_rows"), *estimates
        )

    scopes = array(
        build_scope_stats("all", lit(True)),
        build_scope_stats("positive", is_positive(threshold)),
    )
    return ratings.agg(scopes.alias("scopes")).select(inline("scopes"))


def compute_activity_percentiles(
    ratings: DataFrame, threshold: float, percents: Sequence[int]
) -> DataFrame:
    """Compute approximate percentiles of rows per user, positive rows per user and rows per item."""
    counts = _aggregate_by_user_and_item(
        ratings,
        expr("count(*) AS n_rows"),
        count_if(is_positive(threshold)).alias("n_positive"),
    )
    measures = counts.selectExpr(
        "if(user_id IS NULL, NULL, n_rows) AS user_rows",
        "if(user_id IS NULL, NULL, n_positive) AS user_positives",
        "if(item_id IS NULL, NULL, n_rows) AS item_rows",
    ).unpivot([], None, "measure", "value")
    estimates = percentile_approx(
        "value", [percent / 100 for percent in percents], _PERCENTILE_ACCURACY
    )
    return (
        measures.filter("value IS NOT NULL")
        .groupBy("measure")
        .agg(map_from_arrays(lit(list(percents)), estimates).alias("estimates"))
        .selectExpr("measure", "explode(estimates) AS (pct, estimate)")
    )
