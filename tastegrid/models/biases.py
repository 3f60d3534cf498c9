"""Bias-only baseline for the latent factor models: the global mean plus user and item biases."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, lit

from tastegrid.functions.sizes import NARROW_ROW_BYTES
from tastegrid.models.popularity import aggregate_item_ratings
from tastegrid.operators.joins import join_lookup
from tastegrid.operators.labels import union_all, union_with_label
from tastegrid.session import (
    compute_partition_count,
    get_rows_per_task,
    compute_shard_count,
)
from tastegrid.settings import require
from tastegrid.sources.scratch import cached, checkpoint, checkpoint_with_metrics


def _solve_biases(
    residuals: DataFrame, side: str, fixed_side: str, penalty: float
) -> DataFrame:
    """Compute `<side>_id, n_rows, <side>_bias` from rows with `residual` and `<fixed_side>_bias` columns."""
    bias = expr(f"avg(residual - {fixed_side}_bias)") / (1 + penalty)
    return residuals.groupBy(f"{side}_id").agg(
        expr("count(*) AS n_rows"), bias.alias(f"{side}_bias")
    )


def _join_bias(df: DataFrame, biases: DataFrame, side: str, n_ids: int) -> DataFrame:
    return join_lookup(
        df,
        biases.drop("n_rows"),
        [f"{side}_id"],
        n_ids * NARROW_ROW_BYTES,
        key_counts=biases,
    )


def fit_biases(train: DataFrame, penalty: float = 0.02, sweeps: int = 10) -> DataFrame:
    """Fit `side, id, n_ratings, mu, bias` by alternating exact updates, items first, starting from zero biases.

    The penalty applies per rating. Ratings are repartitioned by user once, after which each sweep is a single pass:
    user biases are solved within each partition, and only per-item totals are shuffled. To avoid skew, hot users with
    too many rows for one task are left out of the repartition, and their biases are computed with an aggregation.
    """
    require(sweeps >= 1, "sweeps must be at least 1")
    spark = train.sparkSession
    item_totals, item_metrics = checkpoint_with_metrics(
        aggregate_item_ratings(train),
        mu="sum(rating_sum) / sum(n_ratings)",
        n_ratings="coalesce(sum(n_ratings), 0)",
    )
    mu = lit(item_metrics["mu"]).cast("double")
    n_items = item_metrics["n_rows"]
    initial_bias = (expr("rating_sum / n_ratings") - mu) / (1 + penalty)
    items = item_totals.select(
        "item_id", col("n_ratings").alias("n_rows"), initial_bias.alias("item_bias")
    )

    user_counts = train.groupBy("user_id").agg(expr("count(*) AS n_rows"))
    hot_users, hot_metrics = checkpoint_with_metrics(
        user_counts.filter(f"n_rows > {get_rows_per_task(spark)}")
    )
    n_hot = hot_metrics["n_rows"]
    residuals = train.select(
        "user_id", "item_id", (col("rating") - mu).alias("residual")
    )
    hot_df, regular_df = (
        join_lookup(
            residuals,
            hot_users,
            ["user_id"],
            n_hot * NARROW_ROW_BYTES,
            how,
            key_counts=hot_users,
        )
        for how in ("left_semi", "left_anti")
    )

    user_bias = expr("avg(residual - item_bias)").over(
        Window.partitionBy("user_id")
    ) / (1 + penalty)
    n_partitions = compute_partition_count(
        spark, compute_shard_count(spark, item_metrics["n_ratings"])
    )
    with cached(
        regular_df.repartition(n_partitions, "user_id").sortWithinPartitions("user_id")
    ) as partitioned_df:
        for _ in range(sweeps - 1):
            dfs = [
                _join_bias(partitioned_df, items, "item", n_items).withColumn(
                    "user_bias", user_bias
                )
            ]
            if n_hot:
                hot_biases = _solve_biases(
                    _join_bias(hot_df, items, "item", n_items), "user", "item", penalty
                )
                dfs.append(_join_bias(hot_df, hot_biases, "user", n_hot))
            items = checkpoint(_solve_biases(union_all(dfs), "item", "user", penalty))
    users = _solve_biases(
        _join_bias(residuals, items, "item", n_items), "user", "item", penalty
    )

    biases_by_side = {
        side: df.toDF("id", "n_ratings", "bias")
        for side, df in {"user": users, "item": items}.items()
    }
    return union_with_label("side", biases_by_side).select(
        "side", "id", "n_ratings", mu.alias("mu"), "bias"
    )
