"""Partition training ratings into evenly sized shards that each fit in a single task."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, lit

from tastegrid.functions.sizes import NARROW_ROW_BYTES
from tastegrid.operators.joins import join_lookup
from tastegrid.operators.ordering import repartition_groups_evenly
from tastegrid.operators.pairs import PAIR_KEYS
from tastegrid.session import compute_partition_count
from tastegrid.sources.scratch import cached, checkpoint_with_metrics

_LARGEST_SHARD, _SMALLEST_SHARD = 500_000, 10_000
# Core counts tend to be multiples of this, and a partly filled wave of tasks takes as long as a full one.
_TASKS_PER_WAVE = 8
_MAX_SHARDS_PER_TASK = 16

# A user is salted if their rows would fill more than 1 / _SALTS_PER_SHARD of a shard.
_SALTS_PER_SHARD = 8


@dataclass(frozen=True)
class ShardedRatings:
    """Sharded training ratings and their summary statistics.

    `rows` has `shard, user_id, item_id, rating, copies, leads` and is partitioned by shard into `n_tasks` partitions.
    `leads` is true if no lower-numbered shard contains the row's user-item pair. `mean` is the mean rating, and
    `digest` is a checksum of the ratings.
    """

    rows: DataFrame
    count: int
    n_tasks: int
    n_ratings: int
    mean: float
    digest: int


def shards_for(n_ratings: int) -> int:
    """Return the shard count: enough full task waves to respect the maximum shard size, or fewer to avoid tiny shards.

    Sharding affects the trained model, so the count depends only on the ratings and never on the cluster.
    """
    wave_aligned_count = _TASKS_PER_WAVE * math.ceil(
        n_ratings / (_TASKS_PER_WAVE * _LARGEST_SHARD)
    )
    return max(1, min(wave_aligned_count, math.ceil(n_ratings / _SMALLEST_SHARD)))


def _choose_task_count(spark: SparkSession, n_shards: int) -> int:
    """Use as few full task waves as possible, since each task pre-aggregates its shards. Doesn't affect the model."""
    wave_size = max(_TASKS_PER_WAVE, spark.sparkContext.defaultParallelism)
    return compute_partition_count(
        spark,
        min(
            n_shards,
            wave_size * math.ceil(n_shards / (wave_size * _MAX_SHARDS_PER_TASK)),
        ),
    )


def _salt_hot_users(hot_ratings: DataFrame, n_shards: int) -> DataFrame:
    """Salt each hot user's rows across `pieces` shards, collapsing duplicate rows into a `copies` count."""
    return (
        hot_ratings.groupBy(*PAIR_KEYS, "rating", "pieces")
        .agg(expr("count(*) AS copies"))
        .withColumn("parts", least("copies", "pieces"))
        .selectExpr("*", "explode(sequence(0, parts - 1)) AS part")
        .selectExpr(
            f"int(pmod(hash(user_id) + pmod(hash(item_id, rating) + part, pieces), {n_shards})) AS shard",
            *PAIR_KEYS,
            "rating",
            "copies DIV parts + if(part < copies % parts, 1, 0) AS copies",
        )
        .withColumn(
            "leads", col("shard") == F.min("shard").over(Window.partitionBy(PAIR_KEYS))
        )
    )


@contextmanager
def sharded(train: DataFrame, n_shards: int | None = None) -> Iterator[ShardedRatings]:
    """Shard `train` by user and cache the result for the duration of the context.

    Hot users and heavily duplicated rows are salted across as many shards as needed. Shard assignment depends only
    on the data, not on row order. All other users' rows are shuffled only once, directly to their shard. To achieve
    this, `train` is scanned three times rather than materialised.
    """
    user_stats, metrics = checkpoint_with_metrics(
        train.groupBy("user_id").agg(
            expr("count(*) AS n_rows"),
            expr("sum(rating) AS rating_sum"),
            expr(
                "xxhash64(user_id, sum(CAST(xxhash64(item_id, rating) AS decimal(20)))) AS digest"
            ),
        ),
        n_ratings="coalesce(sum(n_rows), 0)",
        mean="coalesce(sum(rating_sum) / sum(n_rows), 0)",
        digest="coalesce(bit_xor(digest), 0)",
    )
    n_shards = n_shards or shards_for(metrics["n_ratings"])
    max_hot_users = n_shards * _SALTS_PER_SHARD
    rows_per_salt = max(1, math.ceil(metrics["n_ratings"] / max_hot_users))
    salt_count_sql = f"least(ceil(n_rows / {rows_per_salt}), {n_shards}) AS pieces"
    hot_users = user_stats.filter(f"n_rows > {rows_per_salt}").selectExpr(
        "user_id", salt_count_sql
    )
    hot_ratings, other_ratings = (
        join_lookup(
            train.select(*PAIR_KEYS, "rating"),
            hot_users,
            ["user_id"],
            max_hot_users * NARROW_ROW_BYTES,
            how,
        )
        for how in ("inner", "left_anti")
    )
    unsalted = other_ratings.selectExpr(
        f"int(pmod(hash(user_id), {n_shards})) AS shard",
        *PAIR_KEYS,
        "rating",
        "1L AS copies",
    )
    assigned = unsalted.withColumn("leads", lit(True)).unionByName(
        _salt_hot_users(hot_ratings, n_shards)
    )
    n_tasks = _choose_task_count(train.sparkSession, n_shards)
    with cached(repartition_groups_evenly(assigned, "shard", n_tasks)) as cached_df:
        yield ShardedRatings(
            cached_df,
            n_shards,
            n_tasks,
            metrics["n_ratings"],
            metrics["mean"],
            metrics["digest"],
        )
