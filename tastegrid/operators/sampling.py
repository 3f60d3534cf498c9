"""Uniform random sampling with an exact sample size."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, rand

from tastegrid.functions.draws import random_uniform
from tastegrid.sources.scratch import checkpoint_with_metrics


def _uniform_draw_for_key(key: str, seed: int) -> Column:
    return random_uniform(key, lit(seed))


def sample_exact(
    df: DataFrame,
    size: int,
    seed: int,
    unique_key: str | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """Sample exactly `size` rows without replacement, or return all rows if there are at most `size`.

    Selects the rows with the smallest random draws. Rows well below the expected cutoff are accepted outright,
    and only a waitlist of about 12 * sqrt(size) rows around it is sorted (Meng, "Scalable Simple Random
    Sampling and Stratified Sampling", 2013). Duplicate rows are sampled independently. If `unique_key` is given,
    the draws are derived from it, so the sample doesn't depend on partitioning or row order.
    """
    n_rows = df.count() if n_rows is None else n_rows
    if n_rows <= size:
        return df
    draws_df = df.withColumn(
        "_draw", _uniform_draw_for_key(unique_key, seed) if unique_key else rand(seed)
    )
    margin = 6 * math.sqrt(size) + 20
    while True:
        is_accepted = f"_draw < {(size - margin) / n_rows}D"
        candidates = draws_df.filter(col("_draw") < (size + margin) / n_rows)
        candidates, stats = checkpoint_with_metrics(
            candidates, n_sure=f"count_if({is_accepted})"
        )
        if stats["n_sure"] <= size <= stats["n_rows"]:
            break
        margin *= 2
    waitlist_sample = (
        candidates.filter(f"NOT {is_accepted}")
        .orderBy("_draw")
        .limit(size - stats["n_sure"])
    )
    return candidates.filter(is_accepted).unionByName(waitlist_sample).drop("_draw")


def build_key_sample_filter(
    keys_df: DataFrame, n_keys: int, size: int, seed: int
) -> Column:
    """Build a predicate matching exactly `size` of the distinct keys in the single-column `keys_df`, or all if fewer.

    Any table with that column can then be filtered to the sample during the scan, without a join.
    """
    (key,) = keys_df.columns
    max_draw = (
        sample_exact(keys_df, size, seed, key, n_keys)
        .agg(F.max(_uniform_draw_for_key(key, seed)))
        .first()[0]
    )
    return _uniform_draw_for_key(key, seed) <= (max_draw or 0.0)
