"""Joins of large, skewed tables with lookup tables of any size."""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr, xxhash64

from tastegrid.session import get_broadcast_threshold, get_rows_per_task

# Pass as `lookup_bytes` for a lookup table that grows with the input and must never be broadcast.
UNBOUNDED = sys.maxsize

# Caps the broadcast table of hot keys. Any key beyond the cap holds under 1/10,000 of the rows.
_MAX_HOT_KEYS = 10_000
_MAX_SALTS = 10_000


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    lookup_bytes: int,
    how: str = "inner",
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed `df` with a `lookup_df` that has few rows per join key.

    Uses a broadcast join if the lookup's measured size, `lookup_bytes`, is within the threshold. Otherwise uses a
    salted shuffle join: each hot key is spread over several tasks and its lookup rows are replicated to each.
    `how` is inner, left, left_semi or left_anti. Pass precomputed `n_rows` per key as `key_counts` to save a
    scan of `df`.
    """
    keys = list(on)
    if lookup_bytes <= get_broadcast_threshold(df.sparkSession):
        return df.join(broadcast(lookup_df), keys, how)

    hot_keys = _find_hot_keys(
        df.selectExpr(*keys, "1L AS n_rows") if key_counts is None else key_counts, keys
    )

    def add_salt(input_df: DataFrame, salt_sql: str) -> DataFrame:
        flagged_df = input_df.withColumn("_key", xxhash64(*keys)).join(
            broadcast(hot_keys), "_key", "left"
        )
        return flagged_df.withColumn("_salt", expr(salt_sql)).drop("_key", "_salts")

    # Derive the salt from the row's values and input partition ID, not from randomness or row order. This
    # spreads even identical rows and stays deterministic across task retries.
    scalar_columns = ", ".join(name for name, dtype in df.dtypes if "<" not in dtype)
    salted_df = add_salt(
        df,
        f"if(_salts IS NULL, 0, pmod(hash(spark_partition_id(), {scalar_columns}), _salts))",
    )
    replicated_df = add_salt(lookup_df, "explode(sequence(0, coalesce(_salts, 1) - 1))")
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def _find_hot_keys(key_counts: DataFrame, keys: list[str]) -> DataFrame:
    """Return the hash and salt count of each key that has too many rows for one task."""
    rows_per_task = get_rows_per_task(key_counts.sparkSession)
    return (
        key_counts.groupBy(xxhash64(*keys).alias("_key"))
        .agg(expr("sum(n_rows) AS n_rows"))
        .filter(f"n_rows > {rows_per_task}")
        .orderBy(desc("n_rows"), "_key")
        .limit(_MAX_HOT_KEYS)
        .selectExpr(
            "_key",
            f"int(least(ceil(n_rows / {rows_per_task}), {_MAX_SALTS})) AS _salts",
        )
    )
