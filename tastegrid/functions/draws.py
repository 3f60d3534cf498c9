"""Deterministic pseudo-random values hashed from keys, so they are stable across partitioning and task retries."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    cos,
    lit,
    log,
    md5,
    sequence,
    shiftrightunsigned,
    sqrt,
    transform,
    xxhash64,
)


def pair_hash(seed: Column) -> Column:
    """Return the lowercase hex MD5 of `user_id:item_id:seed`, used to select holdout rows."""
    return md5(concat_ws(":", "user_id", "item_id", seed))


def random_uniform(*keys: Column | str) -> Column:
    """Return a uniform sample from the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*keys), 12) + 0.5) / float(1 << 52)


def random_normal_vector(length: int, stddev: float, *keys: Column | str) -> Column:
    """Return an array of independent zero-mean normal samples, using the Box-Muller transform."""

    def sample_normal(position: Column) -> Column:
        radius = sqrt(-2 * log(random_uniform(*keys, position)))
        return stddev * radius * cos(2 * math.pi * random_uniform(*keys, -position))

    return transform(sequence(lit(1), lit(length)), sample_normal)
