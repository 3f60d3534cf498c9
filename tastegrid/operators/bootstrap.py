"""Poisson bootstrap confidence intervals for means over users."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, xxhash64

from tastegrid.functions.arrow import list_column, vector
from tastegrid.settings import require


def _sample_bootstrap_weights(
    n_resamples: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Append `weights`: the score's observed user count, followed by its Poisson-sampled count in each resample."""
    for batch in filter(len, batches):
        weights = [
            np.append(
                n_users, np.random.default_rng(row_seed).poisson(n_users, n_resamples)
            )
            for n_users, row_seed in zip(
                vector(batch, "n_users"), vector(batch, "stream").view(np.uint64)
            )
        ]
        yield batch.append_column("weights", list_column(np.stack(weights)))


def bootstrap_means(
    histogram: DataFrame,
    keys: Sequence[str],
    n_resamples: int = 1000,
    confidence: float = 0.95,
    seed: int = 42,
) -> DataFrame:
    """Return `estimate, low, high` per key, given a `histogram` of `n_users` per distinct `score`.

    Each resample gives every user a Poisson(1) weight, so n users with the same score have a combined Poisson(n)
    weight. The cost therefore scales with the number of distinct scores rather than the number of users.
    """
    require(0 < confidence < 1, "confidence must lie between 0 and 1")
    tail = (1 - confidence) / 2
    seeded = histogram.filter("n_users > 0").withColumn(
        "stream", xxhash64(*keys, "score", lit(seed))
    )
    resampled = seeded.mapInArrow(
        partial(_sample_bootstrap_weights, n_resamples),
        f"{seeded.schema.toDDL()}, weights array<long>",
    )
    return (
        resampled.selectExpr(
            *keys, "score", "posexplode(weights) AS (resample, weight)"
        )
        .groupBy(*keys, "resample")
        .agg(expr("try_divide(sum(weight * score), sum(weight)) AS mean"))
        .groupBy(*keys)
        .agg(
            expr("max(mean) FILTER (WHERE resample = 0) AS estimate"),
            expr(
                f"percentile(mean, array({tail}D, {1 - tail}D)) FILTER (WHERE resample > 0) AS bounds"
            ),
        )
        .selectExpr(
            *keys,
            "estimate",
            "least(bounds[0], estimate) AS low",
            "greatest(bounds[1], estimate) AS high",
        )
    )
