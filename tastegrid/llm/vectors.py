"""Shared helpers for exact and approximate vector search: validation, dense matrices and top-k selection."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, forall, isnotnull, lit

from tastegrid.functions.arrow import ArrowData, entries
from tastegrid.sources.scratch import materialize_with_metrics


class VectorTable(NamedTuple):
    """A materialized `vec_id, vector` table with unique ids, its row count and its maximum vector dimension."""

    table: DataFrame
    n_rows: int
    dimensions: int


def is_finite(vector: Column | str) -> Column:
    """Return whether a vector is non-null and contains only finite numbers."""
    return coalesce(
        forall(vector, lambda value: F.abs(value.cast("double")) < float("inf")),
        lit(False),
    )


def get_valid_vectors(df: DataFrame) -> VectorTable:
    """Filter `vec_id, embedding` to non-null ids and finite vectors. Deduplicate by id, keeping the max vector."""
    valid_df = df.filter(isnotnull("vec_id") & is_finite("embedding"))
    deduped_df = valid_df.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.max("embedding").alias("vector")
    )
    table, metrics = materialize_with_metrics(
        deduped_df, "vectors", dimensions="greatest(max(size(vector)), 1)"
    )
    return VectorTable(table, **metrics)


def to_dense_matrix(
    batch: ArrowData, column: str, dimensions: int, dtype: type
) -> np.ndarray:
    """Convert a vector column to a dense matrix, zero-padding or truncating each vector to `dimensions`."""
    row_indices, values = entries(batch, column)
    col_indices = (
        np.arange(len(row_indices))
        - np.searchsorted(row_indices, np.arange(batch.num_rows))[row_indices]
    )
    values = values.to_numpy(zero_copy_only=False)
    matrix = np.zeros(
        (batch.num_rows, max(dimensions, col_indices.max(initial=0) + 1)), dtype
    )
    matrix[row_indices, col_indices] = values
    return matrix[:, :dimensions]


def top_k_match_indices(
    queries: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's top `k` matches, sorted by query, descending score and ascending id."""
    order = np.lexsort((ids, -scores, queries))
    return order[
        np.arange(len(order)) - np.searchsorted(queries[order], queries[order]) < k
    ]
