"""Label columns, which let one query plan handle several tables, models or settings at once."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, expr, lit

from tastegrid.functions.sizes import total_bytes_sql
from tastegrid.operators.joins import join_lookup
from tastegrid.session import get_broadcast_threshold
from tastegrid.sources.scratch import checkpoint_with_metrics


class DistinctLabels(NamedTuple):
    """The distinct values of a column, for labels that come from the data and may have high cardinality."""

    values: DataFrame
    n_bytes: int

    @classmethod
    def of(cls, df: DataFrame, column: str) -> DistinctLabels:
        values = df.select(column).distinct()
        values, stats = checkpoint_with_metrics(values, n_bytes=total_bytes_sql(values))
        return cls(values, stats["n_bytes"])


Labels = Mapping[str, Sequence[str | int | float] | DistinctLabels]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(
    column: str, dfs_by_label: Mapping[str | int, DataFrame]
) -> DataFrame:
    """Union the DataFrames, adding each one's mapping key as a new first column."""
    return union_all(
        df.select(lit(label).alias(column), "*") for label, df in dfs_by_label.items()
    )


def cross_join_labels(df: DataFrame, labels: Labels) -> DataFrame:
    """Cross join `df` with the values of each label column."""
    for column, values in labels.items():
        if isinstance(values, DistinctLabels):
            df = _cross_join_distinct_labels(df, column, values)
        else:
            values_array = (
                lit(list(values)) if values else array().cast("array<string>")
            )
            df = df.withColumn(column, explode(values_array))
    return df


def _cross_join_distinct_labels(
    df: DataFrame, column: str, labels: DistinctLabels
) -> DataFrame:
    """Cross join by replicating each row per hash block of labels. Labels small enough to broadcast use one block."""
    n_blocks = labels.n_bytes // get_broadcast_threshold(df.sparkSession) + 1
    label_blocks = labels.values.toDF(column).withColumn(
        "_block", expr(f"pmod(hash({column}), {n_blocks})")
    )
    replicated_df = df.withColumn(
        "_block", expr(f"explode(sequence(0, {n_blocks - 1}))")
    )
    return join_lookup(replicated_df, label_blocks, ["_block"], labels.n_bytes).drop(
        "_block"
    )


def build_label_table(spark: SparkSession, labels: Labels) -> DataFrame:
    """Return one row per label combination, so that reports can include combinations with no data."""
    return cross_join_labels(spark.range(1, numPartitions=1), labels).drop("id")
