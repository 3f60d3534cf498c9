"""Row numbering, top-k and repartitioning that never send a whole table, or a whole skewed group, to one task."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, spark_partition_id, when

from tastegrid.functions.sizes import total_bytes_sql
from tastegrid.session import compute_partition_count
from tastegrid.settings import require
from tastegrid.sources.scratch import checkpoint


class NumberedTable(NamedTuple):
    """A table with row numbers and its measured size, which callers need to decide whether to broadcast it."""

    table: DataFrame
    n_rows: int
    n_bytes: int


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    start: int = 1,
    within: Sequence[str] = (),
) -> NumberedTable:
    """Add the bigint column `output_col` with consecutive row numbers in the total order `order_by`.

    Rows are range-partitioned and numbered within each partition. Only the partition sizes are collected, to
    offset each partition by the preceding rows. `within` names low-cardinality label columns, such as a tuning
    setting; numbering restarts for each of their values.
    """
    sort_keys = [*within, *order_by]
    # Range bounds are sampled, so checkpoint to ensure that the count and later reads see the same partitions.
    sorted_df = checkpoint(
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .selectExpr(
            "*",
            "spark_partition_id() AS _part",
            "monotonically_increasing_id() AS _serial",
        )
    )
    agg_exprs = [
        "min(_serial) AS first",
        "count(*) AS n_rows",
        f"{total_bytes_sql(df)} AS n_bytes",
    ]
    partition_stats = (
        sorted_df.groupBy("_part", *within).agg(*map(expr, agg_exprs)).collect()
    )
    row_number = col("_serial") + _shift(partition_stats, within) + start
    return NumberedTable(
        sorted_df.withColumn(output_col, row_number).drop("_part", "_serial"),
        sum(stats.n_rows for stats in partition_stats),
        sum(stats.n_bytes for stats in partition_stats),
    )


def _shift(partition_stats: list[Row], within: Sequence[str]) -> Column:
    """Return the offset that converts `_serial` to a 0-based row number, given the stats per partition and label."""
    n_partitions = 1 + max((stats["_part"] for stats in partition_stats), default=0)
    offsets: dict[tuple, list[int]] = defaultdict(lambda: [0] * n_partitions)
    preceding_rows: Counter[tuple] = Counter()
    for stats in sorted(partition_stats, key=lambda stats: stats.first):
        label = tuple(stats[column] for column in within)
        offsets[label][stats["_part"]] = preceding_rows[label] - stats.first
        preceding_rows[label] += stats.n_rows

    def build_label_offset(label: tuple) -> Column:
        offset = expr(
            f"array({', '.join(f'{value}L' for value in offsets[label])})[_part]"
        )
        for column, value in zip(within, label):
            offset = when(col(column) == value, offset)
        return offset

    return coalesce(*map(build_label_offset, offsets), lit(0))


def top_k_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    output_col: str = "rank",
) -> DataFrame:
    """Return the top `k` rows of each group, numbered from 1 in `output_col`.

    Spark plans a filtered `row_number` as a window group limit on both sides of the shuffle, so each input
    partition emits at most `k` rows per group, regardless of skew. That optimization only applies up to a
    threshold, so for a larger `k` this function first limits the groups within each input partition.
    """
    require(k >= 1, "k must be at least 1")

    def take_top_k(input_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return input_df.withColumn(output_col, row_number).filter(
            f"{output_col} <= {k}"
        )

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = take_top_k(
            df.withColumn("_part", spark_partition_id()), [*group_by, "_part"]
        ).drop("_part")
    return take_top_k(df, group_by)


def repartition_groups_evenly(df: DataFrame, column: str, n_groups: int) -> DataFrame:
    """Partition group IDs 0 to `n_groups - 1` round-robin, since hash collisions would double some tasks' load."""
    return df.repartitionById(
        compute_partition_count(df.sparkSession, n_groups), column
    ).sortWithinPartitions(column)
