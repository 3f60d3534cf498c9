"""Skew-tolerant co-partitioning of hash bucket members and the probes that query them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tastegrid.functions.sizes import NARROW_ROW_BYTES
from tastegrid.operators.joins import join_lookup
from tastegrid.session import get_rows_per_task
from tastegrid.sources.scratch import checkpoint_with_metrics

# A full cell needs 16 million comparisons, which take a fraction of a second.
_MAX_CELL_SIDE = 4096


def copartition_by_cell(members: DataFrame, probes: DataFrame, key: str) -> DataFrame:
    """Union both tables with an `is_probe` flag, then partition and sort by a `cell` column that replaces `bucket`.

    Each probe shares exactly one cell with each member of its bucket, and members sort first. A normal bucket is a
    single cell. A skewed bucket is salted into a grid: members and probes are each sliced by the hash of `key`, which
    must be unique on each side, and every (member slice, probe slice) pair forms a cell. This limits a cell to a few
    thousand rows.
    """
    rows = members.withColumn("is_probe", lit(False)).unionByName(
        probes.withColumn("is_probe", lit(True))
    )
    slice_size = min(_MAX_CELL_SIDE, get_rows_per_task(rows.sparkSession))
    skewed_buckets, metrics = checkpoint_with_metrics(
        rows.groupBy("bucket")
        .agg(
            expr(
                f"greatest(1, ceil(count_if(NOT is_probe) / {slice_size})) AS member_slices"
            ),
            expr(
                f"greatest(1, ceil(count_if(is_probe) / {slice_size})) AS probe_slices"
            ),
        )
        .filter("member_slices * probe_slices > 1")
    )
    salted = join_lookup(
        rows, skewed_buckets, ["bucket"], metrics["n_rows"] * NARROW_ROW_BYTES, "left"
    ).selectExpr(
        *rows.columns,
        f"pmod(xxhash64({key}), coalesce(if(is_probe, probe_slices, member_slices), 1)) AS own",
        "explode(sequence(0L, coalesce(if(is_probe, member_slices, probe_slices), 1) - 1)) AS other",
    )
    cell = expr(
        "if(is_probe, xxhash64(bucket, other, own), xxhash64(bucket, own, other))"
    )
    with_cell = salted.withColumn("cell", cell).drop("bucket", "own", "other")
    return with_cell.repartition("cell").sortWithinPartitions("cell", "is_probe")
