"""Rank a full catalogue for many users without materialising the users x items cross join.

Users are partitioned together with their rated items. Each task multiplies tiles of users by a block of items
and emits only the results, such as each user's top k, as rows. A catalogue within the broadcast threshold is
broadcast as a single block. A larger one is hash-partitioned into blocks of that size, which are cogrouped with
the users, and the per-block results are merged afterwards.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastegrid.functions.arrow import vector
from tastegrid.functions.scores import ranking_order
from tastegrid.functions.sizes import estimate_table_bytes, total_bytes_sql
from tastegrid.functions.tiles import (
    EXCLUDED_SCORE,
    CellIndices,
    select_top_k_cells,
    find_excluded_cells,
    split_into_tiles,
)
from tastegrid.operators.joins import join_lookup
from tastegrid.operators.ordering import repartition_groups_evenly, top_k_per_group
from tastegrid.operators.pairs import distinct_pairs
from tastegrid.session import get_broadcast_threshold
from tastegrid.settings import require
from tastegrid.sources.scratch import checkpoint_with_metrics

RECOMMENDATION_SCHEMA = "user_id long, rank int, item_id long, score double"

# Processes batches of requests against one block of items. The block is sorted by `item_id` and never empty.
Kernel = Callable[[pa.Table, Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]
# Takes a block of items and returns a function that scores a tile of requests against it.
Scorer = Callable[[pa.Table], Callable[[pa.RecordBatch], np.ndarray]]


def build_recommendation_batch(
    tile: pa.RecordBatch,
    cells: CellIndices,
    ranks: np.ndarray,
    item_ids: np.ndarray,
    **scores: np.ndarray,
) -> pa.RecordBatch:
    """Convert the selected cells to `user_id, rank, item_id` rows, plus one column per named score matrix."""
    keys = {
        "user_id": vector(tile, "user_id")[cells.rows],
        "rank": ranks,
        "item_id": item_ids,
    }
    return pa.record_batch(
        keys | {name: values[cells] for name, values in scores.items()}
    )


def best_in_block(
    scorer: Scorer, k: int, items: pa.Table, requests: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the top `k` non-excluded items of a block for each request."""
    item_ids = vector(items, "item_id")
    score_tile = scorer(items)
    for tile in split_into_tiles(requests, len(item_ids)):
        scores = score_tile(tile)
        scores[find_excluded_cells(tile, item_ids)] = EXCLUDED_SCORE
        cells, ranks = select_top_k_cells(scores, k)
        yield build_recommendation_batch(
            tile, cells, ranks, item_ids[cells.columns], score=scores
        )


class Catalog:
    """Candidate items: one row per `item_id`, with the columns that the kernels need for scoring.

    The size in bytes is estimated on first use unless the caller passes `n_bytes`.
    """

    def __init__(self, items: DataFrame, n_bytes: int | None = None) -> None:
        self.items = items
        self._known_bytes = n_bytes
        self._block_bytes = get_broadcast_threshold(items.sparkSession)

    @cached_property
    def n_bytes(self) -> int:
        return (
            estimate_table_bytes(self.items)
            if self._known_bytes is None
            else self._known_bytes
        )

    @property
    def n_blocks(self) -> int:
        return max(1, math.ceil(self.n_bytes / self._block_bytes))

    def top_k(
        self,
        requests: DataFrame,
        scorer: Scorer,
        k: int,
        rated: DataFrame | None = None,
        n_parts: int | None = None,
    ) -> DataFrame:
        """Return `user_id, rank, item_id, score` for each request's exact top `k` candidates, or all if fewer."""
        return self.merge_lists(
            self.scan(
                requests,
                partial(best_in_block, scorer, k),
                RECOMMENDATION_SCHEMA,
                rated,
                n_parts,
            ),
            k,
        )

    def merge_lists(
        self, block_results: DataFrame, k: int, by: Sequence[str] = ()
    ) -> DataFrame:
        """Merge the per-block results into a single top-k list for each user and `by` group."""
        require(k >= 1, "k must be at least 1")
        return (
            block_results
            if self.n_blocks == 1
            else top_k_per_group(block_results, ["user_id", *by], ranking_order(), k)
        )

    def scan(
        self,
        requests: DataFrame,
        kernel: Kernel,
        schema: str,
        rated: DataFrame | None = None,
        n_parts: int | None = None,
    ) -> DataFrame:
        """Apply `kernel` once to every combination of request (one per `user_id`) and item block.

        A request's `rated` items in the block are passed to the kernel in the `excluded` column. Without `rated`,
        `requests` must already have that column. Pass `n_parts` if `requests` is already partitioned by user into that
        many partitions; this avoids a shuffle when there is a single block.
        """
        if self.n_blocks == 1:
            return self._scan_shared(requests, kernel, schema, rated, n_parts)
        return self._scan_blocks(requests, kernel, schema, rated)

    @cached_property
    def _shared_block(self) -> Broadcast[pa.Table]:
        block = self.items.toArrow().sort_by("item_id").combine_chunks()
        return self.items.sparkSession.sparkContext.broadcast(block)

    def _scan_shared(
        self,
        requests: DataFrame,
        kernel: Kernel,
        schema: str,
        rated: DataFrame | None,
        n_parts: int | None,
    ) -> DataFrame:
        broadcast_block = self._shared_block
        repartition_args = [n_parts, "user_id"] if n_parts else ["user_id"]
        requests = requests if n_parts else requests.repartition("user_id")
        if rated is not None:
            rated_in_catalog = rated.join(
                broadcast(self.items.select("item_id")), "item_id", "left_semi"
            )
            excluded = (
                distinct_pairs(rated_in_catalog)
                .repartition(*repartition_args)
                .groupBy("user_id")
            )
            requests = requests.join(
                excluded.agg(expr("collect_list(item_id) AS excluded")),
                "user_id",
                "left",
            )

        def apply_kernel(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if broadcast_block.value.num_rows:
                yield from kernel(broadcast_block.value, batches)

        return requests.mapInArrow(apply_kernel, schema)

    def _scan_blocks(
        self, requests: DataFrame, kernel: Kernel, schema: str, rated: DataFrame | None
    ) -> DataFrame:
        block_expr = expr(f"int(pmod(xxhash64(item_id), {self.n_blocks}))")
        n_bytes = estimate_table_bytes(requests)
        requests = requests.selectExpr(
            "*", f"explode(sequence(0, {self.n_blocks - 1})) AS block"
        )
        if rated is not None:
            rated_in_catalog = join_lookup(
                rated,
                self.items.select("item_id"),
                ["item_id"],
                self.n_bytes,
                "left_semi",
            )
            excluded = distinct_pairs(rated_in_catalog).groupBy(
                "user_id", block_expr.alias("block")
            )
            excluded = excluded.agg(expr("collect_list(item_id) AS excluded"))
            excluded, metrics = checkpoint_with_metrics(
                excluded, n_bytes=total_bytes_sql(excluded)
            )
            requests = requests.join(excluded, ["user_id", "block"], "left")
            n_bytes += metrics["n_bytes"] / self.n_blocks

        n_cores = requests.sparkSession.sparkContext.defaultParallelism
        n_user_buckets = math.ceil(
            max(n_bytes / self._block_bytes, n_cores / self.n_blocks)
        )
        requests = requests.withColumn(
            "lane", expr(f"int(pmod(xxhash64(user_id), {n_user_buckets}))")
        )
        items = self.items.withColumn("block", block_expr).selectExpr(
            "*", f"explode(sequence(0, {n_user_buckets - 1})) AS lane"
        )
        result_schema = to_arrow_schema(StructType.fromDDL(schema))

        def apply_kernel(user_bucket: pa.Table, block: pa.Table) -> pa.Table:
            batches = (
                kernel(block.sort_by("item_id"), user_bucket.to_batches())
                if block.num_rows
                else ()
            )
            return pa.Table.from_batches(
                [batch.cast(result_schema) for batch in batches], result_schema
            )

        def group_by_bucket_and_block(df: DataFrame) -> GroupedData:
            keyed = df.withColumn("meeting", expr(f"lane * {self.n_blocks} + block"))
            # Re-alias the columns to avoid ambiguous references, since both sides of the cogroup may share lineage.
            return repartition_groups_evenly(
                keyed.toDF(*keyed.columns), "meeting", n_user_buckets * self.n_blocks
            ).groupBy("meeting")

        return (
            group_by_bucket_and_block(requests)
            .cogroup(group_by_bucket_and_block(items))
            .applyInArrow(apply_kernel, schema)
        )
