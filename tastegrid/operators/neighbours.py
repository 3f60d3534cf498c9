"""Exact item-to-item nearest neighbour search."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tastegrid.functions.sizes import NARROW_ROW_BYTES, total_bytes_sql
from tastegrid.operators.catalog import Catalog, Scorer
from tastegrid.operators.joins import join_lookup
from tastegrid.operators.ordering import top_k_per_group
from tastegrid.settings import require
from tastegrid.sources.scratch import checkpoint_with_metrics


def find_nearest_items(
    items: DataFrame, column: str, scorer: Scorer, k: int, as_request: str | None = None
) -> DataFrame:
    """Return each item's `k` nearest neighbours by the features in `column`: `item_id, rank, similar_id, similarity`.

    Items with identical features share one query, and only the `k + 1` with the smallest IDs are candidates, since
    ties go to those. A large group of duplicates therefore costs no more than a small one. `as_request` is a SQL
    expression that converts the features to the request format `scorer` expects, if the two differ.
    """
    require(k >= 1, "k must be at least 1")
    items = items.select("item_id", column)
    candidates = top_k_per_group(items, [column], ["item_id"], k + 1, "nth")
    candidates, stats = checkpoint_with_metrics(
        candidates, n_bytes=total_bytes_sql(candidates), n_kinds="count_if(nth = 1)"
    )

    query_items = candidates.filter("nth = 1").selectExpr("item_id AS user_id", column)
    requests = query_items.selectExpr(
        "user_id", as_request or column, "CAST(array() AS array<long>) AS excluded"
    )
    neighbours = (
        Catalog(candidates, stats["n_bytes"])
        .top_k(requests, scorer, k + 1)
        .groupBy("user_id")
        .agg(
            expr(
                "sort_array(collect_list(struct(rank, item_id AS similar_id, score AS similarity))) AS nearest"
            )
        )
        .join(query_items, "user_id")
    )
    lookup_bytes = stats["n_bytes"] + stats["n_kinds"] * (k + 1) * NARROW_ROW_BYTES
    exclude_self_sql = (
        f"slice(filter(nearest, other -> other.similar_id != item_id), 1, {k})"
    )
    return (
        join_lookup(items, neighbours, [column], lookup_bytes)
        .selectExpr("item_id", f"posexplode({exclude_self_sql}) AS (position, other)")
        .selectExpr(
            "item_id", "position + 1 AS rank", "other.similar_id", "other.similarity"
        )
    )
