"""Approximate top-k recommendations for a factor model, computing only a fraction of its scores.

A small sample of users serve as anchors, and each anchor's top eighth of the catalogue forms a shortlist. Each user
is ranked with exact scores on the shortlist of their nearest anchor. The result is accepted only if its k-th score
exceeds the estimated best score outside the shortlist by a margin that grows with the distance to the anchor. All
other users, such as outliers or those who have rated most of the shortlist, fall back to the full catalogue. A model
with no cluster structure therefore costs more time rather than accuracy.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from tastegrid.functions.arrow import column_to_matrix, vector
from tastegrid.functions.tiles import (
    EXCLUDED_SCORE,
    select_top_k_cells,
    find_excluded_cells,
    split_into_tiles,
)
from tastegrid.models.factors import FactorModel, factor_scorer
from tastegrid.operators.catalog import (
    RECOMMENDATION_SCHEMA,
    best_in_block,
    build_recommendation_batch,
)

_N_ANCHORS = 64
_SHORTLIST_FRACTION = 1 / 8


def _top_k_from_shortlists(
    anchor_users: pa.Table,
    k: int,
    caution: float,
    items: pa.Table,
    requests: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    shortlist_size = max(4 * k, int(len(items) * _SHORTLIST_FRACTION))
    if shortlist_size >= len(items) or not len(anchor_users):
        yield from best_in_block(factor_scorer, k, items, requests)
        return

    item_ids = vector(items, "item_id")
    item_factors = column_to_matrix(items, "factors")
    anchor_factors = column_to_matrix(anchor_users, "factors")
    offsets = vector(items, "global_mean") + vector(items, "bias")
    anchor_scores = anchor_factors @ item_factors.T + offsets
    order = np.argsort(-anchor_scores, axis=1, kind="stable")
    shortlists = np.sort(order[:, :shortlist_size], axis=1)
    max_pruned_scores = np.take_along_axis(
        anchor_scores, order[:, [shortlist_size]], axis=1
    ).ravel()
    position_lookup = np.full(anchor_scores.shape, -1, dtype=np.int32)
    np.put_along_axis(position_lookup, shortlists, np.arange(shortlist_size), axis=1)
    # Under this metric, the squared distance between two users is the mean squared difference of their scores.
    metric = item_factors.T @ item_factors / len(item_factors)
    anchor_norms = np.einsum("ij,ij->i", anchor_factors @ metric, anchor_factors)

    for tile in split_into_tiles(requests, shortlist_size):
        user_factors = column_to_matrix(tile, "factors")
        weighted = user_factors @ metric
        squared_distances = (
            np.einsum("ij,ij->i", weighted, user_factors)[:, None]
            - 2 * weighted @ anchor_factors.T
            + anchor_norms
        )
        nearest = squared_distances.argmin(axis=1)
        scores = np.empty((len(user_factors), shortlist_size))
        for anchor in np.unique(nearest):
            user_mask = nearest == anchor
            shortlist = shortlists[anchor]
            scores[user_mask] = (
                user_factors[user_mask] @ item_factors[shortlist].T + offsets[shortlist]
            )
        scores += vector(tile, "bias")[:, None]
        rows, columns = find_excluded_cells(tile, item_ids)
        positions = position_lookup[nearest[rows], columns]
        scores[rows[positions >= 0], positions[positions >= 0]] = EXCLUDED_SCORE

        cells, ranks = select_top_k_cells(scores, k)
        thresholds = (
            vector(tile, "bias")
            + max_pruned_scores[nearest]
            + caution * np.sqrt(squared_distances.min(axis=1).clip(0))
        )
        is_accepted = np.zeros(len(user_factors), dtype=bool)
        is_accepted[
            cells.rows[(ranks == k) & (scores[cells] > thresholds[cells.rows])]
        ] = True
        top_item_ids = item_ids[shortlists[nearest[cells.rows], cells.columns]]
        yield build_recommendation_batch(
            tile, cells, ranks, top_item_ids, score=scores
        ).filter(is_accepted[cells.rows])
        if not is_accepted.all():
            yield from best_in_block(
                factor_scorer, k, items, [tile.filter(~is_accepted)]
            )


def recommend_from_shortlists(
    model: FactorModel, k: int, caution: float = 2.0
) -> DataFrame:
    """Return approximate top-k recommendations for all of the model's users, in the format of `FactorModel.recommend`.

    `caution` is the acceptance margin, in units of the RMS difference between the user's and the anchor's scores.
    Higher values make more users fall back to exact ranking.
    """
    anchors = (
        model.users.orderBy(xxhash64("user_id"))
        .limit(_N_ANCHORS)
        .select("factors")
        .toArrow()
    )
    kernel = partial(_top_k_from_shortlists, anchors, k, caution)
    return model.catalog.merge_lists(
        model.catalog.scan(model.users, kernel, RECOMMENDATION_SCHEMA, model.rated), k
    )
