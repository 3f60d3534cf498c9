"""A weighted blend of a factor model and a content model.

The factor model determines the eligible users and the candidate items. Both scores are min-max scaled to [0, 1]
per user over all candidates, and blended before top-k selection, since the best blended item may be in neither
model's own top k.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tastegrid.functions.arrow import vector
from tastegrid.functions.tiles import (
    EXCLUDED_SCORE,
    CellIndices,
    select_top_k_cells,
    find_excluded_cells,
    split_into_tiles,
)
from tastegrid.models.content import ContentModel, content_scorer
from tastegrid.models.factors import FactorModel, factor_scorer
from tastegrid.operators.catalog import Catalog, build_recommendation_batch
from tastegrid.operators.pairs import prefilter_by_users
from tastegrid.settings import require
from tastegrid.sources.scratch import checkpoint

_SCORERS = {"mf": factor_scorer, "content": content_scorer}
_RANGE_SCHEMA = (
    "user_id long, mf_min double, mf_max double, content_min double, content_max double"
)
_BLEND_SCHEMA = "user_id long, rank int, item_id long, mf_score double, content_score double, score double, alpha double"
# Scores whose range is below this threshold are treated as constant and scaled to 0.
_RANGE_EPSILON = 1e-9


def _candidate_range(
    scores: np.ndarray, excluded: CellIndices
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's min and max score, ignoring the excluded cells. Overwrites those cells in place."""
    scores[excluded] = np.inf
    row_min = scores.min(axis=1)
    scores[excluded] = -np.inf
    return row_min, scores.max(axis=1)


def _compute_block_ranges(
    items: pa.Table, requests: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    item_ids = vector(items, "item_id")
    scorers = {name: make_scorer(items) for name, make_scorer in _SCORERS.items()}
    for tile in split_into_tiles(requests, len(item_ids)):
        ranges = {"user_id": tile["user_id"]}
        excluded = find_excluded_cells(tile, item_ids)
        for name, score in scorers.items():
            ranges[f"{name}_min"], ranges[f"{name}_max"] = _candidate_range(
                score(tile), excluded
            )
        yield pa.record_batch(ranges)


def _min_max_scale(
    scorer_name: str, scores: np.ndarray, tile: pa.RecordBatch, excluded: CellIndices
) -> np.ndarray:
    """Min-max scale scores in place, using the tile's precomputed range if present, or else this block's range."""
    if f"{scorer_name}_min" in tile.schema.names:
        row_min = vector(tile, f"{scorer_name}_min")
        row_max = vector(tile, f"{scorer_name}_max")
    else:
        row_min, row_max = _candidate_range(scores, excluded)
    has_range = row_max - row_min >= _RANGE_EPSILON
    scores[excluded] = 0
    scores[~has_range] = 0
    scores -= np.where(has_range, row_min, 0)[:, None]
    scores /= np.where(has_range, row_max - row_min, 1)[:, None]
    return scores


def _top_k_blended(
    alphas: Sequence[float], k: int, items: pa.Table, requests: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    item_ids = vector(items, "item_id")
    scorers = {name: make_scorer(items) for name, make_scorer in _SCORERS.items()}
    for tile in split_into_tiles(requests, len(item_ids)):
        excluded = find_excluded_cells(tile, item_ids)
        mf_scores, content_scores = (
            _min_max_scale(name, score(tile), tile, excluded)
            for name, score in scorers.items()
        )
        score_diff = mf_scores - content_scores
        blended = np.empty_like(mf_scores)
        for alpha in alphas:
            np.multiply(score_diff, alpha, out=blended)
            blended += content_scores
            blended[excluded] = EXCLUDED_SCORE
            cells, ranks = select_top_k_cells(blended, k)
            recommendations = build_recommendation_batch(
                tile,
                cells,
                ranks,
                item_ids[cells.columns],
                mf_score=mf_scores,
                content_score=content_scores,
                score=blended,
            )
            yield recommendations.append_column(
                "alpha", pa.repeat(float(alpha), len(recommendations))
            )


@dataclass(frozen=True)
class HybridModel:
    """Ranks by `alpha` times the scaled factor score plus `1 - alpha` times the scaled content score."""

    factors: FactorModel
    content: ContentModel
    alpha: float = 0.7

    @cached_property
    def catalog(self) -> Catalog:
        items = self.factors.items.join(self.content.catalog.items, "item_id", "left")
        return Catalog(
            items, self.factors.catalog.n_bytes + self.content.catalog.n_bytes
        )

    def recommend(self, users: DataFrame, k: int) -> DataFrame:
        """Return the top `k` items for each user known to the factor model, with `mf_score` and `content_score`."""
        return self.recommend_by_alpha(users, k, [self.alpha]).drop("alpha")

    def recommend_by_alpha(
        self, users: DataFrame, k: int, alphas: Sequence[float]
    ) -> DataFrame:
        """Return the top `k` items per user and `alpha`, reusing both models' scores across all `alphas`."""
        require(
            all(0 <= alpha <= 1 for alpha in alphas), "alpha must lie between 0 and 1"
        )
        profiles = self.content.requests(users, self.factors.catalog)
        n_partitions = self.content.n_parts
        requests = self.factors.requests(users, n_partitions).join(
            profiles, "user_id", "left"
        )
        rated = None
        # The profiles' `excluded` column is enough when both models use the same ratings and all items fit in one block.
        if self.catalog.n_blocks > 1 or not self.factors.rated.sameSemantics(
            self.content.train
        ):
            requests = requests.drop("excluded")
            rated = prefilter_by_users(self.factors.rated, users)
        if self.catalog.n_blocks > 1:
            requests = self._with_ranges(checkpoint(requests), rated)
        block_top_k = self.catalog.scan(
            requests,
            partial(_top_k_blended, alphas, k),
            _BLEND_SCHEMA,
            rated,
            n_partitions,
        )
        return self.catalog.merge_lists(block_top_k, k, ["alpha"])

    def _with_ranges(self, requests: DataFrame, rated: DataFrame) -> DataFrame:
        """Add per-user score ranges for scaling. Needs a separate pass, as no block holds all of a user's candidates."""
        block_ranges = self.catalog.scan(
            requests, _compute_block_ranges, _RANGE_SCHEMA, rated
        )
        range_aggs = (
            expr(f"{agg}({name}_{agg}) AS {name}_{agg}")
            for name in _SCORERS
            for agg in ("min", "max")
        )
        return checkpoint(
            requests.join(block_ranges.groupBy("user_id").agg(*range_aggs), "user_id")
        )
