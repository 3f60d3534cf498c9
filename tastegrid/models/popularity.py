"""Non-personalized baselines that rank items globally by rating count or by Bayesian average."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tastegrid.functions.scores import TIE_DECIMALS, bayesian_average, ranking_order
from tastegrid.functions.sizes import NARROW_ROW_BYTES
from tastegrid.operators.joins import join_lookup
from tastegrid.operators.labels import Labels, cross_join_labels, union_all
from tastegrid.operators.ordering import NumberedTable, add_row_numbers
from tastegrid.settings import require
from tastegrid.sources.scratch import checkpoint_with_metrics

# Prior for the Bayesian average: the unweighted mean of the per-item mean ratings.
PRIOR_MEAN_SQL = "avg(rating_sum / n_ratings)"

# Extra top-ranked items to consider, so that a user who has rated this many of them still gets k results.
_TOP_ITEMS_MARGIN = 100

# Sets of ranking positions are stored as bitmaps. These give the word index and bit mask of a row's 1-based `place`.
_WORD_BITS = 64
_WORD_INDEX_SQL = f"(place - 1) DIV {_WORD_BITS}"
_BIT_MASK_SQL = f"shiftleft(1L, int((place - 1) % {_WORD_BITS}))"


def aggregate_item_ratings(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("item_id").agg(
        expr("count(*) AS n_ratings"), expr("sum(rating) AS rating_sum")
    )


def popularity_scores(train: DataFrame) -> DataFrame:
    """Return `item_id, n_ratings, score`, where the score is the item's row count regardless of rating value."""
    return aggregate_item_ratings(train).selectExpr(
        "item_id", "n_ratings", "double(n_ratings) AS score"
    )


def bayesian_scores_by_weight(
    train: DataFrame, prior_weights: Sequence[float]
) -> DataFrame:
    """Return `m, item_id, n_ratings, mean_rating, score` for each prior weight `m`, scanning `train` only once."""
    item_totals, metrics = checkpoint_with_metrics(
        aggregate_item_ratings(train), prior=PRIOR_MEAN_SQL
    )
    return cross_join_labels(item_totals, {"m": prior_weights}).select(
        "m",
        "item_id",
        "n_ratings",
        expr("rating_sum / n_ratings AS mean_rating"),
        bayesian_average(metrics["prior"], col("m")).alias("score"),
    )


def bayesian_scores(train: DataFrame, prior_weight: float) -> DataFrame:
    """Return each item's mean rating, shrunk toward the global prior with a pseudo-count of `prior_weight`."""
    return bayesian_scores_by_weight(train, [prior_weight]).drop("m")


class ItemRanking:
    """Ranks a table of `item_id` and `score` by descending score. Other columns pass through to the output.

    With `labels`, the table holds one ranking per label, and all are computed and served in a single query plan.
    """

    def __init__(self, scores: DataFrame, labels: Labels | None = None) -> None:
        self.scores = scores
        self.labels = labels or {}
        self._list_key = ["user_id", *self.labels]

    @cached_property
    def _places(self) -> NumberedTable:
        return add_row_numbers(
            self.scores, ranking_order(), "place", within=list(self.labels)
        )

    def ranking(self) -> DataFrame:
        """Return every item with its 1-based `rank`."""
        return self._places.table.selectExpr(*self.scores.columns, "int(place) AS rank")

    def top(self, users: DataFrame, k: int) -> DataFrame:
        """Return the global top `k` items for each user. `users` must be distinct."""
        require(k >= 1, "k must be at least 1")
        require(not self.labels, "labelled charts only serve unrated items")
        entry_sql = f"struct(-round(score, {TIE_DECIMALS}), item_id, struct({', '.join(self.scores.columns)}) AS item)"
        top_items = (
            self.scores.orderBy(ranking_order())
            .limit(k)
            .selectExpr(f"sort_array(collect_list({entry_sql})).item")
        )
        return (
            users.select("user_id", top_items.scalar().alias("items"))
            .selectExpr("user_id", "posexplode(items) AS (position, item)")
            .selectExpr("user_id", "position + 1 AS rank", "item.*")
        )

    def top_unrated(self, users: DataFrame, k: int, rated: DataFrame) -> DataFrame:
        """Return each user's top `k` items, excluding their items in `rated` and searching the full ranking if needed.

        Most users are served from the head of the ranking, using a small bitmap of their rated items. Only the
        remaining users fall back to the full ranking. `rated` may also include the label columns.
        """
        require(k >= 1, "k must be at least 1")
        head_length = _WORD_BITS * math.ceil((k + _TOP_ITEMS_MARGIN) / _WORD_BITS)
        needs_fallback = f"n_taken > {head_length - k}"
        bitmaps = self._taken_in_head(users, rated, head_length)
        bitmaps, metrics = checkpoint_with_metrics(
            bitmaps, n_deep=f"count_if({needs_fallback})"
        )
        positions = self._free_in_head(bitmaps.filter(f"NOT {needs_fallback}"), k)
        if metrics["n_deep"]:
            fallback_users = bitmaps.filter(needs_fallback).select(self._list_key)
            fallback_bytes = metrics["n_deep"] * NARROW_ROW_BYTES
            fallback_rated = join_lookup(
                rated,
                fallback_users.select("user_id"),
                ["user_id"],
                fallback_bytes,
                "left_semi",
            )
            positions = positions.union(
                self._free_anywhere(fallback_users, k, fallback_rated)
            )
        return join_lookup(
            positions, self._places.table, [*self.labels, "place"], self._places.n_bytes
        ).drop("place")

    def _placed(self, rated: DataFrame, max_position: int | None = None) -> DataFrame:
        """Return `user_id`, the labels and the item's `place` for each rated row, optionally up to `max_position`."""
        positions = self._places.table.select(*self.labels, "item_id", "place")
        n_bytes = self._places.n_bytes
        if max_position:
            n_rankings = math.prod(map(len, self.labels.values()))
            positions = positions.filter(f"place <= {max_position}")
            n_bytes = n_rankings * max_position * NARROW_ROW_BYTES
        join_keys = [
            column for column in [*self.labels, "item_id"] if column in rated.columns
        ]
        return join_lookup(
            rated.select("user_id", *join_keys), positions, join_keys, n_bytes
        ).drop("item_id")

    def _taken_in_head(
        self, users: DataFrame, rated: DataFrame, head_length: int
    ) -> DataFrame:
        """Per user and label, return a bitmap (`taken`) and count (`n_taken`) of rated items in the top `head_length`."""
        word_exprs = [
            f"bit_or(if({_WORD_INDEX_SQL} = {word}, {_BIT_MASK_SQL}, 0))"
            for word in range(head_length // _WORD_BITS)
        ]
        requested = cross_join_labels(
            users.selectExpr("user_id", "true AS requested"), self.labels
        )
        return (
            union_all([self._placed(rated, head_length), requested])
            .groupBy(self._list_key)
            .agg(
                expr("bool_or(requested) AS requested"),
                expr(f"array({', '.join(word_exprs)}) AS taken"),
                expr(" + ".join(f"bit_count({word})" for word in word_exprs)).alias(
                    "n_taken"
                ),
            )
            .filter("requested")
        )

    def _free_in_head(self, bitmaps: DataFrame, k: int) -> DataFrame:
        """Return the `rank` and `place` of each user's top `k` unrated items, given by the first `k` unset bits."""
        is_unrated = (
            f"bit_get(taken[(p - 1) DIV {_WORD_BITS}], (p - 1) % {_WORD_BITS}) = 0"
        )
        unrated_sql = (
            f"slice(filter(sequence(1, {k} + n_taken), p -> {is_unrated}), 1, {k})"
        )
        positions = bitmaps.selectExpr(
            *self._list_key, f"posexplode({unrated_sql}) AS (position, place)"
        )
        return positions.selectExpr(
            *self._list_key, "position + 1 AS rank", "bigint(place)"
        )

    def _free_anywhere(self, users: DataFrame, k: int, rated: DataFrame) -> DataFrame:
        """Like `_free_in_head`, but over the full ranking, using a sparse bitmap with one row per user and nonzero word.

        A running count gives the number of unrated positions before each word. Each word then emits the ranks between
        its own count and the next word's: its unset bits, followed by the positions in the gap before the next word.
        """
        first_words = users.selectExpr(
            "*", "0L AS word", "0L AS bit", "true AS requested"
        )
        words = (
            union_all(
                [
                    self._placed(rated).selectExpr(
                        "*", f"{_WORD_INDEX_SQL} AS word", f"{_BIT_MASK_SQL} AS bit"
                    ),
                    first_words,
                ]
            )
            .groupBy(*self._list_key, "word")
            .agg(expr("bit_or(bit) AS taken"), expr("bool_or(requested) AS requested"))
        )
        window_sql = f"OVER (PARTITION BY {', '.join(self._list_key)} ORDER BY word)"
        running_count_sql = f"sum(bit_count(taken)) {window_sql}"
        rank_ranges = words.selectExpr(
            *self._list_key,
            "taken",
            f"word * {_WORD_BITS} AS start",
            f"start - {running_count_sql} + bit_count(taken) AS free_before",
            f"least(lead(word) {window_sql} * {_WORD_BITS} - {running_count_sql}, {k}) AS last_rank",
            f"bool_or(requested) {window_sql} AS is_requested",
        )
        unrated_sql = f"filter(sequence(1, {_WORD_BITS + k}), p -> p > {_WORD_BITS} OR bit_get(taken, p - 1) = 0)"
        return (
            rank_ranges.filter("is_requested AND free_before < last_rank")
            .selectExpr(
                "*",
                f"posexplode(slice({unrated_sql}, 1, int(last_rank - free_before))) AS (position, step)",
            )
            .selectExpr(
                *self._list_key,
                "int(free_before + position + 1) AS rank",
                "start + step AS place",
            )
        )


@dataclass(frozen=True)
class RankingRecommender:
    """Serves a global ranking to any user, including cold-start users. Excludes each user's items in `rated`, if set."""

    chart: ItemRanking
    rated: DataFrame | None = None

    def recommend(self, users: DataFrame, k: int) -> DataFrame:
        return (
            self.chart.top(users, k)
            if self.rated is None
            else self.chart.top_unrated(users, k, self.rated)
        )
