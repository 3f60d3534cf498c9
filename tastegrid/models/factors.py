"""Prediction, recommendation and persistence for a fitted biased matrix factorization model.

A user-item pair's score is the item's `global_mean`, plus both biases, plus the dot product of the factor vectors.
Scores are never clipped to the rating scale. Models are trained by `sgd` and `als`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from copy import copy
from dataclasses import asdict
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit

from tastegrid.functions.arrow import ArrowData, entries, column_to_matrix, vector
from tastegrid.functions.scores import TIE_DECIMALS, dot
from tastegrid.functions.sizes import NARROW_ROW_BYTES
from tastegrid.functions.tiles import (
    EXCLUDED_SCORE,
    find_excluded_cells,
    split_into_tiles,
)
from tastegrid.operators.catalog import Catalog
from tastegrid.operators.ids import SIDES, build_id_index
from tastegrid.operators.joins import join_lookup
from tastegrid.operators.labels import build_label_table, union_with_label
from tastegrid.operators.neighbours import find_nearest_items
from tastegrid.operators.pairs import (
    PAIR_KEYS,
    distinct_pairs,
    distinct_users,
    collect_item_sets,
    filter_and_partition_by_user,
    prefilter_by_users,
    estimate_user_partitions,
)
from tastegrid.session import map_concurrently
from tastegrid.settings import AlsSettings, SgdSettings
from tastegrid.sources.scratch import checkpoint_with_metrics
from tastegrid.sources.tables import TableFolder, VersionedFolder


def factor_scorer(items: pa.Table) -> Callable[[pa.RecordBatch], np.ndarray]:
    """Build a scorer that predicts ratings in one matrix product, with the mean and biases as two extra dimensions."""
    offsets = vector(items, "global_mean") + vector(items, "bias")
    item_matrix = np.column_stack(
        [column_to_matrix(items, "factors"), offsets, np.ones(len(items))]
    ).T

    def score(users: pa.RecordBatch) -> np.ndarray:
        return (
            np.column_stack(
                [
                    column_to_matrix(users, "factors"),
                    np.ones(len(users)),
                    vector(users, "bias"),
                ]
            )
            @ item_matrix
        )

    return score


def _cosine_scorer(items: pa.Table) -> Callable[[pa.RecordBatch], np.ndarray]:
    def normalize_factors(batch: ArrowData) -> np.ndarray:
        factors = column_to_matrix(batch, "factors")
        factors = factors / np.abs(factors).max(axis=1, keepdims=True)
        return factors / np.linalg.norm(factors, axis=1, keepdims=True)

    item_matrix = normalize_factors(items).T
    return lambda queries: normalize_factors(queries) @ item_matrix


def _count_higher_ranked(
    items: pa.Table, requests: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count this block's candidates ranked above each of a request's `targets`, and flag targets that are candidates.

    Each request also yields a sentinel row with a null `item_id` that holds the block's total candidate count.
    """
    item_ids = vector(items, "item_id")
    score = factor_scorer(items)
    column_names = ["user_id", "item_id", "n_ahead", "is_candidate"]
    for tile in split_into_tiles(requests, len(item_ids)):
        user_ids = vector(tile, "user_id")
        scores = score(tile).round(TIE_DECIMALS)
        scores[find_excluded_cells(tile, item_ids)] = EXCLUDED_SCORE
        null_ids = pa.nulls(len(tile), pa.int64())
        null_flags = pa.nulls(len(tile), pa.bool_())
        yield pa.record_batch(
            [
                user_ids,
                null_ids,
                np.count_nonzero(scores > EXCLUDED_SCORE, axis=1),
                null_flags,
            ],
            column_names,
        )

        request_indices, targets = entries(tile, "targets")
        targets = pa.RecordBatch.from_struct_array(targets).append_column(
            "row", pa.array(request_indices)
        )
        for target_tile in split_into_tiles([targets], len(item_ids)):
            row_indices = vector(target_tile, "row")
            target_ids = vector(target_tile, "item_id")
            item_scores = scores[row_indices]
            target_scores = vector(target_tile, "prediction").round(TIE_DECIMALS)[
                :, None
            ]
            is_target = item_ids == target_ids[:, None]
            ranks_higher = ((item_scores > target_scores) & ~is_target) | (
                (item_scores == target_scores) & (item_ids < target_ids[:, None])
            )
            is_candidate = (is_target & (item_scores > EXCLUDED_SCORE)).any(axis=1)
            yield pa.record_batch(
                [
                    user_ids[row_indices],
                    target_ids,
                    np.count_nonzero(ranks_higher, axis=1),
                    is_candidate,
                ],
                column_names,
            )


class FactorModel:
    """A fitted model with one row per id in `users` and `items`.

    `users` has `user_id, bias, factors` and `items` has `item_id, bias, factors, global_mean`. `rated` holds the
    user-item pairs to exclude from recommendations and may contain duplicates.
    """

    def __init__(self, users: DataFrame, items: DataFrame, rated: DataFrame) -> None:
        self.users = users
        self.items = items
        self.rated = rated
        self.catalog = Catalog(items)

    @classmethod
    def from_parameters(cls, parameters: DataFrame, rated: DataFrame) -> FactorModel:
        """Build a model from a trainer's parameter table, adding any `implicit` vectors to the user factors."""
        has_implicit = "implicit" in parameters.columns
        user_factors_sql = (
            "zip_with(factors, implicit, (own, implied) -> own + implied)"
            if has_implicit
            else "factors"
        )
        return cls(
            parameters.filter("side = 'user'").selectExpr(
                "id AS user_id", "bias", f"{user_factors_sql} AS factors"
            ),
            parameters.filter("side = 'item'").selectExpr(
                "id AS item_id", "bias", "factors", "mu AS global_mean"
            ),
            rated,
        )

    @cached_property
    def n_factors(self) -> int:
        first_row = self.items.selectExpr("array_size(factors)").first()
        return first_row[0] if first_row else 0

    @cached_property
    def _user_bytes(self) -> int:
        return self.users.count() * (NARROW_ROW_BYTES + 8 * self.n_factors)

    def join_users(self, df: DataFrame, how: str) -> DataFrame:
        """Join `user_bias, user_factors` onto `df`, which may be skewed by user."""
        users = self.users.selectExpr(
            "user_id", "bias AS user_bias", "factors AS user_factors"
        )
        return join_lookup(df, users, ["user_id"], self._user_bytes, how)

    def for_users(self, users: DataFrame) -> FactorModel:
        """Return a copy of the model filtered to `users`, so that later joins transfer only their factors."""
        filtered_model = copy(self)
        filtered_model.users = self.users.join(users, "user_id", "left_semi")
        return filtered_model

    def requests(self, users: DataFrame, n_partitions: int) -> DataFrame:
        """Return `user_id, bias, factors` for the `users` in the model, partitioned by user into `n_partitions`."""
        return filter_and_partition_by_user(
            prefilter_by_users(self.users, users), users, n_partitions
        )

    def leaving_out(self, rated: DataFrame) -> FactorModel:
        """Return a copy of the model with its `rated` pairs replaced."""
        updated_model = copy(self)
        updated_model.rated = rated
        return updated_model

    def predict(self, pairs: DataFrame, default_mean: float | None = None) -> DataFrame:
        """Add a `prediction` column to `pairs`. Callers should aggregate duplicate pairs first.

        Unknown users and items get a null prediction, or a zero bias and zero factors if `default_mean` is given.
        """
        items = self.items.selectExpr(
            "item_id", "global_mean + bias AS offset", "factors AS item_factors"
        )
        key_counts = pairs.selectExpr("item_id", "1L AS n_rows")
        joined = join_lookup(
            self.join_users(pairs, "left"),
            items,
            ["item_id"],
            self.catalog.n_bytes,
            "left",
            key_counts,
        )
        terms = [
            col("offset"),
            col("user_bias"),
            dot("user_factors", "item_factors", self.n_factors),
        ]
        if default_mean is not None:
            terms = [
                coalesce(term, lit(default))
                for term, default in zip(terms, [default_mean, 0.0, 0.0])
            ]
        return joined.select(
            *pairs.columns, (terms[0] + terms[1] + terms[2]).alias("prediction")
        )

    def error_totals(self, ratings: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        """Return per-group total and scored row counts, and the sums of the signed, absolute and squared errors."""
        rating_counts = ratings.groupBy(*group_cols, *PAIR_KEYS, "rating").agg(
            expr("count(*) AS n")
        )
        return (
            self.predict(rating_counts)
            .selectExpr(*group_cols, "n", "rating - prediction AS error")
            .groupBy(*group_cols)
            .agg(
                expr("coalesce(sum(n), 0) AS n_rows"),
                expr("coalesce(sum(if(error IS NULL, 0, n)), 0) AS n_scored"),
                expr("sum(n * error) AS signed_error"),
                expr("sum(n * abs(error)) AS absolute_error"),
                expr("sum(n * error * error) AS squared_error"),
            )
        )

    def rating_errors(self, datasets: dict[str, DataFrame]) -> DataFrame:
        """Return total and scored row counts, `rmse`, `mae` and `mean_error` for each named ratings dataset."""
        totals = self.error_totals(union_with_label("dataset", datasets), ["dataset"])
        dataset_names = build_label_table(
            self.users.sparkSession, {"dataset": list(datasets)}
        )
        return dataset_names.join(totals, "dataset", "left").selectExpr(
            "dataset",
            "coalesce(n_rows, 0) AS n_rows",
            "coalesce(n_scored, 0) AS n_scored",
            "sqrt(try_divide(squared_error, n_scored)) AS rmse",
            "try_divide(absolute_error, n_scored) AS mae",
            "try_divide(signed_error, n_scored) AS mean_error",
        )

    def recommend(self, users: DataFrame, k: int) -> DataFrame:
        """Return the top `k` unrated items for each known user. Short lists are never padded with rated items."""
        rated = prefilter_by_users(self.rated, users)
        n_partitions = estimate_user_partitions(self.rated)
        return self.catalog.top_k(
            self.requests(users, n_partitions), factor_scorer, k, rated, n_partitions
        )

    def ranks(self, ratings: DataFrame) -> DataFrame:
        """Return each distinct pair's `rank` among its user's `n_candidates`, or null if the item is not a candidate.

        The rank is one plus the number of higher-ranked candidates, which are counted per block to avoid a sort.
        """
        pairs = distinct_pairs(ratings)
        targets_sql = "collect_list(struct(item_id, prediction)) FILTER (WHERE prediction IS NOT NULL) AS targets"
        targets = self.predict(pairs).groupBy("user_id").agg(expr(targets_sql))
        requests = self.for_users(distinct_users(ratings)).users.join(
            targets, "user_id", "left"
        )
        schema = "user_id long, item_id long, n_ahead long, is_candidate boolean"
        counts, metrics = checkpoint_with_metrics(
            self.catalog.scan(requests, _count_higher_ranked, schema, self.rated)
            .groupBy(PAIR_KEYS)
            .agg(
                expr("sum(n_ahead) AS n_ahead"),
                expr("bool_or(is_candidate) AS is_candidate"),
            ),
            n_users="count_if(item_id IS NULL)",
        )
        ranked = pairs.join(
            counts.filter("is_candidate").selectExpr(
                *PAIR_KEYS, "int(n_ahead + 1) AS rank"
            ),
            PAIR_KEYS,
            "left",
        )
        candidate_counts = counts.filter("item_id IS NULL").selectExpr(
            "user_id", "n_ahead AS n_candidates"
        )
        ranked = join_lookup(
            ranked,
            candidate_counts,
            ["user_id"],
            metrics["n_users"] * NARROW_ROW_BYTES,
            "left",
        )
        return ranked.fillna(0, ["n_candidates"])

    def save(
        self, path: str, settings: SgdSettings | AlsSettings | None = None
    ) -> None:
        """Publish the serving tables and the training `settings` as the new current version under `path`."""
        spark = self.users.sparkSession
        factors = {"user": self.users, "item": self.items}
        user_index, item_index = map_concurrently(
            spark, lambda side: build_id_index(factors[side], side), SIDES
        )
        rated = join_lookup(
            distinct_pairs(self.rated),
            item_index.table,
            ["item_id"],
            item_index.n_bytes,
            "left_semi",
        )
        tables = {
            "user_factors": self.users.sortWithinPartitions("user_id"),
            "item_factors": self.items,
            "user_index": user_index.table,
            "item_index": item_index.table,
            "rated_items": rated.join(
                user_index.table, "user_id", "left_semi"
            ).sortWithinPartitions("user_id"),
        }
        if settings is not None:
            non_null_settings = {
                name: [value]
                for name, value in asdict(settings).items()
                if value is not None
            }
            tables["settings"] = build_label_table(spark, non_null_settings)
        VersionedFolder(spark, path).publish(**tables)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, rated: DataFrame | None = None
    ) -> FactorModel:
        """Load a saved model. If given, `rated` overrides the saved pairs to exclude from recommendations."""
        folder = _resolve_table_folder(spark, path)
        users = folder.read("user_factors")
        items = folder.read("item_factors")
        return cls(users, items, folder.read("rated_items") if rated is None else rated)


def similar_items(items: DataFrame, k: int) -> DataFrame:
    """Return each item's `k` nearest neighbours by cosine similarity of `factors`.

    Zero vectors are skipped because their cosine similarity is undefined.
    """
    nonzero_items = items.filter("array_min(factors) != 0 OR array_max(factors) != 0")
    return find_nearest_items(nonzero_items, "factors", _cosine_scorer, k)


def _resolve_table_folder(spark: SparkSession, path: str) -> TableFolder:
    """Return the current version under `path`, or `path` itself if it is an unversioned folder of factor tables."""
    return VersionedFolder(spark, path).current() or TableFolder(spark, path)


def describe_saved_model(spark: SparkSession, path: str) -> DataFrame:
    """Return the model that `FactorModel.save` wrote to `path`, as one row per side and id."""
    folder = _resolve_table_folder(spark, path)

    def read_indexed_factors(side: str) -> DataFrame:
        df = folder.read(f"{side}_factors").join(
            folder.read(f"{side}_index"), f"{side}_id"
        )
        return df.withColumnsRenamed({f"{side}_id": "id", f"{side}_idx": "idx"})

    users = read_indexed_factors("user").join(
        collect_item_sets(folder.read("rated_items")).toDF("id", "seen"), "id", "left"
    )
    users = users.withColumn("seen", expr("coalesce(seen, array())"))
    parameters = union_with_label(
        "side", {"user": users, "item": read_indexed_factors("item")}
    )
    return parameters.select(
        "side", "id", "idx", "bias", "factors", "global_mean", "seen"
    )
