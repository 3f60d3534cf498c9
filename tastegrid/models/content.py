"""Content-based recommendations from item genres, studio and media type.

Items are multi-hot feature vectors, and a user's profile is the rating-weighted mean of their items' vectors.
A candidate's score is the cosine similarity of the two, or 0 if either is a zero vector. Both are stored sparsely.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tastegrid.functions.arrow import entries
from tastegrid.functions.scores import ranking_order
from tastegrid.functions.sizes import total_bytes_sql
from tastegrid.functions.tiles import EXCLUDED_SCORE
from tastegrid.operators.catalog import Catalog
from tastegrid.operators.joins import join_lookup
from tastegrid.operators.neighbours import find_nearest_items
from tastegrid.operators.ordering import top_k_per_group
from tastegrid.operators.pairs import (
    aggregate_pair_totals,
    filter_and_partition_by_user,
    prefilter_by_users,
    estimate_user_partitions,
)
from tastegrid.sources.scratch import checkpoint_with_metrics


class FeatureKind(NamedTuple):
    """A feature name (must not contain a colon) and a SQL expression for its array of values in a metadata row."""

    name: str
    values: str


GENRE = FeatureKind("genre", "split(genres, ',')")
STUDIO = FeatureKind("studio", "array(studio)")
MEDIA_TYPE = FeatureKind("type", "array(media_type)")
# Episode count, rounded down to a power of two. Not enabled by default.
LENGTH = FeatureKind(
    "episodes",
    "array(if(episodes > 0, string(shiftleft(1L, length(bin(episodes)) - 1)), NULL))",
)
DEFAULT_KINDS = (GENRE, STUDIO, MEDIA_TYPE)

# Each feature is encoded as a `kind:value` tag. These expressions parse a tag back into its two parts.
_KIND_AND_VALUE_EXPRS = [
    "substring_index(tag, ':', 1) AS kind",
    "substring(tag, instr(tag, ':') + 1) AS feature",
]
# Each user has one aggregate row per rated item, and roughly as many again for tags.
_TOTALS_PER_RATING = 2


def extract_item_tags(
    metadata: DataFrame, kinds: Sequence[FeatureKind] = DEFAULT_KINDS
) -> DataFrame:
    """Return `item_id, tags` with the distinct features across each item's metadata rows. `tags` may be empty.

    Values are trimmed and empty ones are dropped. Case and Unicode form are not normalized.
    """
    tag_arrays_sql = ", ".join(
        f"coalesce(transform({kind.values}, value -> '{kind.name}:' || nullif(trim(value), '')), array())"
        for kind in kinds
    )
    exploded_tags = metadata.selectExpr(
        "anime_id AS item_id", f"explode_outer(concat({tag_arrays_sql})) AS tag"
    )
    return exploded_tags.groupBy("item_id").agg(
        expr("sort_array(collect_set(tag)) AS tags")
    )


def extract_item_features(
    metadata: DataFrame, kinds: Sequence[FeatureKind] = DEFAULT_KINDS
) -> DataFrame:
    """Explode the output of `extract_item_tags` into `item_id, kind, feature` rows."""
    tags = extract_item_tags(metadata, kinds).selectExpr(
        "item_id", "explode(tags) AS tag"
    )
    return tags.selectExpr("item_id", *_KIND_AND_VALUE_EXPRS)


def top_items_by_genre(scores: DataFrame, metadata: DataFrame, k: int) -> DataFrame:
    """Return `genre, rank, item_id, score` for the `k` highest-scoring items in each genre."""
    genres = extract_item_features(metadata, [GENRE]).selectExpr(
        "item_id", "feature AS genre"
    )
    top_items = top_k_per_group(
        genres.join(scores, "item_id"), ["genre"], ranking_order(), k
    )
    return top_items.select("genre", "rank", "item_id", "score")


def content_scorer(items: pa.Table) -> Callable[[pa.RecordBatch], np.ndarray]:
    """Build a cosine similarity scorer for request `profile` and item `tags`. It costs one addition per item tag."""
    item_indices, tags = entries(items, "tags")
    encoded = tags.dictionary_encode()
    codes = encoded.indices.to_numpy()
    n_tags = np.bincount(item_indices, minlength=len(items))
    # Group items by tag count so that each group is summed at once, from a matrix with one row of tag codes per item.
    groups = [
        (np.flatnonzero(n_tags == n), codes[n_tags[item_indices] == n].reshape(-1, n))
        for n in set(n_tags) - {0}
    ]

    def score(requests: pa.RecordBatch) -> np.ndarray:
        row_indices, profile = entries(requests, "profile")
        weights = profile.field("weight").to_numpy()
        weights = weights / np.sqrt(np.bincount(row_indices, weights**2))[row_indices]
        # Tags missing from this block still count toward the profile's norm, then map to an unused last row.
        profile_codes = (
            pc.index_in(profile.field("tag"), encoded.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        tag_weights = np.zeros((len(encoded.dictionary) + 1, len(requests)))
        tag_weights[profile_codes, row_indices] = weights
        similarities = np.zeros((len(items), len(requests)))
        for group_indices, group_codes in groups:
            similarities[group_indices] = sum(
                tag_weights[col_codes] for col_codes in group_codes.T
            ) / np.sqrt(group_codes.shape[1])
        return np.ascontiguousarray(similarities.T)

    return score


def _overlap_scorer(items: pa.Table) -> Callable[[pa.RecordBatch], np.ndarray]:
    """Build a `content_scorer` that excludes items sharing no feature with the request."""
    cosine_scorer = content_scorer(items)

    def score(requests: pa.RecordBatch) -> np.ndarray:
        scores = cosine_scorer(requests)
        return np.where(scores > 0, scores, EXCLUDED_SCORE)

    return score


def similar_items(
    metadata: DataFrame, k: int, kinds: Sequence[FeatureKind] = DEFAULT_KINDS
) -> DataFrame:
    """Return each item's `k` nearest neighbours among the items that share a feature with it. Requires no ratings."""
    profile_sql = (
        "transform(tags, tag -> named_struct('tag', tag, 'weight', 1D)) AS profile"
    )
    return find_nearest_items(
        extract_item_tags(metadata, kinds),
        "tags",
        _overlap_scorer,
        k,
        as_request=profile_sql,
    )


@dataclass(frozen=True)
class ContentModel:
    """Content-based recommender. User profiles come from `train`; features and candidate items from `metadata`."""

    train: DataFrame
    metadata: DataFrame
    kinds: Sequence[FeatureKind] = DEFAULT_KINDS

    @cached_property
    def catalog(self) -> Catalog:
        item_tags = extract_item_tags(self.metadata, self.kinds)
        item_tags, metrics = checkpoint_with_metrics(
            item_tags, n_bytes=total_bytes_sql(item_tags)
        )
        return Catalog(item_tags, metrics["n_bytes"])

    @cached_property
    def n_parts(self) -> int:
        """The number of user partitions used to build profiles."""
        return estimate_user_partitions(self.train, _TOTALS_PER_RATING)

    def _tag_totals(
        self, users: DataFrame | None = None, candidates: Catalog | None = None
    ) -> DataFrame:
        """Return `user_id, tag, item_id, weight`: each user's rating sum per tag, and per item with a null tag.

        Items in neither the metadata nor `candidates` are grouped under a null id, which bounds the rows per user.
        """
        known_items = self.catalog.items.select("item_id")
        n_bytes = self.catalog.n_bytes
        if candidates:
            known_items = known_items.union(
                candidates.items.select("item_id")
            ).distinct()
            n_bytes = n_bytes + candidates.n_bytes
        train = self.train if users is None else prefilter_by_users(self.train, users)
        ratings = join_lookup(
            train,
            known_items.withColumn("listed_id", col("item_id")),
            ["item_id"],
            n_bytes,
            "left",
        )
        pairs = aggregate_pair_totals(
            ratings.selectExpr("user_id", "listed_id AS item_id", "rating")
        )
        if self.catalog.n_blocks == 1:
            # Partition by user before exploding the tags, to avoid shuffling the larger exploded rows.
            pairs = filter_and_partition_by_user(pairs, users, self.n_parts)
        elif users is not None:
            pairs = pairs.join(users, "user_id", "left_semi")
        totals = (
            join_lookup(
                pairs, self.catalog.items, ["item_id"], self.catalog.n_bytes, "left"
            )
            .withColumn(
                "tag", expr("explode(concat(coalesce(tags, array()), array(NULL)))")
            )
            .groupBy(
                "user_id", "tag", expr("if(tag IS NULL, item_id, NULL) AS item_id")
            )
            .agg(expr("sum(rating_sum) AS weight"))
        )
        return (
            totals
            if self.catalog.n_blocks == 1
            else totals.repartition(self.n_parts, "user_id")
        )

    def profiles(self) -> DataFrame:
        """Return `user_id, kind, feature, weight`, where `weight` is the feature's share of the user's rating sum."""
        user_total = F.sum(expr("if(tag IS NULL, weight, 0)")).over(
            Window.partitionBy("user_id")
        )
        shares = self._tag_totals().withColumn("weight", col("weight") / user_total)
        return shares.filter("tag IS NOT NULL").selectExpr(
            "user_id", *_KIND_AND_VALUE_EXPRS, "weight"
        )

    def requests(
        self, users: DataFrame, candidates: Catalog | None = None
    ) -> DataFrame:
        """Return `user_id, profile, excluded` for the `users` present in `train`, in a single pass over it.

        A profile has one entry per feature and is not normalized. `excluded` lists the user's rated items that
        have metadata or are among the additional `candidates`.
        """
        profile = expr(
            "collect_list(struct(tag, weight)) FILTER (WHERE tag IS NOT NULL) AS profile"
        )
        excluded = expr("collect_list(item_id) AS excluded")
        return (
            self._tag_totals(users, candidates)
            .groupBy("user_id")
            .agg(profile, excluded)
        )

    def recommend(self, users: DataFrame, k: int) -> DataFrame:
        """Return the `k` unrated items most similar to each user's profile. Users not in `train` are skipped."""
        requests = self.requests(users)
        if self.catalog.n_blocks == 1:
            return self.catalog.top_k(requests, content_scorer, k, n_parts=self.n_parts)
        # Requests are replicated to every block, so pass the rated items separately: each block needs only its own.
        return self.catalog.top_k(
            requests.drop("excluded"),
            content_scorer,
            k,
            prefilter_by_users(self.train, users),
        )
