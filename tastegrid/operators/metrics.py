"""Recall@k and NDCG@k for ranked recommendation lists.

Recommendations are rows of `user_id, rank, item_id`, plus optional label columns identifying the model or setting.
A user's ground truth is their distinct items in a holdout. Recall is distinct hits divided by the ground truth
size, even if that exceeds k. NDCG sums 1/log2(rank + 1) over all hits, including duplicates, and divides by the
ideal DCG. Means cover all holdout users: those without recommendations score 0, and other users are ignored.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, row_number

from tastegrid.functions.scores import ranking_order, dcg_discount, ideal_dcg
from tastegrid.operators.labels import (
    Labels,
    cross_join_labels,
    build_label_table,
    union_all,
    union_with_label,
)
from tastegrid.operators.pairs import PAIR_KEYS, distinct_pairs, distinct_users
from tastegrid.settings import require


@dataclass(frozen=True)
class GroundTruth:
    """The `rows` of one or more holdouts. The column named by `label` identifies each holdout by one of `names`."""

    rows: DataFrame
    names: Sequence[str | int]
    label: str = "split"

    @classmethod
    def of(cls, holdouts: Mapping[str, DataFrame]) -> GroundTruth:
        return cls(union_with_label("split", holdouts), list(holdouts))

    def users(self) -> DataFrame:
        return distinct_users(self.rows)

    def pairs(self) -> DataFrame:
        # Joins infer these null filters anyway. Applying them here lets all consumers reuse one shuffle.
        return distinct_pairs(
            self.rows.filter("user_id IS NOT NULL AND item_id IS NOT NULL"), self.label
        )

    def sizes(self) -> DataFrame:
        return (
            self.pairs().groupBy(self.label, "user_id").agg(expr("count(*) AS n_truth"))
        )


def compute_user_metrics(
    recs: DataFrame, truth: GroundTruth, cutoffs: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Compute `n_truth, n_hits, first_hit, recall, ndcg` per label in `by`, holdout, `k` and user with a hit.

    If `recs` has the ground truth's label column, each row is scored against its own holdout, otherwise against all.
    """
    require(min(cutoffs) >= 1, "k must be at least 1")
    join_keys = [*PAIR_KEYS, truth.label] if truth.label in recs.columns else PAIR_KEYS
    hits = (
        recs.filter(f"rank <= {max(cutoffs)}")
        .select(*by, *join_keys, "rank")
        .join(truth.pairs(), join_keys)
    )
    return (
        cross_join_labels(hits, {"k": cutoffs})
        .filter("rank <= k")
        .join(truth.sizes(), [truth.label, "user_id"])
        .groupBy(*by, truth.label, "k", "user_id", "n_truth")
        .agg(
            expr("bigint(size(collect_set(item_id))) AS n_hits"),
            expr("min(rank) AS first_hit"),
            F.sum(dcg_discount(col("rank"))).alias("gain"),
        )
        .withColumn("recall", expr("n_hits / n_truth"))
        .withColumn("ndcg", col("gain") / ideal_dcg(least("n_truth", "k")))
        .drop("gain")
    )


def user_scores(
    recs: DataFrame, truth: GroundTruth, k: int, labels: Labels | None = None
) -> DataFrame:
    """Return the metrics of `compute_user_metrics` for every label and holdout user, including users with no hits."""
    labels = labels or {}
    user_metrics = compute_user_metrics(recs, truth, [k], list(labels)).drop(
        "k", "n_truth"
    )
    scores = cross_join_labels(truth.sizes(), labels).join(
        user_metrics, [*labels, truth.label, "user_id"], "left"
    )
    return scores.fillna(0, ["n_hits", "recall", "ndcg"])


def average_over_users(
    scores: DataFrame, user_counts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute `n_users, recall, ndcg` per key from the scores of users with hits and each key's total `n_users`."""
    means = (
        expr(f"try_divide(coalesce(sum({name}), 0), sum(n_users)) AS {name}")
        for name in ("recall", "ndcg")
    )
    combined_df = union_all([user_counts, scores.select(*keys, "recall", "ndcg")])
    return combined_df.groupBy(*keys).agg(expr("sum(n_users) AS n_users"), *means)


def mean_scores(
    recs: DataFrame,
    truth: GroundTruth,
    cutoffs: Sequence[int],
    labels: Labels | None = None,
) -> DataFrame:
    """Compute `n_users, recall, ndcg` for every label, holdout and `k`. The means are null if there are no users.

    Users with no hits contribute nothing to the sums, so they are counted rather than materialized once per model.
    """
    labels = labels or {}
    holdouts = build_label_table(recs.sparkSession, {truth.label: truth.names})
    user_counts = (
        union_all([truth.sizes(), holdouts])
        .groupBy(truth.label)
        .agg(expr("count(user_id) AS n_users"))
    )
    return average_over_users(
        compute_user_metrics(recs, truth, cutoffs, list(labels)),
        cross_join_labels(user_counts, {**labels, "k": cutoffs}),
        [*labels, truth.label, "k"],
    )


def add_ndcg_rank(mean_metrics: DataFrame, label: str) -> DataFrame:
    """Add `place`, each label's 1-based rank by descending NDCG within its holdout. Ties go to the smaller label."""
    window = Window.partitionBy("split").orderBy(*ranking_order("ndcg", label))
    return mean_metrics.withColumn("place", row_number().over(window))
