"""Validation, scoring and comparison of ranked lists from external recommenders."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, try_divide

from tastegrid.functions.scores import TIE_DECIMALS
from tastegrid.operators import metrics
from tastegrid.operators.audit import flag_known_ids
from tastegrid.operators.bootstrap import bootstrap_means
from tastegrid.operators.labels import (
    DistinctLabels,
    Labels,
    cross_join_labels,
    union_all,
)
from tastegrid.operators.metrics import GroundTruth
from tastegrid.operators.pairs import PAIR_KEYS, distinct_pairs, distinct_users


class OutsideLists:
    """Recommendations from any number of models, as `user_id, model_name, list_rank, item_id`. Rank 1 is best."""

    def __init__(self, rec_lists: DataFrame) -> None:
        self.entries = rec_lists.withColumnRenamed("list_rank", "rank")

    @cached_property
    def models(self) -> Labels:
        return {"model_name": DistinctLabels.of(self.entries, "model_name")}

    def _hit_scores(self, truth: GroundTruth, k: int) -> DataFrame:
        return metrics.compute_user_metrics(self.entries, truth, [k], ["model_name"])

    def mean_scores(self, truth: GroundTruth, cutoffs: Sequence[int]) -> DataFrame:
        return metrics.mean_scores(self.entries, truth, cutoffs, self.models)

    def user_scores(self, truth: GroundTruth, k: int) -> DataFrame:
        return metrics.user_scores(self.entries, truth, k, self.models)

    def scores_by_activity(
        self, truth: GroundTruth, train: DataFrame, k: int
    ) -> DataFrame:
        """Compute mean scores per `min_items` bucket: distinct train items rounded down to a power of two, or 0."""
        activity = (
            distinct_pairs(train)
            .groupBy("user_id")
            .agg(expr("shiftleft(1L, length(bin(count(*))) - 1) AS min_items"))
        )
        user_buckets = (
            truth.sizes()
            .join(activity, "user_id", "left")
            .fillna(0, ["min_items"])
            .drop("n_truth")
        )
        user_counts = user_buckets.groupBy(truth.label, "min_items").agg(
            expr("count(*) AS n_users")
        )
        return metrics.average_over_users(
            self._hit_scores(truth, k).join(user_buckets, [truth.label, "user_id"]),
            cross_join_labels(user_counts, self.models),
            ["model_name", truth.label, "min_items"],
        )

    def paired_comparison(self, holdout: DataFrame, k: int) -> DataFrame:
        """Compute wins, losses, ties, mean and standard error of the per-user NDCG difference for each model pair.

        Most users score 0 under most models. Per-model aggregates account for users with a hit under only one
        model of a pair, so the per-user comparison is limited to users with a hit under both.
        """
        hits = self._hit_scores(GroundTruth.of({"holdout": holdout}), k).select(
            "model_name", "user_id", "ndcg"
        )
        user_counts = cross_join_labels(
            holdout.selectExpr("count(DISTINCT user_id) AS n"), self.models
        )
        sums_sql = """
            struct(model_name AS name, sum(n) AS n, count(ndcg) AS n_hit,
                   coalesce(sum(ndcg), 0) AS total, coalesce(sum(ndcg * ndcg), 0) AS squares) AS sums
        """
        model_sums = DistinctLabels.of(
            union_all([hits, user_counts]).groupBy("model_name").agg(expr(sums_sql)),
            "sums",
        )
        model_pairs = cross_join_labels(
            model_sums.values.toDF("a"), {"b": model_sums}
        ).filter("a.name < b.name")
        overlap_stats = (
            hits.toDF("model_a", "user_id", "x")
            .join(hits.toDF("model_b", "user_id", "y"), "user_id")
            .filter("model_a < model_b")
            .groupBy("model_a", "model_b")
            .agg(
                expr(f"count_if(x - y <= 1e-{TIE_DECIMALS}) AS not_won"),
                expr(f"count_if(y - x <= 1e-{TIE_DECIMALS}) AS not_lost"),
                expr("sum(x * y) AS products"),
            )
        )
        sum_sq_dev = "a.squares + b.squares - 2 * products - try_divide(pow(a.total - b.total, 2), a.n)"
        return (
            model_pairs.selectExpr("a.name AS model_a", "b.name AS model_b", "a", "b")
            .join(overlap_stats, ["model_a", "model_b"], "left")
            .fillna(0, ["not_won", "not_lost", "products"])
            .withColumns(
                {
                    "wins": expr("a.n_hit - not_won"),
                    "losses": expr("b.n_hit - not_lost"),
                }
            )
            # Subtracting equal sums leaves only floating-point error, so treat tiny values as zero.
            .withColumn(
                "scatter",
                expr(
                    f"if({sum_sq_dev} > 1e-12 * (a.squares + b.squares), {sum_sq_dev}, 0)"
                ),
            )
            .selectExpr(
                "model_a",
                "model_b",
                "wins",
                "losses",
                "a.n - wins - losses AS ties",
                "try_divide(a.total - b.total, a.n) AS mean_diff",
                "sqrt(try_divide(scatter, double(a.n) * (a.n - 1))) AS std_error",
            )
        )

    def confidence_intervals(
        self, holdout: DataFrame, k: int, n_resamples: int = 1000
    ) -> DataFrame:
        """Compute each model's mean recall and NDCG, with a 95% confidence interval bootstrapped over users."""
        keys = ["model_name", "metric"]
        hits = self._hit_scores(GroundTruth.of({"holdout": holdout}), k)
        scores = hits.unpivot("model_name", ["recall", "ndcg"], "metric", "value")
        # Count all users in the zero-score bin, then move each user with a hit to the bin for their score.
        bin_deltas = scores.selectExpr(
            *keys, "stack(2, round(value, 14), 1L, 0D, -1L) AS (score, n_users)"
        )
        zero_bin = holdout.selectExpr(
            "0D AS score", "count(DISTINCT user_id) AS n_users"
        )
        bins = union_all(
            [
                bin_deltas,
                cross_join_labels(
                    zero_bin, {**self.models, "metric": ["recall", "ndcg"]}
                ),
            ]
        )
        histogram = bins.groupBy(*keys, "score").agg(expr("sum(n_users) AS n_users"))
        return bootstrap_means(histogram, keys, n_resamples)

    def problems(self, train: DataFrame, holdout: DataFrame, k: int) -> DataFrame:
        """Validate the top `k` of each list, returning each `problem` found and its count `n`.

        A holdout user's list can be `missing`. Any list can be `short`, or contain items that are `repeated`,
        already `rated` by the user in train, or `unknown` in train.
        """
        rated_pairs = distinct_pairs(train).withColumn("was_rated", lit(True))
        top_recs = flag_known_ids(
            self.entries.filter(col("rank") <= k), train, "item"
        ).repartition(*PAIR_KEYS)
        rec_counts = top_recs.groupBy(*PAIR_KEYS, "model_name", "known_item").agg(
            expr("count(*) AS times")
        )
        return (
            union_all(
                [
                    rec_counts.join(rated_pairs, PAIR_KEYS, "left"),
                    cross_join_labels(distinct_users(holdout), self.models),
                ]
            )
            .groupBy("model_name", "user_id")
            .agg(
                expr("if(count(item_id) = 0, 1L, 0L) AS missing"),
                expr(f"{k:d} - sum(times) AS short"),
                expr("sum(times - 1) AS repeated"),
                expr("sum(times) FILTER (WHERE was_rated) AS rated"),
                expr("sum(times) FILTER (WHERE known_item IS NULL) AS unknown"),
            )
            .unpivot(["model_name", "user_id"], None, "problem", "n")
            .filter("n > 0")
        )

    def coverage(self, train: DataFrame, k: int) -> DataFrame:
        """Compute each model's top-`k` coverage of the train items and the mean popularity of its recommendations."""
        popularity = train.groupBy("item_id").agg(expr("count(*) AS popularity"))
        n_train_items = train.selectExpr("count(DISTINCT item_id)").scalar()
        return (
            self.entries.groupBy("model_name", "item_id")
            .agg(expr(f"count_if(rank <= {k:d}) AS n"))
            .join(popularity, "item_id", "left")
            .groupBy("model_name")
            .agg(
                expr("sum(n) AS n_entries"),
                expr("count_if(n > 0) AS n_items"),
                expr("count(popularity) FILTER (WHERE n > 0) AS coverage"),
                expr(
                    "try_divide(sum(double(n) * coalesce(popularity, 0)), sum(n)) AS mean_popularity"
                ),
            )
            .withColumn("coverage", try_divide("coverage", n_train_items))
        )

    def daily_hits(self, events: DataFrame, k: int) -> DataFrame:
        """Count, per model and `day`, the `events` of users with recommendations and the top-`k` hits among them."""

        def count_matching_events(
            recs: DataFrame, keys: list[str], output_col: str
        ) -> DataFrame:
            event_counts = events.groupBy(*keys, "day").agg(
                expr(f"count(*) AS {output_col}")
            )
            # For a small batch, Spark pushes this semi join below the shuffle, so most lists are never shuffled.
            matched_recs = (
                recs.select(*keys, "model_name")
                .distinct()
                .join(event_counts, keys, "left_semi")
            )
            return event_counts.join(matched_recs, keys)

        positive_counts = count_matching_events(self.entries, ["user_id"], "n_positive")
        hit_counts = count_matching_events(
            self.entries.filter(col("rank") <= k), PAIR_KEYS, "n_hits"
        )
        totals = (
            expr(f"coalesce(sum({name}), 0) AS {name}")
            for name in ("n_positive", "n_hits")
        )
        return (
            union_all([positive_counts, hit_counts])
            .groupBy("model_name", "day")
            .agg(*totals)
        )
