"""Streaming jobs built on the latest rating per user-item pair.

Streaming state is keyed by pair, which avoids skew from hot users and items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tastegrid.functions.scores import bayesian_average
from tastegrid.models.popularity import PRIOR_MEAN_SQL
from tastegrid.operators.feed import get_latest_per_pair
from tastegrid.operators.labels import union_all
from tastegrid.operators.pairs import PAIR_KEYS
from tastegrid.settings import Settings
from tastegrid.streaming.change_log import ChangeLog, build_pushdown_filter
from tastegrid.streaming.job import FeedJob

_LATEST_RATINGS_SCHEMA = "user_id long, item_id long, rating double, event_id long"
_NOT_WITHDRAWN = "rating > 0"


class LatestRatings(FeedJob):
    """Maintain the latest rating for each user-item pair, excluding withdrawn ratings.

    Withdrawals stay in the state as tombstones, so a late-arriving older event cannot restore a pair.

    Output columns: `user_id, item_id, rating, event_id`.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        super().__init__(
            spark, base_dir, _LATEST_RATINGS_SCHEMA, PAIR_KEYS, _NOT_WITHDRAWN
        )

    def transform(self, events: DataFrame) -> DataFrame:
        return get_latest_per_pair(events)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_id, batch)


class ItemScores(FeedJob):
    """Maintain each item's rating count and Bayesian average over the current ratings.

    Each micro-batch retracts its pairs' previous ratings from a per-item rating histogram (`_tally`) and adds the
    new ones. Unlike a running sum, the histogram accumulates no floating-point error from retracted ratings.
    All scores are then rewritten, because the prior depends on every item.

    Output columns: `item_id, n_ratings, mean_rating, score`.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        prior_weight: float = Settings.prior_weight,
    ) -> None:
        super().__init__(
            spark,
            base_dir,
            "item_id long, n_ratings long, rating_sum double, score double",
            ["item_id"],
        )
        self._current = ChangeLog(
            spark,
            f"{base_dir}/current_ratings",
            _LATEST_RATINGS_SCHEMA,
            PAIR_KEYS,
            _NOT_WITHDRAWN,
        )
        self._tally = ChangeLog(
            spark,
            f"{base_dir}/tally",
            "item_id long, rating double, n long",
            ["item_id", "rating"],
        )
        self._prior_weight = prior_weight

    def transform(self, events: DataFrame) -> DataFrame:
        return get_latest_per_pair(events)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._current.upsert(batch_id, batch)
        previous_ratings = self._current.read(
            batch_id, build_pushdown_filter(batch, "user_id")
        ).join(batch, PAIR_KEYS, "left_semi")
        count_dfs = [
            self._tally.read(before=batch_id),
            previous_ratings.selectExpr("item_id", "rating", "-1L AS n"),
            batch.filter(_NOT_WITHDRAWN).selectExpr("item_id", "rating", "1L AS n"),
        ]
        histogram = (
            union_all(count_dfs)
            .groupBy("item_id", "rating")
            .agg(expr("sum(n) AS n"))
            .filter("n > 0")
        )
        self._tally.replace(batch_id, histogram)
        sum_exprs = expr("sum(n) AS n_ratings"), expr("sum(n * rating) AS rating_sum")
        item_totals = self._tally.read().groupBy("item_id").agg(*sum_exprs)
        prior_mean = item_totals.selectExpr(PRIOR_MEAN_SQL).scalar()
        self.table.replace(
            batch_id,
            item_totals.withColumn(
                "score", bayesian_average(prior_mean, self._prior_weight)
            ),
        )

    def read(self) -> DataFrame:
        return self.table.read().selectExpr(
            "item_id", "n_ratings", "rating_sum / n_ratings AS mean_rating", "score"
        )
