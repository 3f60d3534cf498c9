"""Streaming job that refreshes recommendations to exclude newly rated items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tastegrid.functions.sizes import NARROW_ROW_BYTES
from tastegrid.models.factors import FactorModel
from tastegrid.operators.joins import join_lookup
from tastegrid.operators.pairs import PAIR_KEYS, distinct_users
from tastegrid.settings import Settings
from tastegrid.sources.scratch import staged
from tastegrid.streaming.change_log import ChangeLog, build_pushdown_filter
from tastegrid.streaming.job import FeedJob


class FreshRecommendations(FeedJob):
    """Maintain top-k recommendations for every user in a factor model who has at least one event.

    Recommendations exclude the user's rated items in the model and the items in any of the user's events, including
    withdrawals. Only users with a new event are recomputed. Each user's list is stored as a single row, so an upsert
    leaves no stale entries. For a small micro-batch, a user filter is pushed down to the event history and, for a
    saved model, to its rated items.

    Output columns: `user_id, rank, item_id, score`.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        model: FactorModel,
        k: int = Settings.k,
    ) -> None:
        schema = "user_id long, entries array<struct<rank: int, item_id: long, score: double>>"
        super().__init__(
            spark, base_dir, schema, ["user_id"], live="entries IS NOT NULL"
        )
        self._touched = ChangeLog(
            spark, f"{base_dir}/touched_pairs", "user_id long, item_id long", PAIR_KEYS
        )
        self._model, self._k = model, k

    def transform(self, events: DataFrame) -> DataFrame:
        return events.select(PAIR_KEYS)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._touched.upsert(batch_id, batch.distinct())
        with staged(distinct_users(batch)) as users:
            user_filter = build_pushdown_filter(users, "user_id")
            seen_pairs = (
                self._model.rated.select(PAIR_KEYS)
                .filter(user_filter)
                .union(self._touched.read(keys=user_filter))
            )
            seen_pairs = join_lookup(
                seen_pairs,
                users,
                ["user_id"],
                users.count() * NARROW_ROW_BYTES,
                "left_semi",
            )
            entries_expr = expr("collect_list(struct(rank, item_id, score)) AS entries")
            model = self._model.leaving_out(seen_pairs)
            model.users = model.users.filter(user_filter)
            recommendations = (
                model.recommend(users, self._k).groupBy("user_id").agg(entries_expr)
            )
            self.table.upsert(batch_id, recommendations.join(users, "user_id", "right"))

    def read(self) -> DataFrame:
        return self.table.read().selectExpr("user_id", "inline(entries)")
