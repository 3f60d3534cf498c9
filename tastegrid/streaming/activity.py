"""Streaming jobs that count rating events. Later updates or deletions of a rating never decrement the counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from tastegrid.functions.scores import is_positive
from tastegrid.operators.labels import union_all
from tastegrid.operators.ordering import top_k_per_group
from tastegrid.settings import Settings, SplitSettings
from tastegrid.streaming.change_log import build_pushdown_filter
from tastegrid.streaming.job import FeedJob, deduplicate_events


class DailyTopItems(FeedJob):
    """Maintains each day's `k` most-rated items as `day, rank, item_id, n_ratings`.

    Counts only increase, so a day's new top k can be computed from its stored top k and the counts updated by the
    batch. A late event therefore corrects a past day without rescanning that day's events.
    """

    def __init__(self, spark: SparkSession, folder: str, k: int = Settings.k) -> None:
        schema = (
            "day date, chart array<struct<rank: int, item_id: long, n_ratings: long>>"
        )
        super().__init__(spark, folder, schema, ["day"])
        self._k = k

    def transform(self, events: DataFrame) -> DataFrame:
        rated_events = deduplicate_events(events.filter("rating > 0"), "day", "item_id")
        return rated_events.groupBy("day", "item_id").agg(expr("count(*) AS n_ratings"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        previous_charts = self.table.read(before=batch_id).join(
            batch.select("day").distinct(), "day"
        )
        candidates = union_all(
            [previous_charts.selectExpr("day", "inline(chart)"), batch]
        )
        counts = candidates.groupBy("day", "item_id").agg(
            expr("max(n_ratings) AS n_ratings")
        )
        top_items = top_k_per_group(
            counts, ["day"], [desc("n_ratings"), "item_id"], self._k
        )
        chart = expr("collect_list(struct(rank, item_id, n_ratings)) AS chart")
        self.table.upsert(batch_id, top_items.groupBy("day").agg(chart))

    def read(self) -> DataFrame:
        return self.table.read().selectExpr("day", "inline(chart)")


class EligibleUsers(FeedJob):
    """Tracks users with at least `min_positive` positive events as `user_id, n_positive, event_id, eligible_on`.

    `event_id` is the event that made the user eligible. A late event can make a user eligible earlier, so the table
    stores each user's earliest events, up to `min_positive` of them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: SplitSettings = SplitSettings(),
    ) -> None:
        schema = "user_id long, n_positive long, earliest array<struct<rated_at: timestamp_ntz, event_id: long>>"
        super().__init__(spark, folder, schema, ["user_id"])
        self._threshold = settings.positive_threshold
        self._minimum = settings.min_positive

    def transform(self, events: DataFrame) -> DataFrame:
        return deduplicate_events(
            events.filter(is_positive(self._threshold)), "user_id", "rated_at"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("user_id").agg(expr("count(*) AS n_positive"))
        earliest_events = top_k_per_group(
            batch, ["user_id"], ["rated_at", "event_id"], self._minimum
        )
        partial_aggregates = [
            self.table.read(batch_id, build_pushdown_filter(batch, "user_id")).join(
                counts, "user_id", "left_semi"
            ),
            counts,
            earliest_events.selectExpr(
                "user_id", "array(struct(rated_at, event_id)) AS earliest"
            ),
        ]
        merged = (
            union_all(partial_aggregates)
            .groupBy("user_id")
            .agg(
                expr("sum(n_positive) AS n_positive"),
                expr(
                    f"slice(sort_array(flatten(collect_list(earliest))), 1, {self._minimum}) AS earliest"
                ),
            )
        )
        self.table.upsert(batch_id, merged)

    def read(self) -> DataFrame:
        qualifying_event = f"element_at(earliest, {self._minimum})"
        eligible_users = self.table.read().filter(f"n_positive >= {self._minimum}")
        return eligible_users.selectExpr(
            "user_id",
            "n_positive",
            f"{qualifying_event}.event_id AS event_id",
            f"date({qualifying_event}.rated_at) AS eligible_on",
        )
