"""Streaming jobs that compute daily model quality metrics from incoming ratings."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tastegrid.functions.scores import is_positive
from tastegrid.models.factors import FactorModel
from tastegrid.operators.labels import union_all
from tastegrid.operators.outside_lists import OutsideLists
from tastegrid.operators.pairs import distinct_users
from tastegrid.settings import Settings
from tastegrid.streaming.job import FeedJob, deduplicate_events


class _DailyTotals(FeedJob):
    """Base class for jobs that add each micro-batch's sums to a small table of running totals.

    Joins run per micro-batch rather than on the stream, so that repeated user-item pairs are deduplicated first.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, schema: str, keys: list[str]
    ) -> None:
        super().__init__(spark, base_dir, schema, keys)
        self._keys = keys

    @abstractmethod
    def totals(self, batch: DataFrame) -> DataFrame:
        """Aggregate the micro-batch into sums per key."""

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        previous_totals = self.table.read(before=batch_id)
        sum_exprs = (
            F.sum(name).alias(name)
            for name in previous_totals.columns
            if name not in self._keys
        )
        self.table.replace(
            batch_id,
            union_all([previous_totals, self.totals(batch)])
            .groupBy(self._keys)
            .agg(*sum_exprs),
        )


class ModelError(_DailyTotals):
    """Track a factor model's daily coverage and RMSE on new ratings.

    Output columns: `day, n_events, n_scored, rmse`.
    """

    def __init__(self, spark: SparkSession, base_dir: str, model: FactorModel) -> None:
        super().__init__(
            spark,
            base_dir,
            "day date, n_rows long, n_scored long, squared_error double",
            ["day"],
        )
        self._model = model

    def transform(self, events: DataFrame) -> DataFrame:
        return deduplicate_events(
            events.filter("rating > 0"), "day", "user_id", "item_id", "rating"
        )

    def totals(self, batch: DataFrame) -> DataFrame:
        return self._model.for_users(distinct_users(batch)).error_totals(batch, ["day"])

    def read(self) -> DataFrame:
        rmse_expr = "sqrt(try_divide(squared_error, n_scored)) AS rmse"
        return self.table.read().selectExpr(
            "day", "n_rows AS n_events", "n_scored", rmse_expr
        )


class ListHits(_DailyTotals):
    """Track the daily hit rate of external recommendations on new positive ratings.

    Output columns: `model_name, day, n_positive, n_hits, hit_rate`.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        lists: OutsideLists,
        settings: Settings = Settings(),
    ) -> None:
        schema = "model_name string, day date, n_positive long, n_hits long"
        super().__init__(spark, base_dir, schema, ["model_name", "day"])
        self._lists, self._settings = lists, settings

    def transform(self, events: DataFrame) -> DataFrame:
        positive_events = events.filter(
            is_positive(self._settings.split.positive_threshold)
        )
        return deduplicate_events(positive_events, "day", "user_id", "item_id")

    def totals(self, batch: DataFrame) -> DataFrame:
        return self._lists.daily_hits(batch, self._settings.k)

    def read(self) -> DataFrame:
        return self.table.read().withColumn("hit_rate", expr("n_hits / n_positive"))
