"""Fit or load named models, generate recommendations for holdout users, and compute ranking metrics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tastegrid.models.factors import FactorModel
from tastegrid.models.registry import (
    RECOMMENDERS,
    TRAINERS,
    ModelComponents,
    Recommender,
    validate_model_names,
)
from tastegrid.operators.labels import build_label_table, union_all, union_with_label
from tastegrid.operators.metrics import (
    GroundTruth,
    mean_scores,
    user_scores,
    add_ndcg_rank,
)
from tastegrid.plans.split import open_split
from tastegrid.session import map_concurrently
from tastegrid.settings import Settings, require
from tastegrid.sources import files
from tastegrid.sources.scratch import checkpoint
from tastegrid.sources.tables import SCHEMAS, TableFolder, read_table

HOLDOUTS = ("val", "test")
BASELINES = (
    "popularity_unfiltered",
    "popularity_filtered",
    "bayesian_unfiltered",
    "bayesian_filtered",
)


@dataclass(frozen=True)
class Evaluation:
    """Each model's top-k recommendations (`lists`) for the holdout users, with methods to report metrics."""

    models: Mapping[str, Recommender]
    truth: GroundTruth
    k: int
    lists: DataFrame

    @classmethod
    def of(
        cls, models: Mapping[str, Recommender], truth: GroundTruth, k: int
    ) -> Evaluation:
        """Generate recommendations once per user, even for users in multiple holdouts."""
        users = truth.users()

        def recommend(model: Recommender) -> DataFrame:
            return model.recommend(users, k).select("user_id", "rank", "item_id")

        recs = map_concurrently(users.sparkSession, recommend, models.values())
        return cls(models, truth, k, union_with_label("model", dict(zip(models, recs))))

    def checkpointed(self) -> Evaluation:
        """Materialize the recommendations so that multiple reports can reuse them."""
        return replace(self, lists=checkpoint(self.lists))

    def summary(self) -> DataFrame:
        """Return the mean metrics as `model, split, n_users, recall, ndcg`."""
        return mean_scores(
            self.lists, self.truth, [self.k], {"model": list(self.models)}
        ).drop("k")

    def per_user(self) -> DataFrame:
        """Return each holdout user's metrics, with their ranked recommendations in the array `item_ids`."""
        ranked_item_ids = expr(
            "sort_array(collect_list(struct(rank, item_id))).item_id AS item_ids"
        )
        recs = self.lists.groupBy("model", "user_id").agg(ranked_item_ids)
        scores = user_scores(
            self.lists, self.truth, self.k, {"model": list(self.models)}
        )
        return scores.join(recs, ["model", "user_id"], "left").withColumn(
            "item_ids", expr("coalesce(item_ids, array())")
        )

    def overlap(self, model: str) -> DataFrame:
        """Return a factor model's coverage of the holdout users as `split, n_users, known_users`."""
        known_users = self.models[model].users.selectExpr("user_id", "true AS known")
        split_labels = build_label_table(
            self.lists.sparkSession, {"split": self.truth.names}
        )
        return (
            union_all(
                [self.truth.sizes().join(known_users, "user_id", "left"), split_labels]
            )
            .groupBy("split")
            .agg(expr("count(user_id) AS n_users"), expr("count(known) AS known_users"))
        )

    def leaderboard(self) -> DataFrame:
        """Return one row per model with its metrics on both holdouts. `place` ranks by validation NDCG only."""
        require(
            set(self.truth.names) == set(HOLDOUTS), "a leaderboard needs both holdouts"
        )
        metric_cols = [
            expr(f"max({metric}) FILTER (WHERE split = '{split}') AS {split}_{metric}")
            for split in HOLDOUTS
            for metric in ("recall", "ndcg")
        ]
        val_rank = expr("max(place) FILTER (WHERE split = 'val') AS place")
        return (
            add_ndcg_rank(self.summary(), "model")
            .groupBy("model")
            .agg(*metric_cols, val_rank)
        )


def find_metadata_path(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the item metadata that `prepare` wrote to `folder`, or None if there is none."""
    path = TableFolder(spark, folder).path("item_metadata")
    return path if files.exists(spark, path) else None


def evaluate(
    spark: SparkSession,
    split_dir: str,
    models: Sequence[str],
    splits: Sequence[str] = ("test",),
    settings: Settings = Settings(),
    metadata_path: str | None = None,
    load_path: str | None = None,
    save_path: str | None = None,
) -> Evaluation:
    """Fit `models` on the train table in `split_dir` and generate recommendations for the users in `splits`.

    If `load_path` is set, the factor model is loaded instead of trained. If `save_path` is set, the single factor
    model in `models` is saved there. Recommendations exclude only train items, so a val item can be a miss on test.
    `metadata_path` defaults to the item metadata that `prepare` wrote to `split_dir`, if any.
    """
    require(bool(models) and bool(splits), "name at least one model and one split")
    validate_model_names(models)
    for name in splits:
        require(
            name in HOLDOUTS, f"unknown split {name!r}; choose from {list(HOLDOUTS)}"
        )
    trainers = [name for name in models if name in TRAINERS]
    require(
        not save_path or len(trainers) == 1,
        f"to save a model, name exactly one of {list(TRAINERS)}",
    )
    require(
        not load_path or bool(trainers) or "hybrid" in models,
        "only a factor model can be loaded",
    )

    tables = open_split(spark, split_dir)
    metadata_path = metadata_path or find_metadata_path(spark, split_dir)
    train = tables.read("train_ratings")
    truth = GroundTruth.of({name: tables.read(f"{name}_ratings") for name in splits})
    components = ModelComponents(
        train,
        settings,
        metadata=(
            read_table(spark, metadata_path, SCHEMAS["title_metadata"])
            if metadata_path
            else None
        ),
        saved=FactorModel.load(spark, load_path, rated=train) if load_path else None,
    )
    fitted_models = {name: RECOMMENDERS[name](components) for name in models}
    if save_path:
        fitted_models[trainers[0]].save(
            save_path, None if load_path else getattr(settings, trainers[0])
        )
    return Evaluation.of(fitted_models, truth, settings.k)
