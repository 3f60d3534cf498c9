"""End-to-end pipelines that run prepare, split and evaluate, skipping completed stages on restart."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tastegrid.models.registry import validate_model_names
from tastegrid.plans.evaluate import BASELINES, HOLDOUTS, evaluate, find_metadata_path
from tastegrid.plans.prepare import prepare
from tastegrid.plans.report import report
from tastegrid.plans.split import SPLIT_TABLES, open_split, split_dataset
from tastegrid.settings import Settings
from tastegrid.sources import files
from tastegrid.sources.tables import TableFolder

logger = logging.getLogger(__name__)

_METRICS_SCHEMA = "model string, split string, n_users long, recall double, ndcg double"


def _compute_fingerprint(
    spark: SparkSession, paths: Sequence[str], settings: object
) -> str | None:
    """Fingerprint the settings and each file's path, size and mtime under `paths`. Return None if a path is missing."""
    if not all(files.exists(spark, path) for path in paths):
        return None
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(list(paths))
    )
    digest = listing.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]
    return f"{settings!r}\nfiles {digest}\n"


def _run_stage(
    folder: TableFolder,
    name: str,
    paths: Sequence[str | None],
    settings: object,
    run: Callable,
) -> None:
    """Run a stage unless it already completed with the same settings and its inputs and outputs are unchanged."""
    spark = folder.spark
    marker = f"{folder.root}/_stages/{name}"
    paths = list(filter(None, paths))
    if files.exists(spark, marker) and files.read_text(
        spark, marker
    ) == _compute_fingerprint(spark, paths, settings):
        logger.info("stage %s is up to date", name)
        return
    run()
    files.write_text(spark, marker, _compute_fingerprint(spark, paths, settings))


def _prepare_and_split(
    folder: TableFolder, ratings_csv: str, items_csv: str | None, settings: Settings
) -> list[str]:
    """Run the prepare and split stages if they are stale, and return the paths of the split tables."""
    spark = folder.spark
    ratings_path = folder.path("ratings")

    def prepare_stage() -> None:
        prepare(spark, ratings_csv, folder.root, items_csv, settings.prepare)

    def split_stage() -> None:
        split_dataset(spark, ratings_path, folder.root, settings.split)

    metadata_path = items_csv and folder.path("item_metadata")
    _run_stage(
        folder,
        "prepare",
        [ratings_csv, items_csv, ratings_path, metadata_path],
        settings.prepare,
        prepare_stage,
    )
    _run_stage(
        folder,
        "split",
        [ratings_path, *map(folder.path, SPLIT_TABLES)],
        settings.split,
        split_stage,
    )
    return list(map(open_split(spark, folder.root).path, SPLIT_TABLES))


def run_metrics_pipeline(
    spark: SparkSession,
    ratings_csv: str,
    work_dir: str,
    settings: Settings = Settings(),
    models: Sequence[str] = BASELINES,
    items_csv: str | None = None,
    metadata_path: str | None = None,
) -> DataFrame:
    """Run the pipeline on a ratings export and return `model, split, n_users, recall, ndcg` for both holdouts.

    Each stage reads the previous stage's tables and writes its own to `work_dir`. A stage reruns only if it did not
    complete or its settings or files have changed, so changing `k` reruns only the evaluation.
    """
    validate_model_names(models)
    folder = TableFolder(spark, work_dir)
    split_paths = _prepare_and_split(folder, ratings_csv, items_csv, settings)
    metadata_path = metadata_path or find_metadata_path(spark, work_dir)

    def evaluate_stage() -> None:
        folder.write(
            "metrics",
            evaluate(
                spark, work_dir, models, HOLDOUTS, settings, metadata_path
            ).summary(),
        )

    _run_stage(
        folder,
        "evaluate",
        [*split_paths, metadata_path, folder.path("metrics")],
        (settings, *models),
        evaluate_stage,
    )
    return folder.read("metrics", _METRICS_SCHEMA)


def run_hybrid_pipeline(
    spark: SparkSession,
    ratings_csv: str,
    items_csv: str,
    work_dir: str,
    settings: Settings = Settings(),
) -> DataFrame:
    """Compute each test user's content and hybrid recommendations, recall and NDCG from the two CSV exports.

    Each row has `user_id, user_key` plus `<model>_items, <model>_recall, <model>_ndcg` for both models. The result is
    written to `work_dir` as `test_lists`, and the mean metrics are logged. Completed prepare and split stages are reused.
    """
    folder = TableFolder(spark, work_dir)
    models = ["content", "hybrid"]
    _prepare_and_split(folder, ratings_csv, items_csv, settings)
    evaluation = evaluate(spark, work_dir, models, ["test"], settings).checkpointed()
    report("scores", evaluation.summary())
    agg_exprs = map(
        expr,
        ["first(item_ids) AS items", "first(recall) AS recall", "first(ndcg) AS ndcg"],
    )
    user_metrics = (
        evaluation.per_user().groupBy("user_id").pivot("model", models).agg(*agg_exprs)
    )
    return folder.write(
        "test_lists", folder.read("user_keys").join(user_metrics, "user_id")
    )
