"""Storage for intermediate results in the cluster's shared checkpoint folder, where they survive executor loss."""

from __future__ import annotations

import posixpath
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from urllib.parse import urlparse

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from tastegrid.sources.files import OwnedFolders
from tastegrid.sources.tables import write_table

CHECKPOINT_DIR = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`. Only local mode may go without the setting."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR, None)
    current_dir = sc.getCheckpointDir() or ""
    if (
        configured_dir
        and posixpath.normpath(urlparse(configured_dir).path) not in current_dir
    ):
        sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tastegrid-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(table: DataFrame) -> DataFrame:
    """Eagerly checkpoint a table to truncate its lineage."""
    get_shared_folder(table.sparkSession)
    return table.checkpoint()


def _attach_observation(
    table: DataFrame, aggregates: dict[str, str]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    metrics = [
        expr(f"{sql} AS {name}")
        for name, sql in {"n_rows": "count(1)", **aggregates}.items()
    ]
    return table.observe(observation, *metrics), observation


def checkpoint_with_metrics(
    table: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint a table, computing `n_rows` and any additional SQL aggregates in the same pass."""
    table, observation = _attach_observation(table, aggregates)
    return checkpoint(table), observation.get


def materialize(table: DataFrame, prefix: str) -> DataFrame:
    """Materialize a large table as Parquet in the shared folder. The files are retained for downstream queries."""
    return write_table(table, new_scratch_path(table.sparkSession, prefix))


def materialize_with_metrics(
    table: DataFrame, prefix: str, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a table, computing `n_rows` and any additional SQL aggregates in the same pass."""
    table, observation = _attach_observation(table, aggregates)
    return materialize(table, prefix), observation.get


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete each action's shuffle files when it finishes, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        # When contexts overlap across threads, only the one that changed the setting restores it.
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Persist a table within the context, preserving its partitioning. Lost partitions are recomputed."""
    try:
        yield table.persist()
    finally:
        table.unpersist()


@contextmanager
def staged(table: DataFrame, spark: SparkSession | None = None) -> Iterator[DataFrame]:
    """Stage a table as temporary Parquet in the shared folder, and read it back with `spark` or its own session.

    Unlike a checkpoint, Parquet is compact, supports column pruning and gives the optimizer size statistics.
    """
    spark = spark or table.sparkSession
    owned_folders = OwnedFolders(spark)
    path = owned_folders.claim(new_scratch_path(spark, "staged"))
    try:
        write_table(table, path)
        yield spark.read.schema(table.schema).parquet(path)
    finally:
        owned_folders.release(path)
