"""Spark session setup and the size limits that the library reads from the session config.

The limits control how work is partitioned and never change the result of an exact operator:

* `spark.tastegrid.broadcastBytes`: the maximum size of a broadcast table. Larger tables are shuffled.
* `spark.tastegrid.rowsPerTask`: the rows per block of work, and the row count above which a join key is salted.
* `spark.tastegrid.epochsPerStore`: the maximum number of gradient descent epochs that a killed run has to repeat.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.tastegrid.broadcastBytes"
ROWS_PER_TASK = "spark.tastegrid.rowsPerTask"
EPOCHS_PER_CHECKPOINT = "spark.tastegrid.epochsPerStore"

# These cannot be changed after startup. Iterative jobs run the same plans repeatedly, and the last three settings
# reduce the overhead of building and compiling them.
_STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
}

_RUNTIME_DEFAULTS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

# Below this many rows, the overhead of an extra task outweighs the gain in parallelism.
_MIN_ROWS_PER_TASK = 10_000

Argument = TypeVar("Argument")
Result = TypeVar("Result")


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("tastegrid").config(
        map={**_STARTUP_DEFAULTS, **(conf or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    set_defaults(spark, _RUNTIME_DEFAULTS)
    return spark


def set_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> None:
    """Set each Spark config value unless the cluster or the caller has already set it."""
    for key, value in defaults.items():
        spark.conf.set(key, spark.conf.get(key, value))


def get_broadcast_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_BYTES, str(64 << 20)))


def get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_TASK, "500000"))


def get_epochs_per_checkpoint(spark: SparkSession) -> int:
    return max(1, int(spark.conf.get(EPOCHS_PER_CHECKPOINT, "25")))


def compute_shard_count(spark: SparkSession, n_rows: int) -> int:
    """Return a shard count that keeps shards within `get_rows_per_task` and uses all cores given enough rows."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / _MIN_ROWS_PER_TASK)
    )
    return max(1, parallelism, math.ceil(n_rows / get_rows_per_task(spark)))


def compute_partition_count(spark: SparkSession, n_groups: int) -> int:
    """Return one partition per group, capped to limit shuffle width. Groups sharing a task run sequentially."""
    max_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        4 * spark.sparkContext.defaultParallelism,
    )
    return min(n_groups, max_partitions)


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Argument], Result],
    arguments: Iterable[Argument],
    max_workers: int = 4,
) -> list[Result]:
    """Run independent Spark actions concurrently, so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), argument)
            for argument in arguments
        ]
        return [future.result() for future in futures]
