"""Train a factor model by stochastic gradient descent (SGD), with or without implicit feedback.

For a rating with error e, an SGD step updates each bias by `learning_rate * (e - penalty * bias)` and each vector by
`learning_rate * (e * other vector - penalty * own vector)` (Koren, Bell and Volinsky, 2009). With implicit feedback
(SVD++; Koren, 2008), the set of items that a user has rated also contributes to their vector.

Ratings stay in their shards. Each epoch makes one pass over the ratings, training shards in parallel and summing their
updates per id. If the parameter rows shared between shards fit within the broadcast threshold, only those are
transferred (`sgd_resident`). Otherwise every row is shuffled to its shards and back: two shuffles per epoch regardless
of shard count, whereas stratified SGD needs one per shard. In both modes, the model depends only on the ratings and
settings, not on the cluster.
"""

from __future__ import annotations

import hashlib
import logging
import math
from collections.abc import Callable
from contextlib import ExitStack, nullcontext
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql.functions import array_prepend, col, expr, lit, row_number

from tastegrid.functions.draws import random_normal_vector
from tastegrid.functions.sizes import NARROW_ROW_BYTES
from tastegrid.models import sgd_steps
from tastegrid.models.sgd_resident import IS_SHARED_SQL, ResidentEpochs
from tastegrid.models.shards import ShardedRatings, sharded
from tastegrid.operators.ordering import repartition_groups_evenly
from tastegrid.operators.pairs import PAIR_KEYS
from tastegrid.session import get_broadcast_threshold, get_epochs_per_checkpoint
from tastegrid.settings import SgdSettings
from tastegrid.sources import files
from tastegrid.sources.scratch import (
    cached,
    checkpoint,
    checkpoint_with_metrics,
    new_scratch_path,
)

logger = logging.getLogger(__name__)

_INIT_STDDEV = 0.01

# Called after each epoch with the epoch number and the training RMSE accumulated during that epoch.
ProgressCallback = Callable[[int, float], None]


class TrainingDiverged(ArithmeticError):
    """Raised when the parameters become NaN or infinite."""


def fit_sgd(
    train: DataFrame,
    settings: SgdSettings = SgdSettings(),
    implicit: bool = False,
    state_dir: str | None = None,
    on_epoch: ProgressCallback | None = None,
) -> DataFrame:
    """Fit the model and return `side, id, n_ratings, mu, bias, factors` for every user and item in `train`.

    With `implicit`, the result also has an `implicit` column. For an item, it holds the implicit vector. For a user, it
    holds the sum of those vectors over their distinct items, divided by the square root of the item count.

    If `state_dir` has checkpoints for the same ratings and settings, training resumes from the latest one, whether the
    earlier run was interrupted or requested fewer epochs. The result matches an uninterrupted run. A checkpoint is
    written at least every `spark.tastegrid.epochsPerStore` epochs, after the final epoch, and when `on_epoch` raises.
    """
    with sharded(train, settings.shards) as shards:
        return fit_shards(shards, settings, implicit, state_dir, on_epoch)


def fit_shards(
    shards: ShardedRatings,
    settings: SgdSettings,
    implicit: bool = False,
    state_dir: str | None = None,
    on_epoch: ProgressCallback | None = None,
) -> DataFrame:
    """Like `fit_sgd`, but on pre-sharded ratings, so callers can reuse the shards across several models."""
    with (
        cached(_flag_distinct_pairs(shards)) if implicit else nullcontext(shards.rows)
    ) as rows:
        trainer = _Trainer(replace(shards, rows=rows), settings, implicit)
        state = trainer.start()
        if shards.n_ratings:
            merged = trainer.run(
                _CheckpointStore(shards, settings, implicit, state_dir), on_epoch
            )
            # The users' implicit sums predate the last merge, so refresh them with a pass that takes no SGD steps.
            merged = trainer.train(merged, 0) if implicit else merged
            state = checkpoint(
                merged.mapInArrow(sgd_steps.unpack_values, sgd_steps.STATE_SCHEMA)
            )

    n_factors = settings.n_factors
    return state.selectExpr(
        "if(is_item, 'item', 'user') AS side",
        "id",
        "n_ratings",
        f"{shards.mean!r}D AS mu",
        "values[0] AS bias",
        f"slice(values, 2, {n_factors}) AS factors",
        *(
            [f"slice(values, {2 + n_factors}, {n_factors}) AS implicit"]
            if implicit
            else []
        ),
    )


def _flag_distinct_pairs(shards: ShardedRatings) -> DataFrame:
    """Add a `counted` flag that is true for exactly one row per user-item pair. No rows move between shards."""
    is_first = (
        row_number().over(Window.partitionBy("shard", *PAIR_KEYS).orderBy("rating"))
        == 1
    )
    return shards.rows.withColumn("counted", col("leads") & is_first)


def _routes(shards: ShardedRatings, implicit: bool) -> DataFrame:
    """Build the routing table `is_item, id, n_ratings, n_pairs, shards`, mapping each user and item to its shards."""
    unpivot_sql = "stack(2, false, user_id, true, item_id) AS (is_item, id)"
    aggregations = [
        "sum(copies) AS n_ratings",
        "sum(pairs) AS n_pairs",
        "collect_list(shard) AS shards",
    ]
    return (
        shards.rows.selectExpr(
            "shard",
            "copies",
            "counted" if implicit else "false AS counted",
            unpivot_sql,
        )
        .groupBy("shard", "is_item", "id")
        .agg(expr("sum(copies) AS copies"), expr("count_if(counted) AS pairs"))
        .repartition(shards.n_tasks, "is_item", "id")
        .groupBy("is_item", "id")
        .agg(*map(expr, aggregations))
    )


class _Trainer:
    """Initializes the parameters and runs the SGD training loop."""

    def __init__(
        self, shards: ShardedRatings, settings: SgdSettings, implicit: bool
    ) -> None:
        self._spark = shards.rows.sparkSession
        self._shards = shards
        self._settings = settings
        self._width = settings.n_factors * (2 if implicit else 1)
        row_bytes = f"{NARROW_ROW_BYTES + 8 * (1 + self._width)} + 4 * size(shards)"
        shared_bytes = f"coalesce(sum(if({IS_SHARED_SQL}, {row_bytes}, 0)), 0)"
        self._routes, metrics = checkpoint_with_metrics(
            _routes(shards, implicit), shared_bytes=shared_bytes
        )
        self._is_resident = metrics["shared_bytes"] <= get_broadcast_threshold(
            self._spark
        )
        initial_factors = random_normal_vector(
            self._width, _INIT_STDDEV, "is_item", "id", lit(settings.seed)
        )
        self._start_values = array_prepend(initial_factors, 0.0)

    def start(self) -> DataFrame:
        """Return the initial state: zero biases and small random vectors, with the shards that use each row."""
        return self._routes.withColumn("values", self._start_values)

    def run(
        self, store: _CheckpointStore, on_epoch: ProgressCallback | None
    ) -> DataFrame:
        """Train from the latest checkpoint to the final epoch. Each interval starts from stored state to truncate lineage."""
        completed_epochs = store.last_epoch()
        final_epoch = self._settings.epochs
        state = store.read(completed_epochs) if completed_epochs else self.start()
        run_epochs = self._run_resident if self._is_resident else self._run_shuffled
        interval = get_epochs_per_checkpoint(self._spark)
        for start_epoch in range(completed_epochs + 1, final_epoch + 1, interval):
            state = run_epochs(
                state,
                range(start_epoch, min(start_epoch + interval, final_epoch + 1)),
                store,
                on_epoch,
            )
        return state

    def _run_resident(
        self,
        state: DataFrame,
        epochs: range,
        store: _CheckpointStore,
        on_epoch: ProgressCallback | None,
    ) -> DataFrame:
        """Run `epochs` with parameters cached on the executors. Checkpoint the last one, or the one where `on_epoch` raises."""
        values = self._start_values if epochs[0] == 1 else col("values")
        with ExitStack() as exit_stack:
            resident = ResidentEpochs(
                self._shards, self._settings, 1 + self._width, state, values, exit_stack
            )
            for epoch in epochs:
                rmse, should_continue = self._rmse(epoch, resident.run(epoch)), False
                try:
                    self._report(epoch, rmse, on_epoch)
                    should_continue = epoch < epochs[-1]
                finally:
                    if not should_continue:
                        state = store.write(epoch, resident.state())
                        store.commit(epoch)
        return state

    def _run_shuffled(
        self,
        state: DataFrame,
        epochs: range,
        store: _CheckpointStore,
        on_epoch: ProgressCallback | None,
    ) -> DataFrame:
        """Run `epochs` by shuffling the parameters, checkpointing each epoch as the input to the next."""
        for epoch in epochs:
            observation = Observation()
            state = store.write(
                epoch,
                self.train(state, epoch).observe(
                    observation, expr("sum(squared_error) AS total")
                ),
            )
            rmse = self._rmse(epoch, observation.get["total"])
            store.commit(epoch)
            self._report(epoch, rmse, on_epoch)
        return state

    def _rmse(self, epoch: int, squared_error: float) -> float:
        if not math.isfinite(squared_error):
            raise TrainingDiverged(
                f"training diverged in epoch {epoch}; lower the learning rate"
            )
        return math.sqrt(squared_error / self._shards.n_ratings)

    def _report(
        self, epoch: int, rmse: float, on_epoch: ProgressCallback | None
    ) -> None:
        logger.info("epoch %d of %d: RMSE %.4f", epoch, self._settings.epochs, rmse)
        if on_epoch:
            on_epoch(epoch, rmse)

    def train(self, state: DataFrame, epoch: int) -> DataFrame:
        """Shuffle the parameters to their shards, train each shard for one epoch, and sum the updates per id."""
        train_fn = partial(
            sgd_steps.train_shard, self._settings, self._shards.mean, epoch
        )
        replicas = state.selectExpr(
            "explode(shards) AS shard",
            "is_item",
            "id",
            "n_ratings",
            "n_pairs",
            "values",
        )
        sort_keys = ["id", "is_item", "shards"]
        updates = (
            self._shards.rows.groupBy("shard")
            .cogroup(
                repartition_groups_evenly(
                    replicas, "shard", self._shards.n_tasks
                ).groupBy("shard")
            )
            .applyInArrow(
                lambda ratings, parameters: train_fn(ratings, parameters),
                sgd_steps.PROPOSAL_SCHEMA,
            )
        )
        if self._shards.count > self._shards.n_tasks:
            # Combine each task's shard updates map-side, so even the hottest item shuffles only one row per task.
            updates = updates.sortWithinPartitions(sort_keys).mapInArrow(
                sgd_steps.add_parts, sgd_steps.PROPOSAL_SCHEMA
            )
        shuffled_updates = updates.repartition(
            self._shards.n_tasks, "is_item", "id"
        ).sortWithinPartitions(sort_keys)
        return shuffled_updates.mapInArrow(
            sgd_steps.merge_parts, sgd_steps.MERGED_SCHEMA
        )


class _CheckpointStore:
    """Stores a run's epoch checkpoints in a directory keyed by a hash of all inputs that determine their values."""

    def __init__(
        self,
        shards: ShardedRatings,
        settings: SgdSettings,
        implicit: bool,
        state_dir: str | None,
    ) -> None:
        self._spark = shards.rows.sparkSession
        self._settings = settings
        run_key = repr(
            (replace(settings, epochs=1), implicit, shards.count, shards.digest)
        )
        root = state_dir or new_scratch_path(self._spark, "training")
        self._folder = f"{root}/run-{hashlib.sha256(run_key.encode()).hexdigest()[:16]}"
        self._own = files.OwnedFolders(self._spark)

    def _path(self, epoch: int) -> str:
        return f"{self._folder}/epoch-{epoch:05d}"

    def last_epoch(self) -> int:
        """Return the latest checkpointed epoch up to this run's final epoch, or 0 if there is none."""
        folder_names = files.list_complete_folders(
            self._spark, f"{self._folder}/epoch-*"
        )
        stored_epochs = (int(name.removeprefix("epoch-")) for name in folder_names)
        return max(
            (epoch for epoch in stored_epochs if epoch <= self._settings.epochs),
            default=0,
        )

    def read(self, epoch: int) -> DataFrame:
        return self._spark.read.schema(sgd_steps.MERGED_SCHEMA).parquet(
            self._path(epoch)
        )

    def write(self, epoch: int, state: DataFrame) -> DataFrame:
        # The vectors are high-entropy, so compression and dictionary encoding don't help.
        writer = state.write.options(
            **{"compression": "none", "parquet.enable.dictionary": "false"}
        )
        writer.parquet(self._own.claim(self._path(epoch)), mode="overwrite")
        return self.read(epoch)

    def commit(self, epoch: int) -> None:
        files.mark_complete(self._spark, self._path(epoch))
        self._own.release(self._path(epoch - 1))
