"""The streaming source, checkpointing and exactly-once updates shared by all jobs on the ratings feed."""

from __future__ import annotations

import posixpath
from abc import ABC, abstractmethod
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tastegrid.functions.arrow import vector
from tastegrid.operators.feed import drop_incomplete_events
from tastegrid.session import set_defaults
from tastegrid.sources import files
from tastegrid.sources.scratch import staged
from tastegrid.sources.tables import RATING_EVENTS_SCHEMA, require_columns
from tastegrid.streaming.change_log import ChangeLog

# Cap the micro-batch size so that a large backlog is processed and checkpointed incrementally.
BYTES_PER_BATCH = 16 << 30

# Streaming state grows with the feed, so keep it off-heap in RocksDB.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_batch_limit_options(files_per_batch: int | None) -> dict[str, int]:
    return (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BYTES_PER_BATCH}
    )


def with_trigger(writer: DataStreamWriter, interval: str | None) -> DataStreamWriter:
    """Trigger a micro-batch every `interval`, such as "1 minute". If unset, process all available data and stop."""
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )


def read_feed(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream rating events from a Parquet file or a folder of Parquet files."""
    files.require_input(spark, path)
    reader = spark.readStream.schema(RATING_EVENTS_SCHEMA).options(
        **get_batch_limit_options(files_per_batch)
    )
    is_file = files.is_file(spark, path)
    if is_file or files.exists(spark, f"{path}/*.parquet"):
        # Fail fast on a missing column; otherwise every event would be silently dropped as incomplete.
        require_columns(
            spark.read.parquet(path),
            StructType.fromDDL(RATING_EVENTS_SCHEMA).names,
            path,
        )
    if is_file:
        folder, file_name = posixpath.split(path)
        return reader.parquet(folder or ".", pathGlobFilter=file_name)
    return reader.parquet(path)


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.take(np.unique(vector(batch, "event_id"), return_index=True)[1])


def deduplicate_events(events: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate events by `event_id`, keeping it and `columns`. These may include `day`, the UTC date of `rated_at`.

    There is no watermark, because arbitrarily late events must be counted. The state store holds only the event ids.
    """
    projected = events.withColumn("day", col("rated_at").cast("date")).select(
        "event_id", *columns
    )
    # Streaming deduplication has no map-side step, so deduplicate locally first to avoid skew from a hot event id.
    return projected.mapInArrow(
        _deduplicate_within_batches, projected.schema
    ).dropDuplicates(["event_id"])


class FeedJob(ABC):
    """Base class for jobs that keep `table` up to date from the ratings feed.

    Events with a null column are ignored. Results don't depend on batch boundaries or arrival order.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: list[str],
        live: str = "true",
    ) -> None:
        self._spark, self._folder = spark, folder
        self.table = ChangeLog(spark, f"{folder}/table", schema, keys, live)

    @abstractmethod
    def transform(self, events: DataFrame) -> DataFrame:
        """Define the streaming transformation, whose state Spark checkpoints."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch of `transform` output into the stored tables. `table` must be written last."""

    def read(self) -> DataFrame:
        """Return the result as of the last committed batch."""
        return self.table.read()

    def start(self, events: DataFrame, interval: str | None = None) -> StreamingQuery:
        set_defaults(events.sparkSession, _STATE_DEFAULTS)
        writer = (
            self.transform(drop_incomplete_events(events))
            .writeStream.outputMode("update")
            .foreachBatch(self._handle)
        )
        return with_trigger(writer, interval).start(
            checkpointLocation=f"{self._folder}/checkpoint"
        )

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        """Stage the batch, which advances the streaming state exactly once, and apply it unless it is a replay.

        The staged table can be read multiple times, has size statistics for join planning, and benefits from adaptive
        query execution, which Spark disables in stateful streams.
        """
        with staged(batch, self._spark) as staged_batch:
            if not self.table.has(batch_id):
                self.apply(staged_batch, batch_id)

    def catch_up(self, events: DataFrame) -> DataFrame:
        """Process all events that have arrived since the last run, and return the result."""
        self.start(events).awaitTermination()
        return self.read()
