"""Clean raw rating files as they arrive in a landing folder."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tastegrid.operators.cleaning import clean_ratings
from tastegrid.settings import PrepareSettings
from tastegrid.sources import files
from tastegrid.sources.csv import read_csv_files
from tastegrid.sources.tables import empty_table, write_table
from tastegrid.streaming.job import get_batch_limit_options, with_trigger

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_CLEANED_SCHEMA = "user_key string, item_id long, rating double"


class LandingFolder(NamedTuple):
    """A stream of the `paths` of new CSV files, with the header and delimiter that each file must have."""

    paths: DataFrame
    header: Sequence[str]
    delimiter: str


def read_landing_folder(
    spark: SparkSession,
    path: str,
    header: Sequence[str],
    delimiter: str = ",",
    files_per_batch: int | None = None,
) -> LandingFolder:
    """Stream the paths of CSV files arriving in a folder. Each micro-batch parses them with the batch CSV reader."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(**get_batch_limit_options(files_per_batch))
    )
    return LandingFolder(reader.load(path).select("path"), header, delimiter)


class CleanRatingsJob:
    """Appends `user_key, item_id, rating` to a Parquet table, committing each batch atomically and exactly once.

    A file with a mismatched header or an unclosed quote fails the job until the file is fixed.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: PrepareSettings = PrepareSettings(),
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._settings = settings
        self._table = f"{folder}/table"

    def start(
        self, landing: LandingFolder, interval: str | None = None
    ) -> StreamingQuery:
        def append_batch(new_files: DataFrame, batch_id: int) -> None:
            paths = [files.escape_glob(row.path) for row in new_files.collect()]
            partition_path = f"{self._table}/batch={batch_id}"
            if paths and not files.list_complete_folders(self._spark, partition_path):
                raw_ratings = read_csv_files(
                    self._spark,
                    paths,
                    landing.delimiter,
                    self._settings.multiline,
                    landing.header,
                )
                write_table(clean_ratings(raw_ratings, self._settings), partition_path)
                files.mark_complete(self._spark, partition_path)

        writer = landing.paths.writeStream.foreachBatch(append_batch)
        return with_trigger(writer, interval).start(
            checkpointLocation=f"{self._folder}/checkpoint"
        )

    def read(self) -> DataFrame:
        partition_paths = [
            f"{self._table}/{name}"
            for name in files.list_complete_folders(
                self._spark, f"{self._table}/batch=*"
            )
        ]
        return (
            self._spark.read.schema(_CLEANED_SCHEMA).parquet(*partition_paths)
            if partition_paths
            else empty_table(self._spark, _CLEANED_SCHEMA)
        )

    def catch_up(self, landing: LandingFolder) -> DataFrame:
        """Clean all files that have arrived since the last run, and return the full table."""
        self.start(landing).awaitTermination()
        return self.read()
