"""Read and write Parquet tables and folders of named tables."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tastegrid.session import map_concurrently
from tastegrid.settings import require
from tastegrid.sources import files

RATINGS_SCHEMA = "user_id long, item_id long, rating double"
RATING_EVENTS_SCHEMA = "event_id long, user_id long, item_id long, rating double, rated_at timestamp_ntz, fetched_at timestamp_ntz"

# The read schema of each standard table.
SCHEMAS = {
    "raw_ratings": "user_id string, anime_id string, rating string",
    "raw_titles": "anime_id string, title string, genres string",
    "title_metadata": "anime_id long, genres string, studio string, media_type string",
    "user_keys": "user_key string, user_id long",
    "ratings": RATINGS_SCHEMA,
    "ratings_sample": RATINGS_SCHEMA,
    "train_ratings": RATINGS_SCHEMA,
    "val_ratings": RATINGS_SCHEMA,
    "test_ratings": RATINGS_SCHEMA,
    "rating_events": RATING_EVENTS_SCHEMA,
    "user_factors": "user_id long, bias double, factors array<double>",
    "item_factors": "item_id long, bias double, factors array<double>, global_mean double",
    "user_index": "user_id long, user_idx long",
    "item_index": "item_id long, item_idx long",
    "rated_items": "user_id long, item_id long",
    "rec_lists": "user_id long, model_name string, list_rank int, item_id long",
}


def read_table(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read the columns in `schema`, or all columns. Raise on a missing column, which Spark would read as nulls."""
    files.require_input(spark, path)
    table = spark.read.parquet(path)
    if schema is None:
        return table
    expected_schema = StructType.fromDDL(schema)
    require_columns(table, expected_schema.names, path)
    table = table.selectExpr(*expected_schema.names)
    return (
        table
        if table.schema == expected_schema
        else spark.read.schema(expected_schema).parquet(path)
    )


def require_columns(
    table: DataFrame, required_columns: Iterable[str], source: str
) -> None:
    actual_columns = {name.lower() for name in table.columns}
    missing_columns = [
        name for name in required_columns if name.lower() not in actual_columns
    ]
    require(
        not missing_columns,
        f"{source} lacks the columns {missing_columns}; it has {table.columns}",
    )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(schema)
    ]
    return spark.range(0).select(null_columns).limit(0)


def write_table(table: DataFrame, path: str) -> DataFrame:
    """Overwrite `path` with ZSTD-compressed Parquet and return a DataFrame that reads the written files."""
    table.write.parquet(path, mode="overwrite", compression="zstd")
    return table.sparkSession.read.schema(table.schema).parquet(path)


@dataclass(frozen=True)
class TableFolder:
    """A folder whose tables are stored as `<name>.parquet`, each a file or a folder of part files."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        return read_table(self.spark, self.path(name), schema or SCHEMAS.get(name))

    def write(self, name: str, table: DataFrame) -> DataFrame:
        return write_table(table, self.path(name))

    def write_all(self, **tables: DataFrame) -> list[DataFrame]:
        return map_concurrently(
            self.spark, lambda name: self.write(name, tables[name]), tables
        )


@dataclass(frozen=True)
class VersionedFolder:
    """Numbered versions of a table folder under one path. The latest complete version is the current one.

    Publishing is atomic and never modifies an earlier version, so a job can read the current tables while writing
    the next version, and a crash leaves either the old or the new version intact. Concurrent writers are not supported.
    """

    spark: SparkSession
    root: str

    def history(self) -> list[TableFolder]:
        """Return the complete versions, oldest first."""
        names = files.list_complete_folders(self.spark, f"{self.root}/version-*")
        return [TableFolder(self.spark, f"{self.root}/{name}") for name in names]

    def current(self) -> TableFolder | None:
        return next(reversed(self.history()), None)

    def publish(self, **tables: DataFrame) -> TableFolder:
        existing_versions = files.list_matching_names(
            self.spark, f"{self.root}/version-*"
        )
        next_version = (
            int(existing_versions[-1].removeprefix("version-")) + 1
            if existing_versions
            else 1
        )
        folder = TableFolder(self.spark, f"{self.root}/version-{next_version:08d}")
        folder.write_all(**tables)
        files.mark_complete(self.spark, folder.root)
        return folder


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Read a plain ratings table, or the current version of a versioned table that feeds are merged into."""
    current = VersionedFolder(spark, path).current()
    return (
        current.read("ratings") if current else read_table(spark, path, RATINGS_SCHEMA)
    )
