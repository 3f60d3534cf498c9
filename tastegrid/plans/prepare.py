"""Convert raw CSV exports to clean Parquet tables."""

from __future__ import annotations

from contextlib import ExitStack
from operator import call
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession

from tastegrid.operators.cleaning import (
    clean_items,
    clean_ratings,
    item_metadata,
    rejected_ratings,
)
from tastegrid.operators.ids import apply_user_keys, encode_users, assign_new_user_ids
from tastegrid.operators.labels import union_with_label
from tastegrid.operators.profile import ratings_summary
from tastegrid.operators.sampling import sample_exact
from tastegrid.plans.report import report
from tastegrid.session import map_concurrently
from tastegrid.settings import PrepareSettings
from tastegrid.sources import files
from tastegrid.sources.csv import read_csv
from tastegrid.sources.scratch import checkpoint, staged
from tastegrid.sources.tables import SCHEMAS, TableFolder, VersionedFolder, empty_table


class PrepareResult(NamedTuple):
    ratings: DataFrame
    summary: Row


def _build_catalogue_tables(
    spark: SparkSession, items_csv: str, settings: PrepareSettings
) -> dict[str, DataFrame]:
    items = checkpoint(
        clean_items(
            read_csv(spark, items_csv, settings.delimiter, multiline=True), settings
        )
    )
    return {"items": items, "item_metadata": item_metadata(items)}


def prepare(
    spark: SparkSession,
    ratings_csv: str,
    out_dir: str,
    items_csv: str | None = None,
    settings: PrepareSettings = PrepareSettings(),
    mapping_dir: str | None = None,
) -> PrepareResult:
    """Write `ratings` with dense user ids, `user_keys`, `ratings_sample` and the tables of `prepare_items`.

    Both inputs are validated before anything is written. A rerun overwrites the tables. User ids are reassigned on
    each run, so one new key can shift later ids, unless `mapping_dir` points to a persistent mapping to use and extend.
    """
    for path in filter(None, [ratings_csv, items_csv]):
        files.require_input(spark, path)

    def read_catalogue() -> dict[str, DataFrame]:
        return _build_catalogue_tables(spark, items_csv, settings) if items_csv else {}

    def read_ratings() -> DataFrame:
        raw = read_csv(spark, ratings_csv, settings.delimiter, settings.multiline)
        # Assigning ids takes two passes, and reparsing the CSV costs far more than staging it as Parquet.
        return stack.enter_context(staged(clean_ratings(raw, settings)))

    out_folder = TableFolder(spark, out_dir)
    with ExitStack() as stack:
        catalogue, cleaned = map_concurrently(
            spark, call, [read_catalogue, read_ratings]
        )
        if mapping_dir:
            _add_user_keys(cleaned, mapping_dir)
            encoded = apply_user_keys(cleaned, read_user_keys(spark, mapping_dir))
        else:
            encoded = encode_users(cleaned)
        ratings, *_ = out_folder.write_all(
            ratings=encoded.ratings, user_keys=encoded.user_keys, **catalogue
        )
    (summary,) = report("ratings", ratings_summary(ratings))
    sample = sample_exact(
        ratings, settings.sample_size, settings.sample_seed, n_rows=summary.n_rows
    )
    out_folder.write("ratings_sample", sample)
    return PrepareResult(ratings, summary)


def prepare_items(
    spark: SparkSession,
    items_csv: str,
    out_dir: str,
    settings: PrepareSettings = PrepareSettings(),
) -> DataFrame:
    """Write a catalogue's `items` and the `item_metadata` for the content and hybrid models, and return `items`."""
    return TableFolder(spark, out_dir).write_all(
        **_build_catalogue_tables(spark, items_csv, settings)
    )[0]


def quarantine(
    raw: DataFrame, out_dir: str, settings: PrepareSettings = PrepareSettings()
) -> DataFrame:
    """Write the rows that `prepare` drops to `rejected_ratings`, and log the row count per rejection reason."""
    rejected = TableFolder(raw.sparkSession, out_dir).write(
        "rejected_ratings", rejected_ratings(raw, settings)
    )
    report("rejected rows", rejected.groupBy("reason").count())
    return rejected


def read_user_keys(spark: SparkSession, mapping_dir: str) -> DataFrame:
    """Read the persistent `user_key, user_id` mapping under `mapping_dir`. Each version holds one export's new keys."""
    paths = [
        version.path("user_keys")
        for version in VersionedFolder(spark, mapping_dir).history()
    ]
    schema = SCHEMAS["user_keys"]
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else empty_table(spark, schema)
    )


def extend_user_keys(
    raw: DataFrame, mapping_dir: str, settings: PrepareSettings = PrepareSettings()
) -> DataFrame:
    """Add an export's new users to the mapping under `mapping_dir`, and return `user_key, user_id, is_new`.

    Existing ids never change, so splits and models built with them stay valid. Only the new keys are written, and
    the write is atomic. An export with no new users writes nothing.
    """
    return _add_user_keys(clean_ratings(raw, settings), mapping_dir)


def _add_user_keys(cleaned: DataFrame, mapping_dir: str) -> DataFrame:
    spark = cleaned.sparkSession
    existing_keys = read_user_keys(spark, mapping_dir)
    new_keys = assign_new_user_ids(cleaned, existing_keys)
    keys_by_is_new = {False: existing_keys}
    if new_keys.n_rows:
        keys_by_is_new[True] = (
            VersionedFolder(spark, mapping_dir)
            .publish(user_keys=new_keys.table)
            .read("user_keys")
        )
    return union_with_label("is_new", keys_by_is_new).select(
        "user_key", "user_id", "is_new"
    )
