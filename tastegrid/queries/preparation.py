"""Queries that clean raw exports and encode user and item IDs."""

from pyspark.sql import DataFrame, SparkSession

from tastegrid.operators import cleaning, ids
from tastegrid.operators.sampling import sample_exact
from tastegrid.plans.prepare import quarantine
from tastegrid.queries.inputs import DEFAULTS, table
from tastegrid.sources.scratch import new_scratch_path
from tastegrid.sources.tables import TableFolder, write_table


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid rows of the ratings export with typed columns, keeping the raw user keys."""
    return cleaning.clean_ratings(table(spark, data_dir, "raw_ratings"))


def clean_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid rows of the catalog export with typed columns."""
    return cleaning.clean_items(table(spark, data_dir, "raw_titles"))


def rejected_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rating rows dropped during cleaning, each with its rejection reason."""
    return quarantine(
        table(spark, data_dir, "raw_ratings"), new_scratch_path(spark, "quarantine")
    )


def encode_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mapping from raw user keys to dense IDs, used to trace results back to accounts."""
    return write_table(
        ids.encode_users(clean_ratings(spark, data_dir)).user_keys,
        new_scratch_path(spark, "user_keys"),
    )


def catalog_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rated items missing from the catalog, catalog items with no ratings, and duplicate catalog IDs."""
    return cleaning.find_catalog_mismatches(
        clean_ratings(spark, data_dir), clean_items(spark, data_dir)
    )


def sample_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a fixed-size uniform sample of the ratings for quick experiments."""
    sample = sample_exact(
        table(spark, data_dir, "ratings"),
        DEFAULTS.prepare.sample_size,
        DEFAULTS.prepare.sample_seed,
    )
    return write_table(sample, new_scratch_path(spark, "ratings_sample"))


def parquet_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ratings as ZSTD-compressed Parquet and read them back."""
    return write_table(
        table(spark, data_dir, "ratings"), new_scratch_path(spark, "ratings")
    )


def index_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training ratings with contiguous user and item indices, and write both index-to-ID mappings."""
    indexed = ids.index_ratings(table(spark, data_dir, "train_ratings"))
    index_folder = TableFolder(spark, new_scratch_path(spark, "indices"))
    index_folder.write_all(user_index=indexed.user_index, item_index=indexed.item_index)
    return indexed.ratings
