"""Shared helpers for loading query inputs from a directory of standard tables."""

from pyspark.sql import DataFrame, SparkSession

from tastegrid.models.factors import FactorModel
from tastegrid.operators.metrics import GroundTruth
from tastegrid.operators.pairs import distinct_users
from tastegrid.settings import Settings
from tastegrid.sources.tables import SCHEMAS, TableFolder, empty_table

DEFAULTS = Settings()


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return TableFolder(spark, data_dir).read(name)


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    return TableFolder(spark, data_dir).path(name)


def load_requested_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the users to generate recommendations for: the distinct users in the test split."""
    return distinct_users(table(spark, data_dir, "test_ratings"))


def load_ground_truth(spark: SparkSession, data_dir: str, *splits: str) -> GroundTruth:
    return GroundTruth.of(
        {split: table(spark, data_dir, f"{split}_ratings") for split in splits}
    )


def load_saved_model(
    spark: SparkSession, data_dir: str, rated: str | None = "train_ratings"
) -> FactorModel:
    """Load the factor tables as a model whose recommendations exclude the user-item pairs in the `rated` table."""
    user_factors = table(spark, data_dir, "user_factors")
    item_factors = table(spark, data_dir, "item_factors")
    rated_pairs = (
        table(spark, data_dir, rated)
        if rated
        else empty_table(spark, SCHEMAS["rated_items"])
    )
    return FactorModel(user_factors, item_factors, rated_pairs)
