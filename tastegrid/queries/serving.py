"""Queries that serve predictions and recommendations from the saved matrix factorization model."""

from pyspark.sql import DataFrame, SparkSession

from tastegrid.models import factors
from tastegrid.models.als import fold_in_users
from tastegrid.models.shortlists import recommend_from_shortlists
from tastegrid.operators.cleaning import clean_items
from tastegrid.operators.pairs import distinct_pairs
from tastegrid.plans.publish import publish
from tastegrid.queries.inputs import (
    DEFAULTS,
    load_requested_users,
    load_saved_model,
    table,
)
from tastegrid.sources.scratch import new_scratch_path


def mf_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a rating for each distinct user-item pair in the prepared ratings."""
    return load_saved_model(spark, data_dir, rated=None).predict(
        distinct_pairs(table(spark, data_dir, "ratings"))
    )


def mf_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top 10 unrated items for each requested user present in the model."""
    return load_saved_model(spark, data_dir).recommend(
        load_requested_users(spark, data_dir), DEFAULTS.k
    )


def approx_mf_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the top 10 unrated items for every user in the model by scoring only a subset of candidates."""
    return recommend_from_shortlists(load_saved_model(spark, data_dir), DEFAULTS.k)


def mf_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the model with its ID mappings and rated items, then return the contents reloaded from the saved copy."""
    path = new_scratch_path(spark, "model")
    load_saved_model(spark, data_dir).save(path)
    return factors.describe_saved_model(spark, path)


def mf_rating_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prediction error metrics on the train, validation and test splits and on newer ratings."""
    table_names = ("train_ratings", "val_ratings", "test_ratings", "ratings")
    datasets = {name: table(spark, data_dir, name) for name in table_names}
    return load_saved_model(spark, data_dir, rated=None).rating_errors(datasets)


def mf_heldout_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each test item among all of its user's candidates, so recall can be computed at any cutoff."""
    return load_saved_model(spark, data_dir).ranks(
        table(spark, data_dir, "test_ratings")
    )


def mf_fold_in_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit biases and factors for users missing from the model, keeping the item factors fixed."""
    return fold_in_users(
        load_saved_model(spark, data_dir, rated=None), table(spark, data_dir, "ratings")
    )


def similar_items_by_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each item's 10 nearest neighbors in factor space, for "more like this" recommendations."""
    return factors.similar_items(table(spark, data_dir, "item_factors"), DEFAULTS.k)


def publish_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each user's top 10 recommendations with titles, falling back to popularity for cold-start users."""
    model = load_saved_model(spark, data_dir, rated=None)
    ratings = table(spark, data_dir, "ratings")
    items = clean_items(table(spark, data_dir, "raw_titles"))
    return publish(
        model, ratings, items, new_scratch_path(spark, "recommendations"), DEFAULTS.k
    )
