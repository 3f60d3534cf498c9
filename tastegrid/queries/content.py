"""Queries for the content-based and hybrid recommenders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tastegrid.models import content
from tastegrid.models.hybrid import HybridModel
from tastegrid.models.registry import RECOMMENDERS, ModelComponents
from tastegrid.plans.select import select_hybrid
from tastegrid.plans.split import read_split
from tastegrid.plans.tune import tune_alpha
from tastegrid.queries.inputs import (
    DEFAULTS,
    load_requested_users,
    load_saved_model,
    table,
)


def _load_components(spark: SparkSession, data_dir: str) -> ModelComponents:
    return ModelComponents(
        table(spark, data_dir, "train_ratings"),
        metadata=table(spark, data_dir, "title_metadata"),
    )


def _load_hybrid_model(spark: SparkSession, data_dir: str) -> HybridModel:
    factor_model = load_saved_model(spark, data_dir)
    metadata = table(spark, data_dir, "title_metadata")
    return HybridModel(
        factor_model, content.ContentModel(factor_model.rated, metadata), DEFAULTS.alpha
    )


def item_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each item's genres, studio and type as features for the content model."""
    return content.extract_item_features(table(spark, data_dir, "title_metadata"))


def content_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's profile: the rating-weighted mean of their items' feature vectors."""
    return _load_components(spark, data_dir).content.profiles()


def content_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the ten unrated items most similar to each requested user's profile."""
    return _load_components(spark, data_dir).content.recommend(
        load_requested_users(spark, data_dir), DEFAULTS.k
    )


def similar_items_by_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's ten nearest neighbours by feature similarity. This also covers items with no ratings."""
    return content.similar_items(table(spark, data_dir, "title_metadata"), DEFAULTS.k)


def hybrid_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten items per requested user by blending the saved factor model with the content model."""
    return _load_hybrid_model(spark, data_dir).recommend(
        load_requested_users(spark, data_dir), DEFAULTS.k
    )


def hybrid_tune_alpha(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hybrid model's validation metrics for factor model weights from 0 to 100 percent."""
    scores = tune_alpha(
        _load_hybrid_model(spark, data_dir),
        table(spark, data_dir, "val_ratings"),
        DEFAULTS.k,
    )
    return scores.selectExpr(
        "int(round(alpha * 100)) AS alpha_pct", "recall", "ndcg", "is_best"
    )


def hybrid_fit_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the factor and content models on the train split, then recommend by their blended scores."""
    hybrid = RECOMMENDERS["hybrid"](_load_components(spark, data_dir))
    return hybrid.recommend(load_requested_users(spark, data_dir), DEFAULTS.k)


def hybrid_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holdout user's recommendations and metrics for both factor models and the selected hybrid."""
    selection = select_hybrid(
        read_split(spark, data_dir), table(spark, data_dir, "title_metadata")
    )
    scores = selection.evaluation.per_user().select(
        "model", "split", "user_id", "item_ids", "recall", "ndcg"
    )
    return scores.withColumns(
        {
            "component": lit(selection.component),
            "alpha_pct": lit(round(100 * selection.alpha)),
        }
    )
