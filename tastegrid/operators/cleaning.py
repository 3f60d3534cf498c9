"""Parse and validate raw exports into typed rows, and report the rejected rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, inline, struct

from tastegrid.functions.numbers import parse_id, parse_number
from tastegrid.operators.labels import union_with_label
from tastegrid.settings import PrepareSettings
from tastegrid.sources.tables import require_columns

# Optional item metadata columns and their SQL types.
_METADATA_COLUMN_TYPES = {
    "genres": "string",
    "studio": "string",
    "media_type": "string",
    "episodes": "int",
}


def _fields(raw: DataFrame, **columns: str) -> DataFrame:
    """Select columns as strings under new aliases. Dots, spaces and backticks in source names are treated literally."""
    require_columns(raw, columns.values(), "the export")
    return raw.selectExpr(
        *(
            f"string(`{name.replace('`', '``')}`) AS {alias}"
            for alias, name in columns.items()
        )
    )


def select_rating_fields(
    raw: DataFrame, settings: PrepareSettings = PrepareSettings()
) -> DataFrame:
    """Select the three required columns of a ratings export as `user_key`, `item_text` and `rating_text`."""
    return _fields(
        raw,
        user_key=settings.user_col,
        item_text=settings.item_col,
        rating_text=settings.rating_col,
    )


def _parse_ratings(raw: DataFrame, settings: PrepareSettings) -> DataFrame:
    item_id = parse_id(col("item_text"))
    rating = parse_number(col("rating_text"))
    # The generator blocks predicate pushdown, so each field is parsed once rather than once per filter.
    parsed = inline(array(struct(item_id.alias("item_id"), rating.alias("rating"))))
    return select_rating_fields(raw, settings).select("*", parsed)


# Predicates that a valid rating row must satisfy, keyed by rejection reason.
_VALIDATION_RULES = {
    "no_user": "user_key != ''",
    "bad_item": "item_id IS NOT NULL",
    "bad_rating": "rating IS NOT NULL",
    "unrated": "rating > 0",
}


def clean_ratings(
    raw: DataFrame, settings: PrepareSettings = PrepareSettings()
) -> DataFrame:
    """Return `user_key, item_id, rating` for each row with a user, a valid item id and a rating above 0.

    Keys are not normalised, rows are not deduplicated, and ratings have no upper bound. Supports streaming DataFrames.
    """
    valid_df = _parse_ratings(raw, settings).filter(
        " AND ".join(_VALIDATION_RULES.values())
    )
    return valid_df.select("user_key", "item_id", "rating")


def rejected_ratings(
    raw: DataFrame, settings: PrepareSettings = PrepareSettings()
) -> DataFrame:
    """Return the rows that `clean_ratings` drops, with their three raw fields and the first failed rule as `reason`."""
    when_clauses = " ".join(
        f"WHEN ({rule}) IS NOT TRUE THEN '{reason}'"
        for reason, rule in _VALIDATION_RULES.items()
    )
    return (
        _parse_ratings(raw, settings)
        .selectExpr(
            "user_key", "item_text", "rating_text", f"CASE {when_clauses} END AS reason"
        )
        .filter("reason IS NOT NULL")
        .toDF(settings.user_col, settings.item_col, settings.rating_col, "reason")
    )


def clean_items(
    raw: DataFrame, settings: PrepareSettings = PrepareSettings()
) -> DataFrame:
    """Return `item_id, title` for rows that have both, plus any configured `genres, studio, media_type, episodes`.

    Non-numeric episode counts, such as "Unknown", become null.
    """
    source_columns = [
        settings.genres_col,
        settings.studio_col,
        settings.type_col,
        settings.episodes_col,
    ]
    metadata_columns = {
        alias: column
        for alias, column in zip(_METADATA_COLUMN_TYPES, source_columns)
        if column
    }
    items = _fields(
        raw, item_id=settings.item_id_col, title=settings.title_col, **metadata_columns
    ).replace("", None)
    if settings.episodes_col:
        items = items.withColumn("episodes", parse_id(col("episodes")).try_cast("int"))
    return items.withColumn("item_id", parse_id(col("item_id"))).dropna(
        subset=["item_id", "title"]
    )


def item_metadata(items: DataFrame) -> DataFrame:
    """Project cleaned items to the content model's metadata schema, filling missing columns with nulls."""
    metadata_exprs = (
        name if name in items.columns else f"CAST(NULL AS {dtype}) AS {name}"
        for name, dtype in _METADATA_COLUMN_TYPES.items()
    )
    return items.selectExpr("item_id AS anime_id", *metadata_exprs)


def find_catalog_mismatches(ratings: DataFrame, items: DataFrame) -> DataFrame:
    """Return the items with no title, several titles or no ratings, with their row count in each cleaned input."""
    item_references = union_with_label(
        "source",
        {"rating": ratings.select("item_id"), "title": items.select("item_id")},
    )
    problem_sql = """
        CASE WHEN n_titles = 0 THEN 'no_title'
             WHEN n_titles > 1 THEN 'several_titles'
             WHEN n_ratings = 0 THEN 'no_ratings' END
    """
    return (
        item_references.groupBy("item_id")
        .agg(
            expr("count_if(source = 'rating') AS n_ratings"),
            expr("count_if(source = 'title') AS n_titles"),
        )
        .withColumn("problem", expr(problem_sql))
        .filter("problem IS NOT NULL")
    )
