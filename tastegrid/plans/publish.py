"""Publish the serving table that a site reads its recommendations from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tastegrid.functions.sizes import total_bytes_sql
from tastegrid.models.factors import FactorModel
from tastegrid.models.popularity import ItemRanking, popularity_scores
from tastegrid.operators.joins import join_lookup
from tastegrid.operators.labels import union_with_label
from tastegrid.operators.pairs import distinct_users
from tastegrid.sources.scratch import checkpoint_with_metrics
from tastegrid.sources.tables import TableFolder


def publish(
    model: FactorModel, ratings: DataFrame, items: DataFrame, out_dir: str, k: int
) -> DataFrame:
    """Write the `recommendations` table: the top `k` unrated items, with titles, for every user in `ratings`.

    Users missing from the factor model fall back to the most-rated items. An item with several titles in `items`
    gets the one that sorts first, and an item with none gets null. A rerun overwrites the table.
    """
    users = distinct_users(ratings)
    cold_start_users = users.join(model.users, "user_id", "left_anti")
    recs_by_model = {
        "mf": model.leaving_out(ratings).recommend(users, k),
        "popularity": ItemRanking(popularity_scores(ratings)).top_unrated(
            cold_start_users, k, ratings
        ),
    }
    titles = items.groupBy("item_id").agg(expr("min(title) AS title"))
    titles, title_stats = checkpoint_with_metrics(
        titles, n_bytes=total_bytes_sql(titles)
    )
    recs = join_lookup(
        union_with_label("model", recs_by_model),
        titles,
        ["item_id"],
        title_stats["n_bytes"],
        "left",
    )
    serving_table = recs.select("user_id", "rank", "item_id", "title", "model", "score")
    return TableFolder(ratings.sparkSession, out_dir).write(
        "recommendations", serving_table
    )
