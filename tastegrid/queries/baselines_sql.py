"""DuckDB reference SQL for the queries in `baselines`."""

from tastegrid.queries.sql_parts import (
    FEATURES,
    bayesian,
    top_ten_sql,
    cross_join_users_sql,
    popularity,
    tuning_report_sql,
)

_RANK_EXPR = "row_number() OVER (ORDER BY round(score, 9) DESC, item_id)::INT AS rank"


def _lists(item_scores: str, rated_table: str | None, score_col: str) -> str:
    recs_sql = top_ten_sql(
        cross_join_users_sql(item_scores, "test_ratings"), "test_ratings", rated_table
    )
    return f"SELECT user_id, rank, item_id, {score_col} FROM {recs_sql}"


ITEM_POPULARITY = f"SELECT item_id, n_ratings, {_RANK_EXPR} FROM {popularity()}"

BAYESIAN_SCORES = f"SELECT *, {_RANK_EXPR} FROM {bayesian()}"

REC_POPULARITY_UNFILTERED = _lists(popularity(), None, "n_ratings")

REC_POPULARITY_FILTERED = _lists(popularity(), "train_ratings", "n_ratings")

REC_BAYESIAN_UNFILTERED = _lists(bayesian(), None, "score")

REC_BAYESIAN_FILTERED = _lists(bayesian(), "train_ratings", "score")

TUNE_BAYESIAN_PRIOR = tuning_report_sql(
    "m",
    {
        m: top_ten_sql(
            cross_join_users_sql(bayesian(weight=m), "val_ratings"), "val_ratings"
        )
        for m in (0, 10, 50, 200, 524, 2000)
    },
)

GENRE_CHARTS = f"""
    SELECT feature AS genre,
           row_number() OVER (PARTITION BY feature ORDER BY round(score, 9) DESC, item_id)::INT AS rank, item_id, score
    FROM {bayesian()} JOIN {FEATURES} USING (item_id) WHERE kind = 'genre' QUALIFY rank <= 10
"""
