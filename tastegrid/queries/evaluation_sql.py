"""DuckDB reference SQL for the exact results of the `evaluation` queries."""

from tastegrid.queries.sql_parts import (
    CONTENT_SCORES,
    FACTOR_SCORES,
    HOLDOUTS,
    HYBRID_SCORES,
    baseline_lists_sql,
    bayesian,
    top_ten_sql,
    cross_join_users_sql,
    mean_scores,
    popularity,
    split_rows_sql,
)

_SPLITS = ("val", "test")
_POPULARITY_LISTS = baseline_lists_sql(
    "popularity", popularity(), "train_ratings", HOLDOUTS
)
_BAYESIAN_LISTS = baseline_lists_sql("bayesian", bayesian(), "train_ratings", HOLDOUTS)
_PERSONALIZED_LISTS = {
    "mf": top_ten_sql(FACTOR_SCORES, HOLDOUTS),
    "content": top_ten_sql(CONTENT_SCORES, HOLDOUTS),
    "hybrid": top_ten_sql(HYBRID_SCORES, HOLDOUTS),
}

EVALUATE_POPULARITY = (
    f"SELECT * FROM {mean_scores(_POPULARITY_LISTS, HOLDOUTS, _SPLITS)}"
)

EVALUATE_BAYESIAN = f"SELECT * FROM {mean_scores(_BAYESIAN_LISTS, HOLDOUTS, _SPLITS)}"

EVALUATE_MODEL = f"""
    SELECT model, split, 10 AS k, n_users, recall, ndcg FROM ({EVALUATE_POPULARITY})
    WHERE model = 'popularity_filtered' AND split = 'test'
"""

EVALUATE_SAVED_MODEL = f"""
    SELECT split, n_users, coalesce(known, 0) AS known_users, recall, ndcg
    FROM {mean_scores({"mf": _PERSONALIZED_LISTS["mf"]}, HOLDOUTS, _SPLITS)} LEFT JOIN (
        SELECT split, count(DISTINCT user_id) AS known FROM {HOLDOUTS} JOIN user_factors USING (user_id) GROUP BY split
    ) USING (split)
"""

MODEL_LEADERBOARD = f"""
    WITH means AS MATERIALIZED {mean_scores(_POPULARITY_LISTS | _BAYESIAN_LISTS | _PERSONALIZED_LISTS, HOLDOUTS, _SPLITS)}
    SELECT model, v.recall AS val_recall, v.ndcg AS val_ndcg, t.recall AS test_recall, t.ndcg AS test_ndcg,
           row_number() OVER (ORDER BY round(v.ndcg, 9) DESC, model)::INT AS place
    FROM means v JOIN means t USING (model) WHERE v.split = 'val' AND t.split = 'test'
"""


def _split_ctes_sql(seed: int, size: int) -> str:
    """Build the `train`, `holdouts` and `lists` (filtered popularity recommendations) CTEs for a new split."""
    return f"""
        WITH all_splits AS {split_rows_sql("ratings", seed, size)},
        train AS (FROM all_splits WHERE split = 'train'), holdouts AS (FROM all_splits WHERE split != 'train'),
        lists AS {top_ten_sql(cross_join_users_sql(popularity("train"), "holdouts"), "holdouts", "train")}
    """


EVALUATE_LEAVE_ONE_OUT = f"""
    {_split_ctes_sql(seed=42, size=1)}
    SELECT split, user_id, item_id, rank, coalesce(1 / log2(rank + 1), 0) AS ndcg
    FROM holdouts LEFT JOIN lists USING (user_id, item_id)
"""

SPLIT_SEED_STABILITY = " UNION ALL ".join(f"""(
        {_split_ctes_sql(seed, size=5)}
        SELECT model AS seed, (SELECT count(*) FROM train) AS train_rows, n_users, recall, ndcg
        FROM {mean_scores({seed: "lists"}, "holdouts", ("test",))}
    )""" for seed in range(42, 47))
