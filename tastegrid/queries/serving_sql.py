"""DuckDB reference SQL for the exact results of the `serving` queries."""

from tastegrid.queries.sql_parts import (
    CLEAN_ITEMS,
    FACTOR_SCORES,
    PREDICTION,
    top_ten_sql,
    cross_join_users_sql,
    popularity,
)

_FACTOR_JOINS = (
    "LEFT JOIN user_factors u USING (user_id) LEFT JOIN item_factors i USING (item_id)"
)
_DATASETS = ["train_ratings", "val_ratings", "test_ratings", "ratings"]
_COLD_START_USERS = (
    "(SELECT user_id FROM ratings ANTI JOIN user_factors USING (user_id))"
)

MF_PREDICT = f"""
    SELECT user_id, item_id, {PREDICTION} AS prediction
    FROM (SELECT DISTINCT user_id, item_id FROM ratings) {_FACTOR_JOINS}
"""

MF_RECOMMEND = f"SELECT user_id, rank, item_id, score FROM {top_ten_sql(FACTOR_SCORES, 'test_ratings')}"

MF_SAVE_LOAD = """
    WITH rated AS (
        SELECT user_id, list(DISTINCT item_id ORDER BY item_id) AS items
        FROM train_ratings SEMI JOIN item_factors USING (item_id) GROUP BY user_id
    )
    SELECT 'user' AS side, user_id AS id, row_number() OVER (ORDER BY user_id) - 1 AS idx, bias, factors,
           NULL::DOUBLE AS global_mean, coalesce(items, []) AS seen
    FROM user_factors LEFT JOIN rated USING (user_id)
    UNION ALL
    SELECT 'item', item_id, row_number() OVER (ORDER BY item_id) - 1, bias, factors, global_mean, NULL
    FROM item_factors
"""

MF_RATING_ERROR = f"""
    WITH errors AS (
        SELECT dataset, rating, rating - {PREDICTION} AS error
        FROM ({" UNION ALL ".join(f"SELECT '{name}' AS dataset, * FROM {name}" for name in _DATASETS)}) {_FACTOR_JOINS}
    )
    SELECT dataset, count(rating) AS n_rows, count(error) AS n_scored, sqrt(avg(error * error)) AS rmse,
           avg(abs(error)) AS mae, avg(error) AS mean_error
    FROM (SELECT unnest({_DATASETS}) AS dataset) LEFT JOIN errors USING (dataset) GROUP BY dataset
"""

MF_HELDOUT_RANKS = f"""
    WITH ranked AS (
        SELECT user_id, item_id,
               row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, item_id)::INT AS rank
        FROM {FACTOR_SCORES} ANTI JOIN train_ratings USING (user_id, item_id)
    )
    SELECT user_id, item_id, rank, coalesce(n, 0) AS n_candidates
    FROM (SELECT DISTINCT user_id, item_id FROM test_ratings)
    LEFT JOIN ranked USING (user_id, item_id)
    LEFT JOIN (SELECT user_id, count(*) AS n FROM ranked GROUP BY user_id) USING (user_id)
"""

SIMILAR_ITEMS_BY_FACTORS = """
    WITH items AS (
        SELECT item_id, factors, sqrt(list_dot_product(factors, factors)) AS norm FROM item_factors WHERE norm > 0
    ),
    pairs AS (
        SELECT a.item_id, b.item_id AS similar_id,
               list_dot_product(a.factors, b.factors) / (a.norm * b.norm) AS similarity
        FROM items a, items b WHERE a.item_id != b.item_id
    )
    SELECT item_id,
           row_number() OVER (PARTITION BY item_id ORDER BY round(similarity, 9) DESC, similar_id)::INT AS rank,
           similar_id, similarity
    FROM pairs QUALIFY rank <= 10
"""

PUBLISH_RECOMMENDATIONS = f"""
    SELECT user_id, rank, item_id, title, model, score FROM (
        SELECT 'mf' AS model, * FROM {top_ten_sql(FACTOR_SCORES, "ratings", "ratings")} UNION ALL BY NAME
        SELECT 'popularity' AS model, *
        FROM {top_ten_sql(cross_join_users_sql(popularity("ratings"), _COLD_START_USERS), _COLD_START_USERS, "ratings")}
    ) LEFT JOIN (SELECT item_id, min(title) AS title FROM {CLEAN_ITEMS} GROUP BY item_id) USING (item_id)
"""
