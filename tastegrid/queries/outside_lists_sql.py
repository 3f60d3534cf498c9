"""DuckDB reference SQL for the exact results of the `outside_lists` queries."""

from tastegrid.queries.sql_parts import HOLDOUTS, TEST, user_scores

_LISTS = (
    "(SELECT model_name AS model, user_id, list_rank AS rank, item_id FROM rec_lists)"
)
_MODELS = "(SELECT DISTINCT model_name AS model FROM rec_lists)"


def _mean_at_cutoffs_sql(metric: str) -> str:
    return f"""
        SELECT model AS model_name, split, k, count(user_id) AS n_users, avg({metric}) AS {metric}
        FROM {_MODELS} CROSS JOIN (SELECT unnest(['val', 'test']) AS split)
        CROSS JOIN (SELECT unnest([1, 5, 10, 20]) AS k)
        LEFT JOIN {user_scores(_LISTS, _MODELS, HOLDOUTS, (1, 5, 10, 20))} USING (model, split, k) GROUP BY ALL
    """


RECALL_AT_K = _mean_at_cutoffs_sql("recall")

NDCG_AT_K = _mean_at_cutoffs_sql("ndcg")

PER_USER_METRICS = f"""
    SELECT model AS model_name, user_id, n_truth, n_hits, first_hit, recall, ndcg
    FROM {user_scores(_LISTS, _MODELS, TEST)}
"""

METRICS_BY_ACTIVITY = f"""
    SELECT model_name, coalesce(pow(2, floor(log2(n_items))), 0)::BIGINT AS min_items, count(*) AS n_users,
           avg(recall) AS recall, avg(ndcg) AS ndcg
    FROM ({PER_USER_METRICS})
    LEFT JOIN (SELECT user_id, count(DISTINCT item_id) AS n_items FROM train_ratings GROUP BY user_id) USING (user_id)
    GROUP BY ALL
"""

COMPARE_MODELS_PAIRED = f"""
    WITH scores AS ({PER_USER_METRICS}),
    differences AS (
        SELECT a.model_name AS model_a, b.model_name AS model_b, a.ndcg - b.ndcg AS d
        FROM scores a JOIN scores b USING (user_id)
    )
    SELECT model_a, model_b, count(*) FILTER (d > 1e-9) AS wins, count(*) FILTER (d < -1e-9) AS losses,
           count(*) FILTER (abs(d) <= 1e-9) AS ties, avg(d) AS mean_diff, stddev_samp(d) / sqrt(count(d)) AS std_error
    FROM {_MODELS} a(model_a) JOIN {_MODELS} b(model_b) ON model_a < model_b
    LEFT JOIN differences USING (model_a, model_b) GROUP BY ALL
"""

VALIDATE_REC_LISTS = f"""
    WITH shown AS (FROM rec_lists WHERE list_rank <= 10)
    SELECT * FROM (
        SELECT DISTINCT model_name, user_id, 'missing' AS problem, 1::BIGINT AS n
        FROM {_MODELS} m(model_name) CROSS JOIN test_ratings ANTI JOIN shown USING (model_name, user_id)
        UNION ALL SELECT model_name, user_id, 'short', 10 - count(*) FROM shown GROUP BY ALL
        UNION ALL SELECT model_name, user_id, 'repeated', count(*) - count(DISTINCT item_id) FROM shown GROUP BY ALL
        UNION ALL SELECT model_name, user_id, 'rated', count(*)
        FROM shown SEMI JOIN train_ratings USING (user_id, item_id) GROUP BY ALL
        UNION ALL SELECT model_name, user_id, 'unknown', count(*)
        FROM shown ANTI JOIN train_ratings USING (item_id) GROUP BY ALL
    ) WHERE n > 0
"""

CATALOG_COVERAGE = f"""
    WITH popularity AS (SELECT item_id, count(*) AS n FROM train_ratings GROUP BY item_id),
    shown AS (FROM rec_lists LEFT JOIN popularity USING (item_id) WHERE list_rank <= 10)
    SELECT model_name, count(item_id) AS n_entries, count(DISTINCT item_id) AS n_items,
           count(DISTINCT item_id) FILTER (n > 0) / nullif((SELECT count(*) FROM popularity), 0) AS coverage,
           avg(coalesce(n, 0)) FILTER (item_id IS NOT NULL) AS mean_popularity
    FROM {_MODELS} m(model_name) LEFT JOIN shown USING (model_name) GROUP BY model_name
"""
