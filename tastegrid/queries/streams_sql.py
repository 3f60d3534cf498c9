"""DuckDB reference SQL for the final results of the `streams` queries over the entire event feed."""

from tastegrid.queries.sql_parts import (
    EVENTS,
    FACTOR_SCORES,
    LATEST_EVENTS,
    PREDICTION,
    bayesian,
    top_ten_sql,
)

STREAM_LATEST_RATINGS = f"SELECT * FROM {LATEST_EVENTS} WHERE rating > 0"

STREAM_ITEM_SCORES = f"SELECT * FROM {bayesian(f'({STREAM_LATEST_RATINGS})')}"

STREAM_DAILY_TOP_ITEMS = f"""
    SELECT day, row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, item_id)::INT AS rank, item_id,
           count(*) AS n_ratings
    FROM {EVENTS} WHERE rating > 0 GROUP BY day, item_id QUALIFY rank <= 10
"""

STREAM_ELIGIBLE_USERS = f"""
    SELECT user_id, count(*) OVER (PARTITION BY user_id) AS n_positive, event_id, day AS eligible_on
    FROM {EVENTS} WHERE rating >= 8 QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY rated_at, event_id) = 15
"""

STREAM_MODEL_ERROR = f"""
    SELECT day, count(*) AS n_events, count(error) AS n_scored, sqrt(avg(error * error)) AS rmse FROM (
        SELECT day, rating - {PREDICTION} AS error
        FROM {EVENTS} LEFT JOIN user_factors u USING (user_id) LEFT JOIN item_factors i USING (item_id)
        WHERE rating > 0
    ) GROUP BY day
"""

STREAM_LIST_HITS = f"""
    SELECT model_name, day, count(*) AS n_positive, count(*) FILTER (hit) AS n_hits, n_hits / n_positive AS hit_rate
    FROM (
        SELECT model_name, day, event_id, bool_or(list_rank <= 10 AND l.item_id = e.item_id) AS hit
        FROM {EVENTS} e JOIN rec_lists l USING (user_id) WHERE rating >= 8 GROUP BY ALL
    ) GROUP BY model_name, day
"""

_SEEN_PAIRS = f"(SELECT user_id, item_id FROM train_ratings UNION SELECT user_id, item_id FROM {EVENTS})"

STREAM_REFRESH_RECS = f"SELECT user_id, rank, item_id, score FROM {top_ten_sql(FACTOR_SCORES, EVENTS, _SEEN_PAIRS)}"
