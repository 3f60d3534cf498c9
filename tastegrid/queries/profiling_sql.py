"""DuckDB reference SQL for the exact results of the `profiling` queries."""

RATINGS_SUMMARY = """
    SELECT count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
           min(rating) AS rating_min, max(rating) AS rating_max, avg(rating) AS rating_mean
    FROM ratings
"""

INSPECT_RATINGS = """
    SELECT count(*) AS positive_rows, count(DISTINCT user_id) AS positive_users,
           count(DISTINCT item_id) AS positive_items, count(DISTINCT user_id) FILTER (n >= 3) AS active_users
    FROM (SELECT *, count(*) OVER (PARTITION BY user_id) AS n FROM ratings WHERE rating >= 8)
"""

POSITIVE_COUNT = f"SELECT positive_rows FROM ({INSPECT_RATINGS})"

POSITIVE_DISTINCTS = f"SELECT positive_users, positive_items FROM ({INSPECT_RATINGS})"

ACTIVE_USER_COUNT = f"SELECT active_users FROM ({INSPECT_RATINGS})"

USER_ACTIVITY = """
    SELECT user_id, count(*) AS n_ratings, count(*) FILTER (rating >= 8) AS n_positive,
           count(DISTINCT item_id) AS n_items, avg(rating) AS mean_rating, n_positive >= 15 AS eligible
    FROM ratings GROUP BY user_id
"""

ELIGIBILITY_SWEEP = """
    WITH grid AS (SELECT * FROM (VALUES (7), (8), (9)) t(threshold), (VALUES (3), (15), (20)) m(min_positive)),
    kept AS (
        SELECT * FROM grid, ratings
        QUALIFY count(*) FILTER (rating >= threshold) OVER (PARTITION BY threshold, min_positive, user_id)
            >= min_positive
    )
    SELECT threshold, min_positive, count(DISTINCT user_id) AS n_users,
           count(*) FILTER (rating >= threshold) AS positive_rows, count(rating) AS all_rows,
           count(DISTINCT item_id) AS n_items
    FROM grid LEFT JOIN kept USING (threshold, min_positive) GROUP BY ALL
"""

REPEATED_PAIRS = """
    SELECT user_id, item_id, count(*) AS n_rows, count(*) FILTER (rating >= 8) AS n_positive,
           min(rating) AS rating_min, max(rating) AS rating_max
    FROM ratings GROUP BY user_id, item_id HAVING n_rows > 1
"""
