"""DuckDB reference SQL for the `splitting` queries."""

from tastegrid.queries.sql_parts import (
    HOLDOUTS,
    LATEST_EVENTS,
    ranked_positives_sql,
    split_rows_sql,
)

ELIGIBLE_USERS = f"SELECT user_id, count(*) AS n_positive FROM {ranked_positives_sql('ratings')} GROUP BY user_id"

ELIGIBLE_POSITIVES = (
    f"SELECT user_id, item_id, rating FROM {ranked_positives_sql('ratings')}"
)

HASH_RANK = f"""
    SELECT user_id, item_id, rating, min(position) AS position, count(*) AS n_rows
    FROM {ranked_positives_sql("ratings")} GROUP BY ALL
"""

SPLIT_DATASET = f"SELECT * FROM {split_rows_sql('ratings')}"

HOLDOUT_TEST = f"SELECT * EXCLUDE (split) FROM ({SPLIT_DATASET}) WHERE split = 'test'"

HOLDOUT_VAL = f"SELECT * EXCLUDE (split) FROM ({SPLIT_DATASET}) WHERE split = 'val'"

TRAIN_REMAINDER = (
    f"SELECT * EXCLUDE (split) FROM ({SPLIT_DATASET}) WHERE split = 'train'"
)

SPLIT_AUDIT = f"""
    WITH stages(stage) AS ({SPLIT_DATASET} UNION ALL SELECT 'positives', * FROM ({ELIGIBLE_POSITIVES})),
    marked AS (
        SELECT *, count(*) OVER (PARTITION BY stage, user_id) AS n,
               bool_or(stage = 'test') OVER pair AS in_test, bool_or(stage = 'val') OVER pair AS in_val
        FROM stages WINDOW pair AS (PARTITION BY user_id, item_id)
    )
    SELECT stage, count(user_id) AS n_rows, count(DISTINCT user_id) AS n_users, min(n) AS min_rows, max(n) AS max_rows,
           count(DISTINCT (user_id, item_id)) FILTER (in_test) AS pairs_in_test,
           count(DISTINCT (user_id, item_id)) FILTER (in_val) AS pairs_in_val
    FROM (SELECT unnest(['positives', 'train', 'val', 'test']) AS stage) LEFT JOIN marked USING (stage) GROUP BY stage
"""

PER_USER_COUNT_RANGE = f"SELECT stage, min_rows, max_rows FROM ({SPLIT_AUDIT})"

SPLIT_SIZES = f"""
    SELECT count(DISTINCT user_id) AS eligible_users, count(*) FILTER (split = 'train') AS train_rows,
           count(*) FILTER (split = 'val') AS val_rows, count(*) FILTER (split = 'test') AS test_rows
    FROM ({SPLIT_DATASET})
"""

SPLIT_LEAKAGE = f"""
    SELECT user_id, item_id, count(*) FILTER (split = 'train') AS train_rows,
           count(*) FILTER (split = 'val') AS val_rows, count(*) FILTER (split = 'test') AS test_rows
    FROM (SELECT * FROM {HOLDOUTS} UNION ALL SELECT 'train', * FROM train_ratings)
    GROUP BY user_id, item_id HAVING count(DISTINCT split) > 1
"""

USER_OVERLAP = f"""
    WITH pairs AS (
        SELECT DISTINCT split, user_id, item_id, user_id IN (SELECT user_id FROM train_ratings) AS known_user,
               item_id IN (SELECT item_id FROM train_ratings) AS known_item
        FROM {HOLDOUTS}
    )
    SELECT split, count(DISTINCT user_id) AS n_users, count(DISTINCT user_id) FILTER (known_user) AS known_users,
           count(DISTINCT item_id) AS n_items, count(DISTINCT item_id) FILTER (known_item) AS known_items,
           count(user_id) AS n_pairs, count(*) FILTER (known_user AND known_item) AS known_pairs
    FROM (SELECT unnest(['val', 'test']) AS split) LEFT JOIN pairs USING (split) GROUP BY split
"""

USER_HISTORY = """
    SELECT user_id, list(DISTINCT item_id ORDER BY item_id) AS item_ids, count(DISTINCT item_id) AS n_items
    FROM train_ratings GROUP BY user_id
"""

TRUTH_SETS = f"SELECT split, user_id, list(DISTINCT item_id ORDER BY item_id) AS item_ids FROM {HOLDOUTS} GROUP BY ALL"

UPSERT_RATINGS = f"""
    SELECT * FROM {LATEST_EVENTS} WHERE rating > 0 UNION ALL
    SELECT user_id, item_id, rating, NULL FROM ratings ANTI JOIN {LATEST_EVENTS} USING (user_id, item_id)
"""

REFRESH_SPLIT = f"""
    WITH merged AS ({UPSERT_RATINGS}),
    earlier AS (SELECT split, user_id, item_id FROM {split_rows_sql("ratings")} WHERE split != 'train'),
    later AS (SELECT split, user_id, item_id FROM {split_rows_sql("merged")} WHERE split != 'train')
    SELECT *, 'added' AS change FROM (FROM later EXCEPT FROM earlier)
    UNION ALL SELECT *, 'removed' FROM (FROM earlier EXCEPT FROM later)
"""
