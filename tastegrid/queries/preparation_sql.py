"""DuckDB reference SQL for the `preparation` queries."""

from tastegrid.queries import sql_parts as parts

CLEAN_RATINGS = f"SELECT * FROM {parts.CLEAN_RATINGS}"

CLEAN_ITEMS = f"SELECT * FROM {parts.CLEAN_ITEMS}"

REJECTED_RATINGS = f"""
    SELECT user_id, anime_id, rating,
           CASE WHEN coalesce(user_id, '') = '' THEN 'no_user'
                WHEN {parts.parse_integer_sql("anime_id")} IS NULL THEN 'bad_item'
                WHEN {parts.number("rating")} IS NULL THEN 'bad_rating'
                WHEN {parts.number("rating")} <= 0 THEN 'unrated' END AS reason
    FROM raw_ratings WHERE reason IS NOT NULL
"""

ENCODE_USER_IDS = f"""
    SELECT user_key, row_number() OVER (ORDER BY user_key) AS user_id FROM {parts.CLEAN_RATINGS} GROUP BY user_key
"""

CATALOG_CHECK = f"""
    SELECT item_id, coalesce(r.n, 0) AS n_ratings, coalesce(t.n, 0) AS n_titles,
           CASE WHEN t.n IS NULL THEN 'no_title' WHEN t.n > 1 THEN 'several_titles'
                WHEN r.n IS NULL THEN 'no_ratings' END AS problem
    FROM (SELECT item_id, count(*) AS n FROM {parts.CLEAN_RATINGS} GROUP BY item_id) r
    FULL JOIN (SELECT item_id, count(*) AS n FROM {parts.CLEAN_ITEMS} GROUP BY item_id) t USING (item_id)
    WHERE problem IS NOT NULL
"""

PARQUET_ROUNDTRIP = "SELECT user_id, item_id, rating FROM ratings"

INDEX_IDS = """
    SELECT user_id, item_id, dense_rank() OVER (ORDER BY user_id) - 1 AS user_idx,
           dense_rank() OVER (ORDER BY item_id) - 1 AS item_idx, rating
    FROM train_ratings
"""
