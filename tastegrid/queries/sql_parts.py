"""SQL fragments shared by the `*_sql` modules.

The SQL favors simplicity over scalability: it ranks every item for every user and numbers entire tables with
unpartitioned windows. Table arguments accept either a table name or a parenthesized subquery.
"""

_NUMBER_PATTERN = (
    r"[[:space:]]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[[:space:]]*"
)


def number(column: str) -> str:
    cast_expr = f"TRY_CAST({column} AS DOUBLE)"
    return f"(CASE WHEN regexp_full_match({column}, '{_NUMBER_PATTERN}') AND isfinite({cast_expr}) THEN {cast_expr} END)"


def parse_integer_sql(column: str) -> str:
    return f"(CASE WHEN {number(column)} IS NOT NULL THEN TRY_CAST(TRY_CAST({column} AS DECIMAL(38, 0)) AS BIGINT) END)"


CLEAN_RATINGS = f"""(
    SELECT * FROM (
        SELECT user_id AS user_key, {parse_integer_sql("anime_id")} AS item_id, {number("rating")} AS rating
        FROM raw_ratings
    ) WHERE user_key != '' AND item_id IS NOT NULL AND rating > 0
)"""

ENCODED_RATINGS = f"(SELECT dense_rank() OVER (ORDER BY user_key) AS user_id, item_id, rating FROM {CLEAN_RATINGS})"

CLEAN_ITEMS = f"""(
    SELECT {parse_integer_sql("anime_id")} AS item_id, title, nullif(genres, '') AS genres
    FROM raw_titles WHERE title != '' AND {parse_integer_sql("anime_id")} IS NOT NULL
)"""

HOLDOUTS = "(SELECT 'val' AS split, * FROM val_ratings UNION ALL SELECT 'test', * FROM test_ratings)"
VAL = "(SELECT 'val' AS split, * FROM val_ratings)"
TEST = "(SELECT 'test' AS split, * FROM test_ratings)"

EVENTS = """(
    SELECT DISTINCT *, CAST(rated_at AS DATE) AS day FROM rating_events
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL AND rated_at IS NOT NULL
)"""

LATEST_EVENTS = f"""(
    SELECT user_id, item_id, rating, event_id FROM {EVENTS}
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC, event_id DESC) = 1
)"""

# The saved model's predicted rating. Requires the aliases `user_factors u` and `item_factors i`.
PREDICTION = (
    "(i.global_mean + u.bias + i.bias + list_dot_product(u.factors, i.factors))"
)
FACTOR_SCORES = f"(SELECT user_id, item_id, {PREDICTION} AS score FROM user_factors u, item_factors i)"

FEATURES = """(
    SELECT DISTINCT anime_id AS item_id, kind, trim(value, ' ') AS feature FROM (
        SELECT anime_id, 'genre' AS kind, unnest(string_split(genres, ',')) AS value FROM title_metadata
        UNION ALL SELECT anime_id, 'studio', studio FROM title_metadata
        UNION ALL SELECT anime_id, 'type', media_type FROM title_metadata
    ) WHERE trim(value, ' ') != ''
)"""

PROFILES = f"""(
    SELECT user_id, kind, feature, sum(rating) / any_value(total) AS weight
    FROM (SELECT *, sum(rating) OVER (PARTITION BY user_id) AS total FROM train_ratings)
    JOIN {FEATURES} USING (item_id) GROUP BY ALL
)"""

# Includes only user-item pairs that share a feature; all other pairs have a cosine similarity of 0.
COSINES = f"""(
    SELECT user_id, item_id, sum(weight) / sqrt(any_value(squares) * any_value(n_features)) AS cosine
    FROM (SELECT *, sum(weight * weight) OVER (PARTITION BY user_id) AS squares FROM {PROFILES})
    JOIN (SELECT *, count(*) OVER (PARTITION BY item_id) AS n_features FROM {FEATURES}) USING (kind, feature)
    GROUP BY ALL
)"""

CONTENT_SCORES = f"""(
    SELECT user_id, item_id, coalesce(cosine, 0) AS score
    FROM (SELECT DISTINCT user_id FROM train_ratings)
    CROSS JOIN (SELECT DISTINCT anime_id AS item_id FROM title_metadata)
    LEFT JOIN {COSINES} USING (user_id, item_id)
)"""


def _min_max_scale_sql(score: str) -> str:
    min_score = f"min({score}) OVER of_user"
    max_score = f"max({score}) OVER of_user"
    return f"CASE WHEN {max_score} - {min_score} < 1e-9 THEN 0 ELSE ({score} - {min_score}) / ({max_score} - {min_score}) END"


SCALED_SCORES = f"""(
    SELECT user_id, item_id, {_min_max_scale_sql("score")} AS mf_score, {_min_max_scale_sql("coalesce(cosine, 0)")} AS content_score
    FROM {FACTOR_SCORES} ANTI JOIN train_ratings USING (user_id, item_id) LEFT JOIN {COSINES} USING (user_id, item_id)
    WINDOW of_user AS (PARTITION BY user_id)
)"""

HYBRID_SCORES = (
    f"(SELECT *, 0.7 * mf_score + 0.3 * content_score AS score FROM {SCALED_SCORES})"
)


def popularity(train: str = "train_ratings") -> str:
    return f"(SELECT item_id, count(*) AS n_ratings, count(*)::DOUBLE AS score FROM {train} GROUP BY item_id)"


def bayesian(train: str = "train_ratings", weight: int = 524) -> str:
    return f"""(
        SELECT item_id, count(*) AS n_ratings, avg(rating) AS mean_rating,
               (sum(rating) + {weight} * avg(avg(rating)) OVER ()) / (count(*) + {weight}) AS score
        FROM {train} GROUP BY item_id
    )"""


def cross_join_users_sql(item_scores: str, users: str) -> str:
    return f"(SELECT * FROM (SELECT DISTINCT user_id FROM {users}), {item_scores})"


def top_ten_sql(scores: str, users: str, rated: str | None = "train_ratings") -> str:
    """Build a subquery for the top 10 `scores` rows and their `rank` per user in `users`, excluding `rated` pairs."""
    anti_join = f"ANTI JOIN {rated} AS rated USING (user_id, item_id)" if rated else ""
    return f"""(
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, item_id)::INT AS rank
        FROM {scores} SEMI JOIN {users} AS served USING (user_id) {anti_join} QUALIFY rank <= 10
    )"""


def labelled(recs_by_model: dict[str, str] | dict[int, str]) -> str:
    """Build a union of several models' recommendations, with each dict key in the `model` column."""
    selects = (
        f"SELECT {model!r} AS model, user_id, rank, item_id FROM {table}"
        for model, table in recs_by_model.items()
    )
    return f"({' UNION ALL '.join(selects)})"


def baseline_lists_sql(
    baseline_name: str, item_scores: str, train: str, holdouts: str
) -> dict[str, str]:
    scores = cross_join_users_sql(item_scores, holdouts)
    return {
        f"{baseline_name}_unfiltered": top_ten_sql(scores, holdouts, None),
        f"{baseline_name}_filtered": top_ten_sql(scores, holdouts, train),
    }


def user_scores(
    recs: str, models: str, holdouts: str, cutoffs: tuple[int, ...] = (10,)
) -> str:
    """Build a subquery for hits, recall and NDCG per model, split, cutoff and holdout user."""
    return f"""(
        WITH truth AS (SELECT DISTINCT split, user_id, item_id FROM {holdouts})
        SELECT m.model, t.split, k, t.user_id, count(DISTINCT t.item_id) AS n_truth,
               count(DISTINCT l.item_id) AS n_hits, min(rank) AS first_hit, n_hits / n_truth AS recall,
               coalesce(sum(1 / log2(rank + 1)), 0)
                   / list_sum([1 / log2(r + 1) FOR r IN generate_series(1, least(n_truth, k))]) AS ndcg
        FROM truth t CROSS JOIN {models} m CROSS JOIN (SELECT unnest({list(cutoffs)}) AS k)
        LEFT JOIN {recs} l ON (l.model, l.user_id, l.item_id) = (m.model, t.user_id, t.item_id) AND rank <= k
        GROUP BY m.model, t.split, k, t.user_id
    )"""


def mean_scores(
    recs_by_model: dict[str, str] | dict[int, str],
    holdouts: str,
    splits: tuple[str, ...],
) -> str:
    """Build a subquery for mean metrics at k=10, with columns `model, split, n_users, recall, ndcg`."""
    models = f"(SELECT unnest({list(recs_by_model)}) AS model)"
    return f"""(
        SELECT model, split, count(user_id) AS n_users, avg(recall) AS recall, avg(ndcg) AS ndcg
        FROM {models} CROSS JOIN (SELECT unnest({list(splits)}) AS split)
        LEFT JOIN {user_scores(labelled(recs_by_model), models, holdouts)} USING (model, split) GROUP BY ALL
    )"""


def tuning_report_sql(param_name: str, recs_by_value: dict[int, str]) -> str:
    return f"""
        SELECT model AS {param_name}, recall, ndcg, row_number() OVER (ORDER BY round(ndcg, 9) DESC, model) = 1 AS is_best
        FROM {mean_scores(recs_by_value, VAL, ("val",))}
    """


def ranked_positives_sql(ratings: str, seed: int = 42) -> str:
    """Build a subquery for eligible users' positive ratings, with their `position` in the hash-based holdout order."""
    return f"""(
        SELECT user_id, item_id, rating, row_number() OVER (
            PARTITION BY user_id ORDER BY md5(concat_ws(':', user_id, item_id, {seed})), item_id, rating DESC
        ) AS position
        FROM {ratings} WHERE rating >= 8 QUALIFY count(*) OVER (PARTITION BY user_id) >= 15
    )"""


def split_rows_sql(ratings: str, seed: int = 42, holdout_size: int = 5) -> str:
    """Build a subquery for the train, validation and test rows, with columns `split, user_id, item_id, rating`."""
    return f"""(
        WITH held AS (
            SELECT if(position <= {holdout_size}, 'test', 'val') AS split, user_id, item_id, rating
            FROM {ranked_positives_sql(ratings, seed)} WHERE position <= {2 * holdout_size}
        )
        SELECT * FROM held UNION ALL
        SELECT 'train', user_id, item_id, rating
        FROM {ratings} SEMI JOIN held AS eligible USING (user_id) ANTI JOIN held USING (user_id, item_id)
    )"""
