"""DuckDB reference SQL for the queries in `content` that have exact results."""

from tastegrid.queries.sql_parts import (
    CONTENT_SCORES,
    FEATURES,
    HYBRID_SCORES,
    PROFILES,
    SCALED_SCORES,
    top_ten_sql,
    tuning_report_sql,
)

ITEM_FEATURES = f"SELECT * FROM {FEATURES}"

CONTENT_PROFILES = f"SELECT * FROM {PROFILES}"

CONTENT_RECOMMEND = f"SELECT user_id, rank, item_id, score FROM {top_ten_sql(CONTENT_SCORES, 'test_ratings')}"

SIMILAR_ITEMS_BY_CONTENT = f"""
    WITH sized AS (SELECT *, count(*) OVER (PARTITION BY item_id) AS n FROM {FEATURES}),
    pairs AS (
        SELECT a.item_id, b.item_id AS similar_id, count(*) / sqrt(a.n * b.n) AS similarity
        FROM sized a JOIN sized b USING (kind, feature) WHERE a.item_id != b.item_id
        GROUP BY a.item_id, b.item_id, a.n, b.n
    )
    SELECT item_id,
           row_number() OVER (PARTITION BY item_id ORDER BY round(similarity, 9) DESC, similar_id)::INT AS rank,
           similar_id, similarity
    FROM pairs QUALIFY rank <= 10
"""

HYBRID_RECOMMEND = f"""
    SELECT user_id, rank, item_id, mf_score, content_score, score FROM {top_ten_sql(HYBRID_SCORES, "test_ratings")}
"""


def _blend_scores_sql(alpha_pct: int) -> str:
    return f"(SELECT *, {alpha_pct} / 100 * mf_score + (1 - {alpha_pct} / 100) * content_score AS score FROM scaled)"


HYBRID_TUNE_ALPHA = f"WITH scaled AS MATERIALIZED {SCALED_SCORES}" + tuning_report_sql(
    "alpha_pct",
    {
        alpha_pct: top_ten_sql(_blend_scores_sql(alpha_pct), "val_ratings")
        for alpha_pct in range(0, 101, 10)
    },
)
