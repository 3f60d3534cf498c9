"""DuckDB reference SQL for the bias fit, the only `training` query that can be expressed in SQL."""


def _bias_update_sql(side: str, fixed_side: str, fixed_biases: str) -> str:
    return f"""(
        SELECT {side}_id, count(*) AS n_ratings, any_value(mu) AS mu,
               sum(rating - mu - other.bias) / (1.02 * count(*)) AS bias
        FROM centred JOIN (SELECT {fixed_side}_id, bias FROM {fixed_biases}) other USING ({fixed_side}_id) GROUP BY {side}_id
    )"""


_ITERATION_CTES = ", ".join(
    f"items_{n} AS {_bias_update_sql('item', 'user', f'users_{n - 1}')}, users_{n} AS {_bias_update_sql('user', 'item', f'items_{n}')}"
    for n in range(1, 11)
)

BIAS_FIT = f"""
    WITH centred AS (SELECT *, avg(rating) OVER () AS mu FROM train_ratings),
    users_0 AS (SELECT DISTINCT user_id, 0::DOUBLE AS bias FROM train_ratings), {_ITERATION_CTES}
    SELECT 'user' AS side, user_id AS id, n_ratings, mu, bias FROM users_10 UNION ALL SELECT 'item', * FROM items_10
"""
