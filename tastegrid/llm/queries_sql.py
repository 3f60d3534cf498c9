"""DuckDB reference SQL for `queries`, limited to the columns that SQL can express. The tests compare the results."""

DEDUPLICATED_LINES_SQL = r"""
    WITH split AS (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents),
    lines AS (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1)::INTEGER AS number FROM split),
    filled AS (
        SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content FROM lines WHERE content != ''
    ),
    windows AS (
        SELECT doc_id, number AS opens, lead(number, 2) OVER own AS closes,
            [content, lead(content, 1) OVER own, lead(content, 2) OVER own] AS passage
        FROM filled WINDOW own AS (PARTITION BY doc_id ORDER BY number) QUALIFY closes IS NOT NULL
    ),
    later AS (SELECT * FROM windows QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, opens) > 1),
    covered AS (SELECT DISTINCT doc_id, unnest(generate_series(opens, closes))::INTEGER AS gone FROM later),
    runs AS (SELECT *, gone - row_number() OVER (PARTITION BY doc_id ORDER BY gone) AS run FROM covered),
    spans AS (SELECT doc_id, {'first': min(gone), 'last': max(gone)} AS span FROM runs GROUP BY doc_id, run),
    listed AS (SELECT doc_id, list(span ORDER BY span) AS removed FROM spans GROUP BY doc_id),
    rest AS (
        SELECT lines.doc_id, count(*) AS n_lines, count(gone) AS n_removed,
            coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (gone IS NULL), '') AS text
        FROM lines LEFT JOIN covered ON lines.doc_id = covered.doc_id AND number = gone GROUP BY lines.doc_id
    )
    SELECT doc_id, rest.text, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed,
        coalesce(removed, []) AS removed
    FROM documents LEFT JOIN rest USING (doc_id) LEFT JOIN listed USING (doc_id)
"""

EXACT_NEIGHBOURS_SQL = """
    WITH points AS (
        SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    ),
    scores AS (
        SELECT asking.vec_id AS query_id, other.vec_id, list_dot_product(asking.vector, other.vector)::BIGINT AS score
        FROM points AS asking JOIN points AS other ON asking.vec_id != other.vec_id WHERE asking.vec_id % 20 = 0
    )
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
        vec_id, score
    FROM scores QUALIFY rank <= 20
"""
