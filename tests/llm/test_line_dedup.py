from __future__ import annotations

import random
import re

from tastegrid.llm import queries, queries_sql
from tastegrid.llm.line_dedup import remove_repeated_lines, deduplicate_document_lines
from tests.llm.support import documents, given, run_duckdb_query
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    get_test_data_dir,
    get_physical_plan,
)


def sort_by_doc_id(table) -> list[dict]:
    return table.sort_by("doc_id").to_pylist()


def test_removes_repeated_lines_in_known_cases(spark):
    cases = [
        (1, "a\nb\nc\nd", "a\nb\nc\nd", []),
        (1, "a\nb\nc\nd", "a\nb\nc\nd", []),
        (2, "x\na\nb\nc\nd\ny", "x\ny", [(2, 5)]),
        (3, "a\nb\nz\nc\nd", "a\nb\nz\nc\nd", []),
        (4, " a\r\n\nb\t\nc\nkept\n\nb\nc\nd\n", "kept\n\n", [(1, 4), (7, 9)]),
        (5, "a\nb\nc\nd", "", [(1, 4)]),
        (6, "p\nq\nr\np\nq\nr", "p\nq\nr", [(4, 6)]),
        (7, "a\nb", "a\nb", []),
        (8, "A\nb\nc", "A\nb\nc", []),
        (9, "\n\n\n\n\n\n", "\n\n\n\n\n\n", []),
        (10, "", "", []),
        (11, None, None, []),
        (None, "p\nq\nr\nown", "own", [(1, 3)]),
    ]
    result_df = remove_repeated_lines(documents(spark, [case[:2] for case in cases]))
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result_df))
    expected = [
        (
            doc_id,
            deduped,
            0 if original is None else original.count("\n") + 1,
            sum(b - a + 1 for a, b in spans),
            spans,
        )
        for doc_id, original, deduped, spans in cases
    ]
    assert_same_rows(result_df.collect(), expected)


def test_random_lines_with_skewed_window_match_sql(huge):
    rng = random.Random(0)
    texts = [
        "\n".join(rng.choices([*"abcdefghij", "", " a "], k=rng.randrange(15)))
        for _ in range(400)
    ]
    rows = [
        (doc_id, text + "\nhot\nhot\nwindow" * (doc_id % 2))
        for doc_id, text in enumerate(texts)
    ]
    expected = run_duckdb_query(
        queries_sql.DEDUPLICATED_LINES_SQL,
        documents=create_arrow_table(rows, "doc_id long, text string"),
    )
    assert sort_by_doc_id(
        remove_repeated_lines(documents(huge, rows)).toArrow()
    ) == sort_by_doc_id(expected)


def test_handles_large_document_with_many_duplicate_spans(spark):
    text = "\n".join(f"a\nb\nc\n{i}\n{i}!" for i in range(20_000))
    row = remove_repeated_lines(documents(spark, [(1, text)])).first()
    assert (row.n_lines, row.n_removed, len(row.removed)) == (
        100_000,
        3 * 19_999,
        19_999,
    )
    assert row.text == "a\nb\nc\n" + text.replace("a\nb\nc\n", "")


def test_deduplication_preserves_columns_and_drops_fully_duplicated_documents(spark):
    docs_df = documents(
        spark, [(1, "a\nb"), (2, "a\nb\n\n"), (3, "a\nb\nc"), (4, ""), (5, None)]
    )
    result_df = deduplicate_document_lines(docs_df, window=2)
    assert result_df.columns == docs_df.columns
    assert_same_rows(
        result_df.select("doc_id", "text"), [(1, "a\nb"), (3, "c"), (4, ""), (5, None)]
    )


def test_keeps_one_occurrence_across_documents_with_same_id(spark):
    result_df = remove_repeated_lines(
        documents(spark, [(1, "a\nb\nc\nx"), (1, "a\nb\nc\ny")])
    )
    assert sorted(row.n_removed for row in result_df.collect()) == [0, 3]


def test_empty_input(spark):
    assert remove_repeated_lines(documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark):
    expected = run_duckdb_query(
        queries_sql.DEDUPLICATED_LINES_SQL, documents=given("documents", "sf0.01")
    )
    assert sort_by_doc_id(
        queries.deduplicate_lines(spark, get_test_data_dir("sf0.01")).toArrow()
    ) == sort_by_doc_id(expected)
