from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

from tastegrid.llm.queries import load_default_tokenizer
from tastegrid.llm.token_rollup import (
    TokenRollup,
    count_tokens,
    delete_deltas,
    insert_deltas,
    update_deltas,
)
from tastegrid.sources import files
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    add_conflicting_columns,
    tokenize_words,
)
from tests.support import assert_same_rows, create_df


@pytest.fixture
def counts(spark):
    return lambda *rows: add_conflicting_columns(
        create_df(
            spark, rows, "source string, lang string, tokenizer string, n_tokens long"
        )
    )


def test_token_counts_match_reference_tokenizer_on_edge_case_rows(spark):
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    tokenizer, expected = load_default_tokenizer(), []
    for doc_id, text, lang, source in make_edge_case_rows(0):
        expected.append((doc_id, source, lang, "words", len(tokenize_words(text))))
        expected.append(
            (
                doc_id,
                source,
                lang,
                tokenizer.version,
                len(reference_tokenizer.encode(text or "")),
            )
        )
    assert_same_rows(
        count_tokens(documents(spark, make_edge_case_rows(0)), tokenizer), expected
    )


def test_insert_delete_and_update_commits_are_idempotent(spark, tmp_path, counts):
    web_row = ("web", "en", "v1", 10)
    book_row = ("books", "de", "v1", 7)
    batches = [
        insert_deltas(
            counts(
                web_row,
                web_row,
                book_row,
                (None, None, "v1", 3),
                (None, None, "v1", None),
            )
        ),
        delete_deltas(counts(book_row)).union(
            update_deltas(counts(web_row), counts(("web", "en", "v1", 12)))
        ),
        update_deltas(counts(web_row), counts(("web", "fr", "v2", 9))),
    ]
    committed = [
        TokenRollup(spark, str(tmp_path)).commit(batch_id, batches[batch_id])
        for batch_id in (0, 0, 1, 2, 1, 0)
    ]
    assert committed == [True, False, True, True, False, False]
    expected = [
        (None, None, "v1", 2, 3),
        ("web", "en", "v1", 1, 12),
        ("web", "fr", "v2", 1, 9),
    ]
    assert_same_rows(TokenRollup(spark, str(tmp_path)).totals(), expected)


def test_interrupted_or_rejected_commit_leaves_totals_unchanged(
    spark, tmp_path, counts, monkeypatch
):
    def raise_connection_error(*_):
        raise ConnectionError

    rollup = TokenRollup(spark, str(tmp_path))
    counts_df = counts(("web", "en", "v1", 10))
    rollup.commit("first", insert_deltas(counts_df))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(files, "mark_complete", raise_connection_error)
        rollup.commit("second", insert_deltas(counts_df))
    with pytest.raises(ValueError, match="never inserted"):
        rollup.commit("second", delete_deltas(counts_df.union(counts_df)))
    assert_same_rows(rollup.totals(), [("web", "en", "v1", 1, 10)])
    assert rollup.commit("second", insert_deltas(counts_df))
    assert_same_rows(rollup.totals(), [("web", "en", "v1", 2, 20)])


def test_empty_batch(spark, tmp_path):
    rollup = TokenRollup(spark, str(tmp_path))
    empty_deltas_df = insert_deltas(count_tokens(documents(spark, [])))
    assert rollup.commit(0, empty_deltas_df) and not rollup.commit(0, empty_deltas_df)
    assert rollup.totals().isEmpty()
