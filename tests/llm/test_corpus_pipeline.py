from __future__ import annotations

import base64
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tastegrid.sources.tables import write_table
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    documents,
    given,
    make_edge_case_rows,
    generate_text,
)
from tests.support import create_arrow_table


def lines(seed: int, lang: str = "en") -> str:
    return "\n".join(generate_text(10 * seed + line, 25, lang) for line in range(4))


def test_each_stage_handles_injected_and_edge_case_rows(spark, tmp_path):
    clean_rows = [
        (doc_id, lines(doc_id, lang), lang, "abcccc"[doc_id % 6])
        for doc_id, lang in enumerate(["en", "de", "fr"] * 12)
    ]
    injected_rows = [
        (49, random.Random(0).randbytes(400).hex(), None, "a"),
        (50, generate_text(0, 50, "ru"), None, "a"),
        (51, clean_rows[0][1], "en", "a"),
        (52, f"{clean_rows[3][1]}\nthe one line that is new", "en", "a"),
        (53, generate_text(5300, 3000), "en", "a"),
        (54, generate_text(5300, 3000) + " and more", "en", "b"),
    ]
    docs = documents(spark, [*clean_rows, *injected_rows, *make_edge_case_rows(1000)])
    input_dtypes, results = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = write_table(stage(spark, docs, str(tmp_path)), str(tmp_path / name))
        results.append(docs.collect())
    lang_filtered, passage_deduped, near_deduped, mixed, encoded = (
        Counter(row.doc_id for row in rows) for rows in results
    )

    assert lang_filtered == Counter(
        [*range(36), 51, 52, 53, 54, 1000, 1000, 1005, 1006, 1006, None]
    )
    assert lang_filtered - passage_deduped == Counter([51])
    texts = {row.doc_id: (row.text, row.n_chars) for row in results[1]}
    assert texts[52] == ("the one line that is new", 24) and all(
        texts[row[0]][0] == row[1] for row in clean_rows
    )
    assert passage_deduped - near_deduped == Counter([54, 1000])
    # Every source is fully upsampled 2x except the one containing the very long text.
    assert mixed == near_deduped + near_deduped - Counter([1005])
    assert encoded == mixed
    assert all(
        row.round_trips and row.n_tokens == len(row.ids) > 0 for row in results[4]
    )


def get_retained_doc_ids(spark, rows: list[tuple]) -> set[int]:
    return {
        row.doc_id
        for row in corpus_pipeline.keep_known_languages(
            spark, documents(spark, rows), ""
        ).collect()
    }


def load_labelled_rows() -> list[tuple]:
    return [
        (row["doc_id"], row["text"], row["lang"])
        for row in given("documents", "sf0.01").to_pylist()
    ]


def test_language_filter_drops_base64_and_keeps_short_clean_documents(spark):
    rows = load_labelled_rows()
    short_rows = [
        (-10 - i, " ".join(row[1].split()[: 1 + i % 10]))
        for i, row in enumerate(rows[:100])
    ]
    # Synthetic test data: base64-encoded random bytes with no meaningful content.
    base64_rows = [
        (-size, base64.b64encode(random.Random(0).randbytes(size)).decode())
        for size in (1000, 10_000)
    ]
    assert get_retained_doc_ids(spark, rows + short_rows + base64_rows) == {
        row[0] for row in rows + short_rows
    }


def test_language_filter_drops_unseen_language_in_same_script(spark):
    rows = load_labelled_rows()
    for unseen_lang in sorted({row[2] for row in rows}):
        unseen_ids = {doc_id for doc_id, _, lang in rows if lang == unseen_lang}
        retained_ids = get_retained_doc_ids(
            spark,
            [
                (doc_id, text, None if doc_id in unseen_ids else lang)
                for doc_id, text, lang in rows
            ],
        )
        assert retained_ids >= {row[0] for row in rows} - unseen_ids
        assert len(retained_ids & unseen_ids) < 0.1 * len(unseen_ids)


@pytest.mark.parametrize(
    "stage, expected",
    [
        (
            corpus_pipeline.remove_repeated_passages,
            [0, 0, 1, 2, 3, 4, 5, 6, 6, None, None],
        ),
        (corpus_pipeline.remove_near_duplicates, [0, 1, 4, 5, 6, 6, None]),
        (corpus_pipeline.encode_tokens, [0, 0, 1, 2, 3, 4, 5, 6, 6, None, None]),
    ],
)
def test_downstream_stages_handle_unfiltered_edge_case_rows(spark, stage, expected):
    assert Counter(
        row.doc_id
        for row in stage(spark, documents(spark, make_edge_case_rows(0)), "").collect()
    ) == Counter(expected)


def test_mix_sources_upsamples_edge_case_rows_from_small_sources(spark):
    mixed_df = corpus_pipeline.mix_sources(
        spark, documents(spark, make_edge_case_rows(0)), ""
    )
    assert Counter(
        row.doc_id for row in mixed_df.collect() if row.source != "odd"
    ) == Counter([3, 4, 6, 6, None] * 2)


def test_pipeline_handles_empty_table(spark, tmp_path):
    pq.write_table(
        create_arrow_table([], DOCUMENTS_SCHEMA), tmp_path / "documents.parquet"
    )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result.columns == ["doc_id", "lang", "source", "ids", "n_tokens", "round_trips"]
        and result.isEmpty()
    )
