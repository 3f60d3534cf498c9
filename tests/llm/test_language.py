from __future__ import annotations

import zlib
from collections import Counter

import pytest

from tastegrid.llm import queries
from tastegrid.llm.language import LanguageProfiles
from tests.llm.support import documents, given, make_edge_case_rows, generate_text
from tests.support import assert_same_rows, get_test_data_dir, rows_of

LABELLED_ROWS = [
    (doc_id, generate_text(doc_id, 80, lang), lang)
    for doc_id, lang in enumerate(["en", "de", "fr"] * 10)
]


def profile(text: str, size: int) -> list[str]:
    words = "".join(
        character if character.isalpha() else " " for character in text.lower()
    ).split()
    padded = [f" {word} " for word in words]
    ngram_counts = Counter(
        word[start : start + n]
        for word in padded
        for n in (1, 2, 3)
        for start in range(len(word) + 1 - n)
    )
    del ngram_counts[" "]
    return sorted(
        ngram_counts, key=lambda ngram: (-ngram_counts[ngram], len(ngram), ngram)
    )[:size]


@pytest.fixture(scope="module")
def profiles(spark):
    return LanguageProfiles.fit(documents(spark, LABELLED_ROWS))


def test_distances_match_brute_force_on_edge_case_rows(spark):
    rows = LABELLED_ROWS + make_edge_case_rows(100)
    texts = {
        lang: " ".join(row[1] or "" for row in rows if row[2] == lang)
        for lang in ("de", "en", "fr")
    }
    reference_profiles = {lang: profile(text, 120) for lang, text in texts.items()}

    def predict_language(text: str | None) -> tuple[str, float]:
        ngrams = profile(text or "", 50)
        if not ngrams:
            return "und", 0.0
        distance, lang = min(
            (
                sum(
                    abs(ranked.index(ngram) - rank) if ngram in ranked else 120
                    for rank, ngram in enumerate(ngrams)
                ),
                lang,
            )
            for lang, ranked in reference_profiles.items()
        )
        return lang, 1 - distance / (120 * len(ngrams))

    docs = documents(spark, rows)
    actual = LanguageProfiles.fit(docs, size=120).identify(docs, text_grams=50)
    assert_same_rows(actual, [(row[0], *predict_language(row[1])) for row in rows])


def test_identify_uses_full_text_not_just_prefix(spark, profiles):
    docs = documents(
        spark,
        [(1, f"{generate_text(1, 3000, 'de')} {generate_text(2, 40_000, 'fr')}", "de")],
    )
    assert profiles.identify(docs).first().lang_pred == "fr"


def test_filter_drops_only_unidentified_texts(spark, profiles):
    valid_rows = [
        (1, generate_text(51, 40, "de"), None),
        (2, "on", "fr"),
        (2, "on", "fr"),
        (None, generate_text(52, 5), "en"),
    ]
    docs = documents(
        spark,
        [
            *valid_rows,
            (3, generate_text(53, 40, "ru"), "en"),
            (4, "42!", "en"),
            (5, "", "en"),
            (6, None, "en"),
        ],
    )
    filtered_df = profiles.keep_identified(docs)
    assert filtered_df.columns == docs.columns
    assert_same_rows(filtered_df, documents(spark, valid_rows))


def test_breaks_ties_alphabetically_by_language(spark):
    docs = documents(spark, [(1, "same words", "b"), (2, "same words", "a")])
    assert {
        row.lang_pred for row in LanguageProfiles.fit(docs).identify(docs).collect()
    } == {"a"}


def test_empty_training_set_predicts_undetermined(spark, profiles):
    empty_df = documents(spark, [])
    assert rows_of(
        LanguageProfiles.fit(empty_df).identify(documents(spark, [(1, "words")]))
    ) == [(1, "und", 0.0)]
    assert profiles.identify(empty_df).isEmpty()


def test_rejects_profiles_exceeding_broadcast_limit(huge):
    with pytest.raises(ValueError, match="too large"):
        LanguageProfiles.fit(documents(huge, LABELLED_ROWS))


def test_query_is_accurate_on_held_out_documents(spark):
    labels = {
        row["doc_id"]: row["lang"] for row in given("documents", "sf0.01").to_pylist()
    }
    rows = queries.identify_languages(spark, get_test_data_dir("sf0.01")).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in labels
    }
    assert all(0 <= row.score <= 1 for row in rows)
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) > 0.97 * len(is_correct)
