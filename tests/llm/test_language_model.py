from __future__ import annotations

import math
import random
import time
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from tastegrid.llm import queries
from tastegrid.llm.class_tree import ClassTree
from tastegrid.llm.language_model import LanguageModel, Vocabulary
from tastegrid.llm.maxent import (
    HISTORY_LENGTH,
    START_SYMBOL,
    SYMBOL_DTYPE,
    MaxEnt,
    MaxEntSettings,
)
from tests.llm.support import (
    documents,
    given,
    make_edge_case_rows,
    generate_text,
    tokenize_words,
)
from tests.support import assert_same_rows, get_test_data_dir, rows_of

SMALL_SETTINGS = MaxEntSettings(width=8, hash_bits=12, merges=2, shard_tokens=2000)


def compute_unigram_scores(
    train_texts: list[str | None], texts: list[str | None]
) -> list[tuple[int, int, float]]:
    counts = Counter(
        token for text in train_texts for token in [*tokenize_words(text), None]
    )
    total = counts.total() + 0.1 * (len(counts) + 1)
    counts_per_text = [
        [counts[token] for token in [*tokenize_words(text), None]] for text in texts
    ]
    return [
        (
            len(freqs),
            sum(map(bool, freqs)),
            sum(math.log10((n + 0.1) / total) for n in freqs),
        )
        for freqs in counts_per_text
    ]


def generate_long_range_text(seed: int, matched: bool = True) -> str:
    """Generate synthetic sentences whose last word depends only on the word three positions earlier."""
    rng = random.Random(seed)
    numbers = [rng.randrange(6) for _ in range(20)]
    return " ".join(
        f"open{n} {rng.choice('abc')} {rng.choice('xyz')} shut{(n + 1 - matched) % 6}"
        for n in numbers
    )


def test_counts_match_brute_force_on_edge_case_rows_with_vocabulary_join(huge):
    train_rows = [
        (doc_id, generate_text(doc_id, 60)) for doc_id in range(30)
    ] + make_edge_case_rows(100)
    rows = [
        *train_rows,
        (200, "Unseen ŵords " + "x" * 500),
        (201, generate_text(201, 50, "de")),
    ]
    scores = LanguageModel.fit(
        documents(huge, train_rows), SMALL_SETTINGS, n_common=0
    ).score(documents(huge, rows))
    expected = compute_unigram_scores(
        [row[1] for row in train_rows], [row[1] for row in rows]
    )
    actual = rows_of(scores)
    assert_same_rows(
        [row[:4] for row in actual],
        [(row[0], *stats) for row, stats in zip(rows, expected)],
    )
    assert all(-math.inf < row[4] < 0 for row in actual)


def test_learns_skip_gram_features_regardless_of_partitioning(spark, huge):
    train_rows = [(doc_id, generate_long_range_text(doc_id)) for doc_id in range(200)]
    model = LanguageModel.fit(
        documents(spark, train_rows, partitions=1), SMALL_SETTINGS
    )
    repartitioned_model = LanguageModel.fit(
        documents(huge, train_rows[::-1], partitions=5), SMALL_SETTINGS
    )
    assert np.allclose(model.weights, repartitioned_model.weights, atol=1e-5)
    fluent, corrupted = sorted(
        model.score(
            documents(
                spark,
                [
                    (1, generate_long_range_text(999)),
                    (2, generate_long_range_text(999, False)),
                ],
            )
        ).collect()
    )
    assert fluent.score > 0.6 * fluent.base_score
    assert fluent.score > corrupted.score + 10


def test_distinguishes_rare_words_with_shared_prefix_in_skewed_corpus(spark):
    # Synthetic vocabulary: the rare words share a prefix, and each is always followed by its paired word.
    frequent_words = [
        first + second
        for first in "abcdefghijklmnopqrst"
        for second in "abcdefghijklmnopqrst"
    ]
    pairs = [f"слово{n} следом{n}" for n in range(200)]
    texts = [
        " ".join(random.Random(n).sample(terms, len(terms)))
        for n, terms in enumerate([frequent_words] * 60 + [pairs] * 30)
    ]
    model = LanguageModel.fit(documents(spark, enumerate(texts)), n_common=100)
    mismatched_pairs = [f"слово{n} следом{(n + 77) % 200}" for n in range(200)]
    fluent, corrupted = sorted(
        model.score(
            documents(spark, [(1, " ".join(pairs)), (2, " ".join(mismatched_pairs))])
        ).collect()
    )
    assert fluent.base_score == pytest.approx(corrupted.base_score)
    assert fluent.score > corrupted.score + 100


def test_softmax_assigns_distinct_probability_to_each_symbol_in_long_runs():
    masses = np.array([900, 40, 7, 2, 1, 0.1])
    run_lengths = np.array([1, 3, 16, 85, 1234, 1])
    tree = ClassTree(masses, run_lengths, width=4)
    symbol_masses = masses.repeat(run_lengths)
    sequences = np.array(
        [
            [*[START_SYMBOL] * HISTORY_LENGTH, symbol]
            for symbol in range(len(symbol_masses))
        ],
        SYMBOL_DTYPE,
    ).ravel()
    weights = np.random.default_rng(0).normal(size=(256, 4)).astype(np.float32)
    assert 10 ** MaxEnt(tree, 0 * weights).log10_probabilities(
        sequences
    ) == pytest.approx(symbol_masses / symbol_masses.sum(), rel=1e-5)
    probabilities = 10 ** MaxEnt(tree, weights).log10_probabilities(sequences)
    assert probabilities.sum() == pytest.approx(1, abs=1e-5) and len(
        set(probabilities)
    ) == len(symbol_masses)


def test_hash_table_grows_with_corpus_up_to_broadcast_limit():
    assert [MaxEntSettings().n_rows(n, 64 << 20) for n in (0, 200_000, 10**9)] == [
        1 << 16,
        1 << 18,
        1 << 20,
    ]
    assert MaxEntSettings().n_rows(10**9, 1 << 30) == 1 << 24


def test_scores_are_independent_of_broadcast_vocabulary_size(spark):
    docs = documents(
        spark, [(doc_id, generate_text(doc_id, 60)) for doc_id in range(30)]
    )
    join_scores, broadcast_scores = (
        LanguageModel.fit(docs, SMALL_SETTINGS, n_common).score(docs)
        for n_common in (0, 10_000)
    )
    assert_same_rows(join_scores, broadcast_scores, tolerance=1e-6)


def test_next_symbol_probabilities_sum_to_one():
    rng = np.random.default_rng(0)
    model = MaxEnt(rng.random(36), rng.normal(size=(256, 6)).astype(np.float32))
    sequences = np.array(
        [
            [*[START_SYMBOL] * HISTORY_LENGTH, 7, 30, next_symbol]
            for next_symbol in range(36)
        ],
        SYMBOL_DTYPE,
    )
    assert (
        10 ** model.log10_probabilities(sequences.ravel())[2::3]
    ).sum() == pytest.approx(1, abs=1e-5)


def test_training_on_one_repeated_symbol_does_not_diverge():
    model = MaxEnt(np.ones(16), np.zeros((256, 4), np.float32))
    sequence = np.array([*[START_SYMBOL] * HISTORY_LENGTH, *[5] * 50_000], SYMBOL_DTYPE)
    model.learn(sequence, learning_rate=1.0)
    assert (
        model.log10_probabilities(sequence).mean() > -0.1
        and np.abs(model.weights).max() < 5
    )


def test_empty_tables(spark):
    empty_df = documents(spark, [])
    model = LanguageModel.fit(empty_df, SMALL_SETTINGS)
    assert model.score(empty_df).isEmpty()
    assert_same_rows(
        model.score(documents(spark, [(1, "two words")])), [(1, 3, 0, 0.0, 0.0, 1.0)]
    )


def test_query_outperforms_unigram_baseline_on_held_out_documents(spark):
    texts = {row["doc_id"]: row["text"] for row in given("documents").to_pylist()}
    train_texts = [
        text for doc_id, text in texts.items() if zlib.crc32(b"%d" % doc_id) % 10
    ]
    n_train_tokens = sum(len(tokenize_words(text)) + 1 for text in train_texts)
    rows = queries.score_documents(spark, get_test_data_dir("sf0.001")).collect()
    expected = [
        (
            doc_id,
            zlib.crc32(b"%d" % doc_id) % 10 == 0,
            n_tokens,
            n_known,
            n_train_tokens,
            base_score,
        )
        for doc_id, (n_tokens, n_known, base_score) in zip(
            texts, compute_unigram_scores(train_texts, list(texts.values()))
        )
    ]
    assert_same_rows([row[:6] for row in rows], expected)
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_encoding_and_training_clean_up_shuffle_files(spark):
    def list_shuffle_files():
        local_dirs = (
            spark.sparkContext._jsc.sc()
            .env()
            .blockManager()
            .diskBlockManager()
            .localDirsString()
        )
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    def find_leaked_files():
        deadline = time.monotonic() + 5
        while list_shuffle_files() - initial_files and time.monotonic() < deadline:
            time.sleep(0.1)
        return list_shuffle_files() - initial_files

    docs = documents(
        spark, [(doc_id, generate_text(doc_id, 60)) for doc_id in range(30)]
    )
    vocabulary = Vocabulary.count(docs, n_common=0)
    initial_files = list_shuffle_files()
    with vocabulary.encoded(docs) as encoded_texts:
        assert not find_leaked_files()
        LanguageModel.fit_encoded(vocabulary, encoded_texts, SMALL_SETTINGS)
        assert not find_leaked_files()
