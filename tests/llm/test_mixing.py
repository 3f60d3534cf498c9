from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict

from tastegrid.llm import queries
from tastegrid.llm.mixing import DataMixture, round_robin_weights, weights_by_source
from tests.llm.support import documents, given, make_edge_case_rows, tokenize_words
from tests.support import assert_same_rows, get_test_data_dir, rows_of


def compute_expected_targets(sizes: Counter, budget: float) -> dict:
    """Return each source's target word count, using round-robin weights 5, 2, 1.

    Sources are capped at two epochs, and the excess is redistributed until no source exceeds its cap.
    """
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)),
            itertools.cycle([5, 2, 1]),
        )
    )
    capped = {}
    while True:
        remaining_budget, remaining_weight = budget * sizes.total() - sum(
            capped.values()
        ), sum(weights.values())
        shares = {
            source: remaining_budget * weight / remaining_weight
            for source, weight in weights.items()
        }
        over_cap = {
            source: 2.0 * sizes[source]
            for source in shares
            if shares[source] > 2 * sizes[source]
        }
        if not over_cap:
            return capped | shares
        capped, weights = capped | over_cap, {
            source: weights[source] for source in weights.keys() - over_cap.keys()
        }


def assert_near_targets(decisions: list, rows: list[tuple], budget: float) -> None:
    """Assert that each source's sampled word count is within half its largest document of the target.

    `rows` holds the input documents as `(doc_id, text, source)` tuples.
    """
    sizes = Counter()
    sampled_words = Counter()
    max_doc_size = Counter()
    for _, text, source in rows:
        sizes[source] += len(tokenize_words(text))
    targets = compute_expected_targets(sizes, budget)
    expected = [
        (doc_id, len(tokenize_words(text)), sizes[source], targets[source])
        for doc_id, text, source in rows
    ]
    assert_same_rows([row[:4] for row in decisions], expected)
    for row in decisions:
        assert row.taken == row.copies * row.size and 0 <= row.copies <= 2
        sampled_words[row.source] += row.taken
        max_doc_size[row.source] = max(max_doc_size[row.source], row.size)
    assert all(
        abs(sampled_words[source] - targets[source]) <= max_doc_size[source] / 2 + 1e-6
        for source in sizes
    )


def test_thresholds_match_full_sort_and_samples_are_nested_with_skewed_source(huge):
    rng = random.Random(0)
    rows = [
        (
            doc_id,
            "w " * rng.randrange(30),
            None,
            rng.choice(["hot"] * 5 + ["a", "é", None]),
        )
        for doc_id in range(6000)
    ]
    mixture = DataMixture.plan(
        documents(huge, rows),
        round_robin_weights(5, 2, 1),
        [0.2, 0.9, 1.5],
        max_repeats=2,
    )
    sample_keys = dict(mixture.sizes.select("doc_id", "draw").collect())
    groups = defaultdict(list)
    decisions = sorted(
        mixture.decisions().collect(),
        key=lambda row: (sample_keys[row.doc_id], row.budget),
    )
    for row in decisions:
        groups[row.source, row.budget].append(row)
    for group in groups.values():
        prefix_sums = itertools.accumulate((row.size for row in group * 2), initial=0)
        target = group[0].target
        assert sum(row.taken for row in group) == min(
            prefix_sums, key=lambda n_words: (abs(n_words - target), -n_words)
        )
        assert all(
            first.copies >= second.copies for first, second in itertools.pairwise(group)
        )
    assert all(
        a.copies <= b.copies
        for a, b in itertools.pairwise(decisions)
        if a.doc_id == b.doc_id
    )
    for budget in mixture.budgets:
        budget_decisions = [row for row in decisions if row.budget == budget]
        assert_near_targets(
            budget_decisions,
            [(doc_id, text, source) for doc_id, text, _, source in rows],
            budget,
        )


def test_edge_case_rows_are_sampled_deterministically(spark):
    rows = [
        *make_edge_case_rows(0),
        (50, None, None, "wordless"),
        (51, "a b", None, "￿"),
        (52, "a b", None, "😀"),
    ]
    first_run, second_run = (
        queries.build_default_mixture(documents(spark, rows, n)).decisions().collect()
        for n in (1, 4)
    )
    assert_near_targets(
        first_run, [(doc_id, text, source) for doc_id, text, _, source in rows], 1.5
    )
    assert rows_of(first_run) == rows_of(second_run)


def test_take_upsamples_rows_and_preserves_columns(spark):
    docs_df = documents(
        spark,
        [
            (doc_id, "a b", None, ["big", "big", "big", None, "unwanted"][doc_id % 5])
            for doc_id in range(50)
        ],
    )
    mixture = DataMixture.plan(
        docs_df, weights_by_source({"big": 1, None: 1}), [0.8, 10], max_repeats=2
    )
    assert mixture.take(docs_df, 0.8).columns == docs_df.columns
    assert Counter(row.source for row in mixture.take(docs_df, 0.8).collect()) == {
        "big": 20,
        None: 20,
    }
    assert Counter(row.source for row in mixture.take(docs_df, 10).collect()) == {
        "big": 60,
        None: 20,
    }


def test_empty_input(spark):
    assert queries.build_default_mixture(documents(spark, [])).decisions().isEmpty()


def test_query_meets_targets_within_tolerance(spark):
    rows = rows_of(given("documents", "sf0.01").select(["doc_id", "text", "source"]))
    assert_near_targets(
        queries.mix_sources(spark, get_test_data_dir("sf0.01")).collect(), rows, 1.5
    )
