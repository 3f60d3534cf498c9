from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import expr

from tastegrid.llm import pigeonhole, queries
from tastegrid.llm.cells import copartition_by_cell
from tastegrid.llm.components import EDGE_SCHEMA, connected_components
from tastegrid.llm.simhash import drop_near_duplicates, near_duplicates
from tests.llm.support import (
    documents,
    given,
    make_edge_case_rows,
    generate_text,
    tokenize_words,
)
from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    create_df,
    get_test_data_dir,
    new_session,
    rows_of,
)


def reference_simhash(text: str | None) -> int:
    words = tokenize_words(text)
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def find_connected_components(
    fingerprints: list[int], max_distance: int
) -> list[set[int]]:
    """Return, for each fingerprint, the indices of all fingerprints in its connected component."""
    components = [{index} for index in range(len(fingerprints))]
    for left, right in itertools.combinations(range(len(fingerprints)), 2):
        if (
            fingerprints[left] ^ fingerprints[right]
        ).bit_count() <= max_distance and right not in components[left]:
            merged = components[left] | components[right]
            for index in merged:
                components[index] = merged
    return components


def make_near_duplicate_rows() -> list[tuple]:
    original = generate_text(0, 3000)
    duplicates = [
        (10, original),
        (5, original.upper()),
        (11, original.replace(" ", " \n")),
        (12, f"{original} one more"),
    ]
    return [
        *duplicates,
        (20, "two words"),
        (21, "Two\twords"),
        (22, "words"),
        (23, generate_text(1, 200)),
        *make_edge_case_rows(100),
    ]


def test_components_match_brute_force_on_edge_case_rows(huge):
    rows = make_near_duplicate_rows()
    fingerprints = [reference_simhash(row[1]) for row in rows]
    expected = [
        (
            row[0],
            signed(fingerprint),
            min({rows[index][0] for index in component} - {None}, default=None),
            len(component),
        )
        for row, fingerprint, component in zip(
            rows, fingerprints, find_connected_components(fingerprints, 3)
        )
    ]
    assert [row[2] for row in expected[:4]] == [5] * 4
    assert_same_rows(near_duplicates(documents(huge, rows)), expected)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = documents(spark, make_near_duplicate_rows())
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert [row[0] for row in rows_of(deduped_df)] == [
        None,
        5,
        20,
        22,
        23,
        100,
        101,
        104,
        105,
        106,
        106,
    ]


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark):
    rows = given("documents").to_pylist()
    fingerprints = [reference_simhash(row["text"]) for row in rows]
    expected = [
        (
            row["doc_id"],
            f"{fingerprint:016x}",
            min(rows[index]["doc_id"] for index in component),
            len(component),
        )
        for row, fingerprint, component in zip(
            rows, fingerprints, find_connected_components(fingerprints, 3)
        )
    ]
    assert_same_rows(
        queries.group_near_duplicates(spark, get_test_data_dir("sf0.001")), expected
    )


@pytest.mark.parametrize(
    "n_parts, distance", [(2, 3), (3, 2), (4, 3), (None, 0), (None, 6)]
)
def test_hamming_edges_preserve_connectivity_with_skewed_buckets(
    huge, n_parts, distance
):
    rng = random.Random(distance)
    fingerprints = [rng.getrandbits(64) for _ in range(100)]
    fingerprints += [fingerprints[0] ^ rng.getrandbits(20) for _ in range(400)]
    for _ in range(400):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 7)))
        )
    fingerprints = list(set(fingerprints))
    fingerprints_df = create_df(
        huge, [(signed(value),) for value in fingerprints], "fingerprint long"
    )
    edges = pigeonhole.find_hamming_edges(
        fingerprints_df, len(fingerprints), distance, n_parts
    ).toArrow()
    nodes, roots = pigeonhole.contract_to_stars(
        edges["node"].to_numpy(), edges["root"].to_numpy()
    )
    expected_roots = [
        min(signed(fingerprints[i]) for i in component)
        for component in find_connected_components(fingerprints, distance)
    ]
    assert dict(zip(nodes, roots)) == {
        node: root
        for node, root in zip(map(signed, fingerprints), expected_roots)
        if node != root
    }


def test_threshold_allocation_minimises_cost_without_false_negatives():
    costs = np.random.default_rng(0).exponential(size=(3, 6, 50)).cumsum(axis=1)
    valid_allocations = [
        allocation
        for allocation in itertools.product(range(-1, 5), repeat=3)
        if sum(allocation) == 4 - 3 + 1
    ]
    for index, thresholds in enumerate(pigeonhole.allocate_thresholds(costs).T):
        assert tuple(thresholds) == min(
            valid_allocations,
            key=lambda allocation: costs[range(3), np.add(allocation, 1), index].sum(),
        )


def test_correlated_bits_are_grouped_into_same_part():
    rng = np.random.default_rng(0)
    bits = (
        np.tile(rng.random((2000, 4)) < 0.5, 16) ^ (rng.random((2000, 64)) < 0.1)
    ).astype(float)
    parts = pigeonhole.group_correlated_bits(bits.T @ bits / len(bits), 4)
    assert sorted(map(sorted, parts)) == [
        list(range(start, 64, 4)) for start in range(4)
    ]


def test_hamming_distance_counts_match_brute_force():
    histogram = np.random.default_rng(0).integers(0, 9, 32)
    distances = np.bitwise_count(np.arange(32)[:, None] ^ np.arange(32))
    assert np.array_equal(
        pigeonhole.count_by_hamming_distance(histogram, 3),
        [(distances == d) @ histogram for d in range(4)],
    )


def test_part_count_decreases_with_table_size():
    assert [
        pigeonhole.choose_part_count(n, 3) for n in (10**5, 10**8, 10**10)
    ] == [4, 3, 2]


def test_skewed_bucket_is_split_into_cells_covering_each_pair_once(huge):
    df = huge.range(900).select("id", expr("if(id < 600, 0, id DIV 2) AS bucket"))
    rows = copartition_by_cell(df, df, "id").collect()
    assert max(Counter(row.cell for row in rows).values()) < 300
    pair_counts = Counter()
    for _, cell_rows in itertools.groupby(rows, lambda row: row.cell):
        cell_rows = list(cell_rows)
        pair_counts.update(
            itertools.product(
                *(
                    [row.id for row in cell_rows if row.is_probe == side]
                    for side in (False, True)
                )
            )
        )
    assert len(pair_counts) == pair_counts.total() == 600**2 + 150 * 4


def test_connected_components_of_long_chain_and_large_star_with_small_batches(spark):
    session = new_session(
        spark, {**LARGE_SCALE_CONF, "spark.sql.execution.arrow.maxRecordsPerBatch": 40}
    )
    chain = random.Random(0).sample(range(-200, 200), 400)
    edges = [
        *itertools.pairwise(chain),
        *((5000, leaf) for leaf in range(1000, 1400)),
        (9001, 9000),
        (9001, 9000),
    ]
    components_df = connected_components(
        create_df(session, [(max(edge), min(edge)) for edge in edges], EDGE_SCHEMA)
    )
    expected = [(node, -200) for node in range(-199, 200)] + [
        (node, 1000) for node in [*range(1001, 1400), 5000]
    ]
    assert rows_of(components_df) == [*expected, (9001, 9000)]
