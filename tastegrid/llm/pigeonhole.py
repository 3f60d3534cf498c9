"""Exact Hamming-distance search over 64-bit fingerprints using the generalised pigeonhole principle.

Split the bits into parts and give part i a threshold t_i >= -1, such that the (t_i + 1) sum to the maximum distance
plus 1. Two fingerprints within that distance then differ in at most t_i bits of some part i. Thresholds are chosen
per fingerprint to avoid the parts where it has many false positives (Qin et al., "GPH: Similarity Search in Hamming
Space", ICDE 2018). Statistics affect only the cost; any valid allocation finds all matches.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import posexplode

from tastegrid.functions.arrow import (
    list_column,
    column_to_matrix,
    find_run_starts,
    vector,
)
from tastegrid.llm.batches import (
    Batches,
    map_batches,
    concat_ranges,
    align_batches_to_groups,
)
from tastegrid.llm.cells import copartition_by_cell
from tastegrid.llm.components import EDGE_SCHEMA, contract_to_stars
from tastegrid.settings import require

FINGERPRINT_BITS = 64

# Shuffling one probe takes about as long as verifying this many candidates.
_PROBE_COST = 50
# Histograms are built per segment of this many bits, so their size doesn't depend on the corpus.
_SEGMENT_BITS = 16
_SEGMENT_MASK = (1 << _SEGMENT_BITS) - 1
_PAIR_BATCH_SIZE = 1 << 20


def find_hamming_edges(
    fingerprints: DataFrame,
    n_fingerprints: int,
    max_distance: int,
    n_parts: int | None = None,
) -> DataFrame:
    """Return edges with the same connected components as all pairs within `max_distance` bits, without listing them.

    The result has `EDGE_SCHEMA`. `fingerprints` must have `n_fingerprints` distinct values in its `fingerprint` column.
    Unless `n_parts` is given, larger inputs use fewer, wider parts, which need more probes but keep the buckets small.
    """
    require(0 <= max_distance < FINGERPRINT_BITS, "max_distance must be from 0 to 63")
    n_parts = n_parts or choose_part_count(n_fingerprints, max_distance)
    require(2 <= n_parts <= FINGERPRINT_BITS, "n_parts must be from 2 to 64")
    parts = group_correlated_bits(
        _count_bit_cooccurrences(fingerprints) / max(1, n_fingerprints), n_parts
    )
    widths = [len(part) for part in parts]
    keyed = fingerprints.selectExpr(
        "fingerprint", f"array({', '.join(map(_key_sql, parts))}) AS keys"
    )
    histograms = fingerprints.sparkSession.sparkContext.broadcast(
        _compute_segment_histograms(keyed, widths)
    )

    def generate_probes(batches: Batches) -> Batches:
        distance_counts = [
            [count_by_hamming_distance(histogram, max_distance) for histogram in part]
            for part in histograms.value
        ]
        for batch in filter(len, batches):
            keys = column_to_matrix(batch, "keys").T
            costs = [
                _estimate_search_costs(*part, n_fingerprints)
                for part in zip(keys, widths, distance_counts)
            ]
            for part, thresholds in enumerate(allocate_thresholds(costs)):
                for threshold in np.unique(thresholds[thresholds >= 0]):
                    selected = thresholds == threshold
                    flip_masks = _bit_flip_masks(widths[part], threshold)
                    buckets = (
                        keys[part, selected, None] ^ flip_masks
                    ) * FINGERPRINT_BITS + part
                    probe_fingerprints = vector(batch, "fingerprint")[selected].repeat(
                        len(flip_masks)
                    )
                    yield pa.record_batch(
                        {"fingerprint": probe_fingerprints, "bucket": buckets.ravel()}
                    )

    members = keyed.selectExpr(
        "fingerprint",
        f"explode(transform(keys, (key, part) -> key * {FINGERPRINT_BITS} + part)) AS bucket",
    )
    cells = copartition_by_cell(
        members,
        map_batches(keyed, generate_probes, "fingerprint long, bucket long"),
        "fingerprint",
    )
    return map_batches(
        cells, lambda batches: _verify_candidates(batches, max_distance), EDGE_SCHEMA
    )


def choose_part_count(n_fingerprints: int, max_distance: int) -> int:
    """Return the number of parts with the lowest estimated cost, assuming uniformly distributed fingerprints."""

    def estimate_cost(n_parts: int) -> float:
        width = FINGERPRINT_BITS // n_parts
        n_probes = sum(
            _hamming_ball_size(width, (max_distance - part) // n_parts)
            for part in range(n_parts)
        )
        return n_parts * _PROBE_COST + n_probes * (
            _PROBE_COST + n_fingerprints / 2**width
        )

    return min(range(2, max(2, max_distance + 1) + 1), key=estimate_cost)


def group_correlated_bits(moments: np.ndarray, n_parts: int) -> list[list[int]]:
    """Split the bits into evenly sized parts, greedily extending each part with the bits most correlated with it.

    `moments[i, j]` is the fraction of fingerprints with both bits set. Correlated bits filter poorly; grouping them
    keeps the other parts selective, so the thresholds can be allocated there.
    """
    covariance = moments - np.outer(moments.diagonal(), moments.diagonal())
    stddev = np.sqrt(covariance.diagonal().clip(min=1e-12))
    abs_correlation = np.abs(covariance) / np.outer(stddev, stddev)
    np.fill_diagonal(abs_correlation, 0)
    unassigned = list(range(FINGERPRINT_BITS))
    parts = []
    for n_remaining in range(n_parts, 0, -1):
        width = len(unassigned) // n_remaining
        part = [
            unassigned.pop(
                abs_correlation[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(part) < width:
            part.append(
                unassigned.pop(
                    abs_correlation[np.ix_(unassigned, part)].sum(axis=1).argmax()
                )
            )
        parts.append(part)
    return parts


def count_by_hamming_distance(histogram: np.ndarray, max_distance: int) -> np.ndarray:
    """Return an array whose `[d, value]` entry counts the observations that differ from `value` in exactly `d` bits."""
    counts = np.zeros((max_distance + 1, len(histogram)), np.float32)
    counts[0] = histogram
    for bit in range(len(histogram).bit_length() - 1):
        halves = counts.reshape(len(counts), -1, 2, 1 << bit)
        halves[1:] += halves[:-1, :, ::-1].copy()
    return counts


def allocate_thresholds(costs: Sequence[np.ndarray]) -> np.ndarray:
    """Find the minimum-cost thresholds `[part, fingerprint]` with no false negatives, by dynamic programming over parts.

    `costs[part][t + 1, fingerprint]` is the cost of threshold t, for t from -1 to the maximum distance.
    """
    n_options, n_fingerprints = costs[0].shape
    min_costs, backpointers = costs[0], []
    for cost in costs[1:]:
        candidate_costs = np.full((n_options, n_options, n_fingerprints), np.inf)
        for allocation in range(n_options):
            candidate_costs[allocation:, allocation] = (
                min_costs[: n_options - allocation] + cost[allocation]
            )
        min_costs = candidate_costs.min(axis=1)
        backpointers.append(candidate_costs.argmin(axis=1))
    remaining = np.full(n_fingerprints, n_options - 1)
    allocations = []
    for backpointer in reversed(backpointers):
        allocations.append(backpointer[remaining, np.arange(n_fingerprints)])
        remaining = remaining - allocations[-1]
    return np.array([remaining, *reversed(allocations)]) - 1


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, distance) for distance in range(radius + 1))


def _bit_flip_masks(width: int, radius: int) -> np.ndarray:
    """Return every `width`-bit mask with at most `radius` bits set."""
    bits = [1 << position for position in range(width)]
    return np.array(
        [
            sum(subset)
            for size in range(radius + 1)
            for subset in combinations(bits, size)
        ],
        np.int64,
    )


def _key_sql(part: Sequence[int]) -> str:
    return " | ".join(
        f"shiftleft(shiftright(fingerprint, {bit}) & 1, {position})"
        for position, bit in enumerate(part)
    )


def _count_bit_cooccurrences(fingerprints: DataFrame) -> np.ndarray:
    """Return a matrix whose `[i, j]` entry counts the fingerprints with both bits i and j set."""

    def count_partition(batches: Batches) -> Batches:
        cooccurrences = np.zeros((FINGERPRINT_BITS, FINGERPRINT_BITS))
        for batch in batches:
            bits = (
                vector(batch, "fingerprint")[:, None] >> np.arange(FINGERPRINT_BITS) & 1
            ).astype(float)
            cooccurrences += bits.T @ bits
        yield pa.record_batch({"together": list_column(cooccurrences.reshape(1, -1))})

    partial_counts = map_batches(
        fingerprints.select("fingerprint"), count_partition, "together array<double>"
    )
    totals = (
        partial_counts.select(posexplode("together"))
        .groupBy("pos")
        .agg(F.sum("col").alias("n"))
        .toArrow()
    )
    return np.bincount(
        vector(totals, "pos"), vector(totals, "n"), FINGERPRINT_BITS * FINGERPRINT_BITS
    ).reshape(FINGERPRINT_BITS, FINGERPRINT_BITS)


def _compute_segment_histograms(
    keyed: DataFrame, widths: Sequence[int]
) -> list[list[np.ndarray]]:
    """Compute a histogram of values for each segment of each part's key."""
    segments = [
        (part, shift)
        for part, width in enumerate(widths)
        for shift in range(0, width, _SEGMENT_BITS)
    ]
    values_sql = ", ".join(
        f"int(shiftright(keys[{part}], {shift}) & {_SEGMENT_MASK})"
        for part, shift in segments
    )
    counts = (
        keyed.selectExpr(f"posexplode(array({values_sql}))")
        .groupBy("pos", "col")
        .count()
        .toArrow()
    )
    histograms: list[list[np.ndarray]] = [[] for _ in widths]
    for i, (part, shift) in enumerate(segments):
        in_segment = vector(counts, "pos") == i
        n_values = 1 << min(_SEGMENT_BITS, widths[part] - shift)
        histograms[part].append(
            np.bincount(
                vector(counts, "col")[in_segment],
                vector(counts, "count")[in_segment],
                n_values,
            )
        )
    return histograms


def _estimate_search_costs(
    keys: np.ndarray,
    width: int,
    distance_counts: Sequence[np.ndarray],
    n_fingerprints: int,
) -> np.ndarray:
    """Estimate probe plus candidate costs `[t + 1, fingerprint]` at each threshold t, assuming independent segments."""
    n_at_distance = distance_counts[0][:, keys & _SEGMENT_MASK]
    for i, segment_counts in enumerate(distance_counts[1:], 1):
        fractions = (
            segment_counts[:, keys >> i * _SEGMENT_BITS & _SEGMENT_MASK]
            / n_fingerprints
        )
        n_at_distance = np.array(
            [
                (n_at_distance[: d + 1] * fractions[d::-1]).sum(axis=0)
                for d in range(len(fractions))
            ]
        )
    n_probes = np.array(
        [
            [float(_hamming_ball_size(width, radius))]
            for radius in range(len(n_at_distance))
        ]
    )
    return np.vstack(
        [np.zeros(len(keys)), n_at_distance.cumsum(axis=0) + _PROBE_COST * n_probes]
    )


def _verify_candidates(batches: Batches, max_distance: int) -> Batches:
    """Compare each cell's probes with its members, and emit a spanning forest of the pairs within `max_distance`."""
    for batch in align_batches_to_groups(batches, "cell"):
        cells, fingerprints, is_probe = (
            vector(batch, name) for name in ("cell", "fingerprint", "is_probe")
        )
        members = fingerprints[~is_probe]
        probes = fingerprints[is_probe]
        starts = np.searchsorted(cells[~is_probe], cells[is_probe])
        n_candidates = (
            np.searchsorted(cells[~is_probe], cells[is_probe], side="right") - starts
        )
        nodes = roots = fingerprints[:0]
        for chunk in np.split(
            np.arange(len(probes)),
            find_run_starts(n_candidates.cumsum() // _PAIR_BATCH_SIZE)[1:],
        ):
            left = probes[chunk].repeat(n_candidates[chunk])
            right = members[concat_ranges(starts[chunk], n_candidates[chunk])]
            is_match = (left > right) & (
                np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            )
            nodes, roots = contract_to_stars(
                np.append(nodes, left[is_match]), np.append(roots, right[is_match])
            )
        yield pa.record_batch({"node": nodes, "root": roots})
