"""A hashed maximum-entropy model for next-symbol prediction, with distributed training on Spark.

The model uses a hierarchical softmax: a symbol's probability is factored into decisions among `width` children along
its path in the class tree (Goodman, "Classes for Fast Maximum Entropy Training", 2001). For each decision, every
context feature is hashed together with the class to select one row of weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tastegrid.functions.arrow import (
    list_column,
    column_to_matrix,
    sum_sorted_groups,
    vector,
)
from tastegrid.llm.batches import (
    Batches,
    from_binary_buffers,
    map_batches,
    to_binary_buffers,
)
from tastegrid.llm.class_tree import ClassTree
from tastegrid.operators.ordering import repartition_groups_evenly
from tastegrid.session import get_broadcast_threshold
from tastegrid.settings import require
from tastegrid.sources.scratch import shuffles_freed

# Context features as lookback distances: bigram, trigram, and two skip-grams.
FEATURES = [(1,), (1, 2), (2,), (3,)]
SYMBOL_DTYPE = np.dtype("<u4")
# Each text is left-padded with `HISTORY_LENGTH` start symbols, which serve as context but are never predicted.
START_SYMBOL = np.iinfo(SYMBOL_DTYPE).max
HISTORY_LENGTH = max(map(max, FEATURES))

_BATCH_SIZE = 4096
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Keeps the exponential within float32 range.
_MAX_LOGIT = 80
_MIN_HASH_BITS = 16
_ROWS_PER_BLOCK = 256
_ROWS_PER_MESSAGE = 1 << 15
# A row's step size decays to 1 / sqrt(2) of the learning rate after this many visits.
_VISITS_TO_CONVERGE = 10


@dataclass(frozen=True)
class MaxEntSettings:
    """Settings for a table of `2 ** hash_bits` rows of `width` weights, trained for one epoch in `merges` rounds.

    Neither dimension limits the vocabulary size. If `hash_bits` is unset, the table is sized from the corpus.
    """

    width: int = 16
    hash_bits: int | None = None
    learning_rate: float = 0.4
    merges: int = 3
    shard_tokens: int = 3_000_000

    def __post_init__(self) -> None:
        require(
            2 <= self.width < 256 and self.width % 2 == 0,
            "width must be even, from 2 to 254",
        )
        require(
            self.hash_bits is None or 8 <= self.hash_bits <= 22,
            "hash_bits must be from 8 to 22",
        )
        require(
            min(self.learning_rate, self.merges, self.shard_tokens) > 0,
            "the training settings must be positive",
        )

    def n_rows(self, n_tokens: int, max_bytes: int) -> int:
        """Return the table size: by default one row per token, rounded up to a power of two, subject to `max_bytes`."""
        target_bits = (n_tokens - 1).bit_length()
        max_bits = (max_bytes // (4 * self.width)).bit_length() - 1
        return 1 << (self.hash_bits or max(_MIN_HASH_BITS, min(target_bits, max_bits)))


class MaxEnt:
    """Hashed weights over a prior of symbol `frequencies`. With all weights at 0, this is a unigram model."""

    def __init__(
        self, frequencies: ClassTree | np.ndarray, weights: np.ndarray
    ) -> None:
        self.weights = weights
        self.width = weights.shape[1]
        self.visits = np.zeros(len(weights), np.float32)
        is_tree = isinstance(frequencies, ClassTree)
        self._tree = (
            frequencies
            if is_tree
            else ClassTree(frequencies, np.ones(len(frequencies), int), self.width)
        )
        self._shift = 65 - len(weights).bit_length()

    def log10_probabilities(self, symbols: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each symbol except `START_SYMBOL`, given the preceding symbols."""
        log_probs = [np.zeros(0)]
        for positions in _iter_batches(np.flatnonzero(symbols != START_SYMBOL)):
            token_indices, priors, targets, rows = self._choices(symbols, positions)
            odds = self._odds(priors, rows)
            probs = odds.take(targets) / np.einsum("ij->i", odds).astype(float)
            log_probs.append(
                np.bincount(token_indices, np.log10(probs), len(positions))
            )
        return np.concatenate(log_probs)

    def learn(self, symbols: np.ndarray, learning_rate: float) -> None:
        """Run one epoch of mini-batch gradient ascent on the log likelihood, in a deterministic shuffled order."""
        order = np.random.default_rng(len(symbols)).permutation(
            np.flatnonzero(symbols != START_SYMBOL)
        )
        for positions in _iter_batches(order):
            _, priors, targets, rows = self._choices(symbols, positions)
            gradient = self._odds(priors, rows)
            gradient *= (-1 / np.einsum("ij->i", gradient))[:, None]
            gradient.ravel()[targets] += 1
            previous_visits = self.visits.take(rows)
            np.add.at(self.visits, rows.ravel(), np.float32(1))
            # A row shared by many tokens in the batch would overshoot if each took a full step.
            batch_visits = self.visits.take(rows) - previous_visits
            step_sizes = 1 / (
                np.sqrt(1 + previous_visits / _VISITS_TO_CONVERGE) / learning_rate
                + batch_visits
            )
            for feature_rows, step_size, is_duplicate in zip(
                rows, step_sizes, batch_visits != 1
            ):
                self._add(
                    feature_rows,
                    np.einsum("ij,i->ij", gradient, step_size),
                    np.flatnonzero(is_duplicate),
                )

    def _add(
        self, rows: np.ndarray, deltas: np.ndarray, duplicates: np.ndarray
    ) -> None:
        """Scatter-add `deltas` into `weights[rows]`. Rows are written whole; only `duplicates` are summed per entry."""
        # View each pair of weights as one complex number to halve the indexing cost.
        pairs = deltas.take(duplicates, axis=0).view(np.complex64)
        n_pairs = self.width // 2
        deltas[duplicates] = 0
        deltas += self.weights.take(rows, axis=0)
        row_dtype = f"V{self.weights.strides[0]}"
        self.weights.view(row_dtype).put(rows, deltas.view(row_dtype))
        flat_indices = (rows.take(duplicates) * n_pairs)[:, None] + np.arange(n_pairs)
        np.add.at(
            self.weights.view(np.complex64).ravel(), flat_indices.ravel(), pairs.ravel()
        )

    def _odds(self, priors: np.ndarray, rows: np.ndarray) -> np.ndarray:
        logits = self._tree.log_priors.take(priors, axis=0)
        for feature_rows in rows:
            logits += self.weights.take(feature_rows, axis=0)
        return np.exp(logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits), out=logits)

    def _choices(
        self, symbols: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the token index, prior, target and feature rows of each tree decision for the symbols at `positions`.

        Each target is a flat index into a matrix with one row per decision and `width` columns.
        """
        token_indices, nodes, priors, children = self._tree.paths(
            symbols.take(positions)
        )
        node_hashes = nodes * _HASH_MULTIPLIER
        rows = np.empty((len(FEATURES), len(token_indices)), np.int64)
        for feature_index, distances in enumerate(FEATURES):
            context_hash = np.uint64(feature_index + 1 << 32)
            for distance in distances:
                context_hash = (
                    context_hash ^ symbols.take(positions - distance)
                ) * _HASH_MULTIPLIER
                context_hash ^= context_hash >> 31
            rows[feature_index] = (
                context_hash.take(token_indices) ^ node_hashes
            ) * _HASH_MULTIPLIER >> self._shift
        return (
            token_indices,
            priors,
            children + self.width * np.arange(len(token_indices)),
            rows,
        )


def train_weights(
    texts: DataFrame, n_tokens: int, tree: ClassTree, settings: MaxEntSettings
) -> np.ndarray:
    """Train for one epoch on rows of `draw long, symbols binary` using iterative parameter mixing.

    The `draw` hash assigns each text to a merge round and a shard. Each shard starts from the previous round's weights
    and trains independently; the deltas for each weight row are then averaged, weighted by each shard's visit count
    (McDonald, Hall and Mann, 2010). Sharding depends only on the data, so the model is independent of partitioning and
    cluster size.
    """
    n_shards = max(1, math.ceil(n_tokens / settings.merges / settings.shard_tokens))
    weights = np.zeros(
        (
            settings.n_rows(n_tokens, get_broadcast_threshold(texts.sparkSession)),
            settings.width,
        ),
        np.float32,
    )
    with shuffles_freed(texts.sparkSession):
        for merge_round in range(settings.merges):
            round_texts = texts.filter(f"pmod(draw, {settings.merges}) = {merge_round}")
            round_texts = round_texts.selectExpr(
                f"int(pmod(xxhash64(draw), {n_shards})) AS shard", "draw", "symbols"
            )
            shards = repartition_groups_evenly(
                round_texts, "shard", n_shards
            ).sortWithinPartitions("shard", "draw")
            weights += _mean_weight_delta(
                shards, tree, weights, settings.learning_rate / (1 + merge_round)
            )
    return weights


def _mean_weight_delta(
    shards: DataFrame, tree: ClassTree, weights: np.ndarray, learning_rate: float
) -> np.ndarray:
    weights_bc = shards.sparkSession.sparkContext.broadcast(weights)
    n_rows, width = weights.shape
    update_dtype = np.dtype([("change", "<f2", width), ("visits", "<f4", (1,))])

    def train_shards(batches: Batches) -> Batches:
        """Train each shard and yield the delta and visit count of every weight row, packed into blocks."""
        weights = weights_bc.value
        texts = (
            row
            for batch in batches
            for row in zip(batch["shard"].to_pylist(), batch["symbols"].to_pylist())
        )
        for _, shard in groupby(texts, itemgetter(0)):
            model = MaxEnt(tree, weights.copy())
            for symbols in _iter_symbol_chunks(map(itemgetter(1), shard)):
                model.learn(symbols, learning_rate)
            for start in range(0, n_rows, _ROWS_PER_MESSAGE):
                chunk = slice(start, start + _ROWS_PER_MESSAGE)
                updates = np.empty(min(n_rows, _ROWS_PER_MESSAGE), update_dtype)
                updates["change"], updates["visits"] = (
                    model.weights[chunk] - weights[chunk],
                    model.visits[chunk, None],
                )
                offsets = np.arange(0, len(updates) + 1, _ROWS_PER_BLOCK)
                packed = from_binary_buffers(
                    updates.view(np.uint8), offsets * update_dtype.itemsize
                ).cast(pa.binary())
                yield pa.record_batch(
                    {
                        "block": (start + offsets[:-1]) // _ROWS_PER_BLOCK,
                        "reports": packed,
                    }
                )
            del model

    def weight_by_visits(batches: Batches) -> Batches:
        """Multiply the deltas by their visit counts and append the counts as the last column."""
        for batch in filter(len, batches):
            updates = to_binary_buffers(batch["reports"])[0].view(update_dtype)
            sums = np.hstack([updates["change"] * updates["visits"], updates["visits"]])
            yield pa.record_batch(
                {
                    "block": batch["block"],
                    "sums": list_column(sums.reshape(len(batch), -1)),
                }
            )

    def average_deltas(batches: Batches) -> Batches:
        for totals in sum_sorted_groups(weight_by_visits(batches), ["block"], ["sums"]):
            sums = column_to_matrix(totals, "sums").reshape(-1, width + 1)
            means = sums[:, :width] / sums[:, width:].clip(min=1)
            yield pa.record_batch(
                {
                    "block": totals["block"],
                    "means": list_column(means.reshape(len(totals), -1)),
                }
            )

    shard_updates = map_batches(shards, train_shards, "block long, reports binary")
    shard_updates = shard_updates.repartition("block").sortWithinPartitions("block")
    block_means = map_batches(
        shard_updates, average_deltas, "block long, means array<float>"
    ).toArrow()
    weights_bc.destroy()
    delta = np.zeros_like(weights)
    for batch in filter(len, block_means.to_batches()):
        delta.reshape(-1, _ROWS_PER_BLOCK * width)[vector(batch, "block")] = (
            column_to_matrix(batch, "means")
        )
    return delta


def _iter_batches(positions: np.ndarray) -> Iterator[np.ndarray]:
    return (
        positions[start : start + _BATCH_SIZE]
        for start in range(0, len(positions), _BATCH_SIZE)
    )


def _iter_symbol_chunks(
    texts: Iterable[bytes], n_bytes: int = SYMBOL_DTYPE.itemsize << 20
) -> Iterator[np.ndarray]:
    """Concatenate encoded texts into symbol arrays of about `n_bytes` each, without splitting any text."""
    buffer = bytearray()
    for text in texts:
        buffer += text
        if len(buffer) >= n_bytes:
            yield np.frombuffer(buffer, SYMBOL_DTYPE)
            buffer = bytearray()
    yield np.frombuffer(buffer, SYMBOL_DTYPE)
