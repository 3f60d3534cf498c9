"""Task-level computations for an SGD epoch. See `sgd` for how Spark shuffles rows between the tasks.

A parameter row has `is_item, id, n_ratings` and `values`: the bias, the factors and, in a model with implicit
feedback, a second vector. For an item this is its implicit vector; for a user it is the normalised sum of the implicit
vectors of their `n_pairs` items. For each row, a shard emits a `part`: its additive contribution to the new values,
followed by the squared error it observed. Merging the shards is therefore a plain sum.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tastegrid.functions.arrow import (
    ArrowData,
    scatter_add_rows,
    list_column,
    column_to_matrix,
    packed_column,
    sum_sorted_groups,
    vector,
)
from tastegrid.settings import SgdSettings

_ROUTING_SCHEMA = (
    "is_item boolean, id long, n_ratings long, n_pairs long, shards array<int>"
)
STATE_SCHEMA = f"{_ROUTING_SCHEMA}, values array<double>"
PROPOSAL_SCHEMA = f"{_ROUTING_SCHEMA}, part binary"
MERGED_SCHEMA = f"{_ROUTING_SCHEMA}, values binary, squared_error double"
KEY_COLUMNS = ["is_item", "id", "n_ratings", "n_pairs"]
ID_SORT_KEYS = [("is_item", "ascending"), ("id", "ascending")]

# Updates run in vectorised mini-batches, all computed from the pre-batch values. The batch size is capped so that
# the combined updates of the most frequent user or item correct at most this fraction of a bias's error.
_MAX_BATCH_SIZE = 128
_MAX_BATCH_FRACTION = 0.1


def find_row_indices(
    rows: pa.Table, is_item: np.ndarray | bool, ids: np.ndarray
) -> np.ndarray:
    """Return the index of each user or item in `rows`, which must contain them all and be sorted by `ID_SORT_KEYS`."""
    row_ids = vector(rows, "id")
    n_users = np.count_nonzero(~vector(rows, "is_item"))
    indices = np.where(
        is_item,
        n_users + np.searchsorted(row_ids[n_users:], ids),
        np.searchsorted(row_ids[:n_users], ids),
    )
    return indices.astype(np.int32)


class _TrainingSamples(NamedTuple):
    """One sample per rating, duplicates included: its user and item row indices and its mean-centred rating."""

    users: np.ndarray
    items: np.ndarray
    residuals: np.ndarray

    def pick(self, selector: np.ndarray | slice) -> _TrainingSamples:
        return _TrainingSamples(
            self.users[selector], self.items[selector], self.residuals[selector]
        )

    def sum_over_partners(self, values: np.ndarray) -> np.ndarray:
        """For each user or item row, sum the `values` of the opposite side over all of its samples."""
        indices = np.append(self.users, self.items)
        partner_indices = np.append(self.items, self.users)
        return np.bincount(indices, values[partner_indices], len(values))


class _ShardParameters(NamedTuple):
    """A shard's local model parameters. `implicit` has no columns if the model has no implicit feedback."""

    bias: np.ndarray
    factors: np.ndarray
    implicit: np.ndarray

    def squared_lengths(self, is_item: np.ndarray) -> np.ndarray:
        """Return the squared norms of the vectors used for prediction. User vectors include their implicit sum."""
        vectors = (
            self.factors + self.implicit * ~is_item[:, None]
            if self.implicit.size
            else self.factors
        )
        return np.square(vectors).sum(axis=1)

    def visit(self, batch: _TrainingSamples, settings: SgdSettings) -> np.ndarray:
        """Apply the SGD update for a mini-batch in place and return its prediction errors."""
        users, items, residuals = batch
        learning_rate = settings.learning_rate
        decay = settings.learning_rate * settings.penalty
        user_bias = self.bias.take(users)
        item_bias = self.bias.take(items)
        user_factors = self.factors.take(users, axis=0)
        item_factors = self.factors.take(items, axis=0)
        user_implicit = self.implicit.take(users, axis=0)
        user_vectors = (
            user_factors + user_implicit if user_implicit.size else user_factors
        )
        errors = (
            residuals - user_bias - item_bias - np.vecdot(user_vectors, item_factors)
        )

        scaled_errors = learning_rate * errors
        user_step = scaled_errors[:, None] * item_factors
        item_step = scaled_errors[:, None] * user_vectors
        np.add.at(self.bias, users, scaled_errors - decay * user_bias)
        np.add.at(self.bias, items, scaled_errors - decay * item_bias)
        scatter_add_rows(self.factors, users, user_step - decay * user_factors)
        scatter_add_rows(self.factors, items, item_step - decay * item_factors)
        if user_implicit.size:
            scatter_add_rows(self.implicit, users, user_step - decay * user_implicit)
        return errors


def _sum_linked_rows(
    values: np.ndarray, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """For each target row, sum the rows of `values` that link to it through the `sources` -> `targets` edges."""
    return np.column_stack(
        [
            np.bincount(targets, column.take(sources), len(values))
            for column in values.T.copy()
        ]
    )


class _UserHistories:
    """A shard's distinct implicit-feedback pairs and its contribution to each user's normalised `sums`."""

    def __init__(
        self, pairs: _TrainingSamples, n_pairs: np.ndarray, implicit: np.ndarray
    ) -> None:
        self._users = pairs.users
        self._items = pairs.items
        self._roots = np.sqrt(n_pairs)[:, None]
        self.sums = _sum_linked_rows(implicit, self._items, self._users) / self._roots

    def item_steps(
        self,
        before: np.ndarray,
        after: np.ndarray,
        convergence: np.ndarray,
        shrinkage: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the item steps implied by the changes to the user sums, and the convergence fraction of those steps.

        Each sample would otherwise update every item in the user's history. Updating only the user's sum and
        propagating the change afterwards costs one update per pair instead.
        """
        gradient = (after - before + shrinkage[:, None] * before) / self._roots
        item_convergence, item_shrinkage = _sum_linked_rows(
            np.column_stack([convergence, shrinkage]), self._users, self._items
        ).T
        return (
            _sum_linked_rows(gradient, self._users, self._items)
            - item_shrinkage[:, None] * before,
            item_convergence,
        )


class Shard(NamedTuple):
    """Shard data that is constant across epochs: the parameter `KEY_COLUMNS` and the ratings that index into them."""

    number: int
    keys: pa.Table
    distinct: tuple[np.ndarray, np.ndarray, np.ndarray]
    copies: np.ndarray
    counted: np.ndarray | None

    @classmethod
    def of(cls, mean: float, ratings: pa.Table, parameters: pa.Table) -> Shard:
        """Build a shard from its ratings and parameters. `parameters` must be sorted by `ID_SORT_KEYS`."""
        ratings = ratings.sort_by(
            [(name, "ascending") for name in ("user_id", "item_id", "rating")]
        )
        users = find_row_indices(parameters, False, vector(ratings, "user_id"))
        items = find_row_indices(parameters, True, vector(ratings, "item_id"))
        distinct = users, items, vector(ratings, "rating") - mean
        counted = (
            vector(ratings, "counted") if "counted" in ratings.schema.names else None
        )
        return cls(
            ratings["shard"][0].as_py(),
            parameters.select(KEY_COLUMNS),
            distinct,
            vector(ratings, "copies"),
            counted,
        )

    @property
    def is_item(self) -> np.ndarray:
        return vector(self.keys, "is_item")


def compute_shard_update(
    settings: SgdSettings, epoch: int, shard: Shard, values: np.ndarray
) -> np.ndarray:
    """Run one shuffled SGD pass over a shard's ratings and return its contribution to the new values.

    Shards don't see each other's updates. In a serial run, the other shards' updates would interleave with this one's
    and reduce the errors it observes. Each id's step is damped to match, so the shards' steps sum to approximately
    the serial step. An id whose ratings are all in one shard is not damped. Epoch 0 applies no SGD updates.
    """
    users, items, residuals = shard.distinct
    distinct = _TrainingSamples(users.astype(np.intp), items.astype(np.intp), residuals)
    is_item = shard.is_item
    samples = distinct.pick(np.repeat(np.arange(len(shard.copies)), shard.copies))
    sample_counts = samples.sum_over_partners(np.ones(len(values)))
    n_ratings = len(samples.users)
    shard_weight = sample_counts / vector(shard.keys, "n_ratings")

    bias, factors, implicit = np.split(values, [1, 1 + settings.n_factors], axis=1)
    histories = None
    if implicit.size:
        histories = _UserHistories(
            distinct.pick(shard.counted), vector(shard.keys, "n_pairs"), implicit
        )
        # Users that span several shards keep the sum from the last merge. Recompute it for all other users.
        implicit = np.where(
            (~is_item & (shard_weight == 1))[:, None], histories.sums, implicit
        )
    model = _ShardParameters(bias.flatten(), factors.copy(), implicit.copy())

    squared_errors = np.zeros(len(values))
    learning_rate = settings.learning_rate if epoch else 0
    if epoch:
        batch_size = int(
            np.clip(
                _MAX_BATCH_FRACTION / learning_rate * n_ratings / sample_counts.max(),
                1,
                _MAX_BATCH_SIZE,
            )
        )
        rng = np.random.default_rng([settings.seed % 2**64, epoch, shard.number])
        shuffled = samples.pick(rng.permutation(n_ratings))
        errors = [
            model.visit(shuffled.pick(slice(start, start + batch_size)), settings)
            for start in range(0, n_ratings, batch_size)
        ]
        squared_errors = np.bincount(
            shuffled.users, np.square(np.concatenate(errors)), len(values)
        )

    def estimate_convergence(
        curvature: np.ndarray | float, n_passes: np.ndarray | float = 1
    ) -> np.ndarray:
        """Estimate the fraction of the gap to the optimum closed, at learning rate x loss curvature per update."""
        return -np.expm1(
            -learning_rate * (curvature + settings.penalty * sample_counts) * n_passes
        )

    def compute_contribution(
        before: np.ndarray, after: np.ndarray, curvature: np.ndarray
    ) -> np.ndarray:
        isolated = estimate_convergence(curvature)
        interleaved = shard_weight * estimate_convergence(curvature, 1 / shard_weight)
        damping = np.divide(
            interleaved, isolated, out=np.ones_like(isolated), where=isolated > 0
        )
        return shard_weight[:, None] * before + damping[:, None] * (after - before)

    factor_curvature = samples.sum_over_partners(model.squared_lengths(is_item))
    contributions = [
        compute_contribution(bias, model.bias[:, None], sample_counts),
        compute_contribution(factors, model.factors, factor_curvature),
    ]
    if histories:
        steps, convergence = histories.item_steps(
            implicit,
            model.implicit,
            estimate_convergence(factor_curvature),
            estimate_convergence(0),
        )
        item_contributions = shard_weight[:, None] * (
            implicit + steps / np.maximum(convergence, shard_weight)[:, None]
        )
        contributions.append(
            np.where(is_item[:, None], item_contributions, histories.sums)
        )
    return np.column_stack([*contributions, squared_errors])


def train_shard(
    settings: SgdSettings,
    mean: float,
    epoch: int,
    ratings: pa.Table,
    parameters: pa.Table,
) -> pa.Table:
    """Train a shard for one epoch and return a `PROPOSAL_SCHEMA` row for each of its parameter replicas."""
    parameters = parameters.sort_by(ID_SORT_KEYS)
    shard = Shard.of(mean, ratings, parameters)
    contributions = compute_shard_update(
        settings, epoch, shard, column_to_matrix(parameters, "values")
    )
    shard_ids = list_column(vector(parameters, "shard")[:, None])
    return shard.keys.append_column("shards", shard_ids).append_column(
        "part", packed_column(contributions)
    )


def add_parts(proposals: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum `PROPOSAL_SCHEMA` rows into one row per id. The input must be sorted by id."""
    return sum_sorted_groups(proposals, ["is_item", "id"], ["part"], ["shards"])


def merge_parts(proposals: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge proposals into `MERGED_SCHEMA` rows. The input must be sorted by id and hold every proposal for its ids."""
    for merged in add_parts(proposals):
        totals = column_to_matrix(merged, "part")
        yield build_merged_rows(
            merged.drop_columns(["part"]), totals[:, :-1], totals[:, -1]
        )


def build_merged_rows(
    routing_columns: ArrowData,
    values: np.ndarray,
    squared_errors: np.ndarray | None = None,
) -> ArrowData:
    """Build `MERGED_SCHEMA` rows from their routing columns. Errors may be null, as training doesn't depend on them."""
    errors = (
        pa.nulls(len(values), pa.float64())
        if squared_errors is None
        else pa.array(squared_errors)
    )
    return routing_columns.append_column("values", packed_column(values)).append_column(
        "squared_error", errors
    )


def unpack_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Convert `MERGED_SCHEMA` rows to `STATE_SCHEMA`, unpacking the binary values into arrays that SQL can read."""
    for batch in filter(len, batches):
        state = batch.drop_columns(["values", "squared_error"])
        yield state.append_column(
            "values", list_column(column_to_matrix(batch, "values"))
        )
