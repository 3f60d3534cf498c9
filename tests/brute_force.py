"""NumPy reference implementations for verifying distributed logic that cannot be expressed in SQL."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tests.support import rows_of

# Maps each ID to a vector of its bias followed by its latent factors.
Vectors = dict[int, np.ndarray]


def read_rows(data_dir: str, table_name: str) -> list[tuple]:
    return rows_of(pq.read_table(f"{data_dir}/{table_name}.parquet"))


def group_items_by_user(rows: Iterable[tuple]) -> dict[int, set[int]]:
    items_by_user = defaultdict(set)
    for user, item, *_ in rows:
        items_by_user[user].add(item)
    return items_by_user


class LocalModel:
    def __init__(
        self, users: Vectors, items: Vectors, means: Mapping[int, float]
    ) -> None:
        self.users = users
        self.items = items
        self.means = means

    @classmethod
    def of_tables(cls, users: Iterable[tuple], items: list[tuple]) -> LocalModel:
        vectors = (
            {row[0]: np.array([row[1], *row[2]]) for row in rows}
            for rows in (users, items)
        )
        return cls(*vectors, {row[0]: row[3] for row in items})

    @classmethod
    def saved_in(cls, data_dir: str) -> LocalModel:
        return cls.of_tables(
            read_rows(data_dir, "user_factors"), read_rows(data_dir, "item_factors")
        )

    @classmethod
    def of_parameters(cls, parameters: DataFrame) -> LocalModel:
        rows = parameters.collect()
        users, items = (
            [
                (row.id, row.bias, row.factors, row.mu)
                for row in rows
                if row.side == side
            ]
            for side in ("user", "item")
        )
        return cls.of_tables(users, items)

    def predict(self, user: int, item: int) -> float:
        p, q = self.users[user], self.items[item]
        return float(self.means[item] + p[0] + q[0] + p[1:] @ q[1:])

    def squared_error(self, ratings: list[tuple]) -> float:
        return sum(
            (rating - self.predict(user, item)) ** 2 for user, item, rating in ratings
        )

    def rmse(self, ratings: list[tuple]) -> float:
        return (self.squared_error(ratings) / len(ratings)) ** 0.5

    def loss(self, ratings: list[tuple], reg_param: float = 0.02) -> float:
        vectors = [(self.users[user], self.items[item]) for user, item, _ in ratings]
        return self.squared_error(ratings) + reg_param * float(np.square(vectors).sum())

    def solve(
        self, side: str, ratings: list[tuple], reg_param: float = 0.02
    ) -> Vectors:
        """Solve for the user or item vectors by least squares, with one equation per rating and per regularized parameter."""
        equations = defaultdict(list)
        for user, item, rating in ratings:
            entity_id, fixed_vector = (
                (user, self.items[item]) if side == "user" else (item, self.users[user])
            )
            equations[entity_id].append(
                [1, *fixed_vector[1:], rating - self.means[item] - fixed_vector[0]]
            )
        solutions = {}
        for entity_id, rows in equations.items():
            n_cols = len(rows[0])
            augmented = np.vstack(
                [rows, np.sqrt(reg_param * len(rows)) * np.eye(n_cols - 1, n_cols)]
            )
            solutions[entity_id] = np.linalg.lstsq(augmented[:, :-1], augmented[:, -1])[
                0
            ]
        return solutions

    def best_lists(
        self, users: Iterable[int], rated: Iterable[tuple], k: int = 10
    ) -> list[tuple]:
        """Return each user's top-k unrated items as `user_id, rank, item_id, score` by sorting all candidates."""
        seen = group_items_by_user(rated)
        item_ids = list(self.items)
        item_matrix = np.stack(list(self.items.values()))
        offsets = item_matrix[:, 0] + [self.means[item] for item in item_ids]
        recommendations = []
        for user in set(users) & set(self.users):
            scores = (
                offsets
                + self.users[user][0]
                + item_matrix[:, 1:] @ self.users[user][1:]
            )
            ranked = sorted(zip((-scores.round(9)).tolist(), item_ids, scores.tolist()))
            top_k = [entry for entry in ranked if entry[1] not in seen[user]][:k]
            recommendations += [
                (user, rank, item, score)
                for rank, (_, item, score) in enumerate(top_k, 1)
            ]
        return recommendations


def fit_serial_sgd(
    ratings: list[tuple], n_factors: int, epochs: int, learning_rate: float = 0.005
) -> LocalModel:
    """Fit a model with sequential SGD and L2 regularization of 0.02."""
    rng = np.random.default_rng(0)
    global_mean = np.mean([row[2] for row in ratings])
    id_sets = ({row[side] for row in ratings} for side in (0, 1))
    users, items = (
        {key: np.append(0, rng.normal(0, 0.01, n_factors)) for key in keys}
        for keys in id_sets
    )
    model = LocalModel(users, items, dict.fromkeys(items, global_mean))
    for _ in range(epochs):
        for user, item, rating in map(
            ratings.__getitem__, rng.permutation(len(ratings))
        ):
            error = rating - model.predict(user, item)
            p = users[user]
            q = items[item]
            users[user] = p + learning_rate * (error * np.append(1, q[1:]) - 0.02 * p)
            items[item] = q + learning_rate * (error * np.append(1, p[1:]) - 0.02 * q)
    return model


def compute_recall_and_ndcg(
    items: list[int], relevant_items: set[int]
) -> tuple[float, float]:
    """Return recall and NDCG for a single ranked list of up to ten items."""
    discounts = 1 / np.log2(np.arange(2, 12))
    dcg = sum(
        discount for discount, item in zip(discounts, items) if item in relevant_items
    )
    return len(relevant_items.intersection(items)) / len(relevant_items), float(
        dcg / discounts[: len(relevant_items)].sum()
    )


def mean_recall(recommendations: Iterable[tuple], holdout: list[tuple]) -> float:
    recommended = group_items_by_user(
        (user, item) for user, _, item, *_ in recommendations
    )
    return float(
        np.mean(
            [
                len(recommended[user] & relevant) / len(relevant)
                for user, relevant in group_items_by_user(holdout).items()
            ]
        )
    )
