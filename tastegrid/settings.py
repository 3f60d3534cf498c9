"""Job settings, their defaults and a TOML loader."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields, is_dataclass, replace
from typing import Any, TypeVar

Section = TypeVar("Section")


def require(condition: bool, message: str) -> None:
    """Raise `ValueError` unless `condition` holds. Used to validate arguments before any Spark job starts."""
    if not condition:
        raise ValueError(message)


@dataclass(frozen=True)
class PrepareSettings:
    """Column names of the two raw exports, and the size of the sample written alongside the ratings.

    The genres, studio, type and episodes columns are each skipped if no name is set. `multiline` specifies whether
    quoted fields in the ratings export can contain line breaks; if unset, it is detected with a quick scan. If
    false, an unclosed quote invalidates only its own row instead of failing the job.
    """

    user_col: str = "user_id"
    item_col: str = "anime_id"
    rating_col: str = "rating"
    item_id_col: str = "anime_id"
    title_col: str = "title"
    genres_col: str | None = "genres"
    studio_col: str | None = None
    type_col: str | None = None
    episodes_col: str | None = None
    delimiter: str = ","
    multiline: bool | None = None
    sample_size: int = 200_000
    sample_seed: int = 42

    def __post_init__(self) -> None:
        require(self.sample_size >= 0, "sample_size must not be negative")


@dataclass(frozen=True)
class SplitSettings:
    """The positive rating threshold, the minimum positive ratings per eligible user, and the size of each holdout."""

    positive_threshold: float = 8.0
    min_positive: int = 15
    holdout_size: int = 5
    seed: str = "42"

    def __post_init__(self) -> None:
        require(self.min_positive >= 1, "min_positive must be at least 1")
        require(self.holdout_size >= 1, "holdout_size must be at least 1")


@dataclass(frozen=True)
class SgdSettings:
    """Hyperparameters for a factor model trained with stochastic gradient descent.

    Ratings are split into `shards` that are processed in parallel. If unset, it is derived from the rating count.
    """

    n_factors: int = 100
    learning_rate: float = 0.005
    penalty: float = 0.02
    epochs: int = 50
    seed: int = 42
    shards: int | None = None

    def __post_init__(self) -> None:
        require(self.n_factors >= 1, "n_factors must be at least 1")
        require(self.learning_rate > 0, "learning_rate must be above 0")
        require(self.penalty >= 0, "penalty must not be negative")
        require(self.epochs >= 1, "epochs must be at least 1")
        require(self.shards is None or self.shards >= 1, "shards must be at least 1")


@dataclass(frozen=True)
class AlsSettings:
    """Hyperparameters for a factor model trained with alternating least squares."""

    n_factors: int = 100
    penalty: float = 0.02
    sweeps: int = 3
    seed: int = 42

    def __post_init__(self) -> None:
        require(self.n_factors >= 1, "n_factors must be at least 1")
        require(
            self.penalty > 0,
            "penalty must be above 0, or the least-squares fit is not unique",
        )
        require(self.sweeps >= 1, "sweeps must be at least 1")


@dataclass(frozen=True)
class SearchSpace:
    """The grid of `SgdSettings` values to search. Tuning runs a trial per combination, plus the untuned baseline."""

    n_factors: Sequence[int] = (20, 100)
    learning_rate: Sequence[float] = (0.005, 0.01)
    penalty: Sequence[float] = (0.02, 0.1)
    epochs: Sequence[int] = (20, 50)

    def __post_init__(self) -> None:
        require(
            all(vars(self).values()), "each searched setting needs at least one value"
        )


@dataclass(frozen=True)
class Settings:
    """Top-level settings for all pipeline stages.

    `k` is the recommendation list length, `prior_weight` the pseudo-count in the Bayesian average, `alpha` the factor
    model's weight in the hybrid, and `active_minimum` the number of positive ratings a user needs to count as active.
    """

    k: int = 10
    prior_weight: float = 524.0
    alpha: float = 0.7
    active_minimum: int = 3
    prepare: PrepareSettings = PrepareSettings()
    split: SplitSettings = SplitSettings()
    mf: SgdSettings = SgdSettings()
    svdpp: SgdSettings = SgdSettings(n_factors=50, epochs=10)
    als: AlsSettings = AlsSettings()
    search: SearchSpace = SearchSpace()

    def __post_init__(self) -> None:
        require(self.k >= 1, "k must be at least 1")
        require(self.prior_weight >= 0, "prior_weight must not be negative")
        require(0 <= self.alpha <= 1, "alpha must lie between 0 and 1")


def apply_overrides(section: Section, overrides: Mapping[str, Any]) -> Section:
    """Return a copy of `section` with `overrides` applied. Nested mappings are merged into nested sections."""
    unknown_keys = set(overrides) - {field.name for field in fields(section)}
    require(
        not unknown_keys,
        f"unknown settings for {type(section).__name__}: {sorted(unknown_keys)}",
    )
    changes = {}
    for name, value in overrides.items():
        current = getattr(section, name)
        require(
            is_dataclass(current) == isinstance(value, Mapping),
            f"{value!r} doesn't fit the setting {name}",
        )
        changes[name] = (
            apply_overrides(current, value) if is_dataclass(current) else value
        )
    try:
        return replace(section, **changes)
    except TypeError as error:
        raise ValueError(
            f"a setting in {dict(overrides)} has the wrong type"
        ) from error


def load_settings(path: str) -> Settings:
    """Load a TOML file whose keys and tables mirror `Settings`. Omitted settings keep their defaults."""
    with open(path, "rb") as file:
        return apply_overrides(Settings(), tomllib.load(file))
