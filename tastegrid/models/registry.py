"""Registry of recommenders that jobs look up by name. To register one, add its factory function to `RECOMMENDERS`."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame

from tastegrid.models.als import fit_als
from tastegrid.models.content import ContentModel
from tastegrid.models.factors import FactorModel
from tastegrid.models.hybrid import HybridModel
from tastegrid.models.popularity import (
    ItemRanking,
    RankingRecommender,
    bayesian_scores,
    popularity_scores,
)
from tastegrid.models.sgd import fit_sgd
from tastegrid.settings import Settings, require

# Supported factor model trainers. Each name is also a section in `Settings`.
TRAINERS = ("mf", "svdpp", "als")


class Recommender(Protocol):
    def recommend(self, users: DataFrame, k: int) -> DataFrame:
        """Return up to `k` rows of `user_id, rank, item_id, score` per user, best first. `users` must be distinct."""


def fit_parameters(
    train: DataFrame, trainer: str, settings: Settings, state_dir: str | None = None
) -> DataFrame:
    """Fit a factor model and return its parameter table. SGD trainers can resume from checkpoints in `state_dir`."""
    require(
        trainer in TRAINERS,
        f"unknown trainer {trainer!r}; choose from {list(TRAINERS)}",
    )
    if trainer == "als":
        return fit_als(train, settings.als)
    return fit_sgd(
        train,
        getattr(settings, trainer),
        implicit=trainer == "svdpp",
        state_dir=state_dir,
    )


@dataclass(frozen=True)
class ModelComponents:
    """Shared components for building recommenders. Each is fitted lazily on first use and then cached.

    If a `saved` factor model is provided, it is used instead of training one.
    """

    train: DataFrame
    settings: Settings = Settings()
    metadata: DataFrame | None = None
    saved: FactorModel | None = None

    @cached_property
    def popularity(self) -> ItemRanking:
        return ItemRanking(popularity_scores(self.train))

    @cached_property
    def bayesian(self) -> ItemRanking:
        return ItemRanking(bayesian_scores(self.train, self.settings.prior_weight))

    @cached_property
    def content(self) -> ContentModel:
        require(
            self.metadata is not None,
            "the content and hybrid models need title metadata",
        )
        return ContentModel(self.train, self.metadata)

    @cached_property
    def mf(self) -> FactorModel:
        return self.factors("mf")

    def factors(self, trainer: str) -> FactorModel:
        if self.saved is not None:
            return self.saved
        return FactorModel.from_parameters(
            fit_parameters(self.train, trainer, self.settings), self.train
        )


RECOMMENDERS: dict[str, Callable[[ModelComponents], Recommender]] = {
    "popularity_unfiltered": lambda components: RankingRecommender(
        components.popularity
    ),
    "popularity_filtered": lambda components: RankingRecommender(
        components.popularity, components.train
    ),
    "bayesian_unfiltered": lambda components: RankingRecommender(components.bayesian),
    "bayesian_filtered": lambda components: RankingRecommender(
        components.bayesian, components.train
    ),
    "mf": lambda components: components.mf,
    "svdpp": lambda components: components.factors("svdpp"),
    "als": lambda components: components.factors("als"),
    "content": lambda components: components.content,
    "hybrid": lambda components: HybridModel(
        content=components.content,
        factors=components.mf,
        alpha=components.settings.alpha,
    ),
}


def validate_model_names(names: Iterable[str]) -> None:
    for name in names:
        require(
            name in RECOMMENDERS,
            f"unknown model {name!r}; choose from {list(RECOMMENDERS)}",
        )
