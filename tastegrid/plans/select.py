"""Model selection for the final hybrid: pick the best factor model and tune its blend with the content model."""

from __future__ import annotations

import logging
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame

from tastegrid.models.hybrid import HybridModel
from tastegrid.models.registry import ModelComponents
from tastegrid.operators.metrics import GroundTruth, add_ndcg_rank
from tastegrid.operators.split import Split
from tastegrid.plans.evaluate import Evaluation
from tastegrid.plans.report import report
from tastegrid.plans.tune import tune_alpha
from tastegrid.session import map_concurrently
from tastegrid.settings import Settings

logger = logging.getLogger(__name__)

_CANDIDATE_MODELS = ("mf", "svdpp")


class ModelSelection(NamedTuple):
    """The selected factor model and weight, and the evaluation of both factor models and the hybrid on both holdouts."""

    component: str
    alpha: float
    evaluation: Evaluation


def select_hybrid(
    split: Split, metadata: DataFrame, settings: Settings = Settings()
) -> ModelSelection:
    """Train both factor models, then select one and its blend weight by validation NDCG.

    Test metrics are only reported. Ties are broken in favour of `mf` and the smaller weight.
    """
    spark = split.train.sparkSession
    components = ModelComponents(split.train, settings, metadata)
    truth = GroundTruth.of({"val": split.val, "test": split.test})
    factor_models = dict(
        zip(
            _CANDIDATE_MODELS,
            map_concurrently(spark, components.factors, _CANDIDATE_MODELS),
        )
    )
    factor_eval = Evaluation.of(factor_models, truth, settings.k).checkpointed()
    val_ranks = report(
        "factor models",
        add_ndcg_rank(factor_eval.summary(), "model").filter("split = 'val'"),
    )
    best_name = min(val_ranks, key=lambda row: row.place).model

    hybrid = HybridModel(factor_models[best_name], components.content)
    alpha_results = report("blends on val", tune_alpha(hybrid, split.val, settings.k))
    alpha = next(row.alpha for row in alpha_results if row.is_best)
    logger.info("chose %s with a weight of %.1f", best_name, alpha)

    hybrid_eval = Evaluation.of(
        {"hybrid": replace(hybrid, alpha=alpha)}, truth, settings.k
    ).checkpointed()
    evaluation = replace(
        factor_eval,
        models={**factor_models, **hybrid_eval.models},
        lists=factor_eval.lists.union(hybrid_eval.lists),
    )
    report("scores", evaluation.summary().filter("split = 'test'"))
    return ModelSelection(best_name, alpha, evaluation)
