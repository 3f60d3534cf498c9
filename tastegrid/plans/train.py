"""Train and refresh stored factor models."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tastegrid.models import als
from tastegrid.models.factors import FactorModel
from tastegrid.models.registry import fit_parameters
from tastegrid.settings import AlsSettings, Settings


def train_model(
    train: DataFrame,
    model_dir: str,
    trainer: str = "mf",
    settings: Settings = Settings(),
) -> DataFrame:
    """Fit a factor model, save it under `model_dir`, and return its parameter table.

    Gradient descent also checkpoints its epochs under `model_dir`, so repeating the call resumes an interrupted run.
    """
    parameters = fit_parameters(
        train, trainer, settings, state_dir=f"{model_dir}/training"
    )
    FactorModel.from_parameters(parameters, train).save(
        model_dir, getattr(settings, trainer)
    )
    return parameters


def refresh_model(
    model: FactorModel,
    ratings: DataFrame,
    model_dir: str,
    settings: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Update a model on newer ratings and return the training history as `sweep, loss, rmse`.

    The result is saved as the next version under `model_dir`. The old model is preserved, even if it is stored there.
    """
    refreshed = als.refresh(model, ratings, settings)
    refreshed.model.save(model_dir)
    return refreshed.history
