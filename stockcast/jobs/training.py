"""Train the demand model and store it in the registry."""

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame

from stockcast.functions.calendar import Period
from stockcast.model.demand import BoostingParams, fit_model
from stockcast.model.forecast import backtest
from stockcast.model.registry import DEFAULT_MODEL, ModelRegistry, StoredModel
from stockcast.operators.features import derive_features
from stockcast.operators.splits import HOLDOUT, is_training
from stockcast.runtime import stage_to_parquet
from stockcast.sources.catalog import Catalog


class TrainingResult(NamedTuple):
    """A newly trained model, reloaded from the registry, and its holdout predictions."""

    model: StoredModel
    backtest: DataFrame


def stage_features(catalog: Catalog, month_offset: int = 0) -> DataFrame:
    """Derive the features and stage them to Parquet for jobs that repeatedly read subsets of them."""
    return stage_to_parquet(derive_features(catalog.inputs(), month_offset), "features")


def train(
    catalog: Catalog,
    registry: ModelRegistry,
    name: str = DEFAULT_MODEL,
    *,
    boosting: BoostingParams = BoostingParams(),
    holdout: Period = HOLDOUT,
    month_offset: int = 0,
    tag: str | None = None,
    features: DataFrame | None = None,
) -> TrainingResult:
    """Train on the data outside the holdout and store the model as the next version of ``name``.

    Args:
        features: optional precomputed output of :func:`stage_features` for this catalog and ``month_offset``.
    """
    features = stage_features(catalog, month_offset) if features is None else features
    fitted = replace(
        fit_model(features.filter(is_training(holdout)), boosting),
        month_offset=month_offset,
    )
    model = registry.load(name, registry.store(name, fitted, tag))
    return TrainingResult(model, backtest(model, features, holdout))


def ensure_trained(
    catalog: Catalog,
    registry: ModelRegistry,
    name: str = DEFAULT_MODEL,
    features: DataFrame | None = None,
) -> int:
    """Return the latest model version, training one with the default settings if none exists."""
    return (
        registry.latest_version(name)
        or train(catalog, registry, name, features=features).model.version
    )
