"""Jobs train a model if none is stored, deriving the feature table only once for training and scoring."""

from unittest.mock import Mock

import pytest

from stockcast.jobs import training
from stockcast.model.demand import BoostingParams, fit_model
from stockcast.operators import features
from stockcast.plans.dataset import MODEL_DIR_CONF, open_dataset
from tests.builders import setting
from tests.comparison import assert_same_rows

SINGLE_TREE = BoostingParams(trees=1, max_depth=2)


@pytest.fixture
def n_derivations(spark, tmp_path, monkeypatch):
    """Set up an empty registry and yield a callable that counts feature derivations from unscoped inputs."""
    monkeypatch.setattr(training, "fit_model", lambda df, _: fit_model(df, SINGLE_TREE))
    monkeypatch.setattr(
        features,
        "_history_by_product",
        history_spy := Mock(wraps=features._history_by_product),
    )
    with setting(spark, MODEL_DIR_CONF, tmp_path):
        yield lambda: sum(not call.args[0].scope for call in history_spy.call_args_list)


@pytest.mark.parametrize("year", [None, 2020])
def test_first_scoring_run_reuses_training_features_and_matches_second_run(
    spark, small_dir, n_derivations, year
):
    first_model, first_df = open_dataset(spark, small_dir).model_and_features(year)
    assert n_derivations() == 1
    second_model, second_df = open_dataset(spark, small_dir).model_and_features(year)
    assert second_model.version == first_model.version == 1
    assert_same_rows(first_model.score(first_df), second_model.score(second_df))
