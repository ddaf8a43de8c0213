"""Evaluate the default model and related studies on holdout data."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockcast.model.demand import BoostingParams
from stockcast.model.forecast import forecast_pending
from stockcast.operators.splits import is_pending
from stockcast.operators.windows import POSITION
from stockcast.plans import forecasting
from stockcast.plans.dataset import MODEL_DIR_CONF, open_dataset
from stockcast.plans.features_sql import FEATURE_TABLE, PRIOR_MONTH_FEATURES
from stockcast.schemas import CELL, LABEL, MODEL_INPUTS
from tests.builders import setting
from tests.comparison import assert_same_rows, run_sql

HOLDOUT_FILTER = "calendar_year == 2020 and 10 <= calendar_month <= 12"

# Each study fits many models and must meet its quality thresholds even with this reduced tree count.
FEW_TREES = BoostingParams(trees=12)


@pytest.fixture(scope="module", autouse=True)
def own_registry(spark, tmp_path_factory):
    with setting(spark, MODEL_DIR_CONF, tmp_path_factory.mktemp("models")):
        yield


@pytest.fixture(scope="module")
def features(medium_dir):
    return run_sql(FEATURE_TABLE, medium_dir).to_pandas()


@pytest.fixture(scope="module")
def training(features):
    return features.query(f"not ({HOLDOUT_FILTER})").dropna(subset=LABEL)


@pytest.fixture(scope="module")
def backtest(spark, medium_dir):
    return forecasting.train_demand_model(spark, medium_dir).toPandas()


@pytest.fixture(scope="module")
def forecast(spark, medium_dir, backtest):
    return forecasting.allocation_forecast(spark, medium_dir).toArrow()


def get_sorted_cell_keys(pdf):
    return sorted(pdf[CELL].itertuples(index=False))


def log_rmse(pdf, predictions):
    return np.sqrt(((np.log1p(predictions) - np.log1p(pdf[LABEL])) ** 2).mean())


def compute_baseline_error_ratio(pdf, column, training_pdf):
    assert pdf[column].between(0, np.inf, inclusive="left").all()
    return log_rmse(pdf, pdf[column]) / log_rmse(
        pdf, np.expm1(training_pdf[LABEL].mean())
    )


def test_backtest_covers_holdout_and_halves_baseline_error(
    backtest, features, training
):
    assert get_sorted_cell_keys(backtest) == get_sorted_cell_keys(
        features.query(HOLDOUT_FILTER)
    )
    assert compute_baseline_error_ratio(backtest, "prediction", training) <= 0.5


def test_forecast_covers_pending_rows_within_allocation_and_correlates_with_sales(
    forecast, features
):
    pending_pdf = features[features.inventory_requested.isna()]
    predictions_pdf = forecast.to_pandas()
    assert get_sorted_cell_keys(predictions_pdf) == get_sorted_cell_keys(pending_pdf)
    unique_cells_pdf = (
        pending_pdf.drop_duplicates(CELL, keep=False)
        .merge(predictions_pdf, on=CELL)
        .query("max_allocation > 0")
    )
    assert unique_cells_pdf.prediction.between(
        0, np.expm1(unique_cells_pdf.max_allocation) + 1e-9
    ).all()
    assert (
        np.log1p(unique_cells_pdf.prediction).corr(unique_cells_pdf.last_mo_sales)
        >= 0.85
    )


def test_recursive_forecast_matches_non_recursive_forecast_given_same_lags(
    spark, medium_dir, backtest
):
    model, features_df = open_dataset(spark, medium_dir).model_and_features()
    recursive_df = forecasting.recursive_forecast(spark, medium_dir).checkpoint()
    unique_cells_df = (
        features_df.groupBy(*CELL)
        .agg(F.count(POSITION).alias("n"))
        .where("n = 1")
        .select(*CELL)
    )
    with_lags_df = features_df.join(
        recursive_df.join(unique_cells_df, CELL).select(*CELL, "lag_used"), CELL
    )
    rescored_df = forecast_pending(
        model, with_lags_df.withColumn("mtd_consumption_lag_1", F.col("lag_used"))
    )
    assert_same_rows(
        recursive_df.join(unique_cells_df, CELL).select(*CELL, "prediction"),
        rescored_df,
    )
    assert recursive_df.count() == features_df.where(is_pending()).count()
    assert recursive_df.agg(F.max("depth")).first()[0] >= 2


def test_feature_contributions_sum_to_forecast(spark, medium_dir, forecast):
    explanations_df = forecasting.explain_forecasts(spark, medium_dir).checkpoint()
    assert_same_rows(
        explanations_df.where("influence_rank = 1").select(*CELL, "prediction"),
        forecast,
    )
    by_forecast = (
        explanations_df.toPandas().sort_values("influence_rank").groupby("forecast_id")
    )
    assert all(
        sorted(names) == sorted(MODEL_INPUTS) for _, names in by_forecast.feature
    )
    assert all(
        contributions.abs().is_monotonic_decreasing
        for _, contributions in by_forecast.contribution
    )
    output = by_forecast.base_output.first() + by_forecast.contribution.sum()
    np.testing.assert_allclose(
        np.expm1(output).clip(lower=0),
        by_forecast.uncapped_prediction.first(),
        atol=1e-9,
    )
