"""Queries that train the demand model and generate forecasts."""

from pyspark.sql import DataFrame, SparkSession

from stockcast.jobs.scoring import forecast
from stockcast.jobs.training import train
from stockcast.model.explanation import explain_pending
from stockcast.model.forecast import plan_reservations, prediction
from stockcast.model.recursion import forecast_recursively
from stockcast.plans.dataset import open_dataset
from stockcast.schemas import CELL


def train_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the model, register it as a new version and return its backtest results."""
    dataset = open_dataset(spark, data_dir)
    return train(dataset, dataset.registry()).backtest


def allocation_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast units to reserve for each product, retailer and month without a request, capped at its allocation."""
    dataset = open_dataset(spark, data_dir)
    return forecast(dataset, dataset.registry())


def model_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored model's uncapped prediction for every feature row, historical or pending."""
    model, features = open_dataset(spark, data_dir).model_and_features()
    return model.score(features).select(*CELL, prediction())


def recursive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast several months ahead, using each month's forecast as the next month's lag feature."""
    return forecast_recursively(*open_dataset(spark, data_dir).model_and_features())


def explain_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the contribution of each of the 17 features to every pending forecast."""
    return explain_pending(*open_dataset(spark, data_dir).model_and_features())


def reservation_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stock to reserve per product and month, using requests where available and forecasts otherwise."""
    return plan_reservations(
        open_dataset(spark, data_dir).read("distributor"),
        allocation_forecast(spark, data_dir),
    )
