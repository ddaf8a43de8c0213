"""Forecast accuracy reports comparing stored predictions with actual consumption."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockcast.functions.calendar import is_valid_month
from stockcast.functions.measures import root_mean_square
from stockcast.operators.cells import (
    series_window,
    consumption_cells,
    latest_predictions,
    lag_months,
)
from stockcast.schemas import CELL, MONTH, RETAILER_MONTH


def _forecast_error(forecast_col: str = "prediction") -> Column:
    return F.col(forecast_col).cast("double") - F.col("actual")


def compare_with_actuals(predictions: DataFrame, ledger: DataFrame) -> DataFrame:
    """Join each stored prediction to its cell's actual and label it over, under, equal or unknown."""
    error = _forecast_error()
    predicted = F.col("prediction").cast("double")
    outcome = (
        F.when(error > 0, "over")
        .when(error < 0, "under")
        .when(error == 0, "equal")
        .otherwise("unknown")
    )
    return predictions.join(consumption_cells(ledger, "actual"), CELL, "left").select(
        "id",
        *CELL,
        predicted.alias("prediction"),
        "actual",
        error.alias("difference"),
        F.try_divide(predicted, "actual").alias("ratio"),
        outcome.alias("outcome"),
    )


def summarize_forecast_errors(predictions: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compute RMSE, MAE, bias and WAPE of the latest prediction per cell, by retailer-month, retailer and overall."""
    cells = latest_predictions(predictions).join(
        consumption_cells(ledger, "actual"), CELL
    )
    error = _forecast_error()
    scope = F.when(F.grouping("retailer") == 1, "total").when(
        F.grouping("calendar_year") == 1, "retailer"
    )
    summary = (
        cells.filter(error.isNotNull())
        .groupingSets([RETAILER_MONTH, ["retailer"], []], *RETAILER_MONTH)
        .agg(
            scope.otherwise("month").alias("scope"),
            F.count("*").alias("n_cells"),
            root_mean_square(error).alias("rmse"),
            F.avg(F.abs(error)).alias("mae"),
            F.avg(error).alias("bias"),
            F.try_divide(F.sum(F.abs(error)), F.sum(F.abs("actual"))).alias("wape"),
        )
    )
    return summary.select(
        "scope", *RETAILER_MONTH, "n_cells", "rmse", "mae", "bias", "wape"
    )


def compare_with_baselines(predictions: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compute monthly errors for the stored forecasts and three naive baselines, on cells covered by all four."""
    forecasts = {
        "stored": F.col("prediction"),
        "last_month": lag_months("actual", 1),
        "last_year": lag_months("actual", 12),
        "mean_3": F.avg("actual").over(series_window().rangeBetween(-3, -1)),
    }
    actuals = consumption_cells(ledger.filter(is_valid_month()), "actual")
    cells = actuals.join(latest_predictions(predictions), CELL, "left")
    error_metrics = (
        F.struct(
            F.lit(method).alias("method"),
            F.count("*").alias("n_cells"),
            F.avg(F.abs(_forecast_error(method))).alias("mae"),
            root_mean_square(_forecast_error(method)).alias("rmse"),
            F.try_divide(
                F.avg(F.abs(_forecast_error(method))),
                F.avg(F.abs(_forecast_error("last_month"))),
            ).alias("relative_mae"),
        )
        for method in forecasts
    )
    complete_cells = cells.withColumns(forecasts).dropna(subset=list(forecasts))
    return (
        complete_cells.groupBy(*MONTH)
        .agg(F.array(*error_metrics).alias("errors"))
        .select(*MONTH, F.inline("errors"))
    )


def compare_forecast_revisions(predictions: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compare the absolute errors of the first and last predictions of rescored cells, per month."""
    runs = (
        predictions.filter(F.col("prediction").isNotNull())
        .groupBy(*CELL)
        .agg(
            F.count("*").alias("n_runs"),
            F.min_by("prediction", "id").alias("first"),
            F.max_by("prediction", "id").alias("last"),
        )
    )
    revised = runs.filter(F.col("n_runs") > 1).join(
        consumption_cells(ledger, "actual"), CELL
    )
    first_error = F.abs(_forecast_error("first"))
    last_error = F.abs(_forecast_error("last"))
    return revised.groupBy(*MONTH).agg(
        F.count("*").alias("n_revised"),
        F.count_if(last_error < first_error).alias("n_improved"),
        F.count_if(last_error > first_error).alias("n_worsened"),
        F.avg(first_error).alias("first_mae"),
        F.avg(last_error).alias("last_mae"),
    )
