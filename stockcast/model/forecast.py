"""Convert model outputs to units for backtests, capped forecasts and stock reservations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockcast.functions.calendar import Period
from stockcast.functions.measures import cap_at, predicted_units, sum_where
from stockcast.model.demand import OUTPUT_COL, DemandModel
from stockcast.operators.cells import max_per_cell
from stockcast.operators.features import RAW_ALLOCATION
from stockcast.operators.panel import union_by_name
from stockcast.operators.splits import HOLDOUT, is_pending
from stockcast.schemas import CELL, LABEL, PRODUCT_MONTH


def actual_units() -> Column:
    """Convert the log-scale label back to units, keeping its column name."""
    return F.expm1(LABEL).alias(LABEL)


def prediction(output_col: str = OUTPUT_COL, name: str = "prediction") -> Column:
    """Convert a model output to units, floored at 0 but not capped."""
    return predicted_units(F.col(output_col)).alias(name)


def capped_prediction() -> Column:
    """Convert the model output to units, floored at 0 and then capped at the row's allocation.

    The cap uses the raw allocation because a log round trip turns 100 into 100.00000000000003.
    """
    return cap_at(predicted_units(F.col(OUTPUT_COL)), F.col(RAW_ALLOCATION)).alias(
        "prediction"
    )


def backtest(
    model: DemandModel, features: DataFrame, holdout: Period = HOLDOUT
) -> DataFrame:
    """Return actual and predicted units for each holdout row, uncapped to expose the model's own error."""
    return model.score(features.filter(holdout.contains())).select(
        *CELL, actual_units(), prediction()
    )


def forecast_pending(
    model: DemandModel, features: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Forecast the units to reserve for each row without a request, capped at its allocation."""
    return model.score(features.filter(is_pending())).select(
        *scope, *CELL, capped_prediction()
    )


def plan_reservations(ledger: DataFrame, forecast: DataFrame) -> DataFrame:
    """Compute the stock to reserve for each product and month that still has cells without a request.

    Each cell reserves its request, capped at its allocation, or falls back to its forecast.
    Cells with neither are counted as uncovered.
    """
    cells = max_per_cell(
        union_by_name([ledger, forecast]),
        "inventory_requested",
        "max_allocation",
        "prediction",
    )
    requested = F.col("inventory_requested")
    predicted = F.col("prediction")
    product_months = cells.groupBy(*PRODUCT_MONTH).agg(
        F.count(requested).alias("n_requested"),
        F.count_if(requested.isNull() & predicted.isNotNull()).alias("n_forecast"),
        F.count_if(requested.isNull() & predicted.isNull()).alias("n_uncovered"),
        sum_where(
            requested.isNotNull(), cap_at(requested, F.col("max_allocation"))
        ).alias("requested_units"),
        sum_where(requested.isNull(), predicted).alias("forecast_units"),
    )
    pending = product_months.filter(F.col("n_forecast") + F.col("n_uncovered") > 0)
    return pending.withColumn(
        "total_units", F.col("requested_units") + F.col("forecast_units")
    )
