"""Monthly time series analytics per retailer and product: gap filling, inventory, smoothing and correlations.

Every function first aggregates its input to one row per cell, so a series has at most one row per month.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockcast.functions.calendar import month_index, year_and_month
from stockcast.functions.measures import cap_at, floor_at_zero, ratio_if_positive
from stockcast.operators.cells import (
    series_window,
    consumption_cells,
    max_per_cell,
    lag_months,
    filter_valid_cells,
)
from stockcast.operators.panel import union_by_name
from stockcast.operators.splits import is_pending
from stockcast.schemas import CELL, LEDGER_MEASURES, SERIES


def fill_missing_months(ledger: DataFrame) -> DataFrame:
    """Fill gaps between each series' first and last month with 0, then add 1- and 12-month lags."""
    cells = consumption_cells(filter_valid_cells(ledger))
    span_end = F.coalesce(
        F.lead(month_index()).over(series_window()) - 1, month_index()
    )
    spans = cells.select(
        *SERIES, "consumption", month_index().alias("booked"), span_end.alias("until")
    )
    is_filled = F.col("month") != F.col("booked")
    months = spans.withColumn(
        "month", F.explode(F.sequence("booked", "until"))
    ).withColumns(
        {
            "consumption": F.when(is_filled, 0.0).otherwise(F.col("consumption")),
            "filled": is_filled,
        }
    )
    month_window = Window.partitionBy(*SERIES).orderBy("month")
    return months.select(
        *SERIES,
        *year_and_month(F.col("month")),
        "consumption",
        "filled",
        F.lag("consumption", 1).over(month_window).alias("last_month"),
        F.lag("consumption", 12).over(month_window).alias("last_year"),
    )


def compute_months_of_cover(feeds: DataFrame, recent_months: int = 3) -> DataFrame:
    """Compute each cell's months of cover (inventory / rolling average sales) and sell-through rate."""
    rolling_avg_sales = F.avg("sales").over(
        series_window().rangeBetween(1 - recent_months, 0)
    )
    inventory = F.col("inventory")
    sales = F.col("sales")
    return (
        max_per_cell(filter_valid_cells(feeds), "inventory", "sales")
        .withColumn("recent_sales", rolling_avg_sales)
        .withColumn(
            "months_of_cover", ratio_if_positive(inventory, F.col("recent_sales"))
        )
        .withColumn("sell_through", ratio_if_positive(sales, sales + inventory))
    )


def find_stockout_periods(feeds: DataFrame) -> DataFrame:
    """Find runs of consecutive out-of-stock months and flag those that ended with a reported restock."""
    cells = max_per_cell(
        filter_valid_cells(feeds).filter(F.col("inventory").isNotNull()), "inventory"
    )
    in_stock_next_month = (
        F.max("inventory").over(series_window().rangeBetween(1, 1)) > 0
    )
    stockouts = cells.withColumn(
        "restocked", in_stock_next_month.eqNullSafe(True)
    ).filter(F.col("inventory") <= 0)
    # Gaps and islands: month index minus row number is constant within a run, so it identifies the run.
    runs = stockouts.withColumn(
        "run", month_index() - F.row_number().over(series_window())
    )
    start_year, start_month = year_and_month(F.min(month_index()))
    periods = runs.groupBy(*SERIES, "run").agg(
        start_year.alias("start_year"),
        start_month.alias("start_month"),
        F.count("*").cast("int").alias("n_months"),
        F.bool_or("restocked").alias("restocked"),
    )
    return periods.drop("run")


def forecast_linear_trend(
    ledger: DataFrame, level_weight: float = 0.3, trend_weight: float = 0.1
) -> DataFrame:
    """Forecast each series' next value with Holt's linear smoothing, skipping gaps and flooring at 0."""

    def update_state(state: Column, value: Column) -> Column:
        level = level_weight * value + (1 - level_weight) * (
            state["level"] + state["trend"]
        )
        trend = (
            trend_weight * (level - state["level"])
            + (1 - trend_weight) * state["trend"]
        )
        return F.struct(level.alias("level"), trend.alias("trend"))

    latest_year, latest_month = year_and_month(F.max(month_index()))
    series = (
        consumption_cells(filter_valid_cells(ledger))
        .repartition(*SERIES)
        .groupBy(*SERIES)
        .agg(
            F.count("*").cast("int").alias("n_months"),
            latest_year.alias("latest_year"),
            latest_month.alias("latest_month"),
            F.sort_array(F.collect_list(F.struct(month_index(), "consumption")))[
                "consumption"
            ].alias("values"),
        )
    )
    initial = F.struct(F.col("values")[0].alias("level"), F.lit(0.0).alias("trend"))
    tail = F.slice("values", 2, F.col("n_months"))
    forecast = F.aggregate(
        tail,
        initial,
        update_state,
        lambda state: floor_at_zero(state["level"] + state["trend"]),
    )
    return series.withColumn("forecast", forecast).drop("values")


def forecast_unreported_cells(
    ledger: DataFrame, feeds: DataFrame, recent_months: int = 6
) -> DataFrame:
    """Compute a fallback forecast for pending cells that the model skips because they have no feed report.

    The forecast is the series' mean consumption over the preceding ``recent_months``, floored and capped
    like the model's predictions. It is null if none of those months has a consumption value.
    """
    reported = filter_valid_cells(feeds).select(*CELL, F.lit(True).alias("reported"))
    cells = max_per_cell(
        union_by_name([filter_valid_cells(ledger), reported]),
        *LEDGER_MEASURES,
        "reported",
    )
    lookback = series_window().rangeBetween(-recent_months, -1)
    history = {
        "n_months": F.count("mtd_consumption").over(lookback),
        "mean": F.avg("mtd_consumption").over(lookback),
    }
    unreported = cells.withColumns(history).filter(
        F.col("reported").isNull() & is_pending()
    )
    capped = cap_at(floor_at_zero(F.col("mean")), F.col("max_allocation"))
    return unreported.select(*CELL, "n_months", capped.alias("prediction"))


def compute_lead_correlations(
    ledger: DataFrame,
    feeds: DataFrame,
    leads: Sequence[int] = (0, 1, 2, 3),
    min_pairs: int = 10,
) -> DataFrame:
    """Correlate log consumption with log sales lagged by each of ``leads`` months, per retailer."""

    def log_transform(df: DataFrame, measure: str) -> DataFrame:
        return (
            filter_valid_cells(df)
            .filter(F.col(measure) >= 0)
            .withColumn(measure, F.log1p(measure))
        )

    combined = union_by_name(
        [log_transform(ledger, "mtd_consumption"), log_transform(feeds, "sales")]
    )
    cells = max_per_cell(combined, "mtd_consumption", "sales")
    lagged_sales = F.map_from_arrays(
        F.lit(list(leads)), F.array(*(lag_months("sales", lead) for lead in leads))
    )
    pairs = (
        cells.withColumn("earlier", lagged_sales)
        .withColumnRenamed("mtd_consumption", "consumed")
        .select(
            "retailer", "consumed", F.explode("earlier").alias("lead_months", "sold")
        )
        .dropna()
    )
    # Spark's corr fails instead of returning null when either column is constant.
    pearson = F.try_divide(
        F.covar_pop("consumed", "sold"), F.stddev_pop("consumed") * F.stddev_pop("sold")
    )
    is_defined = (
        (F.count("*") >= min_pairs)
        & (F.min("consumed") < F.max("consumed"))
        & (F.min("sold") < F.max("sold"))
    )
    return pairs.groupBy("retailer", "lead_months").agg(
        F.count("*").alias("n_pairs"), F.when(is_defined, pearson).alias("correlation")
    )
