"""Deduplicate tables to one row per key.

Reports build on these aggregations. Partial aggregation combines rows before the shuffle, so duplicates add no
downstream cost. Each series then has at most one cell per month, which makes it a safe window partition.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stockcast.functions.calendar import is_valid_month, month_index, utc_year_and_month
from stockcast.functions.logic import all_not_null
from stockcast.schemas import CELL, SERIES


def max_per_cell(df: DataFrame, *measures: str) -> DataFrame:
    """Return one row per cell with the maximum of each measure, computed independently."""
    return df.groupBy(*CELL).agg(*(F.max(name).alias(name) for name in measures))


def consumption_cells(ledger: DataFrame, name: str = "consumption") -> DataFrame:
    """Return each cell's latest non-null consumption. Month-to-date values only grow, so this is the maximum."""
    with_consumption = ledger.filter(F.col("mtd_consumption").isNotNull())
    return max_per_cell(with_consumption, "mtd_consumption").withColumnRenamed(
        "mtd_consumption", name
    )


def filter_valid_cells(df: DataFrame) -> DataFrame:
    """Keep rows with non-null key columns and a valid month."""
    return df.filter(all_not_null(CELL) & is_valid_month())


def latest_predictions(predictions: DataFrame) -> DataFrame:
    """Return each cell's prediction from its latest run (highest id), even if that prediction is null."""
    return predictions.groupBy(*CELL).agg(
        F.max("id").alias("id"), F.max_by("prediction", "id").alias("prediction")
    )


def retailer_channels(retailers: DataFrame) -> DataFrame:
    """Return one ``retailer_type`` per retailer, taking the minimum when duplicates conflict."""
    return retailers.groupBy(F.col("retail_id").alias("retailer")).agg(
        F.min("retailer_type").alias("retailer_type")
    )


def product_attributes(products: DataFrame, *cols: str) -> DataFrame:
    """Return one value of each given attribute per product, taking the minimum when duplicates conflict."""
    return products.groupBy(F.col("product_id").alias("productsku")).agg(
        *(F.min(name).alias(name) for name in cols)
    )


def is_valid_event() -> Column:
    """Check that a live order event has the fields required to aggregate it into a cell."""
    return all_not_null(["event_time", "productsku", "quantity"])


def assign_events_to_cells(events: DataFrame) -> DataFrame:
    """Keep valid live order events and add the UTC year and month of their event time."""
    return events.filter(is_valid_event()).select(
        "*", *utc_year_and_month(F.col("event_time"))
    )


def series_window() -> WindowSpec:
    """Return a time-ordered window per retailer and product, with range frames measured in calendar months."""
    return Window.partitionBy(*SERIES).orderBy(month_index())


def lag_months(name: str, months: int) -> Column:
    """Lag a column by ``months`` calendar months within its series, returning null if that cell is missing."""
    return F.max(name).over(series_window().rangeBetween(-months, -months))
