"""Individual pipeline steps from inputs to published forecast, for tracing a value back to its source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcast.functions.calendar import month_index, year_and_month
from stockcast.functions.logic import asc_nulls_last
from stockcast.functions.measures import floor_at_zero, zero_if_null
from stockcast.model.forecast import actual_units
from stockcast.operators.features import (
    REPORT_NAMES,
    build_feature_table,
    skew_join_feeds,
)
from stockcast.operators.ordering import with_row_ids
from stockcast.operators.panel import with_products, with_retailers
from stockcast.operators.splits import HOLDOUT, is_pending
from stockcast.plans.dataset import open_dataset
from stockcast.plans.features import feature_table
from stockcast.schemas import CELL, LABEL, MODEL_INPUTS


def join_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join product attributes onto the ledger, keeping rows with unknown products."""
    return with_products(
        *open_dataset(spark, data_dir).read_all("distributor", "product")
    )


def join_retailer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join retailer names and channels onto the ledger, keeping rows with unknown retailers."""
    return with_retailers(
        *open_dataset(spark, data_dir).read_all("distributor", "retailer_dim")
    )


def derive_previous_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each ledger row's month number minus one (0 for January) and its previous calendar month."""
    year, month = year_and_month(
        F.when(F.col("calendar_month").between(1, 12), month_index() - 1)
    )
    prev_month_cols = {
        "previous_mo": F.col("calendar_month") - 1,
        "previous_year": year,
        "previous_month": month,
    }
    return (
        open_dataset(spark, data_dir)
        .read("distributor")
        .select(*CELL)
        .withColumns(prev_month_cols)
    )


def join_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join each ledger row to every feed record with the same cell key."""
    return skew_join_feeds(open_dataset(spark, data_dir).inputs())


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the joined feed measures to their feature names, leaving values in their original units."""
    return join_feeds(spark, data_dir).withColumnsRenamed(REPORT_NAMES)


def fill_null_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ledger row's consumption with nulls filled with 0, as in the lag feature."""
    ledger = open_dataset(spark, data_dir).read("distributor")
    return ledger.select(*CELL, zero_if_null(F.col(LABEL)).alias(LABEL))


def window_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature row's consumption and its one-row lag, both log-transformed."""
    return feature_table(spark, data_dir).select(*CELL, LABEL, "mtd_consumption_lag_1")


def window_running_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature row's sales and their running mean across retailers, both log-transformed."""
    return feature_table(spark, data_dir).select(
        *CELL, "last_mo_sales", "last_mo_sales_avg"
    )


def log_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four measures of each joined row as ln(1 + x), or null where x <= -1."""
    return feature_table(spark, data_dir).select(
        *CELL, *REPORT_NAMES.values(), "max_allocation", LABEL
    )


def filter_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature rows in the holdout period."""
    return build_feature_table(
        open_dataset(spark, data_dir).inputs(), year=HOLDOUT.year
    ).filter(HOLDOUT.contains())


def filter_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature rows before or after the holdout period, including unlabelled rows."""
    return feature_table(spark, data_dir).filter(~HOLDOUT.contains())


def filter_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature rows to forecast, where ``inventory_requested`` is null."""
    return feature_table(spark, data_dir).filter(is_pending())


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the model input columns, dropping the label, requested inventory and retailer name."""
    return feature_table(spark, data_dir).select(*MODEL_INPUTS)


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the cell key and label of each feature row, to which predictions are attached."""
    return feature_table(spark, data_dir).select(*CELL, LABEL)


def inverse_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each feature row's label from log scale back to units."""
    return feature_table(spark, data_dir).select(*CELL, actual_units())


def floor_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip negative stored predictions to 0, preserving nulls."""
    predictions = open_dataset(spark, data_dir).read("past_predictions")
    return predictions.withColumn(
        "prediction", floor_at_zero(F.col("prediction").cast("double"))
    )


def window_row_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a consecutive, zero-based ``row_id`` to the stored predictions, ordered by cell key and ``id``."""
    return with_row_ids(
        open_dataset(spark, data_dir).read("past_predictions"),
        asc_nulls_last([*CELL, "id"]),
        "row_id",
    )
