"""Queries for the feature table, its variants, and preprocessing before model training."""

from pyspark.sql import DataFrame, SparkSession

from stockcast.analytics.quality import measure_feature_drift
from stockcast.functions.calendar import Period
from stockcast.functions.logic import all_not_null
from stockcast.jobs.maintenance import open_feature_store, update_features
from stockcast.operators.features import LAG_GROUP, build_feature_table
from stockcast.operators.groups import GroupOps, apply_by_group
from stockcast.operators.levels import (
    design_matrix,
    index_levels,
    product_history_encoding,
    with_codes,
)
from stockcast.operators.panel import with_products, with_retailers
from stockcast.operators.splits import HOLDOUT, assign_sets, is_training, summarise_sets
from stockcast.operators.windows import (
    POSITION,
    with_logged_lags,
    with_logged_running_mean,
)
from stockcast.plans.dataset import open_dataset, materialize_table
from stockcast.runtime import new_run_folder, stage_to_parquet
from stockcast.schemas import (
    CATEGORICAL_INPUTS,
    CELL,
    LEDGER_MEASURES,
    MONTH,
    PRODUCT_ATTRIBUTES,
    RETAILER_ATTRIBUTES,
    SERIES,
)
from stockcast.sources.tables import Table

CODES_TABLE = "category_codes"


def enrich_distributor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each ledger row with product attributes and the retailer's name and channel."""
    ledger, products, retailers = open_dataset(spark, data_dir).read_all(
        "distributor", "product", "retailer_dim"
    )
    return with_retailers(with_products(ledger, products), retailers).select(
        "productsku",
        "retailer",
        *RETAILER_ATTRIBUTES,
        *MONTH,
        *LEDGER_MEASURES,
        *PRODUCT_ATTRIBUTES,
    )


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 20-column monthly feature table used for both training and scoring."""
    return build_feature_table(open_dataset(spark, data_dir).inputs())


def prior_month_features(
    spark: SparkSession, data_dir: str, month_offset: int = 1
) -> DataFrame:
    """Build the feature table from the previous month's feeds to avoid same-month data leakage."""
    return build_feature_table(open_dataset(spark, data_dir).inputs(), month_offset)


def refresh_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table, then incrementally recompute the part affected by ledger updates."""
    dataset = open_dataset(spark, data_dir)
    inputs = dataset.inputs()
    feature_store = open_feature_store(spark, new_run_folder(spark, "features"))
    feature_store.replace(build_feature_table(inputs))
    update_features(feature_store, inputs, dataset.read("distributor_updates"))
    return feature_store.read()


def window_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log1p-transformed lags of 1 to 3 rows for consumption and requested inventory, resetting yearly."""
    columns = ["mtd_consumption", "inventory_requested"]

    def add_lags(df: DataFrame, groups: GroupOps) -> DataFrame:
        return with_logged_lags(
            df, groups, ["calendar_month", *columns], columns, offsets=[1, 2, 3]
        )

    ledger = open_dataset(spark, data_dir).read("distributor").select(*CELL, *columns)
    return apply_by_group(ledger, LAG_GROUP, add_lags).drop(POSITION)


def running_sales_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log1p-transformed running mean of sales per retailer and product."""

    def add_running_mean(df: DataFrame, groups: GroupOps) -> DataFrame:
        return with_logged_running_mean(
            df, groups, [*MONTH, "sales"], "sales", "sales_avg"
        )

    reports = (
        open_dataset(spark, data_dir)
        .feeds()
        .filter(all_not_null(CELL))
        .select(*CELL, "sales")
    )
    return apply_by_group(reports, SERIES, add_running_mean).select(
        *CELL, "sales", "n_values", "sales_avg"
    )


def split_features(
    spark: SparkSession, data_dir: str, holdout: Period = HOLDOUT
) -> DataFrame:
    """Write the training, holdout and pending sets, and summarise each by month."""
    splits = assign_sets(feature_table(spark, data_dir), holdout)
    return summarise_sets(
        materialize_table(splits, "feature_sets", partition_by="set_name")
    )


def category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the levels of the 12 categorical features and count their occurrences in the training set."""
    return index_levels(open_dataset(spark, data_dir).features())


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's cell key and 12 categorical features, ordinal-encoded using the training levels."""
    encoded = with_codes(
        *_build_features_and_training_levels(
            spark, data_dir, new_run_folder(spark, CODES_TABLE)
        )
    )
    return encoded.select(*CELL, *(f"{name}_code" for name in CATEGORICAL_INPUTS))


def assemble_features(
    spark: SparkSession, data_dir: str, codes_path: str | None = None
) -> DataFrame:
    """Assemble each row's label and 17-element feature vector.

    Category codes are written to ``codes_path``, which defaults to a table in the model registry.
    """
    codes_path = (
        codes_path or f"{open_dataset(spark, data_dir).registry().root}/{CODES_TABLE}"
    )
    return design_matrix(
        *_build_features_and_training_levels(spark, data_dir, codes_path)
    )


def target_encode_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode each product id as the smoothed mean of its earlier labels."""
    return product_history_encoding(open_dataset(spark, data_dir).features())


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift between the training and pending rows for each model feature."""
    return measure_feature_drift(open_dataset(spark, data_dir).features())


def _build_features_and_training_levels(
    spark: SparkSession, data_dir: str, codes_path: str
) -> tuple[DataFrame, DataFrame]:
    features = stage_to_parquet(feature_table(spark, data_dir), "features")
    return (
        features,
        Table.holding(index_levels(features.filter(is_training())), codes_path).read(),
    )
