"""Data quality checks on forecast inputs: invalid rows, missing reports, duplicate keys and feature drift."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockcast.functions.calendar import Period, is_valid_month
from stockcast.functions.logic import all_not_null, any_of
from stockcast.functions.measures import zero_if_null
from stockcast.operators.cells import (
    consumption_cells,
    assign_events_to_cells,
    filter_valid_cells,
)
from stockcast.operators.panel import Inputs, union_by_name
from stockcast.operators.splits import HOLDOUT, is_pending, is_training
from stockcast.runtime import checkpoint
from stockcast.schemas import (
    CELL,
    DOUBLE,
    MODEL_INPUTS,
    NUMERIC_INPUTS,
    RETAILER_MONTH,
    SERIES,
)

_MICROSECONDS_PER_HOUR = 3_600_000_000
_DIMENSION_KEYS = {"product": ["product_id"], "retailer_dim": ["retail_id"]}
_ISSUE_COLUMNS = [
    "null_key_rows",
    "bad_month_rows",
    "missing_value_rows",
    "negative_rows",
    "unknown_product_rows",
    "unknown_retailer_rows",
]


def count_quality_issues(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per input table with its total row count and the row count for each issue type."""
    dimension_ids = {
        "unknown_product_rows": tables["product"]
        .select(F.col("product_id").alias("productsku"))
        .distinct(),
        "unknown_retailer_rows": tables["retailer_dim"]
        .select(F.col("retail_id").alias("retailer"))
        .distinct(),
    }
    return union_by_name(
        _count_table_issues(name, df, dimension_ids) for name, df in tables.items()
    )


def _count_table_issues(
    name: str, df: DataFrame, dimension_ids: Mapping[str, DataFrame]
) -> DataFrame:
    key_cols = _DIMENSION_KEYS.get(name, CELL)
    n_rows = F.col("n_rows")
    measures = [field.name for field in df.schema if field.dataType == DOUBLE]
    key_stats = df.groupBy(*key_cols).agg(
        F.count("*").alias("n_rows"),
        F.count_if(
            ~all_not_null(column for column in df.columns if column not in key_cols)
        ).alias("missing"),
        F.count_if(any_of(F.col(measure) < 0 for measure in measures)).alias(
            "negative"
        ),
    )
    counts = {
        "n_rows": n_rows,
        "surplus_rows": F.when(all_not_null(key_cols), n_rows - 1),
        "null_key_rows": F.when(~all_not_null(key_cols), n_rows),
        "missing_value_rows": F.col("missing"),
        "negative_rows": F.col("negative"),
    }
    if key_cols == CELL:
        counts["bad_month_rows"] = F.when(~is_valid_month(), n_rows)
        for issue, ids in dimension_ids.items():
            key_stats = key_stats.join(
                ids.withColumn(f"no_{issue}", F.lit(True)), ids.columns, "left"
            )
            counts[issue] = F.when(
                all_not_null(ids.columns) & F.col(f"no_{issue}").isNull(), n_rows
            )
    totals = (
        F.coalesce(F.sum(counts.get(column, F.lit(0))), F.lit(0)).alias(column)
        for column in ["n_rows", "surplus_rows", *_ISSUE_COLUMNS]
    )
    return key_stats.agg(F.lit(name).alias("table_name"), *totals)


def _count_rows_per_cell(ledger: DataFrame, feeds: DataFrame) -> DataFrame:
    """Count ledger and feed rows for each cell in either input, with a single shuffle and no join fan-out."""
    ledger_keys = ledger.select(*CELL, is_pending().alias("pending"))
    feed_keys = feeds.filter(all_not_null(CELL)).select(
        *CELL, F.lit(True).alias("reported")
    )
    return (
        union_by_name([ledger_keys, feed_keys])
        .groupBy(*CELL)
        .agg(
            F.count("pending").alias("ledger_rows"),
            F.count("reported").alias("feed_rows"),
            F.bool_or("pending").alias("pending"),
        )
    )


def compute_feed_coverage(ledger: DataFrame, feeds: DataFrame) -> DataFrame:
    """Count matched, ledger-only and feed-only cells per retailer-month, plus pending cells with no feed report."""
    in_ledger = F.col("ledger_rows") > 0
    in_feed = F.col("feed_rows") > 0
    return (
        _count_rows_per_cell(ledger, feeds)
        .groupBy(*RETAILER_MONTH)
        .agg(
            F.count_if(in_ledger & in_feed).alias("n_matched"),
            F.count_if(~in_feed).alias("n_ledger_only"),
            F.count_if(~in_ledger).alias("n_feed_only"),
            F.count_if(~in_feed & F.col("pending")).alias("n_pending_lost"),
            F.try_divide(F.count_if(in_ledger & in_feed), F.count_if(in_ledger)).alias(
                "coverage"
            ),
        )
    )


def find_join_fanout(inputs: Inputs) -> DataFrame:
    """Find cells that fan out to multiple feature rows, with the matching row count from each input."""
    products = inputs.products.groupBy(F.col("product_id").alias("productsku")).agg(
        F.count("*").alias("product_rows")
    )
    retailers = inputs.retailers.groupBy(F.col("retail_id").alias("retailer")).agg(
        F.count("*").alias("retailer_rows")
    )
    n_pairs = F.col("ledger_rows") * F.col("feed_rows")
    dimension_fanout = F.greatest("product_rows", F.lit(1)) * F.greatest(
        "retailer_rows", F.lit(1)
    )
    return (
        _count_rows_per_cell(inputs.ledger, inputs.feeds)
        .filter(n_pairs > 0)
        .join(products, "productsku", "left")
        .join(retailers, "retailer", "left")
        .fillna(0, ["product_rows", "retailer_rows"])
        .select(*CELL, "ledger_rows", "feed_rows", "product_rows", "retailer_rows")
        .withColumn("feature_rows", n_pairs * dimension_fanout)
        .filter(F.col("feature_rows") > 1)
    )


def reconcile_orders_with_ledger(
    events: DataFrame, ledger: DataFrame, tolerance: float = 0.001
) -> DataFrame:
    """Return cells whose live order total doesn't match the ledger, limited to retailer-months with orders."""
    orders = assign_events_to_cells(events).select("event_id", *CELL, "quantity")
    order_totals = (
        orders.distinct().groupBy(*CELL).agg(F.sum("quantity").alias("live_units"))
    )
    active_ledger = ledger.join(
        orders.select(*RETAILER_MONTH).distinct(), RETAILER_MONTH, "left_semi"
    )
    live_units = F.col("live_units")
    ledger_units = F.col("ledger_units")
    difference = zero_if_null(live_units) - zero_if_null(ledger_units)
    mismatch_type = (
        F.when(ledger_units.isNull(), "live_only")
        .when(live_units.isNull(), "ledger_only")
        .when(F.abs(difference) > tolerance, "differs")
    )
    joined = order_totals.join(
        consumption_cells(active_ledger, "ledger_units"), CELL, "full"
    )
    return joined.withColumns(
        {"difference": difference, "finding": mismatch_type}
    ).filter(F.col("finding").isNotNull())


def find_booking_outliers(
    ledger: DataFrame, factor: float = 10, min_months: int = 6
) -> DataFrame:
    """Find cells with consumption of at least ``factor`` times the series median, e.g. from case/unit entry errors.

    The median is floored at 1, and series with fewer than ``min_months`` cells are skipped.
    """
    window = Window.partitionBy(*SERIES)
    series_stats = {
        "n_months": F.count("*").over(window),
        "typical": F.median("consumption").over(window),
    }
    return (
        consumption_cells(filter_valid_cells(ledger))
        .withColumns(series_stats)
        .withColumn(
            "multiple", F.col("consumption") / F.greatest("typical", F.lit(1.0))
        )
        .filter((F.col("n_months") >= min_months) & (F.col("multiple") >= factor))
    )


def summarize_reporting_delays(
    events: DataFrame, allowed_hours: float = 72
) -> DataFrame:
    """Summarize duplicate order events and the delay from event time to send time for each retailer."""
    delay_hours = (
        F.unix_micros("sent_at") - F.unix_micros("event_time")
    ) / _MICROSECONDS_PER_HOUR
    orders = events.groupBy("event_id", "retailer", delay_hours.alias("hours")).agg(
        F.count("*").alias("deliveries")
    )
    return orders.groupBy("retailer").agg(
        F.count("*").alias("n_orders"),
        F.count_if(F.col("deliveries") > 1).alias("n_repeated"),
        F.count_if(F.col("hours") > allowed_hours).alias("n_late"),
        F.count_if(F.col("hours") < 0).alias("n_sent_early"),
        F.avg("hours").alias("mean_delay_hours"),
        F.max("hours").alias("max_delay_hours"),
    )


def measure_feature_drift(features: DataFrame, holdout: Period = HOLDOUT) -> DataFrame:
    """Compute the total variation distance between training and pending rows for each model input.

    Also reports the share of pending rows with a value unseen in training, and the share with a null value.
    Log-transformed measures are compared in buckets of width 0.5.
    """

    def bucketize(name: str) -> Column:
        return (
            (F.floor(2 * F.col(name)) if name in NUMERIC_INPUTS else F.col(name))
            .cast("string")
            .alias(name)
        )

    split_filters = {"trained": is_training(holdout), "due": is_pending()}
    bucket_counts = checkpoint(
        features.filter(any_of(split_filters.values()))
        .select(
            *(in_split.alias(split) for split, in_split in split_filters.items()),
            *map(bucketize, MODEL_INPUTS),
        )
        .unpivot(list(split_filters), MODEL_INPUTS, "feature", "bucket")
        .groupBy("feature", "bucket")
        .agg(*(F.count_if(split).alias(split) for split in split_filters))
    )
    totals = bucket_counts.groupBy("feature").agg(
        F.sum("trained").alias("n_trained"), F.sum("due").alias("n_due")
    )
    training_share = F.try_divide("trained", "n_trained")
    pending_share = F.try_divide("due", "n_due")

    def compute_pending_share(condition: Column) -> Column:
        return F.try_divide(
            F.sum(F.when(condition, F.col("due")).otherwise(0)), F.sum("due")
        )

    drift = (
        bucket_counts.join(totals.filter("n_trained > 0 AND n_due > 0"), "feature")
        .groupBy("feature")
        .agg(
            (F.sum(F.abs(training_share - pending_share)) / 2).alias("distance"),
            compute_pending_share(F.col("trained") == 0).alias("unseen_share"),
            compute_pending_share(F.col("bucket").isNull()).alias("null_share"),
        )
    )
    feature_names = features.sparkSession.tvf.explode(F.lit(MODEL_INPUTS)).toDF(
        "feature"
    )
    return feature_names.join(drift, "feature", "left")
