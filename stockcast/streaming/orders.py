"""Streaming materialized views of the online retailers' orders.

Each order is counted once, regardless of duplicate or late delivery. A watermark cannot guarantee that,
so seen event IDs are retained indefinitely in Spark's state store.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.functions.logic import all_not_null, asc_nulls_last
from stockcast.functions.measures import sum_where
from stockcast.operators.cells import (
    assign_events_to_cells,
    is_valid_event,
    max_per_cell,
    latest_predictions,
    retailer_channels,
)
from stockcast.operators.groups import GroupOps, apply_by_group
from stockcast.runtime import checkpoint
from stockcast.schemas import (
    CELL,
    CELL_KEY,
    DOUBLE,
    LONG,
    RETAILER_MONTH,
    SERIES,
    TIME,
    extend_schema,
)
from stockcast.sources.keyed import BUCKET_COLUMN, KeyedTable, repartition_by_bucket
from stockcast.sources.tables import DELETED_COLUMN, Table
from stockcast.streaming.buckets import (
    BucketedLookupTable,
    collect_bucket_names,
    build_monthly_bucket_column,
)
from stockcast.streaming.job import StreamJob

ALERT = extend_schema(
    CELL_KEY,
    max_allocation=DOUBLE,
    event_id=LONG,
    event_time=TIME,
    running_total=DOUBLE,
)


def deduplicate_orders(events: DataFrame) -> DataFrame:
    """Deduplicate orders by ``event_id``."""
    return events.dropDuplicates(["event_id"])


def aggregate_cell_totals(events: DataFrame) -> DataFrame:
    """Return the order count, net quantity and latest event time per cell. Accepts streaming or batch input."""
    return (
        deduplicate_orders(assign_events_to_cells(events))
        .groupBy(*CELL)
        .agg(
            F.count("*").alias("n_events"),
            F.sum("quantity").alias("mtd_consumption"),
            F.max("event_time").alias("last_event_time"),
        )
    )


def track_month_to_date(job: StreamJob, events: DataFrame) -> KeyedTable:
    """Maintain the result of :func:`aggregate_cell_totals` as a table.

    Orders missing an event time, product or quantity are written to ``ignored``.
    """
    job.set_aside(events.filter(~is_valid_event()), "ignored")
    return job.keep_current(aggregate_cell_totals(events), "month_to_date", CELL)


def compare_orders_to_forecast(totals: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return the predicted, consumed and unplanned quantities per retailer and month."""
    consumption = F.col("mtd_consumption")
    predicted = F.col("prediction").cast("double")
    monthly_df = (
        totals.join(latest_predictions(predictions), CELL, "full")
        .groupBy(*RETAILER_MONTH)
        .agg(
            sum_where(predicted.isNotNull(), predicted).alias("predicted"),
            sum_where(predicted.isNotNull(), consumption).alias("consumed"),
            sum_where(predicted.isNull(), consumption).alias("unplanned"),
            F.count_if(consumption > predicted).alias("n_exceeded"),
        )
    )
    return monthly_df.withColumn("used_share", F.try_divide("consumed", "predicted"))


def track_forecast_use(
    job: StreamJob, events: DataFrame, predictions: DataFrame
) -> KeyedTable:
    """Maintain the result of :func:`compare_orders_to_forecast`, recomputing only the affected retailer-months.

    Totals and predictions are bucketed by month and retailer, so each micro-batch reads only the buckets it needs.
    """
    spark = events.sparkSession
    changes_df = aggregate_cell_totals(events)
    bucket_expr = build_monthly_bucket_column(
        ["retailer"], job.buckets_per_month(spark)
    )
    totals_table = KeyedTable(
        spark, job.path("month_to_date"), changes_df.schema, CELL, bucket_expr
    )
    forecast_lookup = BucketedLookupTable(predictions, bucket_expr)
    schema = compare_orders_to_forecast(totals_table.read([]), predictions).schema
    comparison_table = KeyedTable(spark, job.path("comparison"), schema, RETAILER_MONTH)

    def upsert_comparison(batch_df: DataFrame, _: int) -> None:
        affected_keys_df = (
            totals_table.upsert(batch_df).select(*RETAILER_MONTH).distinct()
        )
        buckets = collect_bucket_names(affected_keys_df, bucket_expr)
        totals_df, forecast_df = (
            table.read(buckets).join(affected_keys_df, RETAILER_MONTH, "left_semi")
            for table in (totals_table, forecast_lookup)
        )
        comparison_table.upsert(compare_orders_to_forecast(totals_df, forecast_df))

    job.each_batch(changes_df, "comparison", upsert_comparison)
    return comparison_table


def find_first_breaches(orders: DataFrame, allocations: DataFrame) -> DataFrame:
    """Return each cell's first order, by event time, at which the running total exceeds the allocation."""

    def add_running_total(df: DataFrame, group_ops: GroupOps) -> DataFrame:
        return group_ops.scan(
            df,
            asc_nulls_last(["event_time", "event_id"]),
            sums={"running_total": F.col("quantity")},
        )

    joined_df = orders.join(allocations, CELL).distinct()
    breaches_df = apply_by_group(
        joined_df, CELL, add_running_total, sized_by=orders
    ).filter(F.col("running_total") > F.col("max_allocation"))
    first_breach = F.min(
        F.struct("event_time", "event_id", "running_total", "max_allocation")
    )
    return (
        breaches_df.groupBy(*CELL)
        .agg(first_breach.alias("first"))
        .select(*CELL, "first.*")
    )


def track_alerts(job: StreamJob, events: DataFrame, ledger: DataFrame) -> KeyedTable:
    """Maintain the result of :func:`find_first_breaches`, updating or retracting alerts as late orders arrive.

    This requires a cell's full order history, which may be too large for one state entry. Orders are stored in a
    table bucketed by month and series instead, and each micro-batch recomputes only the affected cells from
    their buckets.
    """
    spark = events.sparkSession
    bucket_expr = build_monthly_bucket_column(SERIES, job.buckets_per_month(spark))
    orders_df = assign_events_to_cells(events).select(
        *CELL, "event_id", "event_time", "quantity"
    )
    history_table = Table(
        spark,
        job.path("orders"),
        orders_df.withColumn(BUCKET_COLUMN, bucket_expr).schema,
        partition_by=BUCKET_COLUMN,
    )
    allocation_lookup = BucketedLookupTable(
        max_per_cell(ledger, "max_allocation"), bucket_expr
    )
    alerts_table = KeyedTable(spark, job.path("alerts"), ALERT, CELL)

    def upsert_alerts(batch_df: DataFrame, _: int) -> None:
        affected_keys_df = (
            history_table.append(repartition_by_bucket(batch_df, bucket_expr))
            .select(*CELL)
            .distinct()
        )
        history_table.compact(lambda df: df.distinct())
        buckets = collect_bucket_names(affected_keys_df, bucket_expr)
        allocations_df = checkpoint(
            allocation_lookup.read(buckets).join(affected_keys_df, CELL, "left_semi")
        )
        changes_df = allocations_df.select(*CELL).join(
            find_first_breaches(history_table.read(buckets), allocations_df),
            CELL,
            "left",
        )
        alerts_table.upsert(
            changes_df.withColumn(DELETED_COLUMN, F.col("event_id").isNull())
        )

    job.each_batch(orders_df, "alerts", upsert_alerts)
    return alerts_table


def track_channel_windows(
    job: StreamJob,
    events: DataFrame,
    retailers: DataFrame,
    days: int = 7,
    allowed_delay: timedelta = timedelta(hours=72),
) -> KeyedTable:
    """Maintain order and return totals per channel over sliding windows of ``days`` starting at each UTC midnight.

    Lateness is based on the time the retailer sent an order rather than its arrival time, so the result does not
    depend on micro-batch boundaries. Orders sent too late are deduplicated and written to ``too_late``.
    """
    quantity = F.col("quantity")
    valid_df = events.filter(all_not_null(["event_time", "quantity"]))
    is_too_late = F.unix_micros("sent_at") - F.unix_micros(
        "event_time"
    ) > allowed_delay // timedelta(microseconds=1)
    window_totals_df = (
        deduplicate_orders(valid_df.filter(~is_too_late))
        .join(checkpoint(retailer_channels(retailers)), "retailer", "left")
        .groupBy(
            F.window("event_time", f"{days} days", "1 day")["start"].alias(
                "window_start"
            ),
            "retailer_type",
        )
        .agg(
            F.count("*").alias("n_events"),
            sum_where(quantity > 0, quantity).alias("ordered"),
            sum_where(quantity < 0, -quantity).alias("returned"),
        )
    )
    job.set_aside(deduplicate_orders(valid_df.filter(is_too_late)), "too_late")
    return job.keep_current(
        window_totals_df, "windows", ["window_start", "retailer_type"]
    )
