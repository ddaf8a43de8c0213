"""Quantiles, distinct counts and heavy hitters from mergeable summaries of bounded size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.functions.calendar import utc_year_and_month
from stockcast.functions.logic import all_not_null
from stockcast.operators.groups import SlicedGroupOps
from stockcast.schemas import MONTH

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

_RETAILER_YEAR = ["retailer", "calendar_year"]


def estimate_consumption_quantiles(
    ledger: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate consumption quantiles per retailer and year, plus yearly rollups with a null retailer."""
    estimates = F.percentile_approx(
        "mtd_consumption", list(QUANTILES.values()), round(1 / rank_error)
    )
    return (
        ledger.filter(F.col("mtd_consumption").isNotNull())
        .groupingSets([_RETAILER_YEAR, ["calendar_year"]], *_RETAILER_YEAR)
        .agg(
            F.count("*").alias("n_rows"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES))
        )
    )


def estimate_active_product_counts(feeds: DataFrame, size_bits: int = 14) -> DataFrame:
    """Estimate the number of distinct products sold, over a cube of retailer and year.

    A theta sketch keeps the 2 ** ``size_bits`` smallest hashes of a set, for an error of about 0.8% at
    the default. It depends only on the distinct values, and rollups merge the finest-grained sketches.
    """
    sales = feeds.filter(
        all_not_null(["productsku", *_RETAILER_YEAR]) & (F.col("sales") > 0)
    )
    sketches = sales.groupBy(*_RETAILER_YEAR).agg(
        F.count("*").alias("n_rows"),
        F.theta_sketch_agg("productsku", size_bits).alias("products"),
    )
    return sketches.cube(*_RETAILER_YEAR).agg(
        F.sum("n_rows").alias("n_rows"),
        F.theta_sketch_estimate(F.theta_union_agg("products", size_bits)).alias(
            "n_products"
        ),
    )


def find_heavy_hitters(events: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find products that account for at least ``min_share`` of a month's order events.

    Deduplicating redelivered events already requires a shuffle, after which exact counts cost no more than
    a sketch: they are partially aggregated before their own shuffle, regardless of product skew.
    """
    valid_events = events.filter(all_not_null(["event_time", "productsku"]))
    orders = valid_events.select(
        "event_id", *utc_year_and_month(F.col("event_time")), "productsku"
    ).distinct()
    counts = orders.groupBy(*MONTH, "productsku").agg(F.count("*").alias("n_events"))
    counts_with_totals = SlicedGroupOps(MONTH).totals(counts, n_month=F.sum("n_events"))
    return counts_with_totals.filter(F.col("n_events") / F.col("n_month") >= min_share)
