"""Consumption reports: shares, totals, growth, top products and seasonality."""

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from stockcast.functions.calendar import is_valid_month
from stockcast.functions.measures import ratio_if_positive, sum_where
from stockcast.operators.cells import (
    consumption_cells,
    product_attributes,
    retailer_channels,
)
from stockcast.operators.groups import SlicedGroupOps
from stockcast.operators.ordering import with_ranks
from stockcast.operators.panel import (
    Inputs,
    with_products,
    join_feed_reports,
    with_retailers,
)
from stockcast.runtime import checkpoint
from stockcast.schemas import CELL, MONTH, RETAILER_MONTH, SERIES

_PRODUCT_YEAR = ["calendar_year", "productsku"]


def compute_retailer_shares(ledger: DataFrame, retailers: DataFrame) -> DataFrame:
    """Compute each retailer's monthly consumption and its share of the month and channel totals.

    Products are aggregated first, so each window partition holds only one row per retailer.
    """
    monthly = (
        consumption_cells(ledger)
        .groupBy(*RETAILER_MONTH)
        .agg(
            F.count("*").alias("n_products"), F.sum("consumption").alias("consumption")
        )
    )
    month_total = F.sum("consumption").over(Window.partitionBy(*MONTH))
    channel_total = F.sum("consumption").over(
        Window.partitionBy(*MONTH, "retailer_type")
    )
    return monthly.join(retailer_channels(retailers), "retailer", "left").select(
        *RETAILER_MONTH,
        "retailer_type",
        "n_products",
        "consumption",
        F.try_divide("consumption", month_total).alias("share_of_month"),
        F.try_divide("consumption", channel_total).alias("share_of_channel"),
        F.try_divide(channel_total, month_total).alias("channel_share"),
    )


def summarize_sales_by_feed(inputs: Inputs) -> DataFrame:
    """Compare reported sales with ledger consumption over the full panel, by feed, channel, season and year.

    Each input is pre-aggregated by join key, so duplicate keys scale the totals without causing join fan-out.
    """

    def pre_aggregate(
        df: DataFrame, keys: list[str], count: str, *measures: str
    ) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.count("*").alias(count), *(F.sum(name).alias(name) for name in measures)
        )

    joined = join_feed_reports(
        pre_aggregate(inputs.ledger, CELL, "n_booked", "mtd_consumption"),
        pre_aggregate(inputs.feeds, [*CELL, "feed"], "n_reported", "sales"),
    )
    panel = with_retailers(
        with_products(
            joined,
            pre_aggregate(inputs.products, ["product_id", "season"], "n_products"),
        ),
        pre_aggregate(inputs.retailers, ["retail_id", "retailer_type"], "n_retailers"),
    )
    dimension_fanout = F.coalesce("n_products", F.lit(1)) * F.coalesce(
        "n_retailers", F.lit(1)
    )
    return panel.groupBy("feed", "retailer_type", "season", "calendar_year").agg(
        F.sum(F.col("n_booked") * F.col("n_reported") * dimension_fanout).alias(
            "n_rows"
        ),
        F.sum(F.col("sales") * F.col("n_booked") * dimension_fanout).alias("sales"),
        F.sum(F.col("mtd_consumption") * F.col("n_reported") * dimension_fanout).alias(
            "consumption"
        ),
    )


def build_consumption_cube(
    ledger: DataFrame, products: DataFrame, retailers: DataFrame
) -> DataFrame:
    """Aggregate cells, distinct products and consumption for all 16 subsets of channel, collection, season and year.

    ``rolled_up`` is a bitmask of the dimensions a row aggregates over, with values 8, 4, 2 and 1 in that order.

    A product has one collection and season, so the cube is built in two steps: over channel and year
    within each product, then over its attributes. The second step counts products by counting rows,
    which avoids a distinct count over 16 copies of the data.
    """
    sums = [F.sum(name).alias(name) for name in ("n_cells", "consumption")]
    base_totals = (
        consumption_cells(ledger)
        .join(retailer_channels(retailers), "retailer", "left")
        .groupBy("productsku", "retailer_type", "calendar_year")
        .agg(F.count("*").alias("n_cells"), F.sum("consumption").alias("consumption"))
    )
    per_product = _partial_cube(
        base_totals, ["productsku"], "retailer_type", "calendar_year"
    ).agg(
        (8 * F.grouping("retailer_type") + F.grouping("calendar_year")).alias(
            "first_bits"
        ),
        *sums,
    )
    enriched = per_product.join(
        product_attributes(products, "collection", "season"), "productsku", "left"
    )
    cube = _partial_cube(
        enriched,
        ["first_bits", "retailer_type", "calendar_year"],
        "collection",
        "season",
    ).agg(
        (4 * F.grouping("collection") + 2 * F.grouping("season")).alias("second_bits"),
        F.count("*").alias("n_products"),
        *sums,
    )
    rolled_up = (F.col("first_bits") + F.col("second_bits")).alias("rolled_up")
    dimensions = ["retailer_type", "collection", "season", "calendar_year"]
    return cube.select(rolled_up, *dimensions, "n_cells", "n_products", "consumption")


def _partial_cube(
    df: DataFrame, fixed_cols: list[str], first_dim: str, second_dim: str
) -> GroupedData:
    """Group by ``fixed_cols`` combined with every subset of the two dimensions."""
    grouping_sets = [
        [*fixed_cols, *subset]
        for subset in ([first_dim, second_dim], [first_dim], [second_dim], [])
    ]
    return df.groupingSets(grouping_sets, *fixed_cols, first_dim, second_dim)


def compute_year_over_year(ledger: DataFrame) -> DataFrame:
    """Compute the year-over-year change per retailer-month, split into continuing, new and dropped products."""
    year = F.col("calendar_year")
    consumption = F.col("mtd_consumption")
    null_value = F.lit(None).cast("double")
    stacked_years = F.stack(
        F.lit(2),
        year,
        consumption,
        null_value,
        F.try_add(year, F.lit(1)),
        null_value,
        consumption,
    )
    paired = (
        ledger.filter(consumption.isNotNull())
        .select(
            *SERIES,
            "calendar_month",
            stacked_years.alias("calendar_year", "now", "before"),
        )
        .groupBy(*CELL)
        .agg(F.max("now").alias("now"), F.max("before").alias("before"))
    )
    current, previous = F.col("now"), F.col("before")
    is_continuing = current.isNotNull() & previous.isNotNull()
    change = sum_where(is_continuing, current - previous)
    monthly = paired.groupBy(*RETAILER_MONTH).agg(
        F.sum(current).alias("consumption"),
        sum_where(previous.isNotNull(), previous).alias("last_year"),
        change.alias("continuing_change"),
        sum_where(previous.isNull(), current).alias("new_units"),
        sum_where(current.isNull(), previous).alias("dropped_units"),
        ratio_if_positive(change, sum_where(is_continuing, previous)).alias(
            "like_for_like"
        ),
    )
    return monthly.filter(F.col("consumption").isNotNull())


def rank_top_products(ledger: DataFrame, count: int = 10) -> DataFrame:
    """Return each retailer's top ``count`` products by consumption per year, with their rank across all retailers."""
    yearly = checkpoint(
        consumption_cells(ledger)
        .groupBy("retailer", *_PRODUCT_YEAR)
        .agg(F.sum("consumption").alias("consumption"))
    )
    totals = yearly.groupBy(*_PRODUCT_YEAR).agg(F.sum("consumption").alias("total"))
    overall_ranks = with_ranks(
        totals,
        ["calendar_year"],
        [F.desc("total"), F.asc("productsku")],
        "overall_rank",
        start=1,
    )
    # Spark applies the top-N limit within each partition before this shuffle, so large retailers don't cause skew.
    rank_window = Window.partitionBy("retailer", "calendar_year").orderBy(
        F.desc("consumption"), "productsku"
    )
    top_products = yearly.withColumn(
        "retailer_rank", F.row_number().over(rank_window)
    ).filter(F.col("retailer_rank") <= count)
    return top_products.join(overall_ranks, _PRODUCT_YEAR).select(
        "retailer",
        "calendar_year",
        "retailer_rank",
        "productsku",
        "consumption",
        "overall_rank",
        F.try_divide("consumption", "total").alias("share_of_product"),
    )


def classify_abc(
    ledger: DataFrame, a_share: float = 0.8, b_share: float = 0.95
) -> DataFrame:
    """Assign each product a yearly ABC class based on the cumulative consumption share of higher-ranked products."""
    yearly = (
        consumption_cells(ledger)
        .groupBy(*_PRODUCT_YEAR)
        .agg(F.sum("consumption").alias("consumption"))
    )
    group_ops = SlicedGroupOps(["calendar_year"])
    sort_order = [F.desc("consumption"), F.asc("productsku")]
    cumulative = group_ops.scan(
        yearly.filter(F.col("consumption") > 0),
        sort_order,
        sums={"so_far": F.col("consumption")},
    )
    ranked = group_ops.totals(cumulative, total=F.max("so_far"))
    preceding_share = (F.col("so_far") - F.col("consumption")) / F.col("total")
    return ranked.select(
        *_PRODUCT_YEAR,
        "consumption",
        (F.col("so_far") / F.col("total")).alias("cumulative_share"),
        F.when(preceding_share < a_share, "A")
        .when(preceding_share < b_share, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def compute_seasonal_indexes(
    ledger: DataFrame, products: DataFrame, retailers: DataFrame
) -> DataFrame:
    """Compute each month's consumption relative to its yearly mean, averaged by product season and channel.

    Only years in which a series has all twelve months and a positive total are included.
    """
    year_window = Window.partitionBy(*SERIES, "calendar_year")
    index = ratio_if_positive(
        F.col("consumption"), F.avg("consumption").over(year_window)
    )
    return (
        consumption_cells(ledger.filter(is_valid_month()))
        .withColumn("index", F.when(F.count("*").over(year_window) == 12, index))
        .filter(F.col("index").isNotNull())
        .join(retailer_channels(retailers), "retailer", "left")
        .join(product_attributes(products, "season"), "productsku", "left")
        .groupBy("season", "retailer_type", "calendar_month")
        .agg(F.count("*").alias("n_series"), F.avg("index").alias("seasonal_index"))
    )
