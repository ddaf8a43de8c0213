"""Build the monthly panel by joining the ledger to feed reports and the product and retailer dimensions."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.functions.calendar import is_valid_month, month_index, year_and_month
from stockcast.schemas import MONTH


@dataclass(frozen=True)
class Inputs:
    """The input tables for a forecast.

    Attributes:
        feeds: the union of all retailer feeds.
        scope: key columns shared by all four tables that split them into independent datasets, such
            as the request id. Rows from different scopes are never joined or aggregated together.
    """

    ledger: DataFrame
    products: DataFrame
    retailers: DataFrame
    feeds: DataFrame
    scope: Sequence[str] = ()

    def restricted(self, filter_fn: Callable[[DataFrame], DataFrame]) -> "Inputs":
        """Return a copy with ``filter_fn`` applied to the ledger and feeds."""
        return replace(self, ledger=filter_fn(self.ledger), feeds=filter_fn(self.feeds))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_feed_tables(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union the feeds, recording each row's source in the ``feed`` column."""
    return union_by_name(
        df.select(F.lit(name).alias("feed"), "*") for name, df in feeds.items()
    )


def with_products(
    df: DataFrame, products: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Left join product attributes. Duplicate product keys produce one row per match."""
    return df.join(
        products.withColumnRenamed("product_id", "productsku"),
        [*scope, "productsku"],
        "left",
    )


def with_retailers(
    df: DataFrame, retailers: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Left join retailer name and channel. Duplicate retailer keys produce one row per match."""
    return df.join(
        retailers.withColumnRenamed("retail_id", "retailer"),
        [*scope, "retailer"],
        "left",
    )


def shift_feed_months(feeds: DataFrame, months: int) -> DataFrame:
    """Shift reports forward by ``months`` calendar months. A nonzero shift drops rows with invalid months."""
    if months == 0:
        return feeds
    return feeds.filter(is_valid_month()).withColumns(
        dict(zip(MONTH, year_and_month(month_index() + months)))
    )


def join_feed_reports(
    ledger: DataFrame, feeds: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Inner join the ledger to feed reports on the cell key, producing one row per match."""
    return ledger.join(feeds, [*scope, "productsku", "retailer", *MONTH])
