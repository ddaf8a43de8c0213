"""Build the feature table shared by training and scoring.

Some column names are misleading. By default, ``last_mo_inventory`` and ``last_mo_sales`` come from
the row's own month; pass ``month_offset=1`` to use the previous month. ``last_mo_sales_avg`` is a
running mean across retailers within a product and month, not over time.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.operators.groups import (
    WindowGroupOps,
    apply_by_group,
    filter_skewed_keys,
)
from stockcast.operators.joins import salted_join
from stockcast.operators.panel import (
    Inputs,
    shift_feed_months,
    union_by_name,
    with_products,
    join_feed_reports,
    with_retailers,
)
from stockcast.operators.windows import (
    POSITION,
    with_logged_lags,
    with_logged_running_mean,
)
from stockcast.runtime import checkpoint, max_task_rows, repartition_by_keys
from stockcast.schemas import (
    CELL,
    FEATURES,
    PRODUCT_MONTH,
    MONTH,
    PRODUCT_ATTRIBUTES,
    RETAILER_ATTRIBUTES,
)

RAW_ALLOCATION = "raw_allocation"
RAW_CONSUMPTION = "raw_consumption"

LAG_GROUP = ["productsku", "retailer", "calendar_year"]

# Spark doesn't guarantee row order, so the remaining columns break ties between rows of the same cell.
_LAG_ORDER = [
    "calendar_month",
    "mtd_consumption",
    "sales",
    "inventory",
    "max_allocation",
    "inventory_requested",
    *RETAILER_ATTRIBUTES,
    *PRODUCT_ATTRIBUTES,
]
REPORT_NAMES = {"inventory": "last_mo_inventory", "sales": "last_mo_sales"}
_LOG_COLUMNS = [*REPORT_NAMES.values(), "max_allocation", "mtd_consumption"]

_REQUIRE_ALL_CLUSTER_KEYS_CONF = "spark.sql.requireAllClusterKeysForCoPartition"

_add_lag = partial(
    with_logged_lags, order=_LAG_ORDER, columns=["mtd_consumption"], offsets=[1]
)
# Sort by position in the lag window so both features process identical rows in the same order.
_add_mean = partial(
    with_logged_running_mean,
    order=["retailer", POSITION],
    column="sales",
    name="last_mo_sales_avg",
)


def derive_features(
    inputs: Inputs, month_offset: int = 0, year: int | None = None
) -> DataFrame:
    """Compute the 20 feature columns, followed by ``RAW_ALLOCATION``, ``RAW_CONSUMPTION`` and ``POSITION``.

    The result has one row per combination of ledger row, feed report from ``month_offset`` months
    earlier, and matching product and retailer records, so duplicate keys fan out.

    Args:
        year: restricts the result to this year. No feature crosses a year boundary, so other years are
            filtered out before skew detection.
    """
    inputs = replace(inputs, feeds=shift_feed_months(inputs.feeds, month_offset))
    if year is not None:
        inputs = inputs.restricted(
            lambda facts: facts.filter(F.col("calendar_year") == year)
        )
    sizes = checkpoint(_estimate_product_sizes(inputs))
    skewed_keys = _find_skewed_products(sizes)
    n_unskewed = _count_unskewed_rows(sizes)
    if skewed_keys is None:
        history = _history_by_product(inputs, n_unskewed)
    else:
        unskewed, skewed = _split_skewed_inputs(inputs, skewed_keys)
        history = _history_by_product(unskewed, n_unskewed).unionByName(
            _derive_skewed_history(skewed)
        )
    return history.withColumnsRenamed(REPORT_NAMES).select(
        *(
            F.log1p(name).alias(name) if name in _LOG_COLUMNS else name
            for name in FEATURES.names
        ),
        F.col("max_allocation").alias(RAW_ALLOCATION),
        F.col("mtd_consumption").alias(RAW_CONSUMPTION),
        POSITION,
        *inputs.scope,
    )


def build_feature_table(
    inputs: Inputs, month_offset: int = 0, year: int | None = None
) -> DataFrame:
    """Build the feature table in its stored schema: the scope columns and the 20 feature columns."""
    return derive_features(inputs, month_offset, year).select(
        *inputs.scope, *FEATURES.names
    )


def skew_join_feeds(inputs: Inputs) -> DataFrame:
    """Join ledger rows to feed reports on the cell key, salting skewed products to spread them across tasks."""
    skewed_keys = _find_skewed_products(_estimate_product_sizes(inputs))
    if skewed_keys is None:
        return join_feed_reports(inputs.ledger, inputs.feeds, inputs.scope)
    unskewed, skewed = _split_skewed_inputs(inputs, skewed_keys)
    skewed_joined = salted_join(skewed.ledger, skewed.feeds, [*inputs.scope, *CELL])
    return join_feed_reports(unskewed.ledger, unskewed.feeds, inputs.scope).unionByName(
        skewed_joined
    )


def _split_skewed_inputs(
    inputs: Inputs, skewed_keys: DataFrame
) -> tuple[Inputs, Inputs]:
    """Split the inputs by product into an (unskewed, skewed) pair."""
    unskewed = inputs.restricted(
        lambda facts: facts.join(skewed_keys, skewed_keys.columns, "left_anti")
    )
    skewed = inputs.restricted(
        lambda facts: facts.join(skewed_keys, skewed_keys.columns, "left_semi")
    )
    product_keys = skewed_keys.withColumnRenamed("productsku", "product_id")
    return unskewed, replace(
        skewed,
        products=inputs.products.join(product_keys, product_keys.columns, "left_semi"),
    )


def _history_by_product(inputs: Inputs, n_rows: int) -> DataFrame:
    """Compute history features, partitioning by product once for the product join and both windows.

    Product string columns are added after the shuffle and the rows are then sorted twice, so shuffle size is a
    poor estimate of task memory. The partition count is therefore based on ``n_rows``.
    """
    scope = inputs.scope
    product_keys = [*scope, "productsku"]
    requires_all_keys = (
        inputs.ledger.sparkSession.conf.get(_REQUIRE_ALL_CLUSTER_KEYS_CONF).lower()
        == "true"
    )
    partition_keys = (
        [*scope, "productsku", "retailer", *MONTH]
        if requires_all_keys
        else product_keys
    )
    ledger, feeds = (
        repartition_by_keys(facts, partition_keys, n_rows)
        for facts in (inputs.ledger, inputs.feeds)
    )
    joined = join_feed_reports(ledger, feeds.hint("merge"), scope)
    # The final repartition is a no-op if the session config lets the joins preserve their input partitioning.
    if scope:
        # Each scope has its own retailers, so the retailer join may shuffle and lose the product partitioning.
        joined = repartition_by_keys(
            with_retailers(joined, inputs.retailers, scope), product_keys, n_rows
        )
        panel = with_products(joined, inputs.products, scope)
    else:
        panel = _join_dimensions(
            repartition_by_keys(joined, product_keys, n_rows), inputs
        )
    lagged = _add_lag(panel, WindowGroupOps([*scope, *LAG_GROUP]))
    return _add_mean(lagged, WindowGroupOps([*scope, *PRODUCT_MONTH]))


def _derive_skewed_history(inputs: Inputs) -> DataFrame:
    """Salt the join, shuffle each window on its own full key, and slice any groups that are still skewed."""
    scope = inputs.scope
    panel = checkpoint(
        _join_dimensions(
            salted_join(inputs.ledger, inputs.feeds, [*scope, *CELL]), inputs
        )
    )
    lagged = checkpoint(apply_by_group(panel, [*scope, *LAG_GROUP], _add_lag))
    return apply_by_group(lagged, [*scope, *PRODUCT_MONTH], _add_mean)


def _join_dimensions(facts: DataFrame, inputs: Inputs) -> DataFrame:
    return with_retailers(
        with_products(facts, inputs.products, inputs.scope),
        inputs.retailers,
        inputs.scope,
    )


def _find_skewed_products(sizes: DataFrame) -> DataFrame | None:
    """Return the products that exceed the per-task row limit, or None if there are none."""
    return filter_skewed_keys(sizes, F.col("size"), sizes.drop("size").columns)


def _count_unskewed_rows(sizes: DataFrame) -> int:
    """Return the estimated total row count of unskewed products."""
    unskewed = sizes.filter(F.col("size") <= max_task_rows(sizes.sparkSession))
    return int(unskewed.agg(F.sum("size")).first()[0] or 0)


def _estimate_product_sizes(inputs: Inputs) -> DataFrame:
    """Estimate each product's ``size`` in ledger, feed and panel rows before running any joins.

    A cell with sqrt(limit) rows in both the ledger and the feeds already fans out to the per-task row
    limit, so the sampling fraction is chosen to draw about ten of its rows from each side.
    """
    cell_keys = [*inputs.scope, *CELL]
    product_keys = [*inputs.scope, "productsku"]
    fraction = min(1.0, 10 / max_task_rows(inputs.ledger.sparkSession) ** 0.5)
    ledger = inputs.ledger.select(*cell_keys, F.lit(1 / fraction).alias("booked"))
    feeds = inputs.feeds.select(*cell_keys, F.lit(1 / fraction).alias("reported"))
    n_pairs = F.coalesce(F.sum("booked"), F.lit(1)) * F.coalesce(
        F.sum("reported"), F.lit(1)
    )
    cell_sizes = (
        union_by_name([ledger, feeds])
        .sample(fraction, seed=0)
        .groupBy(*cell_keys)
        .agg(n_pairs.alias("pairs"))
    )
    products = inputs.products.select(
        *inputs.scope, F.col("product_id").alias("productsku")
    )
    fanout = F.greatest(F.count_if(F.col("pairs").isNull()), F.lit(1))
    return (
        union_by_name([cell_sizes, products])
        .groupBy(*product_keys)
        .agg((F.sum("pairs") * fanout).alias("size"))
    )
