"""Lag and running mean window features, both log1p-transformed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.functions.logic import asc_nulls_last
from stockcast.functions.measures import zero_if_null
from stockcast.operators.groups import GroupOps

POSITION = "position"


def with_logged_lags(
    rows: DataFrame,
    groups: GroupOps,
    order: Sequence[str],
    columns: Sequence[str],
    offsets: Sequence[int],
) -> DataFrame:
    """Add a log1p-transformed ``<column>_lag_<offset>`` for each column and offset, plus a one-based ``POSITION``.

    Offsets are measured in rows, so lags skip over missing months. Null lag values are treated as 0.
    """
    lags = {
        f"{column}_lag_{offset}": (column, offset)
        for column in columns
        for offset in offsets
    }
    scanned = groups.scan(
        rows, asc_nulls_last(order), lags=lags, sums={POSITION: F.lit(1)}
    )
    return scanned.withColumns(
        {name: F.log1p(zero_if_null(F.col(name))) for name in lags}
    )


def with_logged_running_mean(
    rows: DataFrame, groups: GroupOps, order: Sequence[str], column: str, name: str
) -> DataFrame:
    """Add the log1p-transformed running mean of ``column`` and its non-null count, ``n_values``.

    The window includes the current row. Nulls are ignored, and the mean is 0 if there are no values.
    """
    value = F.col(column)
    sums = {name: value, "n_values": value.isNotNull().cast("long")}
    mean = F.try_divide(name, "n_values")
    return groups.scan(rows, asc_nulls_last(order), sums=sums).withColumn(
        name, F.log1p(zero_if_null(mean))
    )
