"""Split feature rows into training, holdout and pending (to be forecast) sets.

Split after deriving features, because lags and running means depend on neighbouring rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockcast.functions.calendar import Period
from stockcast.schemas import LABEL, MONTH

HOLDOUT = Period(2020, (10, 11, 12))


def is_labelled() -> Column:
    return F.col(LABEL).isNotNull()


def is_training(holdout: Period = HOLDOUT) -> Column:
    """Match labelled rows outside the holdout period, including months after it."""
    return ~holdout.contains() & is_labelled()


def is_pending() -> Column:
    """Match rows for which the retailer has not requested stock yet."""
    return F.col("inventory_requested").isNull()


def assign_sets(features: DataFrame, holdout: Period = HOLDOUT) -> DataFrame:
    """Add ``set_name`` as 'holdout' or 'training', and emit an extra 'pending' copy of each pending row."""
    base_set = F.when(holdout.contains(), "holdout").otherwise("training")
    set_names = F.when(is_pending(), F.array(base_set, F.lit("pending"))).otherwise(
        F.array(base_set)
    )
    return features.withColumn("set_name", F.explode(set_names))


def summarise_sets(splits: DataFrame) -> DataFrame:
    """Compute row counts, mean label and mean lag per set and month."""
    return splits.groupBy("set_name", *MONTH).agg(
        F.count("*").alias("n_rows"),
        F.count(LABEL).alias("n_labelled"),
        F.avg(LABEL).alias("mean_label"),
        F.avg("mtd_consumption_lag_1").alias("mean_lag"),
    )
