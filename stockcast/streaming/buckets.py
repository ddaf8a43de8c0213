"""Bucketing by month and key hash, so that each micro-batch reads only the affected buckets."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockcast.functions.calendar import Period
from stockcast.functions.logic import any_of
from stockcast.runtime import scratch_folder
from stockcast.schemas import MONTH
from stockcast.sources.keyed import BUCKET_COLUMN, repartition_by_bucket
from stockcast.sources.tables import Table


def build_monthly_bucket_column(keys: Sequence[str], buckets_per_month: int) -> Column:
    """Return a column expression for the bucket name, formatted as ``<year>_<month>_<number>``."""
    return F.concat_ws("_", *MONTH, F.pmod(F.xxhash64(*keys), F.lit(buckets_per_month)))


def collect_bucket_names(rows: DataFrame, bucket_expr: Column) -> list[str]:
    return [name for (name,) in rows.select(bucket_expr).distinct().collect()]


class BucketedLookupTable:
    """A lookup table for streaming jobs. Each month is materialized into buckets on first access."""

    def __init__(self, rows: DataFrame, bucket_expr: Column) -> None:
        spark = rows.sparkSession
        schema = repartition_by_bucket(rows, bucket_expr).schema
        self._rows = rows
        self._bucket = bucket_expr
        self._months = set()
        self._copy = Table(
            spark, scratch_folder(spark, "bucketed"), schema, BUCKET_COLUMN
        )

    def read(self, buckets: Collection[str]) -> DataFrame:
        required_months = {
            Period(int(year), (int(month),))
            for year, month, _ in (name.split("_") for name in buckets)
        }
        if missing_months := required_months - self._months:
            missing_df = self._rows.filter(
                any_of(month.contains() for month in missing_months)
            )
            self._copy.append(repartition_by_bucket(missing_df, self._bucket))
            self._months |= missing_months
        return self._copy.read(buckets).drop(BUCKET_COLUMN)
