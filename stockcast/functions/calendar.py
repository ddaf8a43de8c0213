"""Calendar arithmetic on the ``calendar_year`` and ``calendar_month`` columns."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


@dataclass(frozen=True)
class Period:
    """A set of months within one calendar year."""

    year: int
    months: tuple[int, ...]

    def contains(self) -> Column:
        """Return whether a row falls in the period. Never null, so its negation is the exact complement."""
        year = F.col("calendar_year")
        month = F.col("calendar_month")
        return (
            year.isNotNull()
            & month.isNotNull()
            & (year == self.year)
            & month.isin(*self.months)
        )

    def is_ahead(self) -> Column:
        """Return whether the period starts after a row's month."""
        year = F.col("calendar_year")
        return (year < self.year) | (
            (year == self.year) & (F.col("calendar_month") < min(self.months))
        )


def is_valid_month() -> Column:
    return F.col("calendar_month").between(1, 12)


def month_index() -> Column:
    """Return the number of months since January of year 0, which is consecutive across year boundaries."""
    return F.col("calendar_year").cast("long") * 12 + F.col("calendar_month") - 1


def year_and_month(index: Column) -> list[Column]:
    """Convert a :func:`month_index` value back to year and month columns."""
    return [
        F.floor(index / 12).try_cast("int").alias("calendar_year"),
        (F.pmod(index, F.lit(12)) + 1).cast("int").alias("calendar_month"),
    ]


def utc_year_and_month(timestamp: Column) -> list[Column]:
    """Extract a timestamp's year and month in UTC, regardless of the session time zone."""
    utc_date = F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
    return [
        F.year(utc_date).alias("calendar_year"),
        F.month(utc_date).alias("calendar_month"),
    ]
