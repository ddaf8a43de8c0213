"""Numeric expressions for measures: null handling, log scaling, flooring and allocation caps."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < math.inf, value)


def zero_if_null(value: Column) -> Column:
    return F.coalesce(value, F.lit(0.0))


def floor_at_zero(value: Column) -> Column:
    """Clamp negative values to 0. Unlike ``greatest``, this preserves nulls."""
    return F.when(value < 0, 0.0).otherwise(value)


def cap_at(value: Column, allocation: Column) -> Column:
    """Cap ``value`` at ``allocation``. A null allocation means no cap."""
    return F.when(value >= allocation, allocation).otherwise(value)


def predicted_units(log_prediction: Column) -> Column:
    """Convert a prediction on the ln(1 + x) scale to units, floored at 0."""
    return floor_at_zero(F.expm1(log_prediction))


def ratio_if_positive(numerator: Column, denominator: Column) -> Column:
    """Return the ratio if the denominator is positive, otherwise null."""
    return F.when(denominator > 0, F.try_divide(numerator, denominator))


def sum_where(condition: Column, value: Column) -> Column:
    """Sum ``value`` over the rows that match ``condition``, returning 0 if there are none."""
    return zero_if_null(F.sum(F.when(condition, value)))


def root_mean_square(error: Column) -> Column:
    """Aggregate ``error`` to its root mean square."""
    return F.sqrt(F.avg(error * error))


def deterministic_sum(value: Column) -> Column:
    """Sum log-scale values as decimals so that rounding does not depend on row order."""
    return F.sum(value.cast("decimal(28, 12)")).cast("double")
