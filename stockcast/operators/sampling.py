"""Deterministic hash-based sampling, independent of partitioning and row order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockcast.errors import ConfigurationError

_DRAW_BITS = 53


def uniform_draw(columns: Sequence[str], seed: int) -> Column:
    """Hash ``seed`` and ``columns`` to a deterministic pseudorandom value in [0, 1)."""
    # xxhash64 skips nulls, so (null, 1) and (1, null) would collide without the null flags.
    null_flags = (F.col(name).isNull() for name in columns)
    row_hash = F.xxhash64(F.lit(seed), *columns, *null_flags)
    return F.shiftrightunsigned(row_hash, 64 - _DRAW_BITS) / float(1 << _DRAW_BITS)


def sample_fraction(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample each distinct row with probability ``fraction``. Duplicates are kept or dropped together."""
    if not 0 <= fraction <= 1:
        raise ConfigurationError(f"a fraction must lie between 0 and 1, not {fraction}")
    return df if fraction == 1 else df.filter(uniform_draw(df.columns, seed) < fraction)
