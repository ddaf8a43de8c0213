"""Scalable join helpers: size-checked broadcasts and salting for skewed keys."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.runtime import (
    checkpoint,
    map_concurrently,
    max_task_rows,
    choose_num_partitions,
)

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
BYTES_PER_FIELD = 16


def fits_broadcast(n_rows: int, n_columns: int, text_bytes: int = 0) -> bool:
    """Check whether a table of the given size is small enough to broadcast."""
    return n_rows * n_columns * BYTES_PER_FIELD + text_bytes <= MAX_BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame, n_rows: int, text_bytes: int = 0) -> DataFrame:
    """Broadcast ``rows`` if it fits the size limit; otherwise return it unchanged for a shuffle join."""
    return (
        F.broadcast(rows)
        if fits_broadcast(n_rows, len(rows.columns), text_bytes)
        else rows
    )


def hint_hash_join(df: DataFrame, n_rows: int, text_bytes: int = 0) -> DataFrame:
    """Mark ``df``, which must have unique keys, as the build side of a hash join to avoid a sort.

    Uses a broadcast hash join if the whole table fits the broadcast limit, or a shuffle hash join if one
    shuffle partition does. Otherwise adds no hint, leaving a sort-merge join, which can spill to disk.
    """
    n_columns = len(df.columns)
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if fits_broadcast(n_rows, n_columns, text_bytes):
        return F.broadcast(df)
    partition_fits = fits_broadcast(
        math.ceil(n_rows / n_partitions),
        n_columns,
        math.ceil(text_bytes / n_partitions),
    )
    return df.hint("shuffle_hash") if partition_fits else df


def null_safe_join(
    rows: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, matching ``groupBy`` semantics."""
    aliases = {key: f"_group_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return rows.join(groups.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def salted_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join with two-sided salting to distribute the output evenly when either side is skewed.

    Each row of a skewed key is hashed to one salt on its own side and replicated across all salts of the
    other side. Every matching pair therefore lands in exactly one salt combination, and each combination
    is small enough for one task. Rows with unskewed keys are not replicated.
    """
    spark = left.sparkSession
    rows_per_salt = math.isqrt(max_task_rows(spark))
    left, right = map_concurrently(
        spark,
        lambda df: checkpoint(
            df.withColumn("_serial", F.monotonically_increasing_id())
        ),
        [left, right],
    )
    counts = [
        df.groupBy(*keys).agg(F.count("*").alias(name))
        for df, name in ((left, "_left"), (right, "_right"))
    ]
    sizes = checkpoint(counts[0].join(counts[1], list(keys)))
    is_skewed = F.greatest("_left", "_right") > rows_per_salt
    n_pairs, n_skewed = sizes.agg(
        F.sum(F.col("_left") * F.col("_right")), F.count_if(is_skewed)
    ).first()
    skewed_sizes = broadcast_if_small(sizes.filter(is_skewed), n_skewed)
    salted_keys = [*keys, "_left", "_right"]

    def add_salts(df: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        n_salts, n_other_salts = (
            F.ceil(F.coalesce(name, F.lit(1)) / rows_per_salt)
            for name in (salt_col, other_salt_col)
        )
        salted = df.join(skewed_sizes, list(keys), "left").withColumn(
            salt_col, F.pmod(F.xxhash64("_serial"), n_salts)
        )
        replicated = salted.withColumn(
            other_salt_col, F.explode(F.sequence(F.lit(0), n_other_salts - 1))
        )
        return replicated.drop("_serial").repartition(
            choose_num_partitions(spark, n_pairs or 0), *salted_keys
        )

    joined = add_salts(left, "_left", "_right").join(
        add_salts(right, "_right", "_left").hint("merge"), salted_keys
    )
    return joined.drop("_left", "_right")
