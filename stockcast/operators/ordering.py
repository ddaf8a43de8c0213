"""Global sorting and row numbering without shuffling the table into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockcast.functions.logic import array_literal, asc_nulls_last
from stockcast.operators.joins import null_safe_join
from stockcast.runtime import checkpoint, choose_num_partitions
from stockcast.schemas import LONG

SLICE_ID = "_slice"
SLICE_OFFSET = "_place"

# monotonically_increasing_id stores the row offset within a partition in its lower 33 bits.
_SLICE_OFFSET_MASK = (1 << 33) - 1


def sort_into_slices(
    df: DataFrame, order: Sequence[Column], from_files: bool = False
) -> tuple[DataFrame, int]:
    """Sort into balanced range partitions (slices), adding zero-based ``SLICE_ID`` and ``SLICE_OFFSET``.

    A unique row id breaks ties, so heavily duplicated rows do not cause partition skew. Row ids and
    range boundaries are nondeterministic; checkpointing keeps them consistent across downstream
    reads and task retries.

    Args:
        from_files: whether the input comes from files or a checkpoint without a shuffle. Its order is
            then deterministic, so one checkpoint can be skipped.

    Returns:
        The sorted DataFrame and the number of slices.
    """
    indexed = df.withColumn(SLICE_OFFSET, F.monotonically_increasing_id())
    indexed = indexed if from_files else checkpoint(indexed)
    n_slices = choose_num_partitions(df.sparkSession, indexed.count())
    partitioned = indexed.repartitionByRange(
        n_slices, *order, F.col(SLICE_OFFSET)
    ).sortWithinPartitions(*order)
    offset = F.monotonically_increasing_id().bitwiseAND(_SLICE_OFFSET_MASK)
    return (
        checkpoint(
            partitioned.withColumns(
                {SLICE_ID: F.spark_partition_id(), SLICE_OFFSET: offset}
            )
        ),
        n_slices,
    )


def with_row_ids(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "id",
    start: int = 0,
    from_files: bool = False,
) -> DataFrame:
    """Prepend a column of consecutive row ids, ordered by ``order`` and beginning at ``start``.

    The output partitions follow the same order. Only one count per slice is collected to the driver.
    """
    sliced, _ = sort_into_slices(df, order, from_files)
    slice_sizes = dict(sliced.groupBy(SLICE_ID).count().collect())
    start_ids = list(
        accumulate(
            (
                slice_sizes.get(slice_id, 0)
                for slice_id in range(max(slice_sizes, default=0))
            ),
            initial=start,
        )
    )
    return sliced.select(
        (array_literal(start_ids, LONG)[F.col(SLICE_ID)] + F.col(SLICE_OFFSET)).alias(
            name
        ),
        *df.columns
    )


def with_ranks(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    name: str,
    start: int = 0,
) -> DataFrame:
    """Number the rows within each group from ``start``. Intended for a small number of large groups."""
    numbered = with_row_ids(df, [*asc_nulls_last(keys), *order], name)
    group_offsets = numbered.groupBy(*keys).agg(F.min(name).alias("_first"))
    rank = F.col(name) - F.col("_first") + start
    return (
        null_safe_join(numbered, group_offsets, keys)
        .withColumn(name, rank)
        .drop("_first")
    )


def first_rows(df: DataFrame, keys: Sequence[str], count: int) -> DataFrame:
    """Return the first ``count`` rows by non-null ``keys``, with a zero-based ``row_no``. Runs as a top-k query."""
    value_columns = [name for name in df.columns if name not in keys]
    top_k = df.orderBy(*keys).limit(count)
    collected = top_k.agg(
        F.sort_array(F.collect_list(F.struct(*keys, *value_columns))).alias("top")
    )
    numbered = collected.select(F.posexplode("top").alias("row_no", "row"))
    return numbered.select(
        "row_no", *(F.col("row")[name].alias(name) for name in df.columns)
    )
