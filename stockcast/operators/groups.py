"""Skew-aware lags, running sums and totals within groups.

A SQL window processes each group in a single task. That is the cheapest plan for typical groups, but it
doesn't scale to a group holding a large share of the table. :class:`WindowGroupOps` and
:class:`SlicedGroupOps` compute the same columns for these two cases, and :func:`apply_by_group` routes
each group to the appropriate one. The choice affects only performance, never the result.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockcast.functions.logic import array_literal, asc_nulls_last
from stockcast.operators.joins import null_safe_join
from stockcast.operators.ordering import SLICE_OFFSET, SLICE_ID, sort_into_slices
from stockcast.runtime import checkpoint, max_task_rows

# Expected number of rows that skew detection samples from a group at the per-task row limit.
_SAMPLE_HITS = 1_000
_MAX_LISTED_KEYS = 10_000

Lags = Mapping[str, tuple[str, int]]
"""Maps each output column name to its source column and lag offset in rows."""


@dataclass(frozen=True)
class WindowGroupOps:
    """Group operations using standard window functions, for groups that fit in one task."""

    keys: Sequence[str]

    def scan(
        self,
        df: DataFrame,
        order: Sequence[Column],
        *,
        lags: Lags | None = None,
        sums: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add lags and running sums (including the current row) within each group, sorted by ``order``."""
        window = Window.partitionBy(*self.keys).orderBy(*order)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return df.withColumns(
            {
                name: F.lag(source, offset).over(window)
                for name, (source, offset) in (lags or {}).items()
            }
            | {
                name: F.sum(value).over(running_window)
                for name, value in (sums or {}).items()
            }
        )

    def totals(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        """Add group-level aggregates to each row."""
        window = Window.partitionBy(*self.keys)
        return df.withColumns(
            {name: aggregate.over(window) for name, aggregate in aggregates.items()}
        )


@dataclass(frozen=True)
class SlicedGroupOps:
    """The same operations as :class:`WindowGroupOps`, for groups of any size.

    Each group is sorted into slices that are scanned independently. The state a slice needs from
    preceding slices (a subtotal or a few trailing rows) is small and is merged in afterwards.
    """

    keys: Sequence[str]

    def scan(
        self,
        df: DataFrame,
        order: Sequence[Column],
        *,
        lags: Lags | None = None,
        sums: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        sliced, n_slices = sort_into_slices(df, [*asc_nulls_last(self.keys), *order])
        partitioned = sliced.repartitionById(n_slices, SLICE_ID)
        scanned = WindowGroupOps([*self.keys, SLICE_ID]).scan(
            partitioned, [F.col(SLICE_OFFSET)], lags=lags, sums=sums
        )
        if lags:
            scanned = self._carry_lags(scanned, lags)
        if sums:
            scanned = self._carry_sums(scanned, sliced, sums)
        return scanned.drop(SLICE_ID, SLICE_OFFSET)

    def totals(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
        return null_safe_join(df, df.groupBy(*self.keys).agg(*agg_exprs), self.keys)

    def _carry_lags(self, scanned: DataFrame, lags: Lags) -> DataFrame:
        """Recompute lags for the first rows of each slice, using only rows at slice boundaries."""
        max_lag = max(offset for _, offset in lags.values())
        window = Window.partitionBy(*self.keys, SLICE_ID).orderBy(SLICE_OFFSET)
        flagged = scanned.withColumns(
            {
                "_head": F.lag(SLICE_OFFSET, max_lag).over(window).isNull(),
                "_tail": F.lead(SLICE_OFFSET, max_lag).over(window).isNull(),
            }
        )
        is_head, is_tail = F.col("_head"), F.col("_tail")
        boundaries = WindowGroupOps(self.keys).scan(
            flagged.filter(is_head | is_tail),
            asc_nulls_last([SLICE_ID, SLICE_OFFSET]),
            lags=lags,
        )
        return (
            flagged.filter(~is_head)
            .unionByName(boundaries.filter(is_head))
            .drop("_head", "_tail")
        )

    def _carry_sums(
        self, scanned: DataFrame, sliced: DataFrame, sums: Mapping[str, Column]
    ) -> DataFrame:
        """Add the subtotals of the group's preceding slices to each running sum."""
        slice_keys = [*self.keys, SLICE_ID]
        prior_window = (
            Window.partitionBy(*self.keys)
            .orderBy(SLICE_ID)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry_cols = {name: f"_carried_{name}" for name in sums}
        subtotals = sliced.groupBy(*slice_keys).agg(
            *(F.sum(value).alias(name) for name, value in sums.items())
        )
        prefix_sums = subtotals.select(
            *slice_keys,
            *(F.sum(name).over(prior_window).alias(carry_cols[name]) for name in sums),
        )
        running_sums = {
            name: F.coalesce(F.col(name) + F.col(carry), name, carry)
            for name, carry in carry_cols.items()
        }
        return (
            null_safe_join(scanned, prefix_sums, slice_keys)
            .withColumns(running_sums)
            .drop(*carry_cols.values())
        )


GroupOps = WindowGroupOps | SlicedGroupOps


def filter_skewed_keys(
    sizes: DataFrame, size: Column, keys: Sequence[str]
) -> DataFrame | None:
    """Return the keys whose estimated ``size`` exceeds the per-task row limit, or None if there are none.

    Estimates may change on recomputation, so the keys are materialized: as a broadcast literal if there
    are few, and otherwise as a checkpoint.
    """
    skewed_keys = sizes.filter(size > max_task_rows(sizes.sparkSession)).select(*keys)
    collected = [row.asDict() for row in skewed_keys.take(_MAX_LISTED_KEYS + 1)]
    if len(collected) > _MAX_LISTED_KEYS:
        return checkpoint(skewed_keys)
    return (
        F.broadcast(
            sizes.sparkSession.tvf.inline(array_literal(collected, skewed_keys.schema))
        )
        if collected
        else None
    )


def find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Detect skewed keys by sampling the key columns."""
    fraction = min(1.0, _SAMPLE_HITS / max_task_rows(df.sparkSession))
    sample_counts = df.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    return filter_skewed_keys(sample_counts, F.col("count") / fraction, keys)


def apply_by_group(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, GroupOps], DataFrame],
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Apply ``transform`` using standard windows for unskewed groups and slices for skewed groups.

    Args:
        sized_by: an alternative table for skew detection that is cheaper to scan than ``df`` and whose
            groups are at least as large.
    """
    skewed_keys = find_skewed_keys(df if sized_by is None else sized_by, keys)
    if skewed_keys is None:
        return transform(df, WindowGroupOps(keys))
    unskewed = transform(
        null_safe_join(df, skewed_keys, keys, "left_anti"), WindowGroupOps(keys)
    )
    return unskewed.unionByName(
        transform(
            null_safe_join(df, skewed_keys, keys, "left_semi"), SlicedGroupOps(keys)
        )
    )
