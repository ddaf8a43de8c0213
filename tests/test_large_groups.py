"""Tests for operators that must handle data skew, where one key accounts for much of a table."""

import random

import pytest
from pyspark.sql import functions as F

from stockcast.analytics.allocation import redistribute_unused_allocation
from stockcast.functions.logic import asc_nulls_last
from stockcast.operators.groups import (
    SlicedGroupOps,
    WindowGroupOps,
    apply_by_group,
    find_skewed_keys,
)
from stockcast.operators.joins import (
    MAX_BROADCAST_BYTES,
    broadcast_if_small,
    salted_join,
)
from stockcast.operators.ordering import (
    SLICE_ID,
    first_rows,
    sort_into_slices,
    with_ranks,
    with_row_ids,
)
from stockcast.runtime import MAX_TASK_ROWS_CONF
from stockcast.schemas import DOUBLE, LEDGER, LONG, schema_of
from tests.builders import create_df, collect_sorted, setting
from tests.comparison import assert_same_rows

SCHEMA = schema_of(key=LONG, step=LONG, value=DOUBLE)
LIMIT = 50


@pytest.fixture(autouse=True)
def small_tasks(spark):
    with setting(spark, MAX_TASK_ROWS_CONF, LIMIT):
        yield


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame with two large groups (one with a null key), many small ones and some null values."""
    rng = random.Random(1)
    keys = [0] * 200 + [None] * 70 + [rng.randrange(1, 30) for _ in range(130)]
    values = [None] * 60 + [rng.choice([None, -2.5, 0, 1, 8]) for _ in keys[60:]]
    return create_df(spark, zip(keys, range(len(keys)), values), SCHEMA).repartition(3)


def history(rows, groups):
    lags = {"before": ("value", 1), "long_before": ("value", 3)}
    scanned_df = groups.scan(
        rows,
        asc_nulls_last(["step"]),
        lags=lags,
        sums={"so_far": F.col("value"), "n": F.lit(1)},
    )
    return groups.totals(scanned_df, largest=F.max("value"))


def test_sliced_group_ops_match_window_group_ops(rows):
    assert_same_rows(
        history(rows, SlicedGroupOps(["key"])), history(rows, WindowGroupOps(["key"]))
    )


def test_lags_span_slices_shorter_than_lag_offset(spark, rows):
    subset_df = rows.filter("step BETWEEN 100 AND 111")
    with setting(spark, MAX_TASK_ROWS_CONF, 2):
        assert_same_rows(
            history(subset_df, SlicedGroupOps(["key"])),
            history(subset_df, WindowGroupOps(["key"])),
        )


@pytest.mark.parametrize("max_listed_keys", [1, 100])
def test_only_skewed_groups_are_sliced(rows, monkeypatch, max_listed_keys):
    monkeypatch.setattr("stockcast.operators.groups._MAX_LISTED_KEYS", max_listed_keys)
    assert collect_sorted(find_skewed_keys(rows, ["key"])) == [(0,), (None,)]
    assert find_skewed_keys(rows.filter("key > 0"), ["key"]) is None
    assert_same_rows(
        apply_by_group(rows, ["key"], history), history(rows, WindowGroupOps(["key"]))
    )


def test_duplicate_rows_are_distributed_across_slices(spark):
    sliced_df, n_slices = sort_into_slices(
        create_df(spark, [(1, 1, 1)] * 500, SCHEMA).coalesce(1),
        asc_nulls_last(SCHEMA.names),
    )
    sizes = [size for _, size in sliced_df.groupBy(SLICE_ID).count().collect()]
    assert len(sizes) == n_slices == 10
    assert max(sizes) <= 2 * LIMIT


def test_row_ids_are_consecutive_and_ordered(rows):
    numbered_rows = collect_sorted(
        with_row_ids(rows.drop("step"), asc_nulls_last(["key", "value"]), start=7)
    )
    assert [row[0] for row in numbered_rows] == list(range(7, 407))
    assert [row[1:] for row in numbered_rows] == collect_sorted(rows.drop("step"))


def test_ranks_restart_in_each_group(rows):
    expected_df = WindowGroupOps(["key"]).scan(
        rows, [F.desc("step")], sums={"rank": F.lit(1)}
    )
    ranked_df = with_ranks(rows, ["key"], [F.desc("step")], "rank", start=1)
    assert_same_rows(ranked_df.select(*expected_df.columns), expected_df)


def test_first_rows_returns_all_rows_when_limit_exceeds_row_count(spark):
    df = create_df(spark, [(2, 1, None), (1, 2, 5)], SCHEMA)
    assert collect_sorted(first_rows(df, ["key"], 10)) == [
        (0, 1, 2, 5),
        (1, 2, 1, None),
    ]


def test_salted_join_matches_inner_join_and_distributes_skewed_key(spark, rows):
    right_df = rows.filter("step % 4 = 0").toDF("key", "other_step", "other_value")
    with setting(spark, MAX_TASK_ROWS_CONF, 900):
        joined_df = salted_join(rows, right_df, ["key"])
    assert_same_rows(joined_df, rows.join(right_df, "key"))
    partition_sizes = [
        size
        for _, size in joined_df.filter("key = 0")
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 2


def test_broadcasts_only_when_measured_size_is_within_limit(rows):
    assert broadcast_if_small(rows, 400) is not rows
    assert broadcast_if_small(rows, MAX_BROADCAST_BYTES) is rows
    assert broadcast_if_small(rows, 400, text_bytes=MAX_BROADCAST_BYTES) is rows


def test_allocation_redistribution_in_skewed_market_matches_unsliced_result(spark):
    rng = random.Random(2)
    ledger_rows = [
        (1, 2020, 1, rng.randrange(20), rng.randrange(30), None, retailer)
        for retailer in range(150)
    ]
    sliced_df = redistribute_unused_allocation(create_df(spark, ledger_rows, LEDGER))
    with setting(spark, MAX_TASK_ROWS_CONF, 1000):
        assert_same_rows(
            sliced_df,
            redistribute_unused_allocation(create_df(spark, ledger_rows, LEDGER)),
        )
    assert sliced_df.agg(F.sum("granted")).first()[0] == pytest.approx(
        sum(row[3] for row in ledger_rows)
    )
