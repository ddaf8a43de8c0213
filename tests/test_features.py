import math
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from stockcast.operators.features import build_feature_table
from stockcast.operators.levels import design_matrix
from stockcast.operators.panel import Inputs, union_feed_tables
from stockcast.operators.splits import HOLDOUT
from stockcast.plans.features import assemble_features
from stockcast.runtime import MAX_TASK_ROWS_CONF, checkpoint
from stockcast.schemas import FEED
from stockcast.sources.keyed import read_stored_table
from tests.builders import create_df, collect_sorted, get_query_plan, setting
from tests.comparison import assert_same_rows

HISTORY_FEATURES = ["last_mo_sales", "last_mo_sales_avg", "mtd_consumption_lag_1"]


def test_feeds_union_by_name_and_fill_missing_columns(spark):
    full_df = create_df(spark, [(1, 2020, 1, 5, 6, 11)], FEED)
    partial_df = full_df.select(
        "sales", "retailer", "calendar_month", "calendar_year", "productsku"
    )
    assert collect_sorted(union_feed_tables({"a": full_df, "b": partial_df})) == [
        ("a", 1, 2020, 1, 5, 6, 11),
        ("b", 1, 2020, 1, None, 6, 11),
    ]


def test_plan_shuffles_each_fact_table_once_without_python_udfs(small, capsys):
    plan = get_query_plan(build_feature_table(small.inputs()), capsys)
    assert plan.count("Exchange hashpartitioning") == 2
    assert not any(
        operator in plan
        for operator in ("SinglePartition", "Python", "Cartesian", "NestedLoop")
    )


def test_large_product_table_adds_no_fact_table_shuffle(small, capsys):
    inputs = small.inputs()
    inputs = replace(inputs, products=inputs.products.hint("merge"))
    assert (
        get_query_plan(build_feature_table(inputs), capsys).count(
            "Exchange hashpartitioning"
        )
        == 3
    )


def test_holdout_year_filter_is_pushed_down_to_every_fact_table(spark, small, capsys):
    with setting(spark, "spark.sql.maxMetadataStringLength", 1000):
        plan = get_query_plan(
            build_feature_table(small.inputs()).where(HOLDOUT.contains()), capsys
        )
    assert plan.count("EqualTo(calendar_year,2020)") == 4


def test_stored_category_codes_encode_later_rows_consistently(
    spark, small, small_dir, tmp_path
):
    assembled_df = assemble_features(spark, small_dir, str(tmp_path))
    reencoded_df = design_matrix(
        build_feature_table(small.inputs(), year=2021),
        read_stored_table(spark, str(tmp_path)),
    )
    assert_same_rows(reencoded_df, assembled_df.where("calendar_year = 2021"))


@pytest.mark.parametrize("join_needs_whole_key", ["true", "false"])
def test_tasks_respect_row_limit_with_one_shuffle_partition(
    spark, small, join_needs_whole_key
):
    expected = build_feature_table(small.inputs()).toArrow()
    with (
        setting(
            spark, "spark.sql.requireAllClusterKeysForCoPartition", join_needs_whole_key
        ),
        setting(spark, "spark.sql.shuffle.partitions", 1),
        setting(spark, MAX_TASK_ROWS_CONF, 2_500),
    ):
        features = (
            build_feature_table(small.inputs())
            .withColumn("task", F.spark_partition_id())
            .toArrow()
        )
    assert features["task"].to_pandas().value_counts().max() <= 2_500 < len(expected)
    assert_same_rows(features.drop_columns("task"), expected)


def test_windows_stay_distributed_when_scoped_retailers_are_not_broadcast(spark, small):
    unscoped_inputs = small.inputs()
    request_ids = F.explode(F.lit([1, 2]))
    tables = (
        unscoped_inputs.ledger,
        unscoped_inputs.products,
        unscoped_inputs.retailers,
        unscoped_inputs.feeds,
    )
    scoped_inputs = Inputs(
        *(table.withColumn("request_id", request_ids) for table in tables),
        scope=["request_id"],
    )
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        setting(spark, "spark.sql.shuffle.partitions", 1),
        setting(spark, MAX_TASK_ROWS_CONF, 2_500),
    ):
        features = (
            build_feature_table(scoped_inputs)
            .withColumn("task", F.spark_partition_id())
            .toArrow()
        )
    assert features["task"].to_pandas().value_counts().max() < len(features) / 2
    assert_same_rows(
        features.drop_columns("task"),
        build_feature_table(unscoped_inputs).select(
            request_ids.alias("request_id"), "*"
        ),
    )
