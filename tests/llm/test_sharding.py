import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from stockcast.errors import ConfigurationError
from stockcast.llm.queries import read_table, shard_assignments
from stockcast.llm.sharding import assign_shards, write_shards
from tests.builders import collect_sorted, get_query_plan
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    create_documents_df,
    build_edge_case_rows,
    with_colliding_columns,
)


def group_by_shard(rows):
    """Group rows by shard in slot order, asserting that each shard's slots are contiguous from 0."""
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.slot):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


def test_query_produces_forty_balanced_shards(spark, medium_dir, capsys):
    sharded_df = shard_assignments(spark, medium_dir)
    assert not re.search("Python|Arrow|Pandas", get_query_plan(sharded_df, capsys))
    rows = sharded_df.collect()
    texts = dict(read_table(spark, medium_dir).select("doc_id", "text").collect())
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()), "bytes")
        for doc_id, text in texts.items()
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    sizes = {
        shard: sum(row.size for row in shard_rows)
        for shard, shard_rows in group_by_shard(rows).items()
    }
    assert sorted(sizes) == list(range(40))
    assert all(
        abs(size - sum(sizes.values()) / 40) <= max(row.size for row in rows)
        for size in sizes.values()
    )


def test_splits_at_weighted_median_of_widest_dimension(spark, tmp_path):
    grid_df = spark.range(1600).selectExpr(
        "id AS doc_id", "id % 40 AS x", "id div 40 * 1000.0 AS y"
    )
    weight = F.when(F.col("x") < 10, 3).otherwise(1)
    write_shards(
        assign_shards(grid_df, ["x", "y"], target_bytes=600, size=weight, tolerance=0),
        str(tmp_path / "out"),
    )
    written_df = spark.read.parquet(str(tmp_path / "out"))
    bounds_df = written_df.groupBy("shard").agg(
        F.min("x"), F.max("x"), F.min("y"), F.max("y"), F.sum(weight)
    )
    assert collect_sorted(bounds_df) == [
        (0, 0, 9, 0, 19_000, 600),
        (1, 0, 9, 20_000, 39_000, 600),
        (2, 10, 39, 0, 19_000, 600),
        (3, 10, 39, 20_000, 39_000, 600),
    ]


def test_skewed_duplicate_rows_are_split_consistently_across_partitionings(spark):
    def collect_assignments(n_partitions):
        ids_df = spark.range(0, 6000, 1, n_partitions)
        skewed_df = ids_df.selectExpr(
            "if(id % 2 = 0, 0, id) AS doc_id",
            "if(id % 2 = 0, 'hot', 'site' || id % 7) AS source",
        )
        return assign_shards(
            skewed_df, ["source"], n_shards=3, size=F.lit(10)
        ).collect()

    baseline = collect_assignments(2)
    assert all(
        abs(len(shard_rows) - 2000) <= 10
        for shard_rows in group_by_shard(baseline).values()
    )
    assert Counter(baseline) == Counter(collect_assignments(5))


def test_groups_with_mixed_metadata_are_colocated_unless_oversized(spark):
    df = spark.range(900).selectExpr(
        "id AS doc_id", "string(id % 7) AS source", "if(id < 400, -1, id div 4) AS kin"
    )
    size = F.when(F.col("doc_id") == 899, 50).otherwise(10)
    assignments = assign_shards(
        df, ["source"], n_shards=4, size=size, group="kin"
    ).collect()
    shards_per_group = Counter(
        group_id for group_id, _ in {(row.kin, row.shard) for row in assignments}
    )
    assert shards_per_group.pop(-1) > 1 and set(shards_per_group.values()) == {1}
    assert all(
        abs(len(shard_rows) - 225) <= 8
        for shard_rows in group_by_shard(assignments).values()
    )


def test_all_edge_case_rows_are_assigned_a_shard(spark):
    docs = with_colliding_columns(
        create_documents_df(spark, build_edge_case_rows()), "shard", "keys", "position"
    )
    extreme_values = F.expr(
        "element_at(array(double('NaN'), double('inf'), -1.7e308, 1.7e308), int(doc_id % 4) + 1)"
    )
    rows = assign_shards(
        docs, ["source", extreme_values, F.lit(None).cast("int")], n_shards=3
    ).collect()
    assert Counter(row[:2] for row in rows) == Counter(
        row[:2] for row in build_edge_case_rows()
    )
    assert set(group_by_shard(rows)) <= {0, 1, 2}
    assert_colliding_columns_preserved(rows)


def test_fewer_rows_than_shards(spark):
    assert (
        assign_shards(create_documents_df(spark, []), ["n_chars"], n_shards=4).count()
        == 0
    )
    single_row_df = assign_shards(
        create_documents_df(spark, [(1, None)]), ["lang"], n_shards=4
    )
    assert collect_sorted(single_row_df.select("shard", "slot")) == [(0, 0)]
    with pytest.raises(ConfigurationError):
        assign_shards(create_documents_df(spark, []), ["lang"])
