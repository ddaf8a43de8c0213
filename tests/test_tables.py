from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from stockcast.errors import (
    ConcurrentWriteError,
    ConfigurationError,
    InputError,
    IntegrityError,
)
from stockcast.runtime import shared_folder
from stockcast.schemas import INT, LONG, TEXT, schema_of
from stockcast.sources.journal import CommitLog
from stockcast.sources.keyed import KeyedTable, read_stored_table
from stockcast.sources.tables import DELETED_COLUMN, Table
from tests.builders import create_df, collect_sorted

SCHEMA = schema_of(key=LONG, year=INT, note=TEXT)


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, values, SCHEMA).coalesce(1)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path), SCHEMA)


def test_unwritten_table_is_empty(table):
    assert not table.exists()
    assert table.read().schema == SCHEMA
    assert table.read().isEmpty()


def test_append_and_replace_preserve_snapshot_isolation(table, rows):
    table.append(rows((1, 2020, "a")))
    snapshot_df = table.read()
    table.append(rows((2, 2020, "b")))
    assert collect_sorted(table.read()) == [(1, 2020, "a"), (2, 2020, "b")]
    table.replace(table.read().filter("key = 2"))
    assert collect_sorted(table.read()) == [(2, 2020, "b")]
    assert collect_sorted(snapshot_df) == [(1, 2020, "a")]
    assert len(table.superseded_folders()) == 2
    assert not any(
        folder in file
        for folder in table.superseded_folders()
        for file in table.read().inputFiles()
    )


def test_opens_table_from_path_only(spark, tmp_path, rows):
    with pytest.raises(InputError):
        Table.open(spark, str(tmp_path))
    written_table = Table.holding(
        rows((1, 2020, "a")), str(tmp_path), partition_by="year"
    )
    assert Table.open(spark, str(tmp_path)) == written_table


def test_failed_write_leaves_table_unchanged(table, rows):
    table.replace(rows((1, 2020, "a")))
    with pytest.raises(Exception, match="stopped halfway"):
        table.replace(
            table.read().withColumn(
                "note", F.raise_error("stopped halfway").cast("string")
            )
        )
    assert collect_sorted(table.read()) == [(1, 2020, "a")]


def test_rejects_concurrent_write(table, rows, monkeypatch):
    original_write = Table._write

    def write_with_concurrent_commit(self, df):
        monkeypatch.setattr(Table, "_write", original_write)
        table.replace(rows((2, 2020, "faster")))
        return original_write(self, df)

    monkeypatch.setattr(Table, "_write", write_with_concurrent_commit)
    with pytest.raises(ConcurrentWriteError):
        table.replace(rows((1, 2020, "slower")))
    assert collect_sorted(table.read()) == [(2, 2020, "faster")]


def test_rejects_write_from_stale_snapshot(table, rows):
    table.append(rows((1, 2020, "a")))
    stale_snapshot = table.pinned()
    table.append(rows((2, 2020, "b")))
    assert collect_sorted(stale_snapshot.read()) == [(1, 2020, "a")]
    with pytest.raises(ConcurrentWriteError):
        stale_snapshot.replace(stale_snapshot.read())
    assert table.read().count() == 2


def test_rejects_schema_or_partitioning_mismatch(spark, table, rows):
    with pytest.raises(IntegrityError, match="the new rows"):
        table.append(rows((1, 2020, "a")).withColumn("year", F.lit(2020.5)))
    table.append(rows((1, 2020, "a")).select("note", "year", "key"))
    with pytest.raises(IntegrityError, match="the stored rows"):
        Table(spark, table.path, schema_of(key=LONG)).read()
    with pytest.raises(IntegrityError, match="not by year"):
        Table(spark, table.path, SCHEMA, partition_by="year").read([2020])


def test_partition_overwrite_preserves_files_in_other_partitions(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), SCHEMA, partition_by="year")
    table.replace(rows((1, 2018, "a"), (2, 2019, "b"), (3, 2020, "c")))
    original_files = table.read([2018]).inputFiles()
    table.replace(rows((4, 2020, "d")), [2019, 2020])
    assert collect_sorted(table.read()) == [(1, 2018, "a"), (4, 2020, "d")]
    assert table.read([2018]).inputFiles() == original_files


def test_keyed_table_upserts_deletes_and_compacts(spark, tmp_path, rows, monkeypatch):
    monkeypatch.setattr("stockcast.sources.tables.MIN_FOLDERS_TO_MERGE", 3)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.upsert(rows((1, 2020, "a"), (2, 2020, "b"), (None, 2020, "c")))
    table.upsert(rows((1, 2021, None), (None, 2021, "d")))
    table.upsert(rows((2, None, None)).withColumn(DELETED_COLUMN, F.lit(True)))
    assert collect_sorted(table.read()) == [(1, 2021, None), (None, 2021, "d")]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 1
    table.upsert(rows((1, 2022, "e"), (2, 2022, "f")))
    assert collect_sorted(read_stored_table(spark, str(tmp_path))) == [
        (1, 2022, "e"),
        (2, 2022, "f"),
        (None, 2021, "d"),
    ]


def test_compaction_merges_small_appends_without_rewriting_large_folder(
    spark, table, rows
):
    table.append(
        spark.range(100, 50_000).selectExpr(
            "id AS key", "2020 AS year", "md5(string(id)) AS note"
        )
    )
    large_folder_files = set(table.read().inputFiles())
    for batch_id in range(24):
        table.append(rows((batch_id, 2021, "a")), batch_id)
        table.compact()
        assert table.last_batch() == batch_id
    commit_log = CommitLog(spark, f"{table.path}/journal")
    assert (
        max(
            len(commit_log.read(index + 1)["folders"])
            for index in range(commit_log.latest())
        )
        <= 9
    )
    assert large_folder_files < set(table.read().inputFiles())
    assert collect_sorted(table.read().filter("key < 100")) == [
        (batch_id, 2021, "a") for batch_id in range(24)
    ]


def test_keyed_table_read_prunes_other_buckets(spark, tmp_path, rows):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["key"], (F.col("key") % 3).cast("string")
    )
    table.upsert(rows(*((key, 2020, "a") for key in range(6))))
    table.upsert(rows((4, 2021, "b")))
    assert collect_sorted(table.read(["1"])) == [(1, 2020, "a"), (4, 2021, "b")]
    assert {Path(file).parent.name for file in table.read(["1"]).inputFiles()} == {
        "part=1"
    }
    assert collect_sorted(read_stored_table(spark, str(tmp_path))) == collect_sorted(
        table.read()
    )


def test_commit_log_finds_latest_version_and_never_overwrites(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path))
    for version in range(1, 19):
        assert commit_log.latest() == version - 1
        assert commit_log.add(version, {"number": version})
    assert not commit_log.add(3, {})
    assert commit_log.read(3) == {"number": 3}


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
