"""Tests for JDBC reads and writes against an in-process database."""

from dataclasses import replace
from types import SimpleNamespace

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stockcast.errors import ConfigurationError, InputError
from stockcast.schemas import FEED, LEDGER
from stockcast.sources.catalog import Catalog, Source
from stockcast.sources.warehouse import (
    SETTINGS_PREFIX,
    Warehouse,
    build_range_predicates,
)
from tests.comparison import assert_same_rows


@pytest.fixture
def warehouse(spark):
    return Warehouse.in_process(spark)


def test_partitioned_read_does_not_drop_or_duplicate_rows(spark, rough, warehouse):
    feed_df = rough.read("feed1")
    warehouse.append(feed_df.toDF(*map(str.upper, FEED.names)), "reports")
    for connections in (1, 2, 9):
        limited_warehouse = replace(warehouse, connections=connections)
        catalog = Catalog(
            spark, {"feed1": Source("reports", "jdbc")}, warehouse=limited_warehouse
        )
        assert_same_rows(catalog.read("feed1"), feed_df)
        assert (
            catalog.read("feed1").select(F.spark_partition_id()).distinct().count()
            == connections
        )


@settings(max_examples=30, deadline=None, database=None)
@given(
    st.integers(-50, 50),
    st.integers(0, 40),
    st.integers(1, 9),
    st.none() | st.integers(-99, 99),
)
def test_every_value_matches_exactly_one_range_predicate(
    lower_bound, width, num_partitions, value
):
    match_count_sql = " + ".join(
        f"coalesce({predicate}, false)::INT"
        for predicate in build_range_predicates(
            "x", lower_bound, lower_bound + width, num_partitions
        )
    )
    assert duckdb.execute(
        f"SELECT {match_count_sql} FROM (SELECT ?::INT AS x)", [value]
    ).fetchall() == [(1,)]


def test_read_reports_missing_tables_and_columns(small, warehouse):
    warehouse.append(small.read("feed1"), "reports")
    with pytest.raises(InputError, match="'nowhere' cannot be read"):
        warehouse.read("nowhere", FEED)
    with pytest.raises(InputError, match="lacks the columns"):
        warehouse.read("reports", LEDGER)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_warehouse(master):
    with pytest.raises(ConfigurationError, match="every executor can reach"):
        Warehouse.configured_or_trial(
            SimpleNamespace(conf={}, sparkContext=SimpleNamespace(master=master))
        )


def test_reads_session_config_and_omits_credentials_from_repr(spark):
    session = spark.newSession()
    with pytest.raises(ConfigurationError):
        Warehouse.from_session(session)
    # The JDBC URL and credentials are dummy values.
    jdbc_config = {
        "url": "jdbc:example://db:443",
        "schema": "s",
        "user": "ann",
        "password": "pw1",
        "encrypt": "true",
    }
    for key, value in jdbc_config.items():
        session.conf.set(SETTINGS_PREFIX + key, value)
    warehouse = Warehouse.from_session(session)
    assert warehouse.options == {"user": "ann", "password": "pw1", "encrypt": "true"}
    assert repr(warehouse) == "Warehouse(schema='s', connections=8)"
