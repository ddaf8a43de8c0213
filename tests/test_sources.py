import math

import pytest
from pyspark.sql import functions as F
from stockcast.errors import ConfigurationError, InputError
from stockcast.operators.sampling import sample_fraction
from stockcast.plans.inputs import scan_fraction
from stockcast.schemas import FEED, MONTH
from stockcast.sources.catalog import Catalog, Source
from stockcast.sources.conform import conform_to_schema
from stockcast.sources.tables import Table
from tests.builders import create_df, collect_sorted
from tests.comparison import assert_same_rows

REPORTS = [(4100000000, 2020, 1, 2.5, None, 11), (None, 2020, 13, -1.0, 3.0, None)]


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_files_are_read_by_column_name(spark, tmp_path, file_format):
    reordered_df = create_df(spark, REPORTS, FEED).select(
        F.lit("x").alias("note"), *reversed(FEED.names)
    )
    reordered_df.write.save(str(tmp_path / "feed"), file_format, header=True)
    feed_df = Catalog(
        spark, {"feed_west": Source.parse(f"{file_format}:{tmp_path / 'feed'}")}
    ).read("feed_west")
    assert feed_df.schema == FEED
    assert collect_sorted(feed_df) == REPORTS


def test_catalog_view_with_warehouse_column_names(spark):
    spark.sql(
        "SELECT 'Online' AS Type, 7 AS RetailID, 'Clicks' AS Retailer"
    ).createOrReplaceTempView("retail_view")
    catalog = Catalog.from_config(
        spark, {"retailer_dim": {"location": "retail_view", "format": "table"}}
    )
    assert collect_sorted(catalog.read("retailer_dim")) == [(7, "Clicks", "Online")]


def test_reads_stored_table_as_input(spark, tmp_path):
    Table.holding(
        create_df(spark, REPORTS, FEED).withColumn("file_id", F.lit(1)), str(tmp_path)
    )
    assert (
        collect_sorted(
            Catalog(spark, {"feed4": Source.parse(f"stored:{tmp_path}")}).read("feed4")
        )
        == REPORTS
    )


def test_float_keys_become_integers_and_nan_becomes_null(spark):
    floats_df = spark.sql(
        "VALUES (4100000000D, 2020D, double('NaN'), double('NaN'), 1D, 11D)"
    ).toDF(*FEED.names)
    assert collect_sorted(conform_to_schema(floats_df, FEED, "feed")) == [
        (4100000000, 2020, None, None, 1.0, 11)
    ]


def test_errors_identify_missing_inputs_and_columns(spark, small_dir, tmp_path):
    with pytest.raises(InputError, match="'product' cannot be read"):
        Catalog.of_folder(spark, str(tmp_path)).read("product")
    with pytest.raises(InputError, match="'product' is not bound"):
        Catalog(spark, {}).read("product")
    with pytest.raises(InputError, match="no input is a feed"):
        Catalog(spark, {}).feeds()
    with pytest.raises(
        InputError, match=r"'feed1' lacks the columns \['inventory', 'sales'\]"
    ):
        Catalog(spark, {"feed1": Source(f"{small_dir}/distributor.parquet")}).read(
            "feed1"
        )


def test_uri_scheme_is_not_parsed_as_format():
    assert Source.parse("hdfs://namenode/ledger") == Source("hdfs://namenode/ledger")
    assert Source.parse("csv:hdfs://namenode/feed") == Source(
        "hdfs://namenode/feed", "csv"
    )


@pytest.mark.parametrize("stratum", [[], ["retailer"], ["productsku"], MONTH])
def test_sampling_is_uniform_across_strata(spark, rough, rough_dir, stratum):
    population_df = (
        rough.read("distributor").distinct().withColumn("kept", F.lit(False))
    )
    sample_df = (
        scan_fraction(spark, rough_dir).distinct().withColumn("kept", F.lit(True))
    )
    counts_df = (
        population_df.union(sample_df)
        .groupBy(*stratum)
        .agg(F.count_if("kept"), F.count_if(~F.col("kept")))
    )
    assert all(
        abs(n_sampled - n_total / 4) <= 3 * math.sqrt(n_total) + 3
        for *_, n_sampled, n_total in counts_df.collect()
    )


def test_sampling_ignores_partitioning_and_keeps_duplicates_together(small):
    ledger_df = small.read("distributor")
    sample_df = sample_fraction(ledger_df, 0.25, seed=7)
    assert_same_rows(
        sample_fraction(ledger_df.union(ledger_df).repartition(5), 0.25, seed=7),
        sample_df.union(sample_df),
    )
    assert not sample_df.exceptAll(sample_fraction(ledger_df, 0.25, seed=8)).isEmpty()


def test_sample_fraction_applies_per_input(small):
    catalog = small.with_fractions(feed1=0)
    assert catalog.read("feed1").isEmpty()
    assert catalog.read("feed2").count() == small.read("feed2").count()


@pytest.mark.parametrize("fraction", [-0.1, 1.5, math.nan])
def test_rejects_out_of_range_sample_fraction(small, fraction):
    with pytest.raises(ConfigurationError):
        small.with_fractions(distributor=fraction).read("distributor")
