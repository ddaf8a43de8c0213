"""Test reports against hand-computed cases, and against brute force where they cannot be expressed in SQL."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockcast.analytics import (
    allocation,
    clustering,
    consumption,
    peers,
    series,
    sketches,
)
from stockcast.plans import reports, reports_sql
from stockcast.schemas import CELL, FEED, LEDGER
from tests.builders import NAN, create_df, collect_sorted
from tests.comparison import assert_same_rows, run_sql


def create_ledger_df(spark, *records):
    """Create a ledger DataFrame from (retailer, product, year, month, consumption) tuples."""
    return create_df(
        spark,
        [(*key, None, None, units, retailer) for retailer, *key, units in records],
        LEDGER,
    )


def test_fills_missing_months_across_year_boundary(spark):
    records = [
        (2019, 11, 4),
        (2019, 11, 2),
        (2019, 13, 9),
        (2020, 1, 6),
        (2020, 2, NAN),
    ]
    ledger_df = create_ledger_df(spark, *((1, 1, *record) for record in records))
    assert [
        row[2:] for row in collect_sorted(series.fill_missing_months(ledger_df))
    ] == [
        (2019, 11, 4, False, None, None),
        (2019, 12, 0, True, 4, None),
        (2020, 1, 6, False, 0, None),
    ]


def test_stockout_periods_end_on_restock_or_missing_data(spark):
    stock = {
        (2019, 12): 0,
        (2020, 1): -1,
        (2020, 2): 5,
        (2020, 3): 0,
        (2020, 4): None,
        (2020, 5): 0,
    }
    feed_df = create_df(
        spark,
        [(1, *month, units, 1, 11) for month, units in stock.items()]
        + [(1, 2020, 2, 0, 1, 11)],
        FEED,
    )
    stockout_periods = [
        row[2:] for row in collect_sorted(series.find_stockout_periods(feed_df))
    ]
    assert stockout_periods == [
        (2019, 12, 2, True),
        (2020, 3, 1, False),
        (2020, 5, 1, False),
    ]


def test_trend_forecast_matches_hand_computed_values(spark):
    ledger_df = create_ledger_df(
        spark, (1, 1, 2020, 5, 20), (1, 1, 2019, 9, 10), (2, 1, 2020, 1, -3)
    )
    assert collect_sorted(series.forecast_linear_trend(ledger_df)) == [
        (1, 1, 2, 2020, 5, pytest.approx(13.3)),
        (2, 1, 1, 2020, 1, 0),
    ]


def test_correlation_with_constant_series_is_null(spark):
    ledger_df = create_ledger_df(
        spark, *((1, 1, 2020, month, month) for month in range(1, 13))
    )
    feed_df = create_df(
        spark, [(1, 2020, month, 0, 7, 1) for month in range(1, 13)], FEED
    )
    assert collect_sorted(series.compute_lead_correlations(ledger_df, feed_df)) == [
        (1, lead, 12 - lead, None) for lead in range(4)
    ]


def test_unused_allocation_is_redistributed_evenly_until_exhausted(spark):
    requests = [(20, 8), (5, 6), (5, 50), (0, 9), (-1, 9), (3, None)]
    ledger_df = create_df(
        spark,
        [
            (1, 2020, 1, *request, None, retailer)
            for retailer, request in enumerate(requests)
        ],
        LEDGER,
    )
    assert [
        row[-1]
        for row in collect_sorted(allocation.redistribute_unused_allocation(ledger_df))
    ] == [8, 6, 10.5, 5.5]


def test_abc_class_changes_exactly_at_cumulative_share_thresholds(spark):
    ledger_df = create_ledger_df(
        spark,
        *(
            (1, product, 2020, 1, units)
            for product, units in enumerate([40, 40, 15, 5, 0, -9])
        ),
    )
    classes = [row[-2:] for row in collect_sorted(consumption.classify_abc(ledger_df))]
    assert classes == [(0.4, "A"), (0.8, "A"), (0.95, "B"), (1, "C")]


def test_nearest_peers_are_independent_of_block_size(rough, rough_dir):
    peers_df = peers.find_nearest_peers(
        rough.read("distributor"), block_retailers=90, block_products=60
    )
    assert_same_rows(peers_df, run_sql(reports_sql.RETAILER_SIMILARITY, rough_dir))


def test_retailer_effects_join_fallback_matches_reference_sql(rough, rough_dir):
    effects_df = peers.estimate_retailer_effects(
        rough.read("distributor"), max_listed_retailers=10
    )
    assert_same_rows(effects_df, run_sql(reports_sql.RETAILER_EFFECTS, rough_dir))


def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, rough, rough_dir
):
    ledger_pdf = rough.read("distributor").toPandas().dropna(subset="mtd_consumption")
    groups = dict(
        list(ledger_pdf.groupby(["retailer", "calendar_year"]).mtd_consumption)
    )
    groups |= {
        (None, year): values
        for year, values in ledger_pdf.groupby("calendar_year").mtd_consumption
    }
    rows = reports.approx_consumption_quantiles(spark, rough_dir).collect()
    assert {row[:2]: row.n_rows for row in rows} == {
        key: len(values) for key, values in groups.items()
    }
    for row in rows:
        values = groups[row[:2]].to_numpy()
        for name, quantile in sketches.QUANTILES.items():
            assert row[name] in values
            assert (values < row[name]).mean() <= quantile + 0.002 and (
                values <= row[name]
            ).mean() >= quantile - 0.002


def test_small_product_counts_are_exact(spark, rough, rough_dir):
    sales_df = (
        rough.feeds()
        .dropna(subset=["productsku", "retailer", "calendar_year"])
        .where("sales > 0")
    )
    exact_counts_df = sales_df.cube("retailer", "calendar_year").agg(
        F.count("*").alias("n_rows"), F.count_distinct("productsku").alias("n_products")
    )
    assert_same_rows(reports.approx_active_products(spark, rough_dir), exact_counts_df)


def test_large_product_counts_are_within_tolerance_and_ignore_duplicates(spark):
    feed_df = spark.range(120_000).selectExpr(
        "id productsku", "id % 2 retailer", "2020 calendar_year", "1D sales"
    )
    baseline = collect_sorted(sketches.estimate_active_product_counts(feed_df))
    assert all(
        estimate == pytest.approx(n_rows, rel=0.03) for *_, n_rows, estimate in baseline
    )
    with_duplicates = collect_sorted(
        sketches.estimate_active_product_counts(feed_df.union(feed_df).repartition(3))
    )
    assert [row[-1] for row in with_duplicates] == [row[-1] for row in baseline]


def test_clusters_are_compact_and_numbered_by_lowest_sku(spark, medium_dir):
    ledger_pdf = spark.read.parquet(f"{medium_dir}/distributor.parquet").toPandas()
    monthly_pdf = ledger_pdf.groupby(CELL).mtd_consumption.max().reset_index()
    monthly_pdf = monthly_pdf.query(
        "mtd_consumption >= 0 and 1 <= calendar_month <= 12"
    )
    means = monthly_pdf.pivot_table(
        "mtd_consumption", "productsku", "calendar_month"
    ).dropna()
    profiles = means.div(means.sum(axis=1), axis=0).dropna()

    result_pdf = (
        reports.cluster_products(spark, medium_dir).toPandas().sort_values("productsku")
    )
    assert list(result_pdf.productsku) == list(profiles.index)
    assert list(result_pdf.cluster_id.unique()) == [0, 1, 2, 3]
    np.testing.assert_allclose(np.stack(result_pdf.profile), profiles)
    centroids = profiles.groupby(result_pdf.cluster_id.to_numpy()).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        result_pdf.distance,
        distances[np.arange(len(result_pdf)), result_pdf.cluster_id],
        atol=1e-12,
    )
    assert (distances.argmin(axis=1) == result_pdf.cluster_id).mean() >= 0.95
    assert (result_pdf.distance**2).sum() <= 0.7 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


@pytest.mark.parametrize("peaks", [[], [1], [7, 1, 7, 1]])
def test_cluster_count_is_limited_by_distinct_profiles(spark, peaks):
    records = [
        (1, product, 2020, month, 9 if month == peak else 1)
        for product, peak in enumerate(peaks)
        for month in range(1, 13)
    ]
    clustered_df = clustering.cluster_profiles(
        clustering.build_seasonal_profiles(create_ledger_df(spark, *records))
    )
    assert collect_sorted(clustered_df.drop("profile")) == [
        (product, peaks.index(peak), 0) for product, peak in enumerate(peaks)
    ]
