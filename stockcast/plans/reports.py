"""Report tables for the planning dashboards. See :mod:`stockcast.analytics` for details of each."""

from pyspark.sql import DataFrame, SparkSession

from stockcast.analytics import (
    accuracy,
    allocation,
    clustering,
    consumption,
    peers,
    series,
    sketches,
)
from stockcast.plans.dataset import open_dataset


def forecast_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stored prediction with actual consumption."""
    return accuracy.compare_with_actuals(
        *open_dataset(spark, data_dir).read_all("past_predictions", "distributor")
    )


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for stored forecasts per retailer and month, per retailer and overall."""
    return accuracy.summarize_forecast_errors(
        *open_dataset(spark, data_dir).read_all("past_predictions", "distributor")
    )


def baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the monthly error of stored forecasts with naive baselines on the same cells."""
    return accuracy.compare_with_baselines(
        *open_dataset(spark, data_dir).read_all("past_predictions", "distributor")
    )


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the first and latest forecast errors of rescored cells, by month."""
    return accuracy.compare_forecast_revisions(
        *open_dataset(spark, data_dir).read_all("past_predictions", "distributor")
    )


def cap_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap stored predictions at the current allocations without rescoring."""
    return allocation.apply_allocations(
        *open_dataset(spark, data_dir).read_all("past_predictions", "distributor")
    )


def allocation_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare requests and consumption with the allocation, per retailer and month."""
    return allocation.compute_allocation_utilization(
        open_dataset(spark, data_dir).read("distributor")
    )


def share_unused_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units granted per cell after redistributing unused allocation evenly among cells with unmet demand."""
    return allocation.redistribute_unused_allocation(
        open_dataset(spark, data_dir).read("distributor")
    )


def consumption_by_retailer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly consumption per retailer, with retailer and channel shares."""
    return consumption.compute_retailer_shares(
        *open_dataset(spark, data_dir).read_all("distributor", "retailer_dim")
    )


def consumption_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate consumption for every combination of channel, collection, season and year."""
    return consumption.build_consumption_cube(
        *open_dataset(spark, data_dir).read_all(
            "distributor", "product", "retailer_dim"
        )
    )


def consumption_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each retailer's year-over-year change by continuing, new and dropped products."""
    return consumption.compute_year_over_year(
        open_dataset(spark, data_dir).read("distributor")
    )


def top_products_by_retailer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by consumption per retailer and year, with their rank across all retailers."""
    return consumption.rank_top_products(
        open_dataset(spark, data_dir).read("distributor")
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by cumulative share of annual consumption."""
    return consumption.classify_abc(open_dataset(spark, data_dir).read("distributor"))


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly seasonal indexes of consumption per product season and channel."""
    return consumption.compute_seasonal_indexes(
        *open_dataset(spark, data_dir).read_all(
            "distributor", "product", "retailer_dim"
        )
    )


def cluster_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into four clusters by seasonal consumption profile."""
    return clustering.cluster_profiles(
        clustering.build_seasonal_profiles(
            open_dataset(spark, data_dir).read("distributor")
        )
    )


def retailer_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each retailer's five nearest peers by cosine similarity of product mix."""
    return peers.find_nearest_peers(open_dataset(spark, data_dir).read("distributor"))


def retailer_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each retailer's fixed effect on consumption, controlling for product and month."""
    return peers.estimate_retailer_effects(
        open_dataset(spark, data_dir).read("distributor")
    )


def fill_month_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing months in each consumption series and add lags of one and twelve calendar months."""
    return series.fill_missing_months(open_dataset(spark, data_dir).read("distributor"))


def smoothed_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each series one step ahead from its smoothed level and trend; needs no feeds or trained model."""
    return series.forecast_linear_trend(
        open_dataset(spark, data_dir).read("distributor")
    )


def fallback_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use recent consumption to forecast pending cells that have no feed records."""
    dataset = open_dataset(spark, data_dir)
    return series.forecast_unreported_cells(
        dataset.read("distributor"), dataset.feeds()
    )


def stock_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute months of stock cover and sell-through rate per retailer and product."""
    return series.compute_months_of_cover(open_dataset(spark, data_dir).feeds())


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of consecutive out-of-stock months per retailer and product."""
    return series.find_stockout_periods(open_dataset(spark, data_dir).feeds())


def sales_lead_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate consumption with sales from zero to three months earlier, per retailer."""
    dataset = open_dataset(spark, data_dir)
    return series.compute_lead_correlations(
        dataset.read("distributor"), dataset.feeds()
    )


def approx_consumption_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of monthly consumption to guide allocation limits."""
    return sketches.estimate_consumption_quantiles(
        open_dataset(spark, data_dir).read("distributor")
    )


def approx_active_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of products sold, per retailer and year and in total."""
    return sketches.estimate_active_product_counts(
        open_dataset(spark, data_dir).feeds()
    )


def approx_heavy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters in each month's live orders; these products may sell out first."""
    return sketches.find_heavy_hitters(
        open_dataset(spark, data_dir).read("live_consumption")
    )
