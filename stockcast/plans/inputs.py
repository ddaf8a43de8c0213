"""Queries that read, ingest, validate and update the input tables."""

from pyspark.sql import DataFrame, SparkSession

from stockcast.analytics import quality
from stockcast.functions.logic import asc_nulls_last
from stockcast.jobs.maintenance import open_ledger_store, load_uploads, merge_updates
from stockcast.operators.ordering import with_row_ids
from stockcast.plans.dataset import open_dataset, materialize_table
from stockcast.runtime import new_run_folder
from stockcast.schemas import CELL, INPUT_NAMES
from stockcast.sources.uploads import FEED_LAYOUT, RETAILER_LAYOUT


def scan_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ledger with its declared schema, converting NaN to null."""
    return open_dataset(spark, data_dir).read("distributor")


def scan_fraction(
    spark: SparkSession, data_dir: str, fraction: float = 0.25
) -> DataFrame:
    """Read a deterministic sample of the ledger for a cheaper trial run of the training job."""
    return (
        open_dataset(spark, data_dir)
        .with_fractions(distributor=fraction)
        .read("distributor")
    )


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploaded retailer master files into a typed table, quarantining invalid lines."""
    uploads = open_dataset(spark, data_dir).read("upload_files")
    retailers, _ = load_uploads(
        uploads, RETAILER_LAYOUT, new_run_folder(spark, "retailer_uploads")
    )
    return retailers.read()


def load_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploaded feed files into a typed table, rejecting files with an unexpected header."""
    uploads = open_dataset(spark, data_dir).read("upload_files")
    feed, _ = load_uploads(uploads, FEED_LAYOUT, new_run_folder(spark, "feed_uploads"))
    return feed.read()


def union_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all retailer feeds, tagging each row with its source feed."""
    return open_dataset(spark, data_dir).feeds()


def validate_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with data quality issues that would affect a forecast, for each of the six input tables."""
    return quality.count_quality_issues(
        dict(zip(INPUT_NAMES, open_dataset(spark, data_dir).read_all(*INPUT_NAMES)))
    )


def feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cells missing from either the ledger or the feeds, per retailer and month."""
    dataset = open_dataset(spark, data_dir)
    return quality.compute_feed_coverage(dataset.read("distributor"), dataset.feeds())


def repeated_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cells with join fan-out in the feature table and identify which input has the duplicate keys."""
    return quality.find_join_fanout(open_dataset(spark, data_dir).inputs())


def reconcile_live_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile live orders with the ledger and return the mismatched cells."""
    return quality.reconcile_orders_with_ledger(
        *open_dataset(spark, data_dir).read_all("live_consumption", "distributor")
    )


def suspect_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely data entry errors: cells whose consumption is ten times the typical value for their series."""
    return quality.find_booking_outliers(
        open_dataset(spark, data_dir).read("distributor")
    )


def order_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the delay and frequency of each retailer's live orders, to tune streaming late-data thresholds."""
    return quality.summarize_reporting_delays(
        open_dataset(spark, data_dir).read("live_consumption")
    )


def merge_distributor_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ledger, then merge in new requests, corrections and withdrawals."""
    ledger, updates = open_dataset(spark, data_dir).read_all(
        "distributor", "distributor_updates"
    )
    ledger_store = open_ledger_store(spark, new_run_folder(spark, "ledger"))
    ledger_store.replace(ledger)
    merge_updates(ledger_store, updates)
    return ledger_store.read()


def sort_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full ledger sorted by cell key, with consecutive row ids."""
    order = asc_nulls_last(
        [*CELL, "mtd_consumption", "max_allocation", "inventory_requested"]
    )
    return materialize_table(
        with_row_ids(
            open_dataset(spark, data_dir).read("distributor"), order, from_files=True
        ),
        "sorted_ledger",
    )
