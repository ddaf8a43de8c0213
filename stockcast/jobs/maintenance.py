"""Incremental maintenance of the stored ledger, feed and feature tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcast.operators.features import build_feature_table
from stockcast.operators.merging import UPDATE_ORDER, apply_updates, deciding_updates
from stockcast.operators.panel import Inputs, union_by_name
from stockcast.runtime import checkpoint, map_concurrently
from stockcast.schemas import CELL, FEATURES, LEDGER, extend_schema
from stockcast.sources.layered import LayeredTable
from stockcast.sources.tables import DELETED_COLUMN, Table
from stockcast.sources.uploads import (
    UploadLayout,
    get_rejected_lines,
    get_valid_lines,
    parse_uploads,
)

# Both history features are computed within one product and year, so an update only affects that group.
_FEATURE_REFRESH_KEYS = ["productsku", "calendar_year"]


def open_ledger_store(spark: SparkSession, path: str) -> LayeredTable:
    return LayeredTable(
        spark,
        path,
        extend_schema(LEDGER, **UPDATE_ORDER),
        CELL,
        list(UPDATE_ORDER),
        "calendar_year",
    )


def open_feature_store(spark: SparkSession, path: str) -> LayeredTable:
    return LayeredTable(
        spark, path, FEATURES, _FEATURE_REFRESH_KEYS, filed_by="calendar_year"
    )


def merge_updates(ledger: LayeredTable, updates: DataFrame) -> None:
    """Apply upserts and deletes to a table from :func:`open_ledger_store`, writing only the changed cells.

    The store tracks each cell's latest update, so the result is independent of how updates are batched.
    """
    ledger = ledger.pinned()
    ledger.change(
        ledger.news_among(deciding_updates(updates)).withColumnRenamed(
            "withdrawn", DELETED_COLUMN
        )
    )


def update_features(features: LayeredTable, inputs: Inputs, updates: DataFrame) -> None:
    """Recompute and write only the affected products and years of a table from :func:`open_feature_store`.

    Updates are logged alongside the store and replayed with those from earlier runs, so the result is
    independent of how they are batched and of which ones ``inputs.ledger`` already includes.
    """
    features = features.pinned()
    latest_updates = deciding_updates(updates)
    update_log = Table(
        features.spark, f"{features.path}/updates", latest_updates.schema
    )
    affected_keys = (
        update_log.append(latest_updates).select(*_FEATURE_REFRESH_KEYS).distinct()
    )
    update_log.compact(deciding_updates)
    in_affected_years = F.col("calendar_year").isin(
        _collect_affected_years(affected_keys)
    )

    def filter_affected(df: DataFrame) -> DataFrame:
        return df.filter(in_affected_years).join(
            affected_keys, _FEATURE_REFRESH_KEYS, "left_semi"
        )

    merged = apply_updates(
        filter_affected(inputs.ledger),
        deciding_updates(filter_affected(update_log.read())),
    )
    ledger, feeds = map_concurrently(
        features.spark, checkpoint, [merged, filter_affected(inputs.feeds)]
    )
    recomputed = build_feature_table(replace(inputs, ledger=ledger, feeds=feeds))
    features.change(
        union_by_name(
            [
                recomputed.withColumn(DELETED_COLUMN, F.lit(False)),
                affected_keys.withColumn(DELETED_COLUMN, F.lit(True)),
            ]
        )
    )


def load_uploads(
    uploads: DataFrame, layout: UploadLayout, folder: str
) -> tuple[Table, Table]:
    """Append the files' valid lines to the ``<folder>/rows`` table and invalid lines to ``<folder>/rejects``.

    The load is idempotent: each table skips files that it already contains.
    """
    spark = uploads.sparkSession
    parsed = checkpoint(parse_uploads(uploads, layout))
    outputs = {"rows": get_valid_lines(parsed), "rejects": get_rejected_lines(parsed)}

    def load_table(name: str) -> Table:
        table = Table(spark, f"{folder}/{name}", outputs[name].schema)
        table.append_new(outputs[name], "file_id")
        return table

    rows, rejects = map_concurrently(spark, load_table, outputs)
    return rows, rejects


def _collect_affected_years(updates: DataFrame) -> list[int]:
    return [year for (year,) in updates.select("calendar_year").distinct().collect()]
