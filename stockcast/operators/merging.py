"""Last-write-wins merge logic for ledger updates and new predictions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.functions.logic import asc_nulls_last
from stockcast.operators.ordering import with_row_ids
from stockcast.runtime import checkpoint
from stockcast.schemas import CELL, INT, LEDGER, LEDGER_MEASURES, LONG, TIME

# Ordering columns that determine the latest update or prediction for a cell.
UPDATE_ORDER = {"changed_at": TIME, "update_id": LONG}
RESULT_ORDER = {"received_at": TIME, "response_id": LONG, "row_no": INT}


def deciding_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each cell, ordered by timestamp, then update id.

    Input order and duplicates do not affect the result, so this also works on streaming DataFrames.
    """
    latest = F.max(F.struct(*UPDATE_ORDER, "withdrawn", *LEDGER_MEASURES))
    return updates.groupBy(*CELL).agg(latest.alias("latest")).select(*CELL, "latest.*")


def apply_updates(ledger: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Upsert updates into the ledger, leaving one row per updated cell and deleting withdrawn cells."""
    unchanged = ledger.join(latest_updates, CELL, "left_anti").select(*LEDGER.names)
    return unchanged.unionByName(
        latest_updates.filter(~F.col("withdrawn")).select(*LEDGER.names)
    )


def resolve_latest_predictions(results: DataFrame) -> DataFrame:
    """Return the latest prediction and version count for each cell in the response rows.

    Versions are ordered by receipt time, response id, then row number. Null predictions are ignored.
    """
    float_prediction = F.col("prediction").cast("float").alias("prediction")
    latest = F.max(F.struct(*RESULT_ORDER, float_prediction))
    return (
        results.filter(F.col("prediction").isNotNull())
        .groupBy(*CELL)
        .agg(latest.alias("latest"), F.count("*").alias("n_versions"))
        .select(*CELL, "latest.*", "n_versions")
    )


def next_id(predictions: DataFrame) -> int:
    """Return the maximum id plus one, or 0 if the table is empty."""
    max_id = predictions.agg(F.max("id")).first()[0]
    return 0 if max_id is None else max_id + 1


def prediction_changes(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Add ``id`` and ``change_type`` to incoming predictions.

    Existing cells keep their id and are marked 'updated'. New cells get a new id and are marked 'inserted'.
    """
    joined = checkpoint(incoming.join(current.select(*CELL, "id"), CELL, "left"))
    updates = joined.filter(F.col("id").isNotNull())
    unmatched = joined.filter(F.col("id").isNull()).drop("id")
    inserts = with_row_ids(
        unmatched, asc_nulls_last(CELL), start=next_id(current), from_files=True
    )
    return updates.withColumn("change_type", F.lit("updated")).unionByName(
        inserts.withColumn("change_type", F.lit("inserted"))
    )
