"""Tables maintained incrementally from streams of ledger updates and scorer responses.

The state store retains each cell's highest-precedence change, including withdrawals, so an older change
that arrives late never overwrites it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.documents.responses import (
    decode_responses,
    result_rows,
    unusable_responses,
)
from stockcast.operators.cells import max_per_cell
from stockcast.operators.merging import deciding_updates, resolve_latest_predictions
from stockcast.operators.splits import is_pending
from stockcast.schemas import CELL, CELL_KEY, DOUBLE, LONG, extend_schema
from stockcast.sources.keyed import KeyedTable
from stockcast.sources.tables import DELETED_COLUMN
from stockcast.streaming.job import StreamJob

PENDING_CELL = extend_schema(CELL_KEY, max_allocation=DOUBLE, update_id=LONG)


def track_pending_cells(
    job: StreamJob, updates: DataFrame, ledger: DataFrame
) -> KeyedTable:
    """Maintain a table of cells that have no request, initialized from the ledger."""
    pending_table = KeyedTable(
        updates.sparkSession, job.path("pending"), PENDING_CELL, CELL
    )
    if not pending_table.exists():
        initial_df = max_per_cell(ledger.filter(is_pending()), "max_allocation")
        pending_table.upsert(initial_df.withColumn("update_id", F.lit(None).cast(LONG)))
    changes_df = deciding_updates(updates).withColumn(
        DELETED_COLUMN, F.col("withdrawn") | ~is_pending()
    )
    job.each_batch(
        changes_df, "pending", lambda batch_df, _: pending_table.upsert(batch_df)
    )
    return pending_table


def track_latest_predictions(job: StreamJob, responses: DataFrame) -> KeyedTable:
    """Maintain a table of the latest prediction per cell. Invalid responses are written to ``rejects``."""
    decoded_df = decode_responses(responses)
    job.set_aside(unusable_responses(decoded_df), "rejects")
    latest_df = resolve_latest_predictions(result_rows(decoded_df)).select(
        *CELL, "prediction", "response_id", "n_versions"
    )
    return job.keep_current(latest_df, "predictions", CELL)
