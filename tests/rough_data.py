"""Write copies of the test tables with synthetic data quality issues injected."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from stockcast.schemas import (
    FEED,
    FEED_NAMES,
    LEDGER_MEASURES,
    PRODUCT_ATTRIBUTES,
    RETAILER_ATTRIBUTES,
    TABLES,
)

NULLABLE_COLUMNS = {
    "distributor": LEDGER_MEASURES,
    "product": PRODUCT_ATTRIBUTES,
    "retailer_dim": RETAILER_ATTRIBUTES,
    **dict.fromkeys(FEED_NAMES, FEED.names),
    "scoring_requests": ["payload"],
    "scoring_responses": ["payload"],
    "past_predictions": ["prediction"],
    "live_consumption": ["event_time", "productsku", "quantity"],
    "distributor_updates": LEDGER_MEASURES,
    "upload_files": ["content"],
}
TABLES_ALLOWING_DUPLICATE_KEYS = ["distributor", "product", "retailer_dim", *FEED_NAMES]
# Redelivered orders and updates are always exact duplicates, so duplicate them only after corrupting values.
REDELIVERED_TABLES = ["live_consumption", "distributor_updates"]
EDGE_CASE_NUMBERS = [float("nan"), 0.0, -0.5, -1.0, -7.0]


def write_dirty_copy(data_dir: str, output_dir: Path) -> str:
    rng = np.random.default_rng(0)

    def add_duplicates(table: pa.Table) -> pa.Table:
        return pa.concat_tables([table, table.filter(rng.random(len(table)) < 0.04)])

    def corrupt_values(column: pa.ChunkedArray) -> pa.ChunkedArray:
        for value in [
            None,
            None,
            *(EDGE_CASE_NUMBERS if pa.types.is_floating(column.type) else []),
        ]:
            column = pc.if_else(
                rng.random(len(column)) < 0.01, pa.scalar(value, column.type), column
            )
        return column

    for name in TABLES:
        table = pq.read_table(Path(data_dir, f"{name}.parquet"))
        if name in TABLES_ALLOWING_DUPLICATE_KEYS:
            table = add_duplicates(table)
        if name in REDELIVERED_TABLES:
            table = table.group_by(table.column_names, use_threads=False).aggregate([])
        for column in NULLABLE_COLUMNS[name]:
            table = table.set_column(
                table.column_names.index(column), column, corrupt_values(table[column])
            )
        if name in TABLES_ALLOWING_DUPLICATE_KEYS + REDELIVERED_TABLES:
            table = add_duplicates(table)
        pq.write_table(
            table.take(rng.permutation(len(table))), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_empty_copy(data_dir: str, output_dir: Path) -> str:
    for name in TABLES:
        pq.write_table(
            pq.read_schema(Path(data_dir, f"{name}.parquet")).empty_table(),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
