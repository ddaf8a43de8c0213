"""Helpers for comparing a DataFrame with a DuckDB query result or another DataFrame, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from stockcast.schemas import TABLES


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert equal column names, order and types, and equal rows as multisets, with floats within ``tolerance``."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(_flatten_array_columns(actual)), _sort_table(
        _flatten_array_columns(expected)
    )
    for name in expected.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        assert actual_col.type == expected_col.type, name
        if pa.types.is_floating(expected_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                tolerance,
                tolerance,
                err_msg=name,
            )
        else:
            assert actual_col.equals(expected_col), name


def _flatten_array_columns(table: pa.Table) -> pa.Table:
    """Expand each array column into one column per element."""
    columns = {}
    for name, column in zip(table.column_names, table.columns):
        if pa.types.is_list(column.type):
            max_length = pc.max(pc.list_value_length(column)).as_py() or 0
            columns |= {
                f"{name}_{index}": pc.list_element(column, index)
                for index in range(max_length)
            }
        else:
            columns[name] = column
    return pa.table(columns)


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by non-float columns, then by rounded floats, using full precision only to break ties."""
    float_columns = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = {
        name: table[name] for name in table.column_names if name not in float_columns
    }
    sort_keys |= {
        name: np.round(table[name].to_numpy().astype(float), 7)
        for name in float_columns
    }
    sort_keys |= {f"{name} in full": table[name] for name in float_columns}
    return table.take(
        pc.sort_indices(
            pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
        )
    )
