"""Conforms external data to the declared schemas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, IntegralType, StructField, StructType

from stockcast.errors import InputError
from stockcast.schemas import DOUBLE, FLOAT, WAREHOUSE_NAMES


def match_columns(
    source_columns: Sequence[str], schema: StructType, table_name: str
) -> dict[str, StructField]:
    """Map source columns to schema fields, matching case-insensitively by name or warehouse alias."""
    column_lookup = {name.lower(): name for name in source_columns}
    matches = [
        column_lookup.get(name)
        or column_lookup.get(WAREHOUSE_NAMES.get(name, name).lower())
        for name in schema.names
    ]
    missing = [name for name, match in zip(schema.names, matches) if match is None]
    if missing:
        raise InputError(
            f"input '{table_name}' lacks the columns {missing}; it has {list(source_columns)}"
        )
    return dict(zip(matches, schema))


def conform_to_schema(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Select the schema's columns, cast them to their declared types and replace NaN with null.

    Spark treats NaN as a value: ``coalesce`` keeps it, ``max`` ranks it highest and ``avg`` propagates it.
    Normalizing it here means that downstream steps only have to handle null.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    matches = match_columns(list(source_types), schema, table_name)
    return df.selectExpr(
        *(
            _build_cast_expr(name, source_types[name], field)
            for name, field in matches.items()
        )
    )


def _build_cast_expr(
    name: str, source_type: DataType, target_field: StructField
) -> str:
    expr = f"`{name}`"
    sql_type = target_field.dataType.simpleString()
    if target_field.dataType in (DOUBLE, FLOAT):
        return f"nanvl(CAST({expr} AS {sql_type}), CAST(NULL AS {sql_type})) AS {target_field.name}"
    if source_type in (DOUBLE, FLOAT) and isinstance(
        target_field.dataType, IntegralType
    ):
        expr = f"nanvl({expr}, NULL)"
    return f"CAST({expr} AS {sql_type}) AS {target_field.name}"
