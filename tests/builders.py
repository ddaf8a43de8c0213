"""Handwritten sample data and helpers for building and inspecting test DataFrames."""

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from stockcast.schemas import REQUEST, RESPONSE
from stockcast.sources.conform import conform_to_schema

NAN = float("nan")
START = datetime(2020, 10, 1, tzinfo=UTC)

# One product at three retailers, plus an unknown product at an unknown retailer. February 2020 has no
# report and April 2020 has no ledger row. The two ledger rows for 2021 are pending.
SAMPLE_REQUEST = {
    "dist_data": [
        [1, 2019, 12, 100, 45, 40, 11],
        [1, 2020, 1, 100, 15, 10, 11],
        [1, 2020, 2, 100, 25, 20, 11],
        [1, 2020, 3, 100, 35, 30, 11],
        [1, 2020, 10, 100, 55, 50, 11],
        [1, 2020, 10, 100, 65, 60, 12],
        [1, 2020, 10, 100, 75, 70, 13],
        [1, 2021, 1, 25, NAN, NAN, 11],
        [1, 2021, 2, None, None, None, 11],
        [2, 2020, 10, 50, 9, 8, 14],
    ],
    "product_data": [[1, "red", "core", "tee", "summer", "adult", "slim", "cotton"]],
    "retailer_data": [
        [11, "North", "storefront"],
        [12, "Clicks", "webshop"],
        [13, "Pallets", "bulk trade"],
    ],
    "retailer1_data": [
        [1, 2019, 12, 5, 4, 11],
        [1, 2020, 1, 6, 8, 11],
        [1, 2020, 3, 7, 12, 11],
        [1, 2020, 4, 1, 1, 11],
        [1, 2020, 10, 8, 10, 11],
        [1, 2021, 1, 9, 14, 11],
        [1, 2021, 2, 9, 16, 11],
    ],
    "retailer2_data": [[1, 2020, 10, 3, None, 12]],
    "retailer3_data": [[1, 2020, 10, 2, 30, 13], [2, 2020, 10, 0, None, 14]],
}


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from positional rows and conform it to ``schema``, as the source readers do."""
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )
    return conform_to_schema(spark.createDataFrame(table, schema), schema, "test")


def hours_after_start(hours: float) -> datetime:
    return START + timedelta(hours=hours)


def serialize_document(document: Mapping | str | None) -> str | None:
    return json.dumps(document) if isinstance(document, Mapping) else document


def create_requests_df(
    spark: SparkSession, documents: Iterable[Mapping | str | None]
) -> DataFrame:
    return create_df(
        spark,
        [
            (i, hours_after_start(i), serialize_document(document))
            for i, document in enumerate(documents)
        ],
        REQUEST,
    )


def create_responses_df(
    spark: SparkSession, documents: Iterable[Mapping | str | None]
) -> DataFrame:
    return create_requests_df(spark, documents).toDF(*RESPONSE.names)


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls last."""
    return sorted(map(tuple, df.collect()), key=nulls_last)


def nulls_last(row: Sequence) -> list[tuple]:
    return [(value is None, value) for value in row]


def get_query_plan(df: DataFrame, capsys: pytest.CaptureFixture) -> str:
    df.explain()
    return capsys.readouterr().out


@contextmanager
def setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    original_value = spark.conf.get(key, None)
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        if original_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, original_value)
