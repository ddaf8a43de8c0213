"""Parses uploaded CSV files into typed rows. Uploads arrive as a table with one whole file per row."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField, StructType

from stockcast.functions.logic import any_of
from stockcast.functions.parsing import bare, split_csv_line, to_declared_type, unquoted
from stockcast.runtime import repartition_to_cores
from stockcast.schemas import FEED, RETAILER, TEXT, WAREHOUSE_NAMES

_BYTE_ORDER_MARK = r"\A\x{FEFF}"
_LINE_END = r"\r?\n"


@dataclass(frozen=True)
class UploadLayout:
    """The layout of an upload type: its ``view_name``, expected header and row schema."""

    view_name: str
    header: Sequence[str]
    schema: StructType


RETAILER_LAYOUT = UploadLayout(
    "retailer_dim", [WAREHOUSE_NAMES[name] for name in RETAILER.names], RETAILER
)
FEED_LAYOUT = UploadLayout("feed", FEED.names, FEED)


def parse_uploads(uploads_df: DataFrame, layout: UploadLayout) -> DataFrame:
    """Parse the layout's files into one row per non-empty data line, with a rejection ``reason`` if invalid.

    A file with an unexpected header is rejected entirely, since its columns would be mislabelled. It
    produces a single row with the reason 'bad_header'.
    """
    schema = layout.schema
    raw_columns = {
        _get_raw_column_name(field): F.expr(
            (unquoted if field.dataType == TEXT else bare)(f"get(fields, {index})")
        )
        for index, field in enumerate(schema)
    }
    typed_columns = {
        field.name: F.expr(
            to_declared_type(_get_raw_column_name(field), field.dataType)
        )
        for field in schema
    }
    reason = (
        F.when(F.col("line_no") == 1, "bad_header")
        .when(F.col("fields").isNull(), "open_quote")
        .when(F.size("fields") != len(schema), "bad_width")
        .when(
            any_of(
                _is_invalid_value(field) for field in schema if field.dataType != TEXT
            ),
            "bad_value",
        )
    )
    lines_df = repartition_to_cores(
        _explode_lines(
            uploads_df.filter(F.col("view_name") == layout.view_name), layout.header
        )
    )
    typed_df = (
        lines_df.withColumn("fields", F.expr(split_csv_line("line")))
        .withColumns(raw_columns)
        .withColumns(typed_columns)
    )
    return typed_df.select(
        "file_id", "line_no", "line", reason.alias("reason"), *schema.names
    )


def get_valid_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(F.col("reason").isNull()).drop("line_no", "line", "reason")


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(F.col("reason").isNotNull()).select(
        "file_id", "line_no", "line", "reason"
    )


def _explode_lines(uploads_df: DataFrame, expected_header: Sequence[str]) -> DataFrame:
    """Explode each file into its non-empty data lines, or into only its first line if the header is invalid."""
    content = F.regexp_replace(F.coalesce("content", F.lit("")), _BYTE_ORDER_MARK, "")
    split_df = uploads_df.select("file_id", F.split(content, _LINE_END).alias("lines"))
    actual_header = F.expr(
        f"transform({split_csv_line('lines[0]')}, name -> lower({bare('name')}))"
    )
    validated_df = split_df.withColumn(
        "accepted",
        actual_header.eqNullSafe(F.lit([name.lower() for name in expected_header])),
    )
    output_lines = F.when(F.col("accepted"), F.col("lines")).otherwise(
        F.slice("lines", 1, 1)
    )
    return (
        validated_df.select(
            "file_id", "accepted", F.posexplode(output_lines).alias("index", "line")
        )
        .filter(~F.col("accepted") | ((F.col("index") > 0) & (F.col("line") != "")))
        .select("file_id", (F.col("index") + 1).alias("line_no"), "line")
    )


def _get_raw_column_name(field: StructField) -> str:
    return f"{field.name}_text"


def _is_invalid_value(field: StructField) -> Column:
    """Flag values that failed to parse. Integer keys are required; measures may be empty or NaN."""
    is_null = F.col(field.name).isNull()
    if isinstance(field.dataType, IntegralType):
        return is_null
    return is_null & ~F.col(_get_raw_column_name(field)).isin("", "NaN")
