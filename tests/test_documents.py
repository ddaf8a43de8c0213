"""The malformed payloads in this module are synthetic test data."""

import json
import random
from decimal import Decimal, InvalidOperation

import pytest
from pyspark.sql import functions as F
from stockcast.functions.parsing import to_integer
from stockcast.plans.documents import (
    request_errors,
    request_pack,
    response_pack,
    response_pages,
)
from stockcast.runtime import MAX_TASK_ROWS_CONF
from stockcast.schemas import CELL, INT, LONG, TEXT
from tests.builders import SAMPLE_REQUEST, setting

VALID_REQUEST_JSON = json.dumps(SAMPLE_REQUEST)
LEDGER_ROW = [1, 2020, 1, 9, 9, 9, 11]


def with_ledger_value(index, value):
    return SAMPLE_REQUEST | {
        "dist_data": [LEDGER_ROW[:index] + [value] + LEDGER_ROW[index + 1 :]]
    }


PLACEHOLDER_DOCUMENTS = [
    with_ledger_value(3, "?"),
    SAMPLE_REQUEST | {"extra": "?"},
    SAMPLE_REQUEST | {"retailer_data": [[11, "?", "webshop"]]},
]


def parse_strict_json(text):
    return json.loads(text, parse_constant=pytest.fail)


def fits_type(value, data_type):
    if data_type == TEXT or value is None:
        return True
    try:
        number = Decimal(str(value))
    except InvalidOperation:
        return False
    bits = {INT: 31, LONG: 63}.get(data_type)
    if not number.is_finite():
        return number.is_nan()
    return bits is None or (
        number == number.to_integral_value() and -(2**bits) <= number < 2**bits
    )


def render_json_with_numbers(document, *numbers):
    """Serialize a document to JSON, replacing each "?" placeholder with the next of ``numbers``, unquoted."""
    text = json.dumps(document)
    for number in numbers:
        text = text.replace('"?"', number, 1)
    return text


def test_to_integer_matches_exact_decimal_parsing(spark):
    signs = ["", "-", "+"]
    exponents = ["", "e0", "E2", "e-1", "e+17", "e-25", "e400"]
    mantissas = [
        "0",
        "007",
        "12.",
        ".5",
        "0.000",
        "120.00",
        "9223372036854775807",
        "9223372036854775808",
        f"1.{'9' * 45}",
    ]
    literals = [
        sign + mantissa + exponent
        for sign in signs
        for mantissa in mantissas
        for exponent in exponents
    ]
    parse_exprs = (to_integer("text", LONG, truncate) for truncate in (False, True))
    df = spark.range(1).select(F.explode(F.lit(literals)).alias("text"))
    for text, exact, truncated in df.selectExpr("text", *parse_exprs).collect():
        expected = (
            int(Decimal(text)) if -(2**63) <= int(Decimal(text)) < 2**63 else None
        )
        assert (exact, truncated) == (
            expected if expected == Decimal(text) else None,
            expected,
        ), text


def stringify_id(table, row):
    return (str(row[0]), *row[1:]) if table in ("product", "retailer_dim") else row


@pytest.mark.parametrize("task_rows", [100, 1_000_000])
def test_packed_responses_contain_all_predictions_in_order(
    spark, rough, rough_dir, task_rows
):
    expected = {}
    for row in rough.read("past_predictions").orderBy(*CELL, "id").collect():
        expected.setdefault(row.productsku // 100, []).append(list(row[1:]))
    with setting(spark, MAX_TASK_ROWS_CONF, task_rows):
        responses = response_pack(spark, rough_dir).collect()
    assert {
        row.request_id: parse_strict_json(row.response)["result"] for row in responses
    } == expected
    assert all(row.n_rows == len(expected[row.request_id]) for row in responses)


def test_concatenated_pages_match_full_responses(spark, rough_dir):
    with setting(spark, MAX_TASK_ROWS_CONF, 250):
        pages = sorted(response_pages(spark, rough_dir).collect())
    rows_by_request = {}
    for request_id, page, n_rows, response in pages:
        rows = rows_by_request.setdefault(request_id, [])
        assert len(rows) == 100 * page and 0 < n_rows <= 100
        rows += parse_strict_json(response)["result"]
    full_responses = response_pack(spark, rough_dir).collect()
    assert rows_by_request == {
        row.request_id: parse_strict_json(row.response)["result"]
        for row in full_responses
    }
    assert max(row.n_rows for row in full_responses) > 250
