"""Every query with a reference SQL implementation must return the same rows as that SQL."""

import re

import pytest

from stockcast.plans import (
    documents_sql,
    features_sql,
    inputs_sql,
    publishing_sql,
    reports_sql,
    steps_sql,
    streams_sql,
)
from stockcast.plans.index import QUERIES
from tests.builders import get_query_plan
from tests.comparison import assert_same_rows, run_sql
from tests.rough_data import write_empty_copy

SQL = {
    name.lower(): sql
    for module in (
        inputs_sql,
        features_sql,
        steps_sql,
        documents_sql,
        publishing_sql,
        reports_sql,
        streams_sql,
    )
    for name, sql in vars(module).items()
    if name.lower() in QUERIES
}

UNSCALABLE_OPERATOR_PATTERN = re.compile(
    r"Cartesian|NestedLoop|BatchEvalPython|Window .*\n.*Sort .*\n.*SinglePartition"
)


@pytest.fixture(scope="module")
def empty_dir(small_dir, tmp_path_factory):
    return write_empty_copy(small_dir, tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", SQL)
def test_query_matches_reference_sql(spark, rough_dir, name, capsys):
    actual_df = QUERIES[name](spark, rough_dir)
    expected = run_sql(SQL[name], rough_dir)
    assert not UNSCALABLE_OPERATOR_PATTERN.search(get_query_plan(actual_df, capsys))
    assert expected.num_rows > 0
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize(
    "name",
    [
        "validate_inputs",
        "feature_drift",
        "merge_distributor_updates",
        "retailer_effects",
        "retailer_similarity",
    ],
)
def test_query_matches_reference_sql_on_empty_tables(spark, empty_dir, name):
    assert_same_rows(QUERIES[name](spark, empty_dir), run_sql(SQL[name], empty_dir))
