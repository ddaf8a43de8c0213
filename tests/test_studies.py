"""Tests for model studies with little or no training data."""

import inspect

import pytest
from stockcast.model.demand import BoostingParams
from stockcast.plans.index import QUERIES
from stockcast.runtime import checkpoint

SINGLE_TREE = BoostingParams(trees=1, max_depth=2)


def test_builtin_studies_use_default_boosting_params():
    query_params = (inspect.signature(query).parameters for query in QUERIES.values())
    assert {
        params["boosting"].default for params in query_params if "boosting" in params
    } == {BoostingParams()}
