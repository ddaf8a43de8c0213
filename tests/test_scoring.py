"""Request scoring must match table scoring in batch, streaming and monthly-cycle jobs."""

import json
import math
from collections import defaultdict

import pytest
from stockcast.jobs.scoring import answer_requests, forecast
from stockcast.model.demand import BoostingParams
from stockcast.model.registry import DEFAULT_MODEL, ModelRegistry
from stockcast.plans import forecasting
from stockcast.plans.dataset import MODEL_DIR_CONF
from stockcast.schemas import CELL, PREDICTION
from stockcast.sources.tables import Table
from tests.builders import collect_sorted, setting

FEW_TREES = BoostingParams(trees=2, max_depth=3)


@pytest.fixture
def registry(spark, tmp_path):
    return ModelRegistry(spark, str(tmp_path / "models"))


@pytest.fixture
def serving(spark, registry, small_model):
    """Register the small model as the default for the built-in queries."""
    registry.store(DEFAULT_MODEL, small_model)
    with setting(spark, MODEL_DIR_CONF, registry.root):
        yield


@pytest.fixture
def target(spark, tmp_path):
    return Table(spark, str(tmp_path / "predictions"), PREDICTION)


def test_reservation_plan_adds_forecasts_for_cells_without_requests(
    spark, small, small_dir, registry, serving
):
    requested_cells = set(
        collect_sorted(
            small.read("distributor").dropna(subset="inventory_requested").select(*CELL)
        )
    )
    max_forecast_by_cell = {
        row[:4]: row[4]
        for row in collect_sorted(forecast(small, registry))
        if row[:4] not in requested_cells
    }
    units_by_market = defaultdict(list)
    for cell, units in max_forecast_by_cell.items():
        units_by_market[cell[1:]].append(units)
    plan = {
        row[:3]: row for row in forecasting.reservation_plan(spark, small_dir).collect()
    }
    assert units_by_market and set(units_by_market) <= set(plan)
    for market, row in plan.items():
        assert (row.n_forecast, row.forecast_units) == pytest.approx(
            (len(units_by_market[market]), sum(units_by_market[market]))
        )
        assert math.isclose(row.total_units, row.requested_units + row.forecast_units)
