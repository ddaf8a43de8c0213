import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from stockcast.jobs.training import train
from stockcast.model.demand import BoostingParams
from stockcast.model.registry import ModelRegistry, StoredModel
from stockcast.runtime import build_session
from stockcast.sources.catalog import Catalog
from tests.rough_data import write_dirty_copy

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # The tests run thousands of tiny jobs, so codegen and plan formatting take much of the runtime.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.ui.explainMode": "simple",
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_data_dir(scale: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the test tables {scale}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def rough_dir(medium_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a copy of the medium dataset with many more nulls, NaNs, negative values, and duplicate rows and keys."""
    return write_dirty_copy(medium_dir, tmp_path_factory.mktemp("rough"))


@pytest.fixture(scope="session")
def small(spark: SparkSession, small_dir: str) -> Catalog:
    return Catalog.of_folder(spark, small_dir)


@pytest.fixture(scope="session")
def rough(spark: SparkSession, rough_dir: str) -> Catalog:
    return Catalog.of_folder(spark, rough_dir)


@pytest.fixture(scope="session")
def small_model(
    spark: SparkSession, small: Catalog, tmp_path_factory: pytest.TempPathFactory
) -> StoredModel:
    """Train a model with only a few trees, for tests that do not depend on accuracy."""
    registry = ModelRegistry(spark, str(tmp_path_factory.mktemp("small_model")))
    return train(
        small, registry, boosting=BoostingParams(trees=4, learning_rate=0.5)
    ).model
