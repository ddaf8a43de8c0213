"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stockcast.plans import (
    documents,
    features,
    forecasting,
    inputs,
    publishing,
    reports,
    steps,
    streams,
    studies,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (
        inputs,
        features,
        steps,
        forecasting,
        studies,
        documents,
        publishing,
        reports,
        streams,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
