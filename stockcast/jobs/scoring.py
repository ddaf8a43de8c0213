"""Score input tables or self-contained JSON requests with a stored model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.documents.layout import REQUEST_KEYS
from stockcast.documents.requests import (
    bad_requests,
    decode_requests,
    request_inputs,
    request_table,
)
from stockcast.documents.responses import (
    EMPTY_RESULT,
    decode_responses,
    error_document,
    pack_results,
    result_rows,
)
from stockcast.jobs.training import stage_features, train
from stockcast.model.demand import DemandModel
from stockcast.model.forecast import forecast_pending
from stockcast.model.registry import DEFAULT_MODEL, ModelRegistry, StoredModel
from stockcast.operators.features import derive_features
from stockcast.runtime import (
    checkpoint,
    map_concurrently,
    repartition_to_cores,
    run_concurrently,
)
from stockcast.schemas import CELL, LONG, TEXT, schema_of
from stockcast.sources.catalog import Catalog
from stockcast.sources.tables import Table

RESPONSE_SCHEMA = schema_of(request_id=LONG, status=TEXT, n_scored=LONG, response=TEXT)

REJECTS = "rejects"


def model_and_features(
    catalog: Catalog,
    registry: ModelRegistry,
    name: str = DEFAULT_MODEL,
    version: int | None = None,
    year: int | None = None,
) -> tuple[StoredModel, DataFrame]:
    """Load a model (the latest by default) and derive the features it expects, optionally for a single year.

    If no model exists yet, train one and reuse the features staged for training.
    """
    if version is None and not (version := registry.latest_version(name)):
        features = stage_features(catalog)
        model = train(catalog, registry, name, features=features).model
        return model, (
            features
            if year is None
            else features.filter(F.col("calendar_year") == year)
        )
    month_offset = registry.describe(name, version)["month_offset"]
    model, features = run_concurrently(
        catalog.spark,
        lambda: registry.load(name, version),
        lambda: derive_features(catalog.inputs(), month_offset, year),
    )
    return model, features


def forecast(
    catalog: Catalog,
    registry: ModelRegistry,
    name: str = DEFAULT_MODEL,
    version: int | None = None,
) -> DataFrame:
    """Forecast the units to reserve for every input row that has no request yet."""
    return forecast_pending(*model_and_features(catalog, registry, name, version))


def decode_and_stage_requests(requests: DataFrame) -> DataFrame:
    """Parse the payloads across all cores and checkpoint the result for reuse by downstream steps."""
    return checkpoint(decode_requests(repartition_to_cores(requests)))


def answer_requests(model: DemandModel, requests: DataFrame) -> DataFrame:
    """Return one ``RESPONSE_SCHEMA`` row per request, with its forecasts or, if invalid, an error document.

    All requests are scored in one plan, with the request id in every join and window key.
    """
    decoded = decode_and_stage_requests(requests)
    inputs = request_inputs(decoded)
    forecasts = forecast_pending(
        model, derive_features(inputs, model.month_offset), inputs.scope
    )
    results = pack_results(checkpoint(forecasts), [*CELL, "prediction"])
    is_invalid = F.col("problem").isNotNull()
    response = F.coalesce(
        F.when(is_invalid, error_document(F.col("problem.message"))),
        "response",
        F.lit(EMPTY_RESULT),
    )
    return decoded.join(results, "request_id", "left").select(
        "request_id",
        F.when(is_invalid, "error").otherwise("ok").alias("status"),
        F.coalesce("n_rows", F.lit(0)).alias("n_scored"),
        response.alias("response"),
    )


def explode_responses(responses: DataFrame) -> DataFrame:
    """Explode responses into one row per forecast, each with its ``request_id``."""
    documents = responses.select("request_id", F.col("response").alias("payload"))
    return result_rows(decode_responses(documents)).drop("row_no")


def unpack_requests(requests: DataFrame, folder: str) -> dict[str, Table]:
    """Write valid requests to six typed tables under ``folder`` and invalid ones to the ``REJECTS`` table."""
    decoded = decode_and_stage_requests(requests)
    outputs = {name: request_table(decoded, name) for name in REQUEST_KEYS} | {
        REJECTS: bad_requests(decoded)
    }

    def write_table(name: str) -> Table:
        return Table.holding(outputs[name], f"{folder}/{name}")

    return dict(
        zip(outputs, map_concurrently(requests.sparkSession, write_table, outputs))
    )
