"""Queries that serialize, validate, parse and score JSON documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcast.documents import requests, responses
from stockcast.jobs.scoring import (
    answer_requests,
    decode_and_stage_requests,
    unpack_requests,
)
from stockcast.operators.features import build_feature_table
from stockcast.operators.panel import union_by_name
from stockcast.plans.dataset import open_dataset, materialize_table
from stockcast.runtime import new_run_folder, repartition_to_cores
from stockcast.schemas import (
    CELL,
    INPUT_NAMES,
    LEDGER_MEASURES,
    MONTH,
    PRODUCT_ATTRIBUTES,
    RETAILER_ATTRIBUTES,
)


def request_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the six input tables as self-contained scoring requests, one per 100 product ids."""
    return materialize_table(
        requests.pack_requests(open_dataset(spark, data_dir).inputs()), "requests"
    )


def request_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid scoring requests in a reject table, each with a rejection reason."""
    decoded = requests.decode_requests(
        repartition_to_cores(open_dataset(spark, data_dir).read("scoring_requests"))
    )
    return materialize_table(requests.bad_requests(decoded), "rejected_requests").drop(
        "payload"
    )


def request_unpack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid requests to six typed tables and return their union."""
    output_dir = new_run_folder(spark, "unpacked_requests")
    tables = unpack_requests(
        open_dataset(spark, data_dir).read("scoring_requests"), output_dir
    )
    key_renames = {"product_id": "productsku", "retail_id": "retailer"}
    combined = union_by_name(
        tables[name]
        .read()
        .withColumnsRenamed(key_renames)
        .withColumn("table_name", F.lit(name))
        for name in INPUT_NAMES
    )
    value_columns = [
        *MONTH,
        *LEDGER_MEASURES,
        "inventory",
        "sales",
        *PRODUCT_ATTRIBUTES,
        *RETAILER_ATTRIBUTES,
    ]
    return combined.select(
        "request_id", "table_name", "row_no", "productsku", "retailer", *value_columns
    )


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table for each valid request, using only the history in that request."""
    return build_feature_table(
        requests.request_inputs(
            decode_and_stage_requests(
                open_dataset(spark, data_dir).read("scoring_requests")
            )
        )
    )


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a backlog of requests, returning a result or error document for each."""
    dataset = open_dataset(spark, data_dir)
    return materialize_table(
        answer_requests(dataset.model(), dataset.read("scoring_requests")), "responses"
    )


def response_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize stored predictions as result documents, one per 100 product ids."""
    return responses.pack_stored_predictions(
        open_dataset(spark, data_dir).read("past_predictions")
    )


def response_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate stored predictions into result documents of at most 100 rows each."""
    return responses.pack_pages(open_dataset(spark, data_dir).read("past_predictions"))


def response_unpack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid responses into typed rows, each with its position in the response."""
    return responses.result_rows(_read_decoded_responses(spark, data_dir)).drop(
        "received_at"
    )


def cast_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cell keys from valid responses, truncated from floats to integers."""
    return response_unpack(spark, data_dir).select("response_id", "row_no", *CELL)


def count_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scored rows in each response and report errors that a caller could overlook."""
    return responses.summarise_responses(_read_decoded_responses(spark, data_dir))


def _read_decoded_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.decode_responses(
        repartition_to_cores(open_dataset(spark, data_dir).read("scoring_responses"))
    )
