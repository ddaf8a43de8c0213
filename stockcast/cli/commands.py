"""CLI command handlers. Each resolves its arguments to sources and targets and calls a job."""

import json
from argparse import Namespace
from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stockcast.errors import ConfigurationError
from stockcast.functions.calendar import Period
from stockcast.jobs import maintenance, publishing, scoring, training
from stockcast.jobs.monthly import run_cycle
from stockcast.model.demand import BoostingParams
from stockcast.model.evaluation import errors_by_retailer
from stockcast.model.registry import ModelRegistry
from stockcast.operators.features import build_feature_table
from stockcast.plans.index import QUERIES
from stockcast.runtime import build_session
from stockcast.schemas import EVENT, PREDICTION, REQUEST, RESPONSE, UPDATE
from stockcast.sources.catalog import Catalog
from stockcast.sources.tables import Table
from stockcast.sources.uploads import FEED_LAYOUT, RETAILER_LAYOUT
from stockcast.sources.warehouse import Warehouse
from stockcast.streaming import changes, orders
from stockcast.streaming.arrivals import read_arrivals
from stockcast.streaming.job import StreamJob
from stockcast.streaming.scorer import newest_version, serve_requests

UPLOAD_KINDS = {layout.view_name: layout for layout in (FEED_LAYOUT, RETAILER_LAYOUT)}

# Mode -> (job, target table factory, warehouse writer). The warehouse is append-only, so merge has no writer.
WRITE_BACK_MODES = {
    "create": (
        publishing.write_back,
        partial(Table, schema=PREDICTION),
        publishing.append_to_warehouse,
    ),
    "append": (
        publishing.append_responses,
        partial(Table, schema=publishing.PREDICTION_LOG),
        publishing.publish_to_warehouse,
    ),
    "merge": (publishing.merge_responses, publishing.prediction_store, None),
}

# View -> (streaming job, input stream schema, required static tables).
LIVE_VIEWS = {
    "month-to-date": (orders.track_month_to_date, EVENT, []),
    "forecast-use": (orders.track_forecast_use, EVENT, ["past_predictions"]),
    "alerts": (orders.track_alerts, EVENT, ["distributor"]),
    "channel-windows": (orders.track_channel_windows, EVENT, ["retailer_dim"]),
    "pending-cells": (changes.track_pending_cells, UPDATE, ["distributor"]),
    "latest-predictions": (changes.track_latest_predictions, RESPONSE, []),
}


def train(arguments: Namespace) -> None:
    """Train the demand model and store it as the next version."""
    model, backtest = training.train(
        _build_catalog(arguments),
        _open_registry(arguments),
        arguments.model,
        **_build_training_params(arguments),
    )
    print(
        f"stored version {model.version} of '{arguments.model}', fitted on {model.n_training} rows"
    )
    errors_by_retailer(backtest, model.mean_label).filter("retailer IS NULL").drop(
        "retailer"
    ).show()


def forecast(arguments: Namespace) -> None:
    """Forecast the pending rows with a stored model and publish them."""
    forecasts = scoring.forecast(
        _build_catalog(arguments),
        _open_registry(arguments),
        arguments.model,
        arguments.version,
    )
    target = Table(_get_session(), arguments.target, PREDICTION)
    publishing.publish(publishing.number_forecast(forecasts), target)
    _publish_to_warehouse(arguments, target, publishing.append_to_warehouse)


def monthly(arguments: Namespace) -> None:
    """Run or resume the monthly pipeline, from training to publishing."""
    catalog = _build_catalog(arguments)
    target = Table(_get_session(), arguments.target, PREDICTION)
    run_cycle(
        catalog,
        _open_registry(arguments),
        target,
        arguments.run_folder,
        arguments.model,
        **_build_training_params(arguments),
    )
    _publish_to_warehouse(arguments, target, publishing.append_to_warehouse)


def score(arguments: Namespace) -> None:
    """Score a table of JSON requests."""
    model = _open_registry(arguments).load(arguments.model, arguments.version)
    responses = scoring.answer_requests(
        model, _build_catalog(arguments).read("scoring_requests")
    )
    Table.holding(responses, arguments.target).read().groupBy("status").count().show()


def serve(arguments: Namespace) -> None:
    """Score JSON requests as they arrive in a folder, using the latest model unless --version is set."""
    registry = _open_registry(arguments)
    initial_model = registry.load(arguments.model, arguments.version)
    get_model = (
        newest_version(registry, arguments.model)
        if arguments.version is None
        else lambda: initial_model
    )
    with _build_stream_job(arguments) as job:
        serve_requests(job, _read_input_stream(arguments, REQUEST), get_model)
        job.wait()


def track(arguments: Namespace) -> None:
    """Incrementally update a table from a file stream of orders, ledger updates or responses."""
    start_view, schema, table_names = LIVE_VIEWS[arguments.view]
    with _build_stream_job(arguments) as job:
        table = start_view(
            job,
            _read_input_stream(arguments, schema),
            *_build_catalog(arguments).read_all(*table_names),
        )
        print(f"keeping {table.path} current")
        job.wait()


def write_back(arguments: Namespace) -> None:
    """Write the rows from scoring responses to a prediction table."""
    job, open_table, writer = WRITE_BACK_MODES[arguments.mode]
    if arguments.warehouse_table and writer is None:
        raise ConfigurationError(
            f"--mode {arguments.mode} changes rows, but a warehouse table is only added to"
        )
    target = open_table(_get_session(), arguments.target)
    rejects = Table(_get_session(), arguments.rejects, RESPONSE)
    job(_build_catalog(arguments).read("scoring_responses"), target, rejects)
    _publish_to_warehouse(arguments, target, writer)


def load_uploads(arguments: Namespace) -> None:
    """Append valid lines from uploaded CSV files to TARGET/rows and invalid lines to TARGET/rejects."""
    uploads = _build_catalog(arguments).read("upload_files")
    _, rejects = maintenance.load_uploads(
        uploads, UPLOAD_KINDS[arguments.kind], arguments.target
    )
    rejects.read().groupBy("reason").count().show()


def merge_updates(arguments: Namespace) -> None:
    """Merge updates into a stored ledger, initialising it from the distributor table if needed."""
    catalog = _build_catalog(arguments)
    ledger = maintenance.open_ledger_store(_get_session(), arguments.target)
    if not ledger.exists():
        ledger.replace(catalog.read("distributor"))
    maintenance.merge_updates(ledger, catalog.read("distributor_updates"))


def refresh_features(arguments: Namespace) -> None:
    """Apply updates to a stored feature table, initialising it from the inputs if needed."""
    catalog = _build_catalog(arguments)
    features = maintenance.open_feature_store(_get_session(), arguments.target)
    inputs = catalog.inputs()
    if not features.exists():
        features.replace(build_feature_table(inputs))
    maintenance.update_features(features, inputs, catalog.read("distributor_updates"))


def run(arguments: Namespace) -> None:
    """Run a predefined query over a folder of tables."""
    result = QUERIES[arguments.query](_get_session(), arguments.data)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show()


def list_queries(_: Namespace) -> None:
    """List the predefined queries."""
    for name, query in sorted(QUERIES.items()):
        print(f"{name:30} {query.__doc__}")


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _publish_to_warehouse(
    arguments: Namespace,
    target: Table,
    writer: Callable[[DataFrame, Warehouse, str], int],
) -> None:
    if arguments.warehouse_table:
        writer(
            target.read().select(*PREDICTION.names),
            Warehouse.from_session(_get_session()),
            arguments.warehouse_table,
        )


def _open_registry(arguments: Namespace) -> ModelRegistry:
    return ModelRegistry(_get_session(), arguments.registry)


def _build_training_params(arguments: Namespace) -> dict:
    return {
        "boosting": BoostingParams(
            trees=arguments.trees, learning_rate=arguments.learning_rate
        ),
        "holdout": Period(arguments.holdout_year, tuple(arguments.holdout_months)),
        "month_offset": arguments.month_offset,
    }


def _build_catalog(arguments: Namespace) -> Catalog:
    """Build the catalog. Per-table options override --config, which overrides --data."""
    spark, options = _get_session(), vars(arguments)
    catalog = (
        Catalog.of_folder(spark, arguments.data)
        if arguments.data
        else Catalog(spark, {})
    )
    config = json.loads(arguments.config.read_text()) if arguments.config else {}
    overrides = {name: options[name] for name in arguments.tables if options[name]}
    fractions = {name: options[f"{name}_fraction"] for name in arguments.tables}
    catalog = replace(
        catalog,
        sources={
            **catalog.sources,
            **Catalog.from_config(spark, config).sources,
            **overrides,
        },
    )
    return catalog.with_fractions(
        **{
            name: fraction
            for name, fraction in fractions.items()
            if fraction is not None
        }
    )


def _build_stream_job(arguments: Namespace) -> StreamJob:
    trigger = (
        {"availableNow": True}
        if arguments.once
        else {"processingTime": arguments.every}
    )
    return StreamJob(arguments.job_folder, trigger)


def _read_input_stream(arguments: Namespace, schema: StructType) -> DataFrame:
    return read_arrivals(
        _get_session(),
        arguments.inbox,
        schema,
        maxFilesPerTrigger=str(arguments.batch_files),
    )
