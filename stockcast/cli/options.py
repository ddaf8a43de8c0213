"""Argument parsers for the CLI commands."""

from argparse import ArgumentParser
from collections.abc import Callable
from pathlib import Path

from stockcast.cli import commands
from stockcast.model.demand import BoostingParams
from stockcast.model.registry import DEFAULT_MODEL
from stockcast.operators.splits import HOLDOUT
from stockcast.plans.index import QUERIES
from stockcast.schemas import INPUT_NAMES
from stockcast.sources.catalog import Source

_DATA_HELP = "a folder that holds every table as NAME.parquet"


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="stockcast",
        description="Demand forecasting and stock allocation on Spark.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__, parents=parents
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command(
        "train",
        commands.train,
        _build_table_options(*INPUT_NAMES),
        _build_training_options(),
    )

    add_command(
        "forecast",
        commands.forecast,
        _build_table_options(*INPUT_NAMES),
        _build_stored_model_options(),
        _build_prediction_target_options(),
    )

    monthly = add_command(
        "monthly",
        commands.monthly,
        _build_table_options(*INPUT_NAMES),
        _build_training_options(),
        _build_prediction_target_options(),
    )
    monthly.add_argument(
        "--run-folder",
        required=True,
        help="identifies the run; give it again to resume",
    )

    add_command(
        "score",
        commands.score,
        _build_table_options("scoring_requests"),
        _build_stored_model_options(),
        _build_target_options(),
    )
    add_command(
        "serve", commands.serve, _build_stored_model_options(), _build_stream_options()
    )

    track = add_command(
        "track",
        commands.track,
        _build_table_options("distributor", "retailer_dim", "past_predictions"),
        _build_stream_options(),
    )
    track.add_argument("view", choices=commands.LIVE_VIEWS)

    write_back = add_command(
        "write-back",
        commands.write_back,
        _build_table_options("scoring_responses"),
        _build_prediction_target_options(),
    )
    write_back.add_argument(
        "--rejects", required=True, help="the folder of the table of unusable responses"
    )
    write_back.add_argument(
        "--mode", choices=commands.WRITE_BACK_MODES, default="create"
    )

    load_uploads = add_command(
        "load-uploads",
        commands.load_uploads,
        _build_table_options("upload_files"),
        _build_target_options(),
    )
    load_uploads.add_argument("kind", choices=commands.UPLOAD_KINDS)

    add_command(
        "merge-updates",
        commands.merge_updates,
        _build_table_options("distributor", "distributor_updates"),
        _build_target_options(),
    )
    add_command(
        "refresh-features",
        commands.refresh_features,
        _build_table_options(*INPUT_NAMES, "distributor_updates"),
        _build_target_options(),
    )

    run = add_command("run", commands.run)
    run.add_argument("query", choices=QUERIES, metavar="QUERY")
    run.add_argument("--data", required=True, help=_DATA_HELP)
    run.add_argument(
        "--output",
        help="a new Parquet folder for the result (default: show its first rows)",
    )

    add_command("list", commands.list_queries)
    return parser


def _build_table_options(*table_names: str) -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    options.set_defaults(tables=table_names)
    group = options.add_argument_group(
        "inputs", "A SOURCE is a Parquet path, table:NAME, jdbc:NAME or FORMAT:PATH."
    )
    group.add_argument("--data", help=_DATA_HELP)
    group.add_argument(
        "--config", type=Path, help="a JSON file that binds table names to sources"
    )
    for name in table_names:
        flag = f"--{name.replace('_', '-')}"
        group.add_argument(flag, type=Source.parse, metavar="SOURCE")
        group.add_argument(
            f"{flag}-fraction",
            type=float,
            metavar="SHARE",
            help="the share to read (default 1)",
        )
    return options


def _model() -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    options.add_argument(
        "--registry", required=True, help="the folder of stored models"
    )
    options.add_argument("--model", default=DEFAULT_MODEL, help="the model's name")
    return options


def _build_stored_model_options() -> ArgumentParser:
    options = _model()
    options.add_argument(
        "--version", type=int, help="the model's version (default: the latest)"
    )
    return options


def _build_training_options() -> ArgumentParser:
    options = _model()
    options.add_argument("--trees", type=int, default=BoostingParams.trees)
    options.add_argument(
        "--learning-rate", type=float, default=BoostingParams.learning_rate
    )
    options.add_argument("--holdout-year", type=int, default=HOLDOUT.year)
    options.add_argument(
        "--holdout-months", type=int, nargs="+", default=HOLDOUT.months
    )
    options.add_argument(
        "--month-offset",
        type=int,
        default=0,
        help="1 to learn from the previous month's feeds",
    )
    return options


def _build_target_options() -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    options.add_argument(
        "--target", required=True, help="the folder of the table to write"
    )
    return options


def _build_prediction_target_options() -> ArgumentParser:
    options = _build_target_options()
    options.add_argument(
        "--warehouse-table",
        help="also add the predictions to this table of the session's warehouse",
    )
    return options


def _build_stream_options() -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    options.add_argument(
        "--inbox", required=True, help="the folder in which Parquet files arrive"
    )
    options.add_argument(
        "--job-folder", required=True, help="keeps the job's tables and its progress"
    )
    options.add_argument(
        "--every", default="10 seconds", help="how often to look for new files"
    )
    options.add_argument(
        "--batch-files",
        type=int,
        default=1000,
        help="the most files to take into one batch",
    )
    options.add_argument(
        "--once", action="store_true", help="process what has arrived, then stop"
    )
    return options
