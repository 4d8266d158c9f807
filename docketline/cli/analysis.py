"""CLI commands for reports and models."""

import inspect
import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from docketline import queries
from docketline.cli.commands import Commands, add_output_option, write_or_show
from docketline.models import appeal, duration
from docketline.queries.tables import Tables


def add_commands(registry: Commands) -> None:
    subparsers = registry.add(query).add_subparsers(
        dest="name", required=True, metavar="name"
    )
    for name, query_fn in queries.get_query_registry().items():
        parser = subparsers.add_parser(
            name, help=query_fn.__doc__.splitlines()[0], description=query_fn.__doc__
        )
        add_output_option(parser)
        for parameter in _get_query_parameters(query_fn):
            parser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=parameter.annotation.fromisoformat,
                default=parameter.default,
                help="by default %(default)s",
            )

    parser = _add_model_options(registry.add(train))
    parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="up to when appeals are known; by default now",
    )

    add_output_option(_add_model_options(registry.add(score)))


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a report or dry-run a job without modifying any table."""
    query_fn = queries.get_query_registry()[options.name]
    date_args = [
        getattr(options, parameter.name)
        for parameter in _get_query_parameters(query_fn)
    ]
    write_or_show(query_fn(spark, options.warehouse.root, *date_args), options)


def train(spark: SparkSession, options: Namespace) -> None:
    """Train a model on the master table, save it and print its test metrics."""
    master = Tables(spark, options.warehouse.root).master
    if options.model == "duration":
        result = duration.train(master, options.location)
    else:
        result = appeal.train(
            master,
            options.location,
            (options.as_of or datetime.now(UTC)) - appeal.APPEAL_WINDOW,
        )
    print(json.dumps(result.quality))


def score(spark: SparkSession, options: Namespace) -> None:
    """Score the cases in the master table with a saved model."""
    model = duration if options.model == "duration" else appeal
    write_or_show(
        model.score(Tables(spark, options.warehouse.root).master, options.location),
        options,
    )


def _get_query_parameters(query_fn: Callable) -> list[inspect.Parameter]:
    """Return a query's parameters, excluding the Spark session and data directory."""
    return list(inspect.signature(query_fn).parameters.values())[2:]


def _add_model_options(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument("model", choices=["duration", "appeal"])
    parser.add_argument("location", help="the folder of the saved model")
    return parser
