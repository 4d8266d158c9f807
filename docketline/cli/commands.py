"""Shared helpers for CLI commands."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from docketline.sources.warehouse import Warehouse


class Commands:
    """Registry of subcommands. Each handler's name and docstring become the command's name and help text."""

    def __init__(self, parser: ArgumentParser):
        self._subparsers = parser.add_subparsers(
            dest="command", required=True, metavar="command"
        )

    def add(self, fn: Callable[[SparkSession, Namespace], None]) -> ArgumentParser:
        parser = self._subparsers.add_parser(
            fn.__name__.replace("_", "-"), help=fn.__doc__, description=fn.__doc__
        )
        parser.add_argument(
            "warehouse", type=Warehouse, help="the folder that holds the tables"
        )
        parser.set_defaults(run=fn)
        return parser


def add_output_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        help="a new folder for all rows as Parquet; without it the first rows are shown",
    )


def write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(truncate=False)
