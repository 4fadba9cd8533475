"""Helpers for registering CLI subcommands and their directory options."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import SparkSession

_FOLDER_HELP = {
    "raw": "folder with airlines.csv, airports.csv and flights.csv",
    "lake": "folder with the bronze, silver and gold layers",
    "data": "folder with the input tables as <name>.parquet",
    "table": "folder of the table to keep current",
    "inbox": "folder in which files arrive",
    "model": "folder of the saved model",
    "out": "new folder to write to",
}


def add_command(
    subparsers, handler: Callable[[SparkSession, Namespace], None], *folders: str
) -> ArgumentParser:
    """Register a subcommand with `handler`'s name and docstring and a required option per folder."""
    parser = subparsers.add_parser(
        handler.__name__, help=handler.__doc__, description=handler.__doc__
    )
    parser.set_defaults(run=handler)
    for folder in folders:
        parser.add_argument(f"--{folder}", required=True, help=_FOLDER_HELP[folder])
    return parser
