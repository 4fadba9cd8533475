"""CLI commands for training a risk model and scoring flights with it."""

from argparse import Namespace

from pyspark.sql import SparkSession

from flightlake.cli.options import add_command
from flightlake.models import risk
from flightlake.sources.parquet import read_flights, write_parquet

_RISK_TARGETS = {"delay": risk.DELAY, "cancellation": risk.CANCELLATION}


def train(spark: SparkSession, args: Namespace) -> None:
    """Train a delay or cancellation risk model on historical flights and save it."""
    risk.train(read_flights(spark, args.data), _RISK_TARGETS[args.risk], args.model)


def score(spark: SparkSession, args: Namespace) -> None:
    """Score historical or scheduled flights with a saved risk model."""
    scored_df = risk.score(
        read_flights(spark, args.data), _RISK_TARGETS[args.risk], args.model
    )
    write_parquet(scored_df, args.out)


def add_commands(subparsers) -> None:
    """Register the `train` and `score` subcommands."""
    for parser in (
        add_command(subparsers, train, "data", "model"),
        add_command(subparsers, score, "data", "model", "out"),
    ):
        parser.add_argument("risk", choices=_RISK_TARGETS)
