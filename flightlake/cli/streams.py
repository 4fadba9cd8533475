"""CLI command for running streaming jobs."""

from argparse import Namespace

from pyspark.sql import SparkSession

from flightlake.cli.layers import month
from flightlake.cli.options import add_command
from flightlake.operators.cleaning import DEFAULT_MONTH
from flightlake.schema import FLIGHT_TYPES, UPDATE_TYPES
from flightlake.sources.parquet import read_airlines, read_airports
from flightlake.streaming.alerts import LateAircraftStream
from flightlake.streaming.corrections import DailySummaryStream, UpdateStream
from flightlake.streaming.feeds import watch_files, watch_parquet
from flightlake.streaming.job import StreamJob
from flightlake.streaming.layers import (
    AirlinePerformanceStream,
    BronzeStream,
    SilverStream,
)
from flightlake.streaming.monitors import CancellationWaveStream, DelayWindowStream

_JOBS_WITH_LOOKUPS = {
    "silver": SilverStream,
    "airline_performance": AirlinePerformanceStream,
}
_JOBS_WITHOUT_LOOKUPS = {
    "daily_summary": DailySummaryStream,
    "updates": UpdateStream,
    "delay_windows": DelayWindowStream,
    "cancellation_waves": CancellationWaveStream,
    "late_aircraft": LateAircraftStream,
}


def _build_job(spark: SparkSession, args: Namespace) -> StreamJob:
    if args.job == "bronze":
        return BronzeStream(spark, args.table, args.month)
    if args.job in _JOBS_WITHOUT_LOOKUPS:
        return _JOBS_WITHOUT_LOOKUPS[args.job](spark, args.table)
    if not args.data:
        raise SystemExit(
            f"the {args.job} stream needs --data for the airline and airport lists"
        )
    lookup_dfs = read_airlines(spark, args.data), read_airports(spark, args.data)
    return _JOBS_WITH_LOOKUPS[args.job](spark, args.table, *lookup_dfs)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a table from files arriving in an input directory."""
    if args.job == "bronze":
        source_df = watch_files(spark, args.inbox, files_per_batch=args.files_per_batch)
    else:
        column_types = UPDATE_TYPES if args.job == "updates" else FLIGHT_TYPES
        source_df = watch_parquet(
            spark, args.inbox, column_types, files_per_batch=args.files_per_batch
        )
    job = _build_job(spark, args)
    if args.every:
        job.start(source_df, args.every).awaitTermination()
    else:
        job.catch_up(source_df)


def add_commands(subparsers) -> None:
    """Register the `stream` subcommand."""
    parser = add_command(subparsers, stream, "inbox", "table")
    parser.add_argument(
        "job",
        choices=["bronze", *_JOBS_WITH_LOOKUPS, *_JOBS_WITHOUT_LOOKUPS],
        help="bronze takes CSV files; the others take Parquet, such as the output of bronze",
    )
    parser.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    parser.add_argument("--files-per-batch", type=int, help="limit the size of a batch")
    parser.add_argument(
        "--month", type=month, default=DEFAULT_MONTH, help="for bronze; or all"
    )
    parser.add_argument(
        "--data", help="folder with airlines.parquet and airports.parquet"
    )
