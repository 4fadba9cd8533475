"""Commands that validate incoming data and keep stored tables in sync with the update feed."""

from argparse import Namespace
from datetime import date, datetime

from pyspark.sql import SparkSession

from flightlake.changes.backfill import MonthlySilverTable
from flightlake.changes.daily_table import DailySummaryTable
from flightlake.changes.flight_table import FlightTable
from flightlake.changes.incremental import catch_up
from flightlake.cli.options import add_command
from flightlake.plans.delivery_lake import DeliveryLake
from flightlake.plans.star_schema import StarSchema
from flightlake.quality.gate import run_quality_gate
from flightlake.sources.deliveries import Deliveries, load_or_quarantine, read_lines
from flightlake.sources.parquet import (
    read_airlines,
    read_airports,
    read_flight_updates,
    read_flights,
)


def validate(spark: SparkSession, args: Namespace) -> None:
    """Split CSV deliveries of any layout into accepted and quarantined records."""
    deliveries = Deliveries(read_lines(spark, args.inbox))
    load_or_quarantine(deliveries, f"{args.out}/accepted", f"{args.out}/quarantine")


def gate(spark: SparkSession, args: Namespace) -> None:
    """Run the Silver quality checks and split flights into passed and quarantined records."""
    failures = run_quality_gate(
        read_flights(spark, args.data),
        read_airlines(spark, args.data),
        read_airports(spark, args.data),
        run_date=args.run_date,
        passed_path=f"{args.out}/passed",
        quarantine_path=f"{args.out}/quarantine",
    )
    failures.show()


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge the update feed into a flights table, creating the table on the first run."""
    table = FlightTable(spark, args.table)
    if table.versions.version() is None:
        table.create(read_flights(spark, args.data))
    table.merge(read_flight_updates(spark, args.data), f"{args.table}/unkeyed_updates")


def restore(spark: SparkSession, args: Namespace) -> None:
    """Restore a flights table to an earlier point in time."""
    FlightTable(spark, args.table).restore(
        read_flight_updates(spark, args.data), args.as_of
    )


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Build the full Silver table partitioned by month, or reload one month with updates applied."""
    silver = MonthlySilverTable(
        args.table,
        read_flights(spark, args.data),
        read_airlines(spark, args.data),
        read_airports(spark, args.data),
    )
    if args.reload:
        silver.reload_month(read_flight_updates(spark, args.data), *args.reload)
    else:
        silver.build()


def summarize(spark: SparkSession, args: Namespace) -> None:
    """Incrementally refresh a daily summary table from the update feed."""
    summary = DailySummaryTable(spark, args.table)
    flights = read_flights(spark, args.data)
    catch_up(summary, flights, read_flight_updates(spark, args.data), args.batches)


def deliver(spark: SparkSession, args: Namespace) -> None:
    """Load new CSV deliveries through to Gold, bootstrapping from the flights on the first run."""
    dimensions = read_airlines(spark, args.data), read_airports(spark, args.data)
    lake = DeliveryLake(spark, args.table, *dimensions)
    if not lake.runs():
        lake.start(read_flights(spark, args.data))
    lake.load_folder(args.inbox)


def star(spark: SparkSession, args: Namespace) -> None:
    """Load a batch of flights into a star schema, validate it and publish it to the catalog."""
    star_schema = StarSchema(spark, args.table)
    dimensions = read_airlines(spark, args.data), read_airports(spark, args.data)
    star_schema.load(args.load_id, read_flights(spark, args.data), *dimensions)
    star_schema.check()
    star_schema.publish(args.database)


def add_commands(subparsers) -> None:
    """Register the validation and update commands."""
    add_command(subparsers, validate, "inbox", "out")
    add_command(subparsers, gate, "data", "out").add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=date.today(),
        help="later dates are future",
    )
    add_command(subparsers, deliver, "data", "inbox", "table")
    star_parser = add_command(subparsers, star, "data", "table")
    star_parser.add_argument(
        "--load-id", type=int, required=True, help="a repeated id adds nothing"
    )
    star_parser.add_argument(
        "--database", default="flight_star", help="where to publish the views"
    )
    add_command(subparsers, merge, "data", "table")
    add_command(subparsers, restore, "data", "table").add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        required=True,
        help="keep updates issued before",
    )
    add_command(subparsers, backfill, "data", "table").add_argument(
        "--reload",
        type=int,
        nargs=2,
        metavar=("YEAR", "MONTH"),
        help="only reload this month",
    )
    add_command(subparsers, summarize, "data", "table").add_argument(
        "--batches",
        type=int,
        default=1,
        help="how many commits to spread pending updates over",
    )
