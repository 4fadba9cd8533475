"""Commands that run a query or report and display or save the result."""

import inspect
from argparse import Namespace, RawDescriptionHelpFormatter
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flightlake.catalog import Query, discover_queries
from flightlake.cli.options import add_command
from flightlake.plans import audits
from flightlake.plans.lake import (
    AIRLINE_PERFORMANCE,
    AIRLINES,
    DAILY_SUMMARY,
    FLIGHTS,
    FLIGHTS_ENRICHED,
    TABLES,
    Lake,
)
from flightlake.quality import inspection, integrity
from flightlake.reports import rankings
from flightlake.sources.parquet import write_parquet

_TABLES = {table.name: table for table in TABLES}

_AUDITS = {
    "layer_row_counts": audits.layer_row_counts,
    "silver_check": audits.silver_check,
    "gold_check": audits.gold_check,
}

# Maps each report name to its function, followed by its input tables.
_REPORTS = {
    "cancelled_flights": (inspection.cancelled_flights, FLIGHTS),
    "flight_date_check": (inspection.flight_date_check, FLIGHTS),
    "distinct_airline_codes": (integrity.distinct_airline_codes, FLIGHTS),
    "orphan_flights": (integrity.orphan_flights, FLIGHTS, AIRLINES),
    "unregistered_airline_codes": (
        integrity.unregistered_airline_codes,
        FLIGHTS,
        AIRLINES,
    ),
    "silver_overview": (inspection.silver_overview, FLIGHTS_ENRICHED),
    "airline_delay_profile": (rankings.airline_delay_profile, FLIGHTS_ENRICHED),
    "airline_scorecard": (rankings.airline_scorecard, FLIGHTS_ENRICHED),
    "cancellation_ranking": (rankings.cancellation_ranking, FLIGHTS_ENRICHED),
    "disrupted_days": (rankings.disrupted_days, FLIGHTS_ENRICHED),
    "first_days": (rankings.first_days, DAILY_SUMMARY),
    "worst_airlines": (rankings.worst_airlines, AIRLINE_PERFORMANCE),
    "top_delayed_airlines": (rankings.top_delayed_airlines, AIRLINE_PERFORMANCE),
}

# Optional query parameters and their argparse settings.
_PARAMETERS = {
    "year": {"type": int},
    "month": {"type": int},
    "batches": {"type": int},
    "run_date": {"type": date.fromisoformat},
    "cut_offs": {"type": date.fromisoformat, "nargs": "+"},
}


def _to_cli_flag(parameter: str) -> str:
    return "--" + parameter.replace("_", "-")


def _get_parameter_names(run: Query) -> list[str]:
    return [name for name in inspect.signature(run).parameters if name in _PARAMETERS]


def _output_result(result: DataFrame, args: Namespace) -> None:
    if args.out:
        write_parquet(result, args.out)
    elif args.describe:
        result.printSchema()
        print(f"{result.count()} rows")
    else:
        result.show(args.rows, truncate=60)


def explore(spark: SparkSession, args: Namespace) -> None:
    """Inspect a lake table, or run a check or ranking on it."""
    lake = Lake(spark, args.lake)
    if args.name in _TABLES:
        result = lake.read(_TABLES[args.name])
    elif args.name in _AUDITS:
        result = _AUDITS[args.name](lake)
    else:
        report, *tables = _REPORTS[args.name]
        result = report(*map(lake.read, tables))
    _output_result(result, args)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on the input tables; see this command's help for the full list."""
    query_fn = discover_queries()[args.name]
    query_kwargs = {
        name: getattr(args, name)
        for name in _PARAMETERS
        if getattr(args, name) is not None
    }
    for name in query_kwargs:
        if name not in _get_parameter_names(query_fn):
            raise SystemExit(f"{args.name} does not take {_to_cli_flag(name)}")
    _output_result(query_fn(spark, args.data, **query_kwargs), args)


def add_commands(subparsers) -> None:
    """Register the `explore` and `query` commands."""
    explore_parser = add_command(subparsers, explore, "lake")
    names = [*_TABLES, *_AUDITS, *_REPORTS]
    explore_parser.add_argument(
        "name", choices=names, metavar="name", help="%(choices)s"
    )

    queries = discover_queries()
    query_parser = add_command(subparsers, query, "data")
    query_parser.add_argument(
        "name", choices=queries, metavar="name", help="one of those below"
    )
    for name, arg_options in _PARAMETERS.items():
        query_parser.add_argument(
            _to_cli_flag(name), help="for the queries that list it", **arg_options
        )
    query_parser.formatter_class = RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{' '.join([name, *map(_to_cli_flag, _get_parameter_names(query_fn))])}\n    {query_fn.__doc__}"
        for name, query_fn in queries.items()
    )

    for parser in (explore_parser, query_parser):
        output_group = parser.add_mutually_exclusive_group()
        output_group.add_argument(
            "--rows", type=int, default=40, help="how many rows to show"
        )
        output_group.add_argument(
            "--describe", action="store_true", help="show the schema and size"
        )
        output_group.add_argument(
            "--out", help="store the whole result as Parquet in this new folder"
        )
