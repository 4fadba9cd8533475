"""Commands that build the Bronze, Silver and Gold layers of a lake."""

from argparse import Namespace

from pyspark.sql import SparkSession

from flightlake.cli.options import add_command
from flightlake.operators.cleaning import DEFAULT_MONTH
from flightlake.plans import refresh as whole_lake
from flightlake.plans.bronze import RawSource, ingest_bronze
from flightlake.plans.gold import build_gold
from flightlake.plans.lake import LAYERS, Lake
from flightlake.plans.silver import build_silver


def month(text: str) -> int | None:
    """Parse a month number from 1 to 12, or return None for `all`."""
    if text == "all":
        return None
    if not 1 <= int(text) <= 12:
        raise ValueError(text)
    return int(text)


def _build_raw_folder(args: Namespace) -> RawSource:
    return RawSource(args.raw, args.format, args.infer_types, args.multiline)


def bronze(spark: SparkSession, args: Namespace) -> None:
    """Ingest the raw exports into Bronze tables."""
    ingest_bronze(Lake(spark, args.lake), _build_raw_folder(args), args.month)


def silver(spark: SparkSession, args: Namespace) -> None:
    """Build the Silver table from Bronze."""
    build_silver(Lake(spark, args.lake), strict=args.strict)


def gold(spark: SparkSession, args: Namespace) -> None:
    """Build both Gold tables from Silver."""
    build_gold(Lake(spark, args.lake))


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Build Bronze, Silver and Gold, stopping at the first layer that fails."""
    whole_lake.refresh(
        Lake(spark, args.lake),
        _build_raw_folder(args),
        args.month,
        strict=args.strict,
        resume=args.resume,
        until=args.until,
    )


def add_commands(subparsers) -> None:
    """Register `refresh` and one command per layer."""
    refresh_parser = add_command(subparsers, refresh, "raw", "lake")
    refresh_parser.add_argument(
        "--resume", action="store_true", help="keep layers that are current"
    )
    refresh_parser.add_argument(
        "--until", choices=LAYERS, default="gold", help="last layer to build"
    )
    for parser in (refresh_parser, add_command(subparsers, bronze, "raw", "lake")):
        parser.add_argument(
            "--month", type=month, default=DEFAULT_MONTH, help="1 to 12, or all"
        )
        parser.add_argument("--format", choices=("csv", "parquet"), default="csv")
        parser.add_argument(
            "--infer-types", action="store_true", help="accept untidy numbers"
        )
        parser.add_argument(
            "--multiline", action="store_true", help="allow quoted line breaks"
        )
    for parser in (refresh_parser, add_command(subparsers, silver, "lake")):
        parser.add_argument(
            "--strict", action="store_true", help="fail on a bad date or number"
        )
    add_command(subparsers, gold, "lake")
