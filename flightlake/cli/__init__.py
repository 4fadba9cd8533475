"""Command-line interface. Set the master, memory and other Spark options via `spark-submit`."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from flightlake.cli import analysis, layers, maintenance, predictions, streams
from flightlake.plans.lake import LayerError

log = logging.getLogger("flightlake")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    parser = argparse.ArgumentParser(
        prog="flightlake", description="Flight punctuality analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for module in (layers, analysis, maintenance, predictions, streams):
        module.add_commands(subparsers)
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"flightlake {args.command}").getOrCreate()
    try:
        args.run(spark, args)
    except LayerError as error:
        log.error("%s", error)
        return 1
    return 0
