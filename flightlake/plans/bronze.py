"""Bronze layer: raw exports ingested as Parquet, unchanged except for a month filter on flights."""

import logging
from dataclasses import dataclass
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from flightlake.concurrency import run_concurrently
from flightlake.operators.cleaning import DEFAULT_MONTH, filter_by_month
from flightlake.plans.lake import (
    AIRLINES,
    AIRPORTS,
    FLIGHTS,
    TABLE_ERRORS,
    Lake,
    LayerError,
    Table,
)
from flightlake.schema import AIRLINE_TYPES, AIRPORT_TYPES, FLIGHT_TYPES
from flightlake.sources import files
from flightlake.sources.csv_files import read_csv
from flightlake.sources.parquet import read_parquet

log = logging.getLogger(__name__)

_DECLARED_TYPES = {
    FLIGHTS: FLIGHT_TYPES,
    AIRLINES: AIRLINE_TYPES,
    AIRPORTS: AIRPORT_TYPES,
}


@dataclass(frozen=True)
class RawSource:
    """A directory of raw `airlines`, `airports` and `flights` exports in a single format.

    Each export may be a file or a directory. `infer_types` and `multiline` apply only to CSV;
    see `read_csv` for their performance cost.
    """

    path: str
    file_format: Literal["csv", "parquet"] = "csv"
    infer_types: bool = False
    multiline: bool = False

    def location(self, table: Table) -> str:
        """Return the expected path of the raw export for a Bronze table."""
        return f"{self.path}/{table.name}.{self.file_format}"

    def read(self, spark: SparkSession, table: Table) -> DataFrame:
        """Read the raw export for a Bronze table."""
        if self.file_format == "parquet":
            return read_parquet(spark, self.location(table))
        column_types = None if self.infer_types else _DECLARED_TYPES[table]
        return read_csv(
            spark, self.location(table), column_types, multiline=self.multiline
        )


def describe_source(
    spark: SparkSession, raw_source: RawSource, month: int | None
) -> str:
    """Return a string identifying a Bronze build's inputs; the build is stale if it changes."""
    fingerprint = files.fingerprint(spark, *map(raw_source.location, _DECLARED_TYPES))
    return f"{raw_source}, month {month}, {fingerprint}"


def ingest_bronze(
    lake: Lake, raw_source: RawSource, month: int | None = DEFAULT_MONTH
) -> int:
    """Overwrite the three Bronze tables and return the number of flights ingested.

    Flights are filtered to `month` in any year; `None` keeps all. Every table is attempted so that
    one run reports all invalid exports, but any failure leaves the layer marked as unfinished.
    """

    def ingest_table(table: Table) -> int | Exception:
        try:
            df = raw_source.read(lake.spark, table)
            return lake.overwrite(
                table, filter_by_month(df, month) if table == FLIGHTS else df
            )
        except TABLE_ERRORS as error:
            return error

    with lake.building("bronze", describe_source(lake.spark, raw_source, month)):
        results = run_concurrently(
            lake.spark, *(partial(ingest_table, table) for table in _DECLARED_TYPES)
        )
        results_by_table = dict(zip(_DECLARED_TYPES, results))
        failures = [
            f"{table.name}: {result}"
            for table, result in results_by_table.items()
            if isinstance(result, Exception)
        ]
        if failures:
            raise LayerError("bronze", "could not land " + "; ".join(failures))
    log.info("Bronze holds %d flights", results_by_table[FLIGHTS])
    return results_by_table[FLIGHTS]
