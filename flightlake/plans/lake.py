"""Table locations and per-layer build status for a data lake.

Each layer has a status file that records its build ID, the build's source and whether the build
finished. Partially written or stale layers can therefore be detected from the status files alone,
even after a crash and without deleting any data.
"""

import json
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import partial
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from flightlake.concurrency import run_concurrently
from flightlake.sources import files
from flightlake.sources.parquet import read_parquet, write_counted

LAYERS = ("bronze", "silver", "gold")
_UPSTREAM_LAYER = {"silver": "bronze", "gold": "silver"}


class Table(NamedTuple):
    """A lake table, identified by its layer and name."""

    layer: str
    name: str


AIRLINES = Table("bronze", "airlines")
AIRPORTS = Table("bronze", "airports")
FLIGHTS = Table("bronze", "flights")
FLIGHTS_ENRICHED = Table("silver", "flights_enriched")
AIRLINE_PERFORMANCE = Table("gold", "airline_performance")
DAILY_SUMMARY = Table("gold", "daily_summary")
TABLES = (
    AIRLINES,
    AIRPORTS,
    FLIGHTS,
    FLIGHTS_ENRICHED,
    AIRLINE_PERFORMANCE,
    DAILY_SUMMARY,
)


class LayerError(RuntimeError):
    """Raised when a layer cannot be built or is not safe to read."""

    def __init__(self, layer: str, reason: str):
        super().__init__(f"{layer} layer: {reason}")
        self.layer = layer


# Exceptions raised on open, read or write when a table or its files are missing or invalid.
TABLE_ERRORS = (PySparkException, Py4JJavaError, LayerError, ValueError)


@dataclass(frozen=True)
class BuildStatus:
    """Status of a layer's latest build. `strict` means an invalid value would have failed it."""

    build: str
    source: str | None
    finished: bool
    strict: bool = False


@dataclass(frozen=True)
class Lake:
    """A directory of Parquet tables laid out as `<layer>/<table>`."""

    spark: SparkSession
    root: str

    def path(self, table: Table) -> str:
        """Return the directory of a table."""
        return f"{self.root}/{table.layer}/{table.name}"

    def read(self, table: Table) -> DataFrame:
        """Open a table, refusing one whose layer is half-written or stale."""
        reason = self.problem(table.layer)
        if reason:
            raise LayerError(table.layer, reason)
        return read_parquet(self.spark, self.path(table))

    def overwrite(self, table: Table, df: DataFrame) -> int:
        """Overwrite a table and return its row count. Call inside `building` for its layer."""
        return write_counted(df, self.path(table), mode="overwrite")

    def rebuild(
        self,
        tables: Mapping[Table, DataFrame],
        source: str | None,
        *,
        strict: bool = False,
    ) -> list[int]:
        """Replace all tables of one layer together and return their row counts.

        Tables are staged and swapped in only after every write succeeds, so a failed write leaves
        the layer unchanged. The previous versions are archived under `<layer>/_earlier`.
        """
        (layer,) = {table.layer for table in tables}
        staging_dir = files.make_temporary_folder(
            self.spark, f"{self.root}/{layer}/_drafts"
        )
        writes = (
            partial(write_counted, df, f"{staging_dir}/{table.name}")
            for table, df in tables.items()
        )
        row_counts = run_concurrently(self.spark, *writes)
        archive_dir = f"{self.root}/{layer}/_earlier/{uuid.uuid4().hex}"
        with self.building(layer, source, strict=strict):
            for table in tables:
                if files.exists(self.spark, self.path(table)):
                    files.rename(
                        self.spark, self.path(table), f"{archive_dir}/{table.name}"
                    )
                files.rename(
                    self.spark, f"{staging_dir}/{table.name}", self.path(table)
                )
        return row_counts

    def status(self, layer: str) -> BuildStatus | None:
        """Return the status of the layer's latest build, or None if these jobs never built it."""
        try:
            content = files.read_json(self.spark, self._status_path(layer))
        except json.JSONDecodeError:
            return BuildStatus(build="unknown", source=None, finished=False)
        return BuildStatus(**content) if content else None

    def problem(self, layer: str) -> str | None:
        """Return the reason a layer is unsafe to read, or None if it is safe.

        A layer with no status file was written by another tool or a stream and is assumed valid.
        """
        status = self.status(layer)
        if status is None:
            return None
        if not status.finished:
            return "its last build did not finish"
        upstream_layer = _UPSTREAM_LAYER.get(layer)
        if upstream_layer and (
            status.source != self.build_of(upstream_layer)
            or self.problem(upstream_layer)
        ):
            return f"it is older than the data in or below {upstream_layer}"
        return None

    def build_of(self, layer: str) -> str | None:
        """Return the ID of the layer's latest build, or None if it has no status."""
        status = self.status(layer)
        return status.build if status else None

    @contextmanager
    def building(
        self, layer: str, source: str | None, *, strict: bool = False
    ) -> Iterator[None]:
        """Mark a layer as unfinished until the `with` block completes successfully."""
        build_id = uuid.uuid4().hex
        self._record(layer, BuildStatus(build_id, source, finished=False))
        yield
        self._record(layer, BuildStatus(build_id, source, finished=True, strict=strict))

    def _record(self, layer: str, status: BuildStatus) -> None:
        files.write_json(self.spark, self._status_path(layer), asdict(status))

    def _status_path(self, layer: str) -> str:
        return f"{self.root}/{layer}/_status.json"
