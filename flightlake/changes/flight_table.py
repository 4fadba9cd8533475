"""Versioned flights table that supports out-of-order updates and point-in-time restore."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from flightlake.changes import feed
from flightlake.functions.periods import flight_date_key
from flightlake.operators.screening import prefilter_by_keys
from flightlake.schema import FLIGHT_KEY, MESSAGE_TYPES
from flightlake.settings import estimate_row_count, limit_task_size
from flightlake.sources import files
from flightlake.sources.parquet import read_parquet, write_parquet
from flightlake.sources.scratch import cached
from flightlake.sources.versioned import VersionedTable

# A merge compacts each day's files below this size, so small files do not accumulate across batches.
SMALL_FILE_BYTES = 128 * 1024


class FlightTable:
    """Flights partitioned by day, each row with the metadata of the update that wrote it, if any.

    Deleted flights are kept as tombstones. Tracking the latest update per flight prevents an older,
    late-arriving update from overwriting a newer row or restoring a deleted one.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.versions = VersionedTable(spark, path, flight_date_key())

    def create(self, flights: DataFrame) -> None:
        """Create the table from the original flights, before any updates are applied."""
        if self.versions.version():
            raise FileExistsError(f"there already is a table at {self.versions.path}")
        null_metadata = {
            name: lit(None).cast(data_type) for name, data_type in MESSAGE_TYPES.items()
        }
        with limit_task_size(flights.sparkSession, estimate_row_count(flights)):
            self.versions.overwrite(flights.withColumns(null_metadata))

    def read(self) -> DataFrame:
        """Return the current flights, excluding tombstones."""
        return _get_active_rows(self.versions.read())

    def merge(
        self, updates: DataFrame, quarantine_path: str, progress: int | None = None
    ) -> None:
        """Merge updates idempotently, rewriting the affected days in a single commit.

        Updates with an incomplete key are deduplicated and appended to `quarantine_path`.
        A failure at any step leaves the flights unchanged. Only candidate matches and rows from
        small files are shuffled; all other rows are copied during the prefilter pass.
        """
        if self.versions.version() is None:
            raise FileNotFoundError(
                f"create the table at {self.versions.path} before merging"
            )
        # Spark rereads every column of a micro-batch on each use. Most steps need only these.
        with cached(updates.select("update_id", *FLIGHT_KEY)) as keys:
            _quarantine_updates(
                feed.filter_unkeyed_updates(updates),
                feed.filter_unkeyed_updates(keys),
                quarantine_path,
            )
            affected_days = self.versions.periods_of(feed.filter_keyed_updates(keys))
            existing_df = self.versions.read(affected_days)
            in_small_file = col("_metadata.file_size") < SMALL_FILE_BYTES
            prefiltered = prefilter_by_keys(
                existing_df.filter(~in_small_file),
                feed.filter_keyed_updates(keys),
                FLIGHT_KEY,
            )
            with limit_task_size(
                existing_df.sparkSession, 2 * sum(affected_days.values())
            ):
                copied = self.versions.copy(prefiltered.marked, hold="is_candidate")
                merged_df = _merge_updates(
                    copied.held.union(existing_df.filter(in_small_file)), updates
                )
                self.versions.replace(affected_days, merged_df, progress, copied=copied)

    def read_as_of(self, updates: DataFrame, cut_off: datetime.date) -> DataFrame:
        """Return the flights with only updates issued before `cut_off`. Requires the full feed."""
        return _get_active_rows(self._state_at(updates, cut_off))

    def restore(self, updates: DataFrame, cut_off: datetime.date) -> None:
        """Restore the table to its state at `cut_off`. Later updates can be merged again."""
        self.versions.overwrite(self._state_at(updates, cut_off))

    def _state_at(self, updates: DataFrame, cut_off: datetime.date) -> DataFrame:
        return _merge_updates(
            self.versions.read(number=0), updates.filter(feed.is_issued_before(cut_off))
        )


def _quarantine_updates(unkeyed_updates: DataFrame, ids: DataFrame, path: str) -> None:
    """Append the updates not yet in `path`. `ids` holds their `update_id` and is cheaper to scan."""
    spark = unkeyed_updates.sparkSession
    if files.exists(spark, path):
        min_id, max_id = ids.selectExpr("min(update_id)", "max(update_id)").first()
        if min_id is None:
            return
        existing_ids = read_parquet(spark, path, "update_id bigint")
        existing_ids = existing_ids.filter(col("update_id").between(min_id, max_id))
        unkeyed_updates = unkeyed_updates.join(existing_ids, "update_id", "left_anti")
    write_parquet(unkeyed_updates, path, mode="append")


def _merge_updates(existing_df: DataFrame, updates: DataFrame) -> DataFrame:
    unchanged_df = feed.anti_join_updates(
        existing_df.filter("update_id IS NULL"), updates
    )
    latest_df = feed.get_latest_updates(
        existing_df.filter("update_id IS NOT NULL").unionByName(updates)
    )
    return unchanged_df.unionByName(latest_df)


def _get_active_rows(df: DataFrame) -> DataFrame:
    return df.filter("change_type IS DISTINCT FROM 'delete'").drop(*MESSAGE_TYPES)
