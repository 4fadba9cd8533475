"""Queries that run the update jobs on new tables loaded from a data directory."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from flightlake.changes.backfill import MonthlySilverTable
from flightlake.changes.daily_table import DailySummaryTable
from flightlake.changes.diff import reconcile
from flightlake.changes.feed import apply_updates
from flightlake.changes.flight_table import FlightTable
from flightlake.changes.history import (
    airline_totals_as_of,
    compute_feed_latency,
    revision_history,
)
from flightlake.changes.incremental import catch_up
from flightlake.settings import limit_task_size
from flightlake.sources.parquet import (
    publish,
    read_airlines,
    read_airports,
    read_flight_updates,
    read_flights,
)
from flightlake.sources.scratch import make_scratch_path

HALF_YEAR_CUTOFFS = tuple(
    datetime.date(year, month, 1) for year in (2023, 2024) for month in (1, 7)
)


def flight_updates_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flights table after merging all corrections, late-arriving records and deletes."""
    scratch_dir = make_scratch_path(spark, "merge")
    table = FlightTable(spark, f"{scratch_dir}/flights")
    table.create(read_flights(spark, data_dir))
    table.merge(read_flight_updates(spark, data_dir), f"{scratch_dir}/set_aside")
    return table.read()


def flight_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flights added, removed or changed by the update feed, with their changed columns."""
    old_df = read_flights(spark, data_dir)
    updates = read_flight_updates(spark, data_dir)
    with limit_task_size(spark, updates.count()):
        new_df = publish(
            apply_updates(old_df, updates), make_scratch_path(spark, "updated-flights")
        )
    return reconcile(old_df, new_df, make_scratch_path(spark, "differences"))


def silver_month_backfill(
    spark: SparkSession, data_dir: str, year: int = 2024, month: int = 1
) -> DataFrame:
    """Return the monthly totals of a partitioned Silver table after backfilling one month."""
    silver = MonthlySilverTable(
        make_scratch_path(spark, "monthly-silver"),
        read_flights(spark, data_dir),
        read_airlines(spark, data_dir),
        read_airports(spark, data_dir),
    )
    silver.build()
    silver.reload_month(read_flight_updates(spark, data_dir), year, month)
    return silver.monthly_totals()


def gold_incremental_refresh(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Return the daily summary after incrementally applying the updates in batches."""
    summary = DailySummaryTable(spark, make_scratch_path(spark, "daily-summary"))
    catch_up(
        summary,
        read_flights(spark, data_dir),
        read_flight_updates(spark, data_dir),
        batches,
    )
    return summary.read()


def flights_as_of(
    spark: SparkSession,
    data_dir: str,
    cut_offs: Sequence[datetime.date] = HALF_YEAR_CUTOFFS,
) -> DataFrame:
    """Return each airline's totals as of each cut-off date, excluding later corrections."""
    flights = read_flights(spark, data_dir)
    return airline_totals_as_of(flights, read_flight_updates(spark, data_dir), cut_offs)


def flight_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each flight's audit history, with validity periods and status changes."""
    history = revision_history(read_flight_updates(spark, data_dir))
    return publish(history, make_scratch_path(spark, "revision-history"))


def update_feed_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return update latency per airline, which indicates when a month can be considered final."""
    return compute_feed_latency(read_flight_updates(spark, data_dir))
