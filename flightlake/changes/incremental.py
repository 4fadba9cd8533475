"""Incremental batch refresh of the daily summary from the update feed.

Update ids are assigned in arrival order, so the highest applied id serves as the high-water mark.
It is committed together with the refreshed days, so a restart never skips or reapplies a batch.
"""

import logging

from pyspark.sql import DataFrame

from flightlake.changes.daily_table import DAY_COLUMNS, DailySummaryTable
from flightlake.changes.feed import apply_updates, filter_keyed_updates
from flightlake.functions.periods import flight_month_key, in_periods
from flightlake.schema import FLIGHT_KEY, MESSAGE_TYPES
from flightlake.sources.scratch import store

log = logging.getLogger(__name__)

_SUMMARY_INPUT_COLUMNS = (*FLIGHT_KEY, "cancelled", "departure_delay")


def _get_pending_updates(summary: DailySummaryTable, updates: DataFrame) -> DataFrame:
    last_applied_id = summary.versions.existing_version().progress
    return (
        updates
        if last_applied_id is None
        else updates.filter(f"update_id > {last_applied_id:d}")
    )


def refresh_summary(
    summary: DailySummaryTable, flights: DataFrame, updates: DataFrame, last_id: int
) -> None:
    """Apply pending updates up to `last_id`, recomputing only the affected days.

    `flights` must be the original rows and `updates` the full feed, because a late-arriving
    update may have been issued before one that is already applied.
    """
    if summary.versions.has_reached(last_id):
        return
    received_updates = filter_keyed_updates(updates).filter(f"update_id <= {last_id:d}")
    affected_days = store(
        _get_pending_updates(summary, received_updates)
        .select(*DAY_COLUMNS, flight_month_key().alias("period"))
        .distinct(),
        "touched-days",
        periods="collect_set(period)",
    )
    periods = list(affected_days.metrics["periods"])

    def filter_affected_days(df: DataFrame) -> DataFrame:
        return df.filter(in_periods(periods)).join(
            affected_days.lookup, DAY_COLUMNS, "left_semi"
        )

    current_flights = apply_updates(
        filter_affected_days(flights.select(*_SUMMARY_INPUT_COLUMNS)),
        filter_affected_days(
            received_updates.select(*MESSAGE_TYPES, *_SUMMARY_INPUT_COLUMNS)
        ),
    )
    summary.replace_days(affected_days.lookup, current_flights, periods, last_id)
    log.info("Refreshed %d days through update %d", affected_days.row_count, last_id)


def catch_up(
    summary: DailySummaryTable, flights: DataFrame, updates: DataFrame, batches: int = 1
) -> None:
    """Build the summary if it does not exist, then apply pending updates in equal-sized id ranges."""
    if summary.versions.version() is None:
        summary.rebuild(flights)
    min_id, max_id = (
        _get_pending_updates(summary, updates)
        .selectExpr("min(update_id)", "max(update_id)")
        .first()
    )
    if min_id is None:
        return
    for batch in range(1, batches + 1):
        refresh_summary(
            summary, flights, updates, min_id + (max_id - min_id) * batch // batches
        )
