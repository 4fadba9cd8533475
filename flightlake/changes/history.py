"""Flight revision history, point-in-time totals and update feed latency."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, when

from flightlake.changes.feed import (
    group_by_flight_key,
    is_issued_before,
    filter_keyed_updates,
    get_latest_updates,
)
from flightlake.functions.measures import (
    sums,
    total_cancelled,
    total_delayed_flights,
    total_flights,
)
from flightlake.functions.status import flight_status
from flightlake.operators.cleaning import filter_dated_flights
from flightlake.operators.quantiles import compute_histogram_quantiles
from flightlake.operators.sequences import with_sequence_columns
from flightlake.schema import FLIGHT_KEY, MESSAGE_TYPES


def revision_history(updates: DataFrame) -> DataFrame:
    """Return one row per update with its revision number, validity period and status change."""
    status = when(expr("change_type = 'delete'"), "Deleted").otherwise(flight_status())
    revisions = with_sequence_columns(
        filter_keyed_updates(updates).select(
            "update_id", *FLIGHT_KEY, "issued_at", status.alias("flight_status")
        ),
        FLIGHT_KEY,
        ["issued_at", "update_id"],
        previous=["flight_status"],
        following=["issued_at"],
    )
    return revisions.selectExpr(
        "update_id",
        *FLIGHT_KEY,
        "int(position) AS revision",
        "issued_at AS valid_from",
        "next_issued_at AS valid_to",
        "flight_status",
        "previous_flight_status AS previous_status",
    )


def airline_totals_as_of(
    flights: DataFrame, updates: DataFrame, cut_offs: Sequence[datetime.date]
) -> DataFrame:
    """Return each airline's totals as of the start of each date, applying only earlier updates.

    The flights are read and joined once for any number of cut-offs: an original row counts toward
    every cut-off up to the first update of its key. Use `FlightTable.read_as_of` for a row-level
    snapshot at one cut-off, and `FlightTable.restore` to roll the table back to it.
    """
    date_literals = ", ".join(
        f"DATE '{cut_off.isoformat()}'" for cut_off in sorted(set(cut_offs))
    )
    explode_cut_offs = f"explode(array({date_literals})) AS as_of"
    measures = [total_flights(), total_cancelled(), total_delayed_flights()]
    relevant_updates = updates.filter(is_issued_before(max(cut_offs)))

    first_updates = group_by_flight_key(relevant_updates).agg(
        expr("date(min(issued_at)) AS replaced_on")
    )
    original_totals = (
        flights.join(first_updates, list(FLIGHT_KEY), "left")
        .groupBy("airline", "replaced_on")
        .agg(*measures)
        .selectExpr(explode_cut_offs, "*")
        .filter("replaced_on IS NULL OR replaced_on >= as_of")
        .drop("replaced_on")
    )

    updates_by_cut_off = relevant_updates.selectExpr(
        explode_cut_offs,
        *MESSAGE_TYPES,
        *FLIGHT_KEY,
        "cancelled",
        "diverted",
        "arrival_delay",
    ).filter("date(issued_at) < as_of")
    updated_totals = (
        get_latest_updates(updates_by_cut_off, "as_of")
        .filter("change_type <> 'delete'")
        .groupBy("as_of", "airline")
        .agg(*measures)
    )
    return (
        original_totals.unionByName(updated_totals)
        .groupBy("as_of", "airline")
        .agg(*sums("total_flights", "total_cancelled", "total_delayed_flights"))
    )


def compute_feed_latency(updates: DataFrame) -> DataFrame:
    """Compute per-airline percentiles of days from flight to update, over deduplicated updates."""
    latency_histogram = (
        filter_dated_flights(filter_keyed_updates(updates))
        .selectExpr("update_id", "airline", "datediff(issued_at, flight_date) AS days")
        .distinct()
        .groupBy("airline", "days")
        .agg(expr("count(*) AS updates"))
    )
    percentiles = {"median_days": 50, "p90_days": 90, "p99_days": 99}
    return compute_histogram_quantiles(
        latency_histogram, ["airline"], "days", "updates", percentiles, *sums("updates")
    )
