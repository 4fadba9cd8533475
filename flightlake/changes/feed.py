"""Merge semantics of the update feed.

For each flight key, the most recently issued update wins, with ties broken by the higher
`update_id`. A `delete` removes all rows with that key, and any other change type is an upsert that
replaces them with a single row. Updates with a null key column are ignored.
"""

import datetime

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import expr, xxhash64

from flightlake.functions.nulls import all_not_null
from flightlake.operators.screening import prefilter_by_keys
from flightlake.schema import FLIGHT_KEY, quoted


def filter_keyed_updates(updates: DataFrame) -> DataFrame:
    """Return the updates that have a complete flight key."""
    return updates.filter(all_not_null(*FLIGHT_KEY))


def filter_unkeyed_updates(updates: DataFrame) -> DataFrame:
    """Return the distinct updates that cannot be applied because a key column is null."""
    return updates.filter(~all_not_null(*FLIGHT_KEY)).distinct()


def is_issued_before(cut_off: datetime.date) -> Column:
    """Return a predicate for updates issued strictly before a timestamp or the start of a date."""
    return expr(f"issued_at < TIMESTAMP_NTZ '{cut_off.isoformat()}'")


def group_by_flight_key(updates: DataFrame, *group_columns: str) -> GroupedData:
    """Group updates by flight key, so that hot keys are partially aggregated before the shuffle.

    The extra hash column resolves most comparisons when Spark sorts the groups. It also forces a
    later join on the key to reshuffle this side, which Spark needs to split skewed partitions.
    """
    return filter_keyed_updates(updates).groupBy(
        xxhash64(*group_columns, *FLIGHT_KEY), *group_columns, *FLIGHT_KEY
    )


def get_latest_updates(updates: DataFrame, *group_columns: str) -> DataFrame:
    """Return the latest update for each combination of flight key and `group_columns`."""
    keys = (*group_columns, *FLIGHT_KEY)
    value_columns = ", ".join(
        quoted(name) for name in updates.columns if name.lower() not in keys
    )
    latest = expr(
        f"max_by(struct({value_columns}), struct(issued_at, update_id)) AS latest"
    )
    return (
        group_by_flight_key(updates, *group_columns)
        .agg(latest)
        .select(*keys, "latest.*")
    )


def exclude_updated_flights(flights: DataFrame, updates: DataFrame) -> DataFrame:
    """Return flights with no matching update, keeping duplicates. Only candidates are shuffled."""
    candidates, non_candidates = prefilter_by_keys(
        flights, filter_keyed_updates(updates), FLIGHT_KEY
    )
    return anti_join_updates(candidates, updates).union(non_candidates)


def anti_join_updates(flights: DataFrame, updates: DataFrame) -> DataFrame:
    """Like `exclude_updated_flights`, but without prefiltering. Use when most flights have updates."""
    update_keys = (
        group_by_flight_key(updates)
        .count()
        .selectExpr(*(f"{key} AS named_{key}" for key in FLIGHT_KEY))
    )
    join_condition = " AND ".join(f"{key} = named_{key}" for key in FLIGHT_KEY)
    return flights.join(update_keys, expr(join_condition), "left_anti")


def apply_updates(flights: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply updates to the flights. Update order and duplicate updates do not affect the result."""
    upserts = get_latest_updates(updates).filter("change_type <> 'delete'")
    return exclude_updated_flights(flights, updates).union(
        upserts.select(flights.columns)
    )
