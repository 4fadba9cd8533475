"""Counts of scheduled and missed connections between flights of the same airline.

Connections at a hub grow quadratically with its flights, so they are counted without
materializing flight pairs. Arrivals are aggregated into the departure slots (distinct scheduled
departure minutes) within their layover range, at most 76 per arrival. A running sum per slot then
gives the number of flights that had not yet departed when the passengers were ready to board.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc_nulls_last, expr, when

from flightlake.functions.status import is_cancelled, is_flown
from flightlake.operators.cleaning import filter_timed_flights
from flightlake.operators.time_blocks import in_time_blocks

# A connection has a scheduled layover in this range. It is missed if the actual layover is
# shorter than the transfer time.
MIN_LAYOVER_MINUTES = 45
MAX_LAYOVER_MINUTES = 120
TRANSFER_MINUTES = 30

# Arrivals are joined to slots by time block, which spreads a hub across tasks to reduce skew.
_BLOCK_MINUTES = 240

_HUB_KEY = ["airline", "airport_code"]
_SLOT_KEY = [*_HUB_KEY, "block", "minute"]


def count_missed_connections(flights: DataFrame) -> DataFrame:
    """Count scheduled `connections` and `missed` connections per airline and airport."""
    departures = _aggregate_departures(flights)
    inbound_by_slot = _aggregate_inbound_by_slot(
        _aggregate_arrivals(flights), departures
    )
    latest_first_window = Window.partitionBy(_SLOT_KEY).orderBy(
        desc_nulls_last("moment")
    )
    return (
        inbound_by_slot.unionByName(departures, allowMissingColumns=True)
        .withColumn("still_there", F.sum("outbound").over(latest_first_window))
        .filter("inbound IS NOT NULL")
        .groupBy(_HUB_KEY)
        .agg(
            expr("sum(inbound * planned) AS connections"),
            expr(
                "sum(inbound * (planned - if(moment IS NULL, 0, still_there))) AS missed"
            ),
        )
    )


def _aggregate_departures(flights: DataFrame) -> DataFrame:
    """Count `outbound` flights by slot and actual departure time (`moment`, null if cancelled)."""
    actual_departure = expr("minute + coalesce(departure_delay, 0)")
    return (
        filter_timed_flights(flights, "airline", "origin_airport")
        .groupBy(
            "airline",
            expr("origin_airport AS airport_code"),
            "minute",
            when(~is_cancelled(), actual_departure).alias("moment"),
        )
        .agg(expr("count(*) AS outbound"))
        .transform(in_time_blocks, width=_BLOCK_MINUTES)
    )


def _aggregate_arrivals(flights: DataFrame) -> DataFrame:
    """Count `inbound` flights by scheduled arrival (`due`) and earliest boarding time (`ready`).

    `ready` is null if the flight never arrived. Each row is replicated to every time block that
    overlaps its layover range.
    """
    ready_time = expr(
        f"minute + scheduled_time + coalesce(arrival_delay, 0) + {TRANSFER_MINUTES}"
    )
    first_block, last_block = (
        f"floor((due + {layover}) / {_BLOCK_MINUTES})"
        for layover in (MIN_LAYOVER_MINUTES, MAX_LAYOVER_MINUTES)
    )
    return (
        filter_timed_flights(
            flights.filter("scheduled_time > 0"), "airline", "destination_airport"
        )
        .groupBy(
            "airline",
            expr("destination_airport AS airport_code"),
            expr("minute + scheduled_time AS due"),
            when(is_flown(), ready_time).alias("ready"),
        )
        .agg(expr("count(*) AS inbound"))
        .selectExpr("*", f"explode(sequence({first_block}, {last_block})) AS block")
    )


def _aggregate_inbound_by_slot(arrivals: DataFrame, departures: DataFrame) -> DataFrame:
    """Count `inbound` flights by slot and ready time (`moment`), with `planned` slot departures."""
    slots = departures.groupBy(_SLOT_KEY).agg(
        expr("sum(outbound) AS planned"),
        expr("min(moment) AS first_off"),
        expr("max(moment) AS last_off"),
    )
    # Collapse equivalent ready times: clamp those before the slot's first departure, and set
    # those after its last departure to null.
    clamped_ready_time = expr(
        "if(ready <= last_off, greatest(ready, first_off), NULL) AS moment"
    )
    return (
        arrivals.join(slots, [*_HUB_KEY, "block"])
        .filter(f"minute - due BETWEEN {MIN_LAYOVER_MINUTES} AND {MAX_LAYOVER_MINUTES}")
        .groupBy(*_SLOT_KEY, "planned", clamped_ready_time)
        .agg(expr("sum(inbound) AS inbound"))
    )
