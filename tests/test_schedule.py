"""Tests for time window boundaries in the schedule analyses."""

from datetime import datetime

import pytest

from flightlake.schedule.congestion import compute_departure_congestion
from flightlake.schedule.connections import count_missed_connections
from flightlake.schedule.rebooking import find_next_flight_after_cancellation
from flightlake.schedule.rotations import aircraft_turnarounds, delay_propagation_chains
from tests.support import make_flight, table, values


@pytest.fixture
def one_aircraft(spark):
    # (route, scheduled departure, departure delay, arrival delay); each leg takes one hour.
    legs = [
        ("A-B", 600, 0, 40),
        ("B-C", 730, 30, 20),
        ("B-C", 730, 30, 20),
        ("C-A", 1230, 16, 15),
        ("A-B", 1400, 50, 50),
        ("B-A", 1901, 60, 60),
    ]
    rows = [
        make_flight(
            route,
            scheduled_departure=hhmm,
            departure_delay=dep_delay,
            arrival_delay=arr_delay,
        )
        for route, hhmm, dep_delay, arr_delay in legs
    ]
    return table(spark, rows)


def test_turnarounds_last_at_most_four_hours(one_aircraft):
    assert values(aircraft_turnarounds(one_aircraft)) == [
        ("A", 1, 30.0, 65.0, 0, 0),
        ("B", 1, 30.0, 20.0, 1, 1),
        ("C", 1, 240.0, 236.0, 1, 1),
    ]


def test_propagation_chain_ends_when_delay_is_absorbed(one_aircraft):
    chains = delay_propagation_chains(one_aircraft)
    assert values(chains) == [("T1", datetime(2023, 1, 2, 6, 0), "A", "A", 3, 46)]


def test_congestion_window_spans_midnight(spark):
    departures = [(2, 2345), (3, 15), (3, 15), (3, 16)]
    flights = table(
        spark,
        [make_flight(day=day, scheduled_departure=hhmm) for day, hhmm in departures],
    )
    congestion = compute_departure_congestion(flights)
    assert values(congestion, "nearby_departures", "total_flights") == [(2, 2), (3, 2)]


def test_next_flight_is_strictly_later_and_within_two_days(spark):
    rows = [
        make_flight(flight_number=1, cancelled=1),
        make_flight(),
        make_flight(day=3, diverted=1),
        make_flight(day=4),
        make_flight(flight_number=2, day=5, cancelled=1),
        make_flight(day=7, scheduled_departure=801),
    ]
    wait_times = find_next_flight_after_cancellation(table(spark, rows))
    assert values(wait_times, "flight_number", "wait_minutes") == [(1, 2880), (2, None)]


def test_connections_require_scheduled_layover_and_minimum_transfer_time(spark):
    inbound = [make_flight("A-HUB", arrival_delay=delay) for delay in (15, 16)]
    outbound = [
        make_flight("HUB-B", scheduled_departure=hhmm)
        for hhmm in (944, 945, 1100, 1101)
    ]
    assert values(count_missed_connections(table(spark, inbound + outbound))) == [
        ("AA", "HUB", 4, 1)
    ]


def test_connections_are_counted_without_materializing_pairs(spark):
    rows = [
        make_flight("A-HUB", diverted=1),
        make_flight("A-HUB"),
        make_flight("HUB-B", scheduled_departure=1000),
    ]
    replicated = table(spark, rows).selectExpr(
        "*", "explode(sequence(1, 200000)) AS copy"
    )
    assert values(count_missed_connections(replicated)) == [
        ("AA", "HUB", 8 * 10**10, 4 * 10**10)
    ]
