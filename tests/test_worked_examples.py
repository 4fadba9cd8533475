"""Tests for reports and audits on small inputs with hand-calculated expected results."""

from datetime import date, datetime

import pytest

from flightlake.catalog import discover_queries
from tests.awkward_data import write_tables
from tests.support import make_flight, update, values

JAN, FEB = date(2023, 1, 1), date(2023, 2, 1)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, *columns, **tables):
        return values(
            discover_queries()[name](spark, write_tables(tmp_path, tables)), *columns
        )

    return run_query


def late(route=None, **overrides):
    return make_flight(route, **{"arrival_delay": 20} | overrides)


def airport(code, **fields):
    return {"iata_code": code} | fields


def lines(file_name, *raw_lines):
    return [
        {"file_name": file_name, "line_no": n, "line_text": text}
        for n, text in enumerate(raw_lines, 1)
    ]


@pytest.mark.parametrize("copies", [1, 3])
def test_fleet_utilization_counts_each_leg_once(run, copies):
    flights = [
        make_flight("A-B", elapsed_time=600),
        make_flight("A-B", elapsed_time=590),
        make_flight("B-A", elapsed_time=120),
        make_flight(day=31, elapsed_time=60),
        make_flight(tail_number="T2", elapsed_time=120),
        make_flight(tail_number="T3", elapsed_time=60, cancelled=1),
        make_flight(tail_number="T4"),
    ]
    assert run("fleet_utilization", flights=flights * copies) == [
        ("AA", JAN, 2, 3, 4 / 3, 5.0)
    ]


def test_flight_consistency_check(run):
    flights = [
        make_flight(scheduled_departure=2350, departure_delay=15, departure_time=5),
        make_flight(
            day_of_week=2, departure_time=801, elapsed_time=60, air_time=45, taxi_in=5
        ),
        make_flight(
            cancelled=1, elapsed_time=61, scheduled_arrival=2400, arrival_time=0
        ),
    ]
    assert run("flight_consistency_check", flights=flights) == [
        ("AA", "arrival_delay", 2, 1),
        ("AA", "arrival_time", 1, 0),
        ("AA", "cancelled_never_arrives", 1, 1),
        ("AA", "delay_causes", 0, 0),
        ("AA", "departure_time", 2, 1),
        ("AA", "elapsed_time", 1, 0),
        ("AA", "weekday", 3, 1),
    ]


def test_route_distance_audit(run):
    # Ten degrees of longitude at the equator is 690.9 miles, so the valid range is 468.2 to 913.7.
    airports = [
        airport("A", latitude=0, longitude=0),
        airport("B", latitude=0, longitude=10),
    ]
    flights = [
        make_flight("A-B", distance=miles) for miles in (468, 469, 913, 914, None)
    ]
    assert run(
        "route_distance_audit",
        flights=[*flights, make_flight("A-X")],
        airports=airports,
    ) == [
        ("A", "B", pytest.approx(690.9, abs=0.05), 5, 3),
        ("A", "X", None, 1, None),
    ]


def test_gold_overcount(run):
    airlines = [{"iata_code": "AA", "airline": name} for name in ("Alpha", "Beta")]
    flights = [
        late(),
        late(),
        late(),
        make_flight(flight_number=2),
        make_flight(month=2),
    ]
    assert run("gold_overcount", flights=flights, airlines=airlines) == [
        ("Alpha", 4, 2, 75.0, 50.0),
        ("Beta", 4, 0, 75.0, None),
    ]


def test_update_feed_latency(run):
    updates = [update(days, f"2023-01-{2 + days:02}T23:00") for days in range(1, 11)]
    updates += [updates[0]] * 5 + [update(99, "2023-06-01", flight_number=None)]
    columns = ("airline", "updates", "median_days", "p90_days", "p99_days")
    assert run("update_feed_latency", *columns, flight_updates=updates) == [
        ("AA", 10, 5, 9, 10)
    ]


def test_airline_monthly_trend(run):
    flights = [
        late(),
        make_flight(),
        late(month=2),
        make_flight(year=2024),
        make_flight(day=32),
    ]
    flights += [late(airline="BB"), make_flight(airline="BB"), late(airline="CC")]
    assert run("airline_monthly_trend", flights=flights) == [
        ("AA", JAN, 2, 50.0, None, None, 1),
        ("AA", FEB, 1, 100.0, 50.0, None, 1),
        ("AA", date(2024, 1, 1), 1, 0.0, None, 50.0, 1),
        ("BB", JAN, 2, 50.0, None, None, 1),
        ("CC", JAN, 1, 100.0, None, None, 3),
    ]


def test_rolling_airline_punctuality(run):
    flights = [late(day=1)] * 3 + [
        make_flight(day=7),
        make_flight(day=8, arrival_delay=None),
    ]
    assert run("rolling_airline_punctuality", flights=flights) == [
        ("AA", JAN, 3, 3, 100.0, 20.0),
        ("AA", date(2023, 1, 7), 1, 4, 75.0, 15.0),
        ("AA", date(2023, 1, 8), 1, 2, 0.0, 0.0),
    ]


def test_route_adjusted_airline_delay(run):
    delays = [("AA", 10), ("AA", 20), ("BB", 60), ("CC", 0)]
    flights = [
        make_flight(airline=code, arrival_delay=minutes) for code, minutes in delays
    ]
    assert run(
        "route_adjusted_airline_delay", flights=[*flights, late(month=2), late("X-Y")]
    ) == [
        ("AA", 2, 15.0, 30.0),
        ("BB", 1, 60.0, 10.0),
        ("CC", 1, 0.0, 30.0),
    ]


def test_delay_cause_breakdown(run):
    flights = [
        late(weather_delay=10, airline_delay=10),
        late(weather_delay=20, security_delay=-5),
        late(weather_delay=99, diverted=1),
        make_flight(weather_delay=15, arrival_delay=15),
    ]
    assert run("delay_cause_breakdown", flights=flights) == [
        ("AA", "air_system", 0, 0, 0.0),
        ("AA", "airline", 1, 10, 25.0),
        ("AA", "late_aircraft", 0, 0, 0.0),
        ("AA", "security", 0, 0, 0.0),
        ("AA", "weather", 2, 30, 75.0),
    ]


def test_cancellation_reasons(run):
    reasons = ["A", " a ", "b", "D", "AB", None]
    flights = [
        make_flight(cancelled=1, cancellation_reason=reason) for reason in reasons
    ]
    flights += [
        make_flight(cancelled=2, cancellation_reason="C"),
        make_flight(cancelled=1, month=None),
    ]
    assert run("cancellation_reasons", flights=flights) == [
        ("AA", 2023, None, 1, 0, 0, 0, 0, 1),
        ("AA", 2023, 1, 6, 2, 1, 0, 1, 2),
    ]


def test_airport_performance(run):
    airports = [airport("A", airport=name) for name in ("Zed", "Ace", None)]
    flights = [
        late("A-B", departure_delay=5),
        make_flight("A-A", arrival_delay=None, cancelled=1),
    ]
    assert run("airport_performance", flights=flights, airports=airports) == [
        ("A", "arrival", "Ace", 1, 1, 0, None),
        ("A", "departure", "Ace", 2, 1, 1, 2.5),
        ("B", "arrival", None, 1, 0, 1, 20.0),
    ]


def test_state_flows(run):
    airports = [
        airport("A", state="N"),
        airport("A", state="Z"),
        airport("B", state="S"),
    ]
    flights = [
        late("A-B"),
        make_flight("A-B"),
        make_flight("A-B", distance=-5),
        make_flight("A-X", distance=None),
    ]
    assert run("state_flows", flights=flights, airports=airports) == [
        ("N", None, 1, 0, 0, 25.0),
        ("N", "S", 3, 600, 1, 75.0),
    ]


def test_weekday_hour_profile(run):
    flights = [
        late(departure_delay=9),
        make_flight(scheduled_departure=859, day=9, day_of_week=4),
    ]
    flights += [
        make_flight(day=1, scheduled_departure=2400),
        make_flight(scheduled_departure=860),
    ]
    assert run("weekday_hour_profile", flights=flights) == [
        ("AAA", 1, 0, 1, 0, 0.0),
        ("AAA", 1, 8, 2, 1, 4.5),
    ]


def test_airport_disruption_spells(run):
    def make_daily_flights(month, day, num_disrupted, num_on_time):
        date_fields = {"month": month, "day": day}
        return [make_flight(diverted=1, **date_fields)] * num_disrupted + [
            make_flight(**date_fields)
        ] * num_on_time

    flights = (
        make_daily_flights(1, 31, 2, 2)
        + make_daily_flights(2, 1, 3, 0)
        + make_daily_flights(2, 2, 2, 0)
    )
    flights += make_daily_flights(2, 3, 2, 1) + make_daily_flights(2, 4, 2, 3)
    assert run("airport_disruption_spells", flights=flights) == [
        ("AAA", date(2023, 1, 31), FEB, 2, 7, 5),
        ("AAA", date(2023, 2, 3), date(2023, 2, 3), 1, 3, 2),
    ]


def test_route_performance(run):
    flights = [
        make_flight(arrival_delay=15),
        make_flight(arrival_delay=60, airline="BB"),
        make_flight(arrival_delay=61, diverted=1, airline=None),
        make_flight(arrival_delay=-3),
        make_flight(arrival_delay=None, cancelled=1, diverted=1),
        make_flight("BBB-AAA", arrival_delay=None),
    ]
    assert run("route_performance", flights=flights) == [
        ("AAA", "BBB", 5, 2, 1, 1, 1, 2, 1, 15, 61),
        ("BBB", "AAA", 1, 1, 0, 0, 0, 1, 0, None, None),
    ]


def test_chronically_delayed_flights(run):
    def make_flight_history(number, disrupted_days, total_days):
        on_time = [
            make_flight(flight_number=number, day=day + 1) for day in range(total_days)
        ]
        return (
            on_time
            + [late(flight_number=number, day=day + 1) for day in range(disrupted_days)]
            * 2
        )

    flights = (
        make_flight_history(1, 3, 5)
        + make_flight_history(2, 3, 6)
        + make_flight_history(3, 4, 4)
    )
    rows = run("chronically_delayed_flights", flights=flights)
    assert rows == [("AA", 1, "AAA", "BBB", JAN, 5, 3)]


def test_approx_delay_percentiles(run):
    flights = [make_flight(arrival_delay=n, month=1 + (n > 100)) for n in range(1, 201)]
    assert run(
        "approx_delay_percentiles", flights=[*flights, make_flight(arrival_delay=None)]
    ) == [
        ("AA", None, 200, 100, 180, 198),
        ("AA", JAN, 100, 50, 90, 99),
        ("AA", FEB, 100, 150, 190, 199),
    ]


def test_flight_revision_history(run):
    updates = [
        update(3, "2023-01-05", arrival_delay=16),
        update(2, "2023-01-09", "delete"),
        *[update(1, "2023-01-09", cancelled=1)] * 2,
        update(4, "2023-01-01", day=None),
    ]
    columns = ("revision", "update_id", "valid_to", "flight_status", "previous_status")
    assert run("flight_revision_history", *columns, flight_updates=updates) == [
        (1, 3, datetime(2023, 1, 9), "Delayed", None),
        (2, 1, datetime(2023, 1, 9), "Cancelled", "Delayed"),
        (3, 2, None, "Deleted", "Cancelled"),
    ]


def test_dimension_key_audit(run):
    airlines = [{"iata_code": code} for code in ("ZZ", "ZZ", "AA", None, None)]
    airports = [airport("A"), airport("A"), airport("A", city="C"), airport("a")]
    flights = [make_flight("A-A"), make_flight("B-A"), make_flight("B-a")]
    assert run(
        "dimension_key_audit", flights=flights, airlines=airlines, airports=airports
    ) == [
        ("airlines", "ZZ", 2, 1, 0),
        ("airports", "A", 3, 2, 2),
    ]


def test_dimension_projection_keeps_unreferenced_rows(run):
    tables = {
        "airlines": [{"airline": "Alpha"}],
        "airports": [airport("A", city="C")] * 2,
    }
    assert run("dimension_projection", **tables) == [
        ("airlines", None, "Alpha", None, None, None),
        *[("airports", "A", None, None, "C", None)] * 2,
    ]


def test_unknown_airport_codes(run):
    flights = [make_flight("a-a", day=1), make_flight("A-a", month=2, day=1)]
    flights += [make_flight("A-A", day=32) | {"origin_airport": None}]
    airports = [airport("A"), airport(None)]
    assert run("unknown_airport_codes", flights=flights, airports=airports) == [
        (None, 1, 0, None, None),
        ("a", 1, 2, JAN, FEB),
    ]


def test_csv_schema_inference(run):
    # Synthetic lines, intentionally malformed.
    header = "A,B,C,D,E"
    raw_lines = [
        header,
        "0005,1,1,1",
        "",
        header,
        '-7,2147483648,15.0,"NA, none",,extra',
        "1",
    ]
    assert run("csv_schema_inference", flight_lines=lines("f", *raw_lines)) == [
        ("f", 1, "A", "int", 3),
        ("f", 2, "B", "bigint", 2),
        ("f", 3, "C", "double", 2),
        ("f", 4, "D", "string", 2),
        ("f", 5, "E", "string", 0),
    ]


def test_csv_lenient_load(run):
    # Synthetic lines, intentionally malformed.
    flight_lines = lines(
        "f", "AIRLINE,ARRIVAL_DELAY,DAY", '" A,""A",-15.9,0045,x', "", "BB,12 min"
    )
    flight_lines += lines("g", "day,Day,REMARKS", "2147483648,3,x")
    columns = ("file_name", "line_no", "airline", "arrival_delay", "day")
    assert run("csv_lenient_load", *columns, flight_lines=flight_lines) == [
        ("f", 2, ' A,"A', -15, 45),
        ("f", 4, "BB", None, None),
        ("g", 2, None, None, None),
    ]


@pytest.mark.parametrize("copies", [1, 2])
def test_monthly_drift_check(run, copies):
    flights = [make_flight(taxi_in=minutes) for minutes in (1, 1, 2, None)]
    flights += [make_flight(month=2, taxi_in=minutes) for minutes in (1, 3)] + [
        make_flight(month=4)
    ]
    rows = run("monthly_drift_check", flights=flights * copies)
    assert len(rows) == 27 * 3
    assert ("distance", FEB, 2 * copies, 0, 0.0, 0) in rows
    assert [row[1:] for row in rows if row[0] == "taxi_in"] == [
        (JAN, 4 * copies, copies, None, None),
        (FEB, 2 * copies, 0, 0.5, copies),
        (date(2023, 4, 1), copies, copies, None, None),
    ]


def test_flight_version_diff(run):
    flights = [make_flight(flight_number=number) for number in (1, 2, 3, 3, 4)]
    updates = [
        update(1, "2023-02-01", "delete", flight_number=1),
        update(2, "2023-02-01", flight_number=2, arrival_delay=None, tail_number="T2"),
        *(update(number, "2023-02-01", flight_number=number) for number in (3, 4, 5)),
    ]
    columns = ("flight_number", "difference", "old_rows", "new_rows", "changed_columns")
    assert run(
        "flight_version_diff", *columns, flights=flights, flight_updates=updates
    ) == [
        (1, "removed", 1, 0, None),
        (2, "changed", 1, 1, "tail_number,arrival_delay"),
        (3, "changed", 2, 1, ""),
        (5, "added", 0, 1, None),
    ]


def test_regional_disruption_events(run):
    # At the equator, three degrees of longitude is 207 miles and four degrees is 276 miles.
    longitudes = {"A": 176, "B": 179, "C": -178, "D": -174}
    airports = [
        airport(code, latitude=0, longitude=lon) for code, lon in longitudes.items()
    ]
    airport_days = [
        ("C", 1),
        ("B", 2),
        ("A", 2),
        ("D", 1),
        ("A", 4),
        ("X", 1),
        ("X", 2),
    ]
    flights = [late(f"{code}-Z", day=day) for code, day in airport_days] * 3 + [
        make_flight("B-Z")
    ]
    assert run("regional_disruption_events", flights=flights, airports=airports) == [
        (JAN, "C", date(2023, 1, 2), 3, 3, 10, 9),
        (JAN, "D", JAN, 1, 1, 3, 3),
        (JAN, "X", date(2023, 1, 2), 1, 2, 6, 6),
        (date(2023, 1, 4), "A", date(2023, 1, 4), 1, 1, 3, 3),
    ]
