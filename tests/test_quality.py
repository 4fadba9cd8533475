"""Tests for the quality gate, deduplication, airport code repair and column profiling."""

from datetime import date

from flightlake.quality.code_repair import repair_airport_codes
from flightlake.quality.deduplication import deduplicate_flights
from flightlake.quality.gate import run_quality_gate
from flightlake.quality.profile import profile_columns
from flightlake.sources.parquet import read_parquet
from tests.support import make_flight, table, values


def make_dimension(spark, name, *codes):
    return table(spark, [{"iata_code": code} for code in codes], name)


def test_gate_quarantines_each_invalid_row_once_with_all_failed_rules(spark, tmp_path):
    flights = table(
        spark,
        [
            make_flight(flight_number=1),
            make_flight(flight_number=2, day=3),
            make_flight("AAA-bbb", flight_number=3, airline=None, day=32, cancelled=2),
        ],
    )
    failures = run_quality_gate(
        flights,
        make_dimension(spark, "airlines", "AA", "AA", None),
        make_dimension(spark, "airports", "AAA", "AAA", "BBB"),
        run_date=date(2023, 1, 2),
        passed_path=f"{tmp_path}/passed",
        quarantine_path=f"{tmp_path}/quarantine",
    )
    passed, quarantined = (
        read_parquet(spark, f"{tmp_path}/{name}") for name in ("passed", "quarantine")
    )
    assert values(passed) == values(flights.filter("flight_number = 1"))
    assert values(quarantined, "flight_number", "failed_rules") == [
        (2, ["future_date"]),
        (3, ["unknown_airline", "unknown_destination", "invalid_date", "bad_flag"]),
    ]
    assert {("any", 2, 3), ("unknown_origin", 0, 3)} < set(values(failures))


def test_deduplication_prefers_complete_rows_and_keeps_distinct_null_key_rows(spark):
    keyed_rows = [
        make_flight(),
        make_flight(arrival_delay=9),
        make_flight(arrival_delay=99, taxi_out=None),
    ]
    null_key_rows = [
        make_flight(airline=None, arrival_delay=minutes) for minutes in (1, 1, 2)
    ]
    deduplicated = deduplicate_flights(table(spark, keyed_rows + null_key_rows))
    assert values(deduplicated, "airline", "arrival_delay", "copies") == [
        (None, 1, 2),
        (None, 2, 1),
        ("AA", 9, 3),
    ]


def test_code_repair_prefers_spelling_match_over_schedule_match(spark):
    flights_by_origin = {
        "AAA": [1],
        "BBB": [1, 2],
        " aaa": [2],
        "101": [1, 2],
        "102": [1, 1],
        "103": [3],
    }
    rows = [
        make_flight(origin_airport=code, flight_number=number)
        for code, numbers in flights_by_origin.items()
        for number in numbers
    ]
    repairs = repair_airport_codes(
        table(spark, rows), make_dimension(spark, "airports", "AAA", "BBB")
    )
    assert values(repairs) == [
        (" aaa", "AAA", "spelling", 1),
        ("101", "BBB", "schedule", 2),
        ("102", "AAA", "schedule", 2),
        ("103", None, "none", 1),
    ]


def test_profile_measures_string_length_in_code_points(spark):
    df = spark.sql("VALUES (-3, 'é😀'), (7, ''), (7, NULL) AS rows(N, `odd name`)")
    assert values(profile_columns(df)) == [
        ("n", 3, 0, 2, -3, 7),
        ("odd name", 3, 1, 2, 0, 2),
    ]
