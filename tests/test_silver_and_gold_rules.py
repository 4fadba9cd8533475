"""Tests for the Silver and Gold transformations, using data small enough to verify by hand."""

from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException

from flightlake.operators import cleaning, kpis
from flightlake.operators.enrichment import silver_flights
from flightlake.operators.ranking import sort_by_metric
from flightlake.quality import integrity
from flightlake.reports import rankings
from tests.support import make_flight, settings, table, values

# Flight number, date, airline, route, departure delay, arrival delay, cancelled, diverted.
FLIGHTS = [
    (1, (2015, 1, 1), "C0", "P0-P1", 10, 15, 0, 0),
    (2, (2015, 1, 1), "C0", "P1-P0", 20, 16, 0, 0),
    (3, (2015, 1, 1), "C0", "P0-P0", 55, 60, 0, 0),
    (4, (2015, 1, 2), "C1", "P0-P9", 70, 61, 0, 0),
    (5, (2015, 1, 2), "C2", "P9-P1", None, None, 1, 1),
    (6, (2015, 1, 2), "C1", "P1-P0", 5, 90, 0, 1),
    (7, (2016, 1, 3), "C9", "P0-P1", -4, None, 0, 0),
    (8, (2016, 1, 3), None, "P0-P1", -3, None, None, None),
    (9, (2015, 2, 1), "C0", "P0-P1", 0, -5, 0, 0),
]
AIRLINES = [("C0", "Alpha"), ("C1", "Beta"), ("C2", "Beta")]


def create_airlines_df(spark, rows=AIRLINES):
    return table(
        spark, [{"iata_code": code, "airline": name} for code, name in rows], "airlines"
    )


@pytest.fixture
def airports(spark):
    rows = [{"iata_code": "P0", "city": "Zero"}, {"iata_code": "P1", "city": "One"}]
    return table(spark, rows, "airports")


@pytest.fixture
def bronze(spark):
    columns = (
        "year",
        "month",
        "day",
        "departure_delay",
        "arrival_delay",
        "cancelled",
        "diverted",
    )
    rows = [
        make_flight(
            route,
            flight_number=number,
            airline=airline,
            **dict(zip(columns, [*date_parts, *outcome])),
        )
        for number, date_parts, airline, route, *outcome in FLIGHTS
    ]
    return cleaning.filter_by_month(table(spark, rows))


@pytest.fixture
def silver(spark, bronze, airports):
    return silver_flights(bronze, create_airlines_df(spark), airports)


def test_flights_are_classified_and_enriched(silver):
    columns = (
        "flight_status",
        "is_long_delay",
        "airline_name",
        "origin_city",
        "dest_city",
    )
    assert values(silver, "flight_number", *columns) == [
        (1, "OnTime", False, "Alpha", "Zero", "One"),
        (2, "Delayed", False, "Alpha", "One", "Zero"),
        (3, "Delayed", False, "Alpha", "Zero", "Zero"),
        (4, "Delayed", True, "Beta", "Zero", None),
        (5, "Cancelled", False, "Beta", None, "One"),
        (6, "Diverted", True, "Beta", "One", "Zero"),
        (7, "OnTime", False, None, "Zero", "One"),
        (8, "OnTime", False, None, "Zero", "One"),
    ]


def test_delay_thresholds_are_configurable(bronze):
    cleaned_df = cleaning.clean_flights(bronze, delay_minutes=14, long_delay_minutes=59)
    assert cleaned_df.filter("flight_status = 'Delayed'").count() == 4
    assert cleaned_df.filter("is_long_delay").count() == 3


def test_airline_performance_groups_by_name(silver):
    assert values(kpis.airline_performance(silver)) == [
        (None, 2, 0, None, 0, 0.0, 0.0),
        ("Alpha", 3, 0, 30.33, 2, 0.0, 66.67),
        ("Beta", 3, 1, 75.5, 1, 33.33, 33.33),
    ]


def test_daily_summary_includes_selected_month_across_years(silver):
    assert values(kpis.daily_summary(silver)) == [
        (date(2015, 1, 1), 3, 0, 28.33),
        (date(2015, 1, 2), 3, 1, 37.5),
        (date(2016, 1, 3), 2, 0, -3.5),
    ]


def test_null_cancelled_flags_produce_null_total_and_rate(silver):
    performance_df = kpis.airline_performance(silver.filter("flight_number = 8"))
    assert values(performance_df, "total_cancelled", "cancellation_rate") == [
        (None, None)
    ]


def test_rankings_sort_before_applying_limit(silver):
    ascending_df = kpis.airline_performance(silver).orderBy("avg_arrival_delay")
    assert values(rankings.top_delayed_airlines(ascending_df, top=2)) == [
        ("Alpha", 30.33, 2),
        ("Beta", 75.5, 1),
    ]


def test_sort_by_metric_puts_nulls_last_and_breaks_ties(bronze):
    sorted_rows = sort_by_metric(bronze, "arrival_delay", "airline").collect()
    assert [row.flight_number for row in sorted_rows] == [6, 4, 3, 2, 1, 8, 5, 7]


def test_duplicate_airline_code_causes_join_fan_out(spark, bronze, airports):
    silver_df = silver_flights(
        bronze, create_airlines_df(spark, [*AIRLINES, ("C0", "Again")]), airports
    )
    assert [row[0] for row in values(silver_df, "flight_number")] == [
        1,
        1,
        2,
        2,
        3,
        3,
        4,
        5,
        6,
        7,
        8,
    ]


def test_null_airline_code_is_always_orphaned_but_can_be_registered(spark, bronze):
    airlines_df = create_airlines_df(spark)
    with_null_df = create_airlines_df(spark, [*AIRLINES, (None, "Nameless")])
    assert values(integrity.orphan_flights(bronze, with_null_df), "flight_number") == [
        (7,),
        (8,),
    ]
    assert values(integrity.unregistered_airline_codes(bronze, airlines_df)) == [
        (None,),
        ("C9",),
    ]
    assert values(integrity.unregistered_airline_codes(bronze, with_null_df)) == [
        ("C9",)
    ]


def with_arrival_delay(spark, literal):
    base_df = table(spark, [make_flight()]).drop("arrival_delay")
    return base_df.selectExpr("*", f"{literal} AS ARRIVAL_DELAY")


@pytest.mark.parametrize("strict", [False, True])
@pytest.mark.parametrize(
    ("literal", "minutes"),
    [("15.9D", 15), ("-15.9D", -15), ("'15.9'", 15), ("string(NULL)", None)],
)
def test_delays_are_truncated_before_classification(spark, literal, minutes, strict):
    cleaned_df = cleaning.clean_flights(
        with_arrival_delay(spark, literal), strict=strict
    )
    assert ("ARRIVAL_DELAY", "int") in cleaned_df.dtypes
    assert values(cleaned_df, "arrival_delay", "flight_status") == [(minutes, "OnTime")]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("literal", ["'NA'", "double('NaN')", "3000000000L"])
def test_invalid_number_becomes_null_or_raises_in_strict_mode(spark, literal, ansi):
    flights_df = with_arrival_delay(spark, literal)
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert values(cleaning.clean_flights(flights_df), "arrival_delay") == [(None,)]
        with pytest.raises(
            SparkRuntimeException, match="unreadable number in ARRIVAL_DELAY"
        ):
            cleaning.clean_flights(flights_df, strict=True).collect()


def test_strict_cleaning_rejects_invalid_dates_but_allows_nulls(spark):
    null_date_df = cleaning.clean_flights(
        table(spark, [make_flight(month=None)]), strict=True
    )
    assert values(null_date_df, "flight_date") == [(None,)]
    with pytest.raises(SparkRuntimeException, match="impossible date: 2023-2-30"):
        cleaning.clean_flights(
            table(spark, [make_flight(month=2, day=30)]), strict=True
        ).collect()
