"""Tests for the error bounds of approximate aggregates and for SQL access to the cube."""

import pytest

from flightlake.reports import queries, summaries
from flightlake.sources.parquet import read_flights
from tests.support import run_sql, values


def index_rows_by_key(arrow_table, width):
    rows = zip(*(column.to_pylist() for column in arrow_table.columns))
    return {row[:width]: row[width:] for row in rows}


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_aircraft_estimates_are_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact_result = run_sql(
        data_dir,
        """SELECT origin_airport, month_start, count(*), count(DISTINCT tail_number)
           FROM (SELECT *, date_trunc('month', try(make_date(year, month, day)))::DATE month_start
                 FROM flights WHERE year BETWEEN 1 AND 9999)
           WHERE origin_airport IS NOT NULL AND month_start IS NOT NULL
           GROUP BY origin_airport, ROLLUP (month_start)""",
    )
    estimates = index_rows_by_key(
        queries.approx_active_aircraft(spark, data_dir).toArrow(), 2
    )
    assert len(estimates) == exact_result.num_rows
    for key, (flight_count, aircraft_count) in index_rows_by_key(
        exact_result, 2
    ).items():
        assert estimates[key] == (
            flight_count,
            pytest.approx(aircraft_count, rel=0.05, abs=2),
        )


def test_monthly_sketches_have_bounded_size_and_merge_without_double_counting(spark):
    flights_df = spark.range(300_000).selectExpr(
        "2023 AS year",
        "int(id DIV 100000) + 1 AS month",
        "1 AS day",
        "'HUB' AS origin_airport",
        "if(month = 3, NULL, string(id % 150000)) AS tail_number",
    )
    sketches_df = summaries.aircraft_sketches(flights_df)
    assert max(len(sketch) for (sketch,) in values(sketches_df, "sketch")) < 17_000
    estimates = [
        row[-1] for row in values(summaries.estimate_active_aircraft(sketches_df))
    ]
    assert estimates == pytest.approx([150_000, 100_000, 100_000, 0], rel=0.05)


def assert_frequent_routes_found(flights_df, exact_counts):
    total = sum(exact_counts.values())
    estimates = {
        row[:3]: row[3]
        for row in values(summaries.estimate_frequent_delayed_routes(flights_df))
    }
    frequent_routes = {
        route for route, count in exact_counts.items() if count >= 0.002 * total
    }
    assert frequent_routes
    assert frequent_routes <= set(estimates)
    for route, estimate in estimates.items():
        assert exact_counts[route] >= 0.001 * total
        assert abs(estimate - exact_counts[route]) <= 0.0005 * total


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_frequent_routes_are_found(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact_result = run_sql(
        data_dir,
        """SELECT airline, origin_airport, destination_airport, count(*) FROM flights
           WHERE arrival_delay > 15 AND cancelled IS DISTINCT FROM 1 AND diverted IS DISTINCT FROM 1
             AND airline || origin_airport || destination_airport IS NOT NULL
           GROUP BY ALL""",
    )
    exact_counts = {
        route: count for route, (count,) in index_rows_by_key(exact_result, 3).items()
    }
    assert_frequent_routes_found(read_flights(spark, data_dir), exact_counts)


def test_frequent_routes_are_found_when_cardinality_far_exceeds_counters(spark):
    flights_df = spark.range(400_000, numPartitions=6).selectExpr(
        "'AA' AS airline",
        "'HUB' AS origin_airport",
        "string(if(id % 2 = 0, id + 1000, floor(sqrt(id / 3)))) AS destination_airport",
        "99 AS arrival_delay",
        "0 AS cancelled",
        "0 AS diverted",
    )
    exact_counts = {
        row[:3]: row[3]
        for row in values(flights_df.groupBy(flights_df.columns[:3]).count())
    }
    assert_frequent_routes_found(flights_df, exact_counts)


def test_punctuality_cube_is_queryable_from_sql(spark, awkward_dir):
    queries.punctuality_cube(spark, awkward_dir)
    grand_total_df = spark.sql(
        "SELECT total_flights FROM punctuality_cube WHERE rolled_up = 7"
    )
    assert values(grand_total_df) == [(read_flights(spark, awkward_dir).count(),)]
