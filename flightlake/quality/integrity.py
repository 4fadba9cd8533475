"""Referential integrity and key uniqueness checks for airline and airport codes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from flightlake.functions.measures import sums
from flightlake.operators.cleaning import with_flight_date
from flightlake.schema import ROUTE


def distinct_airline_codes(flights: DataFrame) -> DataFrame:
    """Return the distinct carrier codes, including null, without normalizing them."""
    return flights.select("airline").distinct()


def orphan_flights(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Return flights whose carrier code is null or missing from `airlines`."""
    codes = airlines.select("iata_code")
    return flights.join(codes, flights["airline"] == codes["iata_code"], "left_anti")


def unregistered_airline_codes(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Return the carrier codes in `flights` but not `airlines`, as a null-safe set difference."""
    used_codes = flights.selectExpr("airline", "false AS listed")
    registered_codes = airlines.selectExpr("iata_code AS airline", "true AS listed")
    # A union and groupBy reduces flights to distinct codes before the shuffle, whereas Spark
    # plans `subtract` as a join over every flight.
    codes = (
        used_codes.unionByName(registered_codes)
        .groupBy("airline")
        .agg(expr("any(listed) AS listed"))
    )
    return codes.filter("NOT listed").select("airline")


def unknown_airport_codes(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Return usage counts and date ranges for codes missing from `airports`, including null."""
    routes = (
        with_flight_date(flights)
        .groupBy(*ROUTE)
        .agg(
            expr("count(*) AS flights"),
            expr("min(flight_date) AS first_date"),
            expr("max(flight_date) AS last_date"),
        )
    )
    endpoints = routes.selectExpr(
        """stack(2, origin_airport, flights, 0L, destination_airport, 0L, flights)
           AS (airport_code, as_origin, as_destination)""",
        "first_date",
        "last_date",
    )
    unmatched = endpoints.join(airports, expr("airport_code = iata_code"), "left_anti")
    return unmatched.groupBy("airport_code").agg(
        *sums("as_origin", "as_destination"),
        expr("min(first_date) AS first_date"),
        expr("max(last_date) AS last_date"),
    )


def _find_duplicate_codes(dimension: DataFrame, name: str) -> DataFrame:
    distinct_rows = (
        dimension.filter("iata_code IS NOT NULL").groupBy(dimension.columns).count()
    )
    code_counts = distinct_rows.groupBy(lit(name).alias("dimension"), "iata_code").agg(
        expr("sum(count) AS dimension_rows"), expr("count(*) AS distinct_rows")
    )
    return code_counts.filter("dimension_rows > 1")


def dimension_key_audit(
    flights: DataFrame, airlines: DataFrame, airports: DataFrame
) -> DataFrame:
    """Return duplicate dimension keys and the number of flights each would fan out in a join."""
    duplicates = _find_duplicate_codes(airlines, "airlines").union(
        _find_duplicate_codes(airports, "airports")
    )
    usage_counts = (
        flights.groupBy("airline", *ROUTE)
        .agg(expr("count(*) AS flights_affected"))
        .selectExpr(
            """stack(3, 'airlines', airline, 'airports', origin_airport,
                     'airports', nullif(destination_airport, origin_airport))
               AS (dimension, iata_code)""",
            "flights_affected",
        )
        .groupBy("dimension", "iata_code")
        .agg(*sums("flights_affected"))
    )
    audit = duplicates.join(usage_counts, ["dimension", "iata_code"], "left")
    return audit.fillna({"flights_affected": 0})
