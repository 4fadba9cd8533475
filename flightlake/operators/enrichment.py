"""Enrich flights by left-joining the airline and airport dimension tables.

Codes must match exactly and null keys never match. Unmatched flights are kept with null
attributes, and a duplicate dimension key duplicates its flights; `quality.integrity` detects both.

The joins have no hints. Spark broadcasts a dimension table while its files are under
`spark.sql.autoBroadcastJoinThreshold`, which avoids shuffling the flights. Above that it
shuffles both sides and splits skewed partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flightlake.operators.cleaning import clean_flights


def build_airline_lookup(airlines: DataFrame) -> DataFrame:
    """Project the airline dimension to `lookup_code` and `airline_name`."""
    return airlines.selectExpr("iata_code AS lookup_code", "airline AS airline_name")


def build_airport_lookup(airports: DataFrame, prefix: str) -> DataFrame:
    """Project the airport dimension to `lookup_code` and prefixed name, city and state columns."""
    return airports.selectExpr(
        "iata_code AS lookup_code",
        f"airport AS {prefix}_airport_name",
        f"city AS {prefix}_city",
        f"state AS {prefix}_state",
    )


def _look_up(flights: DataFrame, join_key: str, lookup_df: DataFrame) -> DataFrame:
    # Codes inferred from CSV may be all numeric, which would make Spark compare them as numbers.
    join_condition = expr(f"string({join_key}) = string(lookup_code)")
    return flights.join(lookup_df, join_condition, "left").drop("lookup_code")


def with_airline(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Add `airline_name`."""
    return _look_up(flights, "airline", build_airline_lookup(airlines))


def with_origin(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Add `origin_airport_name`, `origin_city` and `origin_state`."""
    return _look_up(flights, "origin_airport", build_airport_lookup(airports, "origin"))


def with_destination(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Add `dest_airport_name`, `dest_city` and `dest_state`."""
    return _look_up(
        flights, "destination_airport", build_airport_lookup(airports, "dest")
    )


def enrich_flights(
    flights: DataFrame, airlines: DataFrame, airports: DataFrame
) -> DataFrame:
    """Add the airline, origin and destination details."""
    return with_destination(
        with_origin(with_airline(flights, airlines), airports), airports
    )


def silver_flights(
    flights: DataFrame,
    airlines: DataFrame,
    airports: DataFrame,
    *,
    strict: bool = False,
) -> DataFrame:
    """Clean and enrich a batch or stream of Bronze flights into Silver rows."""
    return enrich_flights(clean_flights(flights, strict=strict), airlines, airports)
