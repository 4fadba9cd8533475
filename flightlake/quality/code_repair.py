"""Suggest valid airport codes for misspelled or numeric origin codes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, trim

from flightlake.functions.measures import sums, total_flights
from flightlake.functions.text import upper_case
from flightlake.sources.scratch import store

# These columns identify a scheduled service, which departs from one airport however it is coded.
SERVICE_KEY = ["airline", "flight_number", "scheduled_departure"]


def repair_airport_codes(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Return one row per origin code missing from `airports`, with `repaired_code` and `method`.

    The method is `spelling` if trimming and upper-casing gives a valid code. The fallback,
    `schedule`, picks the valid origin that shares the most services, breaking ties by the
    smallest code. If neither matches, the method is `none`.
    """
    valid_codes = airports.selectExpr("iata_code AS listed_code").distinct()
    services = store(
        flights.filter("origin_airport IS NOT NULL")
        .groupBy(expr("origin_airport AS raw_code"), *SERVICE_KEY)
        .agg(total_flights())
        .join(valid_codes, expr("raw_code = listed_code"), "left"),
        "services",
    ).rows
    unmatched = services.filter("listed_code IS NULL").drop("listed_code")

    # Both sides of the join are distinct, so a service matches at most one row per valid airport.
    matched = services.filter("listed_code IS NOT NULL").select(
        "listed_code", *SERVICE_KEY
    )
    schedule_matches = (
        unmatched.join(matched, SERVICE_KEY)
        .groupBy("raw_code", "listed_code")
        .count()
        .groupBy("raw_code")
        .agg(expr("min_by(listed_code, struct(-count, listed_code)) AS scheduled_code"))
    )
    return (
        unmatched.groupBy("raw_code")
        .agg(*sums("total_flights"))
        .join(valid_codes, upper_case(trim("raw_code")) == col("listed_code"), "left")
        .join(schedule_matches, "raw_code", "left")
        .selectExpr(
            "raw_code",
            "coalesce(listed_code, scheduled_code) AS repaired_code",
            """CASE WHEN listed_code IS NOT NULL THEN 'spelling'
                    WHEN scheduled_code IS NOT NULL THEN 'schedule' ELSE 'none' END AS method""",
            "total_flights",
        )
    )
