"""Row-level views for inspecting Bronze and Silver flights."""

from pyspark.sql import DataFrame

from flightlake.functions.dates import date_text, flight_date
from flightlake.functions.status import is_cancelled


def cancelled_flights(flights: DataFrame) -> DataFrame:
    """Return cancelled flights with any recorded departure time and delays."""
    return flights.filter(is_cancelled()).select(
        "flight_number", "departure_time", "departure_delay", "arrival_delay"
    )


def flight_date_check(flights: DataFrame) -> DataFrame:
    """Return each flight's date parts with the derived date string and date."""
    return flights.select(
        "year",
        "month",
        "day",
        date_text().alias("date_text"),
        flight_date().alias("flight_date"),
    )


def silver_overview(silver: DataFrame) -> DataFrame:
    """Select the date, airline, origin city and status of each Silver row."""
    return silver.select("flight_date", "airline_name", "origin_city", "flight_status")
