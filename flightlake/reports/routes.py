"""Reliability reports for routes and scheduled services."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from flightlake.functions.measures import sums, total_flights
from flightlake.functions.status import flight_status, is_disrupted, is_long_delay
from flightlake.operators.cleaning import filter_dated_flights
from flightlake.operators.quantiles import compute_histogram_quantiles
from flightlake.schema import ROUTE

_STATUS_COUNTS = {
    "cancelled_flights": "Cancelled",
    "diverted_flights": "Diverted",
    "delayed_flights": "Delayed",
    "on_time_flights": "OnTime",
}

SERVICE_KEY = ("airline", "flight_number", *ROUTE)


def route_performance(flights: DataFrame) -> DataFrame:
    """Compute carrier, status and long-delay counts and exact median and p90 delay per route."""
    delay_histogram = flights.groupBy(
        *ROUTE, "arrival_delay", flight_status().alias("status")
    ).agg(total_flights())
    # Union the carriers in as rows with no histogram weight to avoid a join on nullable keys.
    carriers = flights.select(*ROUTE, "airline").distinct()
    return compute_histogram_quantiles(
        delay_histogram.unionByName(carriers, allowMissingColumns=True),
        ROUTE,
        "arrival_delay",
        "total_flights",
        {"median_delay": 50, "p90_delay": 90},
        *sums("total_flights"),
        expr("count(airline) AS carriers"),
        *(
            expr(f"sum(if(status = '{status}', total_flights, 0)) AS {name}")
            for name, status in _STATUS_COUNTS.items()
        ),
        F.sum(when(is_long_delay(), col("total_flights")).otherwise(0)).alias(
            "long_delays"
        ),
    )


def find_chronically_delayed_services(
    flights: DataFrame, min_days: int = 5
) -> DataFrame:
    """Find services that were disrupted on more than half of their service days in a month.

    Days of the month are encoded as a bitmask, so counting distinct days needs no second
    aggregation.
    """
    flagged_flights = filter_dated_flights(flights, *SERVICE_KEY).withColumns(
        {"day_bit": expr("shiftleft(1L, day)"), "disrupted": is_disrupted()}
    )
    return (
        flagged_flights.groupBy(
            *SERVICE_KEY, expr("trunc(flight_date, 'month') AS month_start")
        )
        .agg(
            expr("bit_count(bit_or(day_bit)) AS service_days"),
            expr("bit_count(bit_or(if(disrupted, day_bit, 0))) AS disrupted_days"),
        )
        .filter(f"service_days >= {min_days:d} AND disrupted_days * 2 > service_days")
    )
