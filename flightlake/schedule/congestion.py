"""Impact of airport congestion on departure delay and taxi time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlake.functions.dates import MINUTES_PER_DAY
from flightlake.functions.measures import (
    merge_partial_means,
    partial_mean_aggs,
    sums,
    total_flights,
)
from flightlake.operators.cleaning import filter_timed_flights
from flightlake.operators.time_blocks import in_time_blocks


def compute_departure_congestion(
    flights: DataFrame, within_minutes: int = 30
) -> DataFrame:
    """Compute mean departure delay and taxi time by airport and `nearby_departures` count.

    Flights are pre-aggregated by airport and minute, so each daily window partition holds at
    most one row per minute, regardless of the airport's traffic.
    """
    minute_aggregates = (
        filter_timed_flights(flights, "origin_airport")
        .groupBy("origin_airport", "minute")
        .agg(
            total_flights(),
            *partial_mean_aggs("departure_delay"),
            *partial_mean_aggs("taxi_out")
        )
    )
    nearby_window = (
        Window.partitionBy("origin_airport", "block")
        .orderBy("minute")
        .rangeBetween(-within_minutes, within_minutes)
    )
    return (
        in_time_blocks(
            minute_aggregates,
            width=MINUTES_PER_DAY,
            back=within_minutes,
            ahead=within_minutes,
        )
        .withColumn("nearby_departures", F.sum("total_flights").over(nearby_window) - 1)
        .filter("at_home")
        .groupBy("origin_airport", "nearby_departures")
        .agg(
            *sums("total_flights"),
            merge_partial_means("departure_delay"),
            merge_partial_means("taxi_out")
        )
    )
