"""Delay and disruption reports by airport, state and time period."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from flightlake.functions.dates import epoch_minutes_to_timestamp
from flightlake.functions.measures import (
    merge_partial_means,
    partial_mean_aggs,
    percentage,
    sums,
    total_cancelled,
    total_delayed_flights,
    total_flights,
)
from flightlake.functions.status import is_disrupted, is_long_delay
from flightlake.operators.cleaning import filter_dated_flights, filter_timed_flights
from flightlake.schema import ROUTE


def _deduplicate_by_code(
    airports: DataFrame, attribute: str, key_alias: str, value_alias: str
) -> DataFrame:
    """Return the minimum `attribute` per code, so duplicate codes do not cause join fan-out."""
    return airports.groupBy(col("iata_code").alias(key_alias)).agg(
        F.min(attribute).alias(value_alias)
    )


def airport_performance(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Compute delay and cancellation metrics per airport and direction (departure or arrival)."""
    count_cols = ("total_flights", "total_cancelled", "total_delayed_flights")
    routes = flights.groupBy(*ROUTE).agg(
        total_flights(),
        total_cancelled(),
        total_delayed_flights(),
        *partial_mean_aggs("departure_delay"),
        *partial_mean_aggs("arrival_delay"),
    )
    endpoints = routes.selectExpr(
        """stack(2, origin_airport, 'departure', departure_delay_sum, departure_delay_count,
                    destination_airport, 'arrival', arrival_delay_sum, arrival_delay_count)
           AS (airport_code, direction, delay_sum, delay_count)""",
        *count_cols,
    )
    airport_names = _deduplicate_by_code(
        airports, "airport", "airport_code", "airport_name"
    )
    return (
        endpoints.groupBy("airport_code", "direction")
        .agg(*sums(*count_cols), merge_partial_means("delay"))
        .join(airport_names, "airport_code", "left")
        .select("airport_code", "direction", "airport_name", *count_cols, "avg_delay")
    )


def state_flows(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Compute flights, miles, delays and share of origin-state traffic for each state pair."""
    routes = flights.groupBy(*ROUTE).agg(
        total_flights(),
        expr("sum(greatest(distance, 0)) AS total_distance"),
        total_delayed_flights(),
    )
    for join_key, state_col in zip(ROUTE, ("origin_state", "dest_state")):
        routes = routes.join(
            _deduplicate_by_code(airports, "state", join_key, state_col),
            join_key,
            "left",
        )
    flows = routes.groupBy("origin_state", "dest_state").agg(
        *sums("total_flights", "total_distance", "total_delayed_flights")
    )
    origin_state_total = F.sum("total_flights").over(Window.partitionBy("origin_state"))
    return flows.withColumn(
        "origin_share", percentage("total_flights", origin_state_total)
    )


def weekday_hour_profile(flights: DataFrame) -> DataFrame:
    """Aggregate departures and delays by airport, scheduled weekday (1 is Monday) and hour."""
    return (
        filter_timed_flights(flights)
        .withColumn("planned", epoch_minutes_to_timestamp("minute"))
        .groupBy(
            "origin_airport",
            expr("weekday(planned) + 1 AS weekday"),
            expr("hour(planned) AS departure_hour"),
        )
        .agg(
            total_flights(),
            total_delayed_flights(),
            expr("avg(departure_delay) AS avg_departure_delay"),
        )
    )


def find_most_delayed_flights(flights: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` long-delay flights per origin airport and month, including ties.

    Spark applies the rank limit within each task, so only a hub's top-ranked rows are shuffled.
    """
    long_delays = (
        filter_dated_flights(flights.filter(is_long_delay()), "origin_airport")
        .select(
            "origin_airport",
            "flight_date",
            "airline",
            "flight_number",
            "destination_airport",
            "arrival_delay",
        )
        .distinct()
    )
    return long_delays.selectExpr(
        "*",
        """rank() OVER (PARTITION BY origin_airport, trunc(flight_date, 'month')
                        ORDER BY arrival_delay DESC) AS delay_rank""",
    ).filter(f"delay_rank <= {top_n:d}")


def bad_days(flights: DataFrame, min_departures: int = 3) -> DataFrame:
    """Return flight counts for days when at least half an airport's departures were disrupted."""
    return (
        filter_dated_flights(flights, "origin_airport")
        .groupBy("origin_airport", "flight_date")
        .agg(total_flights(), count_if(is_disrupted()).alias("disrupted_flights"))
        .filter(
            f"total_flights >= {min_departures:d} AND disrupted_flights * 2 >= total_flights"
        )
    )


def find_disruption_streaks(flights: DataFrame, min_departures: int = 3) -> DataFrame:
    """Find streaks of consecutive `bad_days` at each airport."""
    # Gaps and islands: date minus row number is constant within a streak, so it serves as its ID.
    streak_days = bad_days(flights, min_departures).selectExpr(
        "*",
        """unix_date(flight_date)
           - row_number() OVER (PARTITION BY origin_airport ORDER BY flight_date) AS spell""",
    )
    return (
        streak_days.groupBy("origin_airport", "spell")
        .agg(
            expr("min(flight_date) AS first_date"),
            expr("max(flight_date) AS last_date"),
            expr("int(count(*)) AS spell_days"),
            *sums("total_flights", "disrupted_flights"),
        )
        .drop("spell")
    )
