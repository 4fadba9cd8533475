"""Cross-field consistency checks and validation of distances against airport coordinates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    lit,
    struct,
    weekday,
)

from flightlake.functions.dates import MINUTES_PER_DAY, hhmm_to_minutes, flight_date
from flightlake.functions.geography import get_airport_coordinates, great_circle_miles
from flightlake.functions.measures import sums, total_flights
from flightlake.schema import DELAY_CAUSES, ROUTE


def _clock_matches_delay(event: str) -> Column:
    expected_minutes = hhmm_to_minutes(f"scheduled_{event}") + col(f"{event}_delay")
    return (expected_minutes - hhmm_to_minutes(f"{event}_time")) % MINUTES_PER_DAY == 0


def _build_consistency_rules() -> dict[str, Column]:
    """Map each rule name to its pass condition, which is null if a required input is missing."""
    cause_sum_sql = " + ".join(f"bigint({cause}_delay)" for cause in DELAY_CAUSES)
    return {
        "weekday": weekday(flight_date()) + 1 == col("day_of_week"),
        "departure_time": _clock_matches_delay("departure"),
        "arrival_time": _clock_matches_delay("arrival"),
        "elapsed_time": expr("elapsed_time = bigint(taxi_out) + air_time + taxi_in"),
        "arrival_delay": expr(
            "arrival_delay = bigint(departure_delay) + elapsed_time - scheduled_time"
        ),
        "delay_causes": expr(f"arrival_delay = {cause_sum_sql}"),
        "cancelled_never_arrives": expr(
            "if(cancelled = 1, arrival_delay IS NULL, NULL)"
        ),
    }


def check_consistency(flights: DataFrame) -> DataFrame:
    """Count the checked and failed rows for each airline and consistency rule."""
    rule_counts = (
        struct(
            lit(name).alias("rule_name"),
            count(condition).alias("checked_rows"),
            count_if(~condition).alias("failed_rows"),
        )
        for name, condition in _build_consistency_rules().items()
    )
    per_airline = flights.groupBy("airline").agg(array(*rule_counts).alias("rules"))
    return per_airline.selectExpr("airline", "inline(rules)")


def route_distance_audit(
    flights: DataFrame,
    airports: DataFrame,
    tolerance: float = 0.25,
    slack_miles: int = 50,
) -> DataFrame:
    """Count the flights on each route whose distance is missing or implausible.

    Flights deviate from the great circle, especially near airports, so a positive distance is
    plausible within the relative `tolerance` of the great-circle distance, plus `slack_miles`.
    If either airport has no coordinates, `great_circle_miles` and `implausible_flights` are null.
    """
    coordinates = get_airport_coordinates(airports)
    margin_sql = f"{tolerance!r} * great_circle_miles + {slack_miles:d}"
    is_plausible_sql = (
        f"distance > 0 AND abs(distance - great_circle_miles) <= {margin_sql}"
    )
    implausible_sql = (
        f"nvl2(great_circle_miles, if({is_plausible_sql}, 0, total_flights), NULL)"
    )
    return (
        flights.groupBy(*ROUTE, "distance")
        .agg(total_flights())
        .join(coordinates.toDF("origin_airport", "here"), "origin_airport", "left")
        .join(
            coordinates.toDF("destination_airport", "there"),
            "destination_airport",
            "left",
        )
        .withColumn("great_circle_miles", great_circle_miles("here", "there"))
        .groupBy(*ROUTE, "great_circle_miles")
        .agg(
            *sums("total_flights"),
            expr(f"sum({implausible_sql}) AS implausible_flights"),
        )
    )
