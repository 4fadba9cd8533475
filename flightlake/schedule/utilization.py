"""Fleet utilization per airline, which determines how much slack is left to absorb delays."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flightlake.functions.status import is_flown
from flightlake.operators.cleaning import filter_dated_flights
from flightlake.schema import FLIGHT_KEY


def fleet_utilization(flights: DataFrame) -> DataFrame:
    """Compute each airline's monthly fleet size, and legs and block hours per active aircraft day.

    Records with the same flight key, tail number and scheduled departure are deduplicated into
    one leg, keeping the maximum elapsed (gate-to-gate) time.
    """
    monthly_aircraft_usage = (
        filter_dated_flights(
            flights.filter(is_flown()).filter("elapsed_time > 0"),
            "airline",
            "tail_number",
        )
        .groupBy(*FLIGHT_KEY, "flight_date", "tail_number", "scheduled_departure")
        .agg(expr("max(elapsed_time) AS elapsed_time"))
        .groupBy(
            "airline", expr("trunc(flight_date, 'month') AS month_start"), "tail_number"
        )
        .agg(
            expr("bit_count(bit_or(shiftleft(1L, day))) AS active_days"),
            expr("count(*) AS legs"),
            expr("sum(elapsed_time) AS minutes"),
        )
    )
    return monthly_aircraft_usage.groupBy("airline", "month_start").agg(
        expr("count(*) AS aircraft"),
        expr("sum(active_days) AS aircraft_days"),
        expr("sum(legs) / sum(active_days) AS legs_per_day"),
        expr("sum(minutes) / 60 / sum(active_days) AS block_hours_per_day"),
    )
