"""Passenger wait times for the next flight after a cancellation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, desc, expr

from flightlake.functions.dates import epoch_minutes_to_timestamp
from flightlake.functions.status import is_cancelled, is_flown
from flightlake.operators.cleaning import filter_timed_flights
from flightlake.operators.time_blocks import in_time_blocks
from flightlake.schema import ROUTE

MAX_WAIT_MINUTES = 48 * 60

# Time block width as a multiple of the maximum wait. Wide blocks keep the overlap relatively small.
_WAITS_PER_BLOCK = 16


def find_next_flight_after_cancellation(
    flights: DataFrame, max_wait_minutes: int = MAX_WAIT_MINUTES
) -> DataFrame:
    """Return each cancelled flight with the scheduled wait for its route's next completed flight.

    The wait is computed over each route's distinct departure minutes, and is null if no such
    flight is scheduled within `max_wait_minutes`.
    """
    timed_flights = filter_timed_flights(flights, *ROUTE)
    departure_slots = timed_flights.groupBy(*ROUTE, "minute").agg(
        bool_or(is_flown()).alias("any_flown"),
        bool_or(is_cancelled()).alias("any_cancelled"),
    )
    # Descending order turns the lookahead into a running minimum, which needs only one pass.
    lookahead_window = (
        Window.partitionBy(*ROUTE, "block")
        .orderBy(desc("minute"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    wait_times = (
        in_time_blocks(
            departure_slots,
            width=_WAITS_PER_BLOCK * max_wait_minutes,
            ahead=max_wait_minutes,
        )
        .withColumn(
            "next_flown",
            F.min(expr("if(any_flown, minute, NULL)")).over(lookahead_window),
        )
        .filter(
            f"at_home AND any_cancelled AND next_flown - minute <= {max_wait_minutes:d}"
        )
        .selectExpr(*ROUTE, "minute", "int(next_flown - minute) AS wait_minutes")
    )
    return (
        timed_flights.filter(is_cancelled())
        .join(wait_times, [*ROUTE, "minute"], "left")
        .select(
            "airline",
            "flight_number",
            *ROUTE,
            epoch_minutes_to_timestamp("minute").alias("planned_departure"),
            "wait_minutes",
        )
    )
