"""Aircraft turnarounds and delay propagation across consecutive legs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flightlake.functions.dates import epoch_minutes_to_timestamp
from flightlake.functions.status import DELAY_THRESHOLD_MINUTES, is_flown
from flightlake.operators.cleaning import filter_timed_flights
from flightlake.operators.sequences import with_sequence_columns
from flightlake.schema import ROUTE
from flightlake.sources.scratch import store

# A longer scheduled ground time is treated as parking rather than a turnaround.
MAX_GROUND_MINUTES = 240

_LEG_COLUMNS = (*ROUTE, "scheduled_time", "departure_delay", "arrival_delay")
_IS_INBOUND_LATE = f"previous_arrival_delay > {DELAY_THRESHOLD_MINUTES}"
_IS_DELAY_PROPAGATED = (
    f"{_IS_INBOUND_LATE} AND departure_delay > {DELAY_THRESHOLD_MINUTES}"
)


def find_turnarounds(flights: DataFrame) -> DataFrame:
    """Find flown legs that depart from the destination of the aircraft's previous leg.

    The scheduled ground time must be between 0 and `MAX_GROUND_MINUTES`. The inbound leg's values
    are in `previous_<column>`, and `position` is the sequence number among all distinct legs of
    the aircraft.
    """
    legs = filter_timed_flights(
        flights.filter(is_flown()), "tail_number", *_LEG_COLUMNS
    )
    sequenced_legs = with_sequence_columns(
        legs.select("tail_number", "minute", *_LEG_COLUMNS),
        ["tail_number"],
        ["minute", *_LEG_COLUMNS],
        previous=["minute", *ROUTE, "scheduled_time", "arrival_delay"],
    )
    return sequenced_legs.selectExpr(
        "*", "minute - previous_minute - previous_scheduled_time AS planned_ground"
    ).filter(
        f"""origin_airport = previous_destination_airport
            AND planned_ground BETWEEN 0 AND {MAX_GROUND_MINUTES}"""
    )


def aircraft_turnarounds(flights: DataFrame) -> DataFrame:
    """Compute ground times per airport and count late arrivals followed by a late departure."""
    return (
        find_turnarounds(flights)
        .groupBy(expr("origin_airport AS airport_code"))
        .agg(
            expr("count(*) AS turns"),
            expr("avg(planned_ground) AS avg_planned_ground"),
            expr(
                "avg(planned_ground + departure_delay - previous_arrival_delay)"
                " AS avg_actual_ground"
            ),
            expr(f"count_if({_IS_INBOUND_LATE}) AS late_inbound"),
            expr(f"count_if({_IS_DELAY_PROPAGATED}) AS passed_on"),
        )
    )


def delay_propagation_chains(flights: DataFrame) -> DataFrame:
    """Find chains of consecutive legs that propagated a delay, with each chain's root flight."""
    propagating_turns = (
        find_turnarounds(flights)
        .filter(_IS_DELAY_PROPAGATED)
        .selectExpr(
            "tail_number",
            "position AS leg",
            "previous_minute",
            "previous_origin_airport",
            "destination_airport",
            "departure_delay",
        )
    )
    sequenced_turns = with_sequence_columns(
        store(propagating_turns, "passing-turns").rows, ["tail_number"], ["leg"]
    )
    # Gaps and islands: `leg - position` is constant within a chain of consecutive legs.
    chains = sequenced_turns.groupBy(
        "tail_number", expr("leg - position AS chain")
    ).agg(
        epoch_minutes_to_timestamp("min(previous_minute)").alias("root_departure"),
        expr("min_by(previous_origin_airport, leg) AS root_airport"),
        expr("max_by(destination_airport, leg) AS last_airport"),
        expr("int(count(*) + 1) AS legs"),
        expr("sum(departure_delay) AS knock_on_minutes"),
    )
    return chains.drop("chain")
