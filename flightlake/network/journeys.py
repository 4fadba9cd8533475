"""Earliest possible arrival time at each airport per day, based on actual delays."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, lit

from flightlake.functions.dates import hhmm_to_minutes
from flightlake.network.links import filter_network_flights
from flightlake.operators.cleaning import filter_dated_flights
from flightlake.schedule.connections import TRANSFER_MINUTES
from flightlake.sources.scratch import Stored, store


def find_busiest_origin(flights: DataFrame) -> str | None:
    """Return the origin with the most rows (lowest code on a tie), or None if there is none."""
    counts = (
        flights.filter("origin_airport IS NOT NULL").groupBy("origin_airport").count()
    )
    busiest = counts.orderBy(desc("count"), "origin_airport").first()
    return busiest["origin_airport"] if busiest else None


def compute_earliest_arrivals(
    flights: DataFrame, start: str | None = None
) -> DataFrame:
    """Return the earliest `arrival_minute` from `start` for each day and airport.

    `start` defaults to the busiest origin. A journey can use any number of that day's flights,
    subject to the minimum transfer time. Each iteration adds one leg from the airports whose
    arrival time improved in the previous iteration.
    """
    start_airport = lit(find_busiest_origin(flights) if start is None else start).cast(
        "string"
    )
    legs = store(
        _aggregate_legs(flights).filter(col("airport_code") != start_airport), "legs"
    ).rows
    direct_legs = legs.filter(col("origin_airport") == start_airport)
    earliest = _materialize_earliest_arrivals(
        direct_legs.selectExpr("*", "bigint(NULL) AS known_minute")
    )
    while earliest.metrics["improved"]:
        transfers = earliest.lookup.filter("improved").selectExpr(
            "flight_date",
            "airport_code AS origin_airport",
            f"arrival_minute + {TRANSFER_MINUTES} AS ready",
        )
        onward_legs = legs.join(transfers, ["flight_date", "origin_airport"]).filter(
            "leaves >= ready"
        )
        previous = earliest.rows.selectExpr("*", "arrival_minute AS known_minute")
        earliest = _materialize_earliest_arrivals(
            previous.unionByName(onward_legs, allowMissingColumns=True)
        )
    return earliest.rows.drop("improved")


def _aggregate_legs(flights: DataFrame) -> DataFrame:
    """Return the earliest arrival per day, route and departure time, in minutes after midnight."""
    return (
        filter_dated_flights(filter_network_flights(flights))
        .withColumn("clock", hhmm_to_minutes("scheduled_departure"))
        .selectExpr(
            "flight_date",
            "origin_airport",
            "destination_airport AS airport_code",
            "clock + departure_delay AS leaves",
            "clock + scheduled_time + arrival_delay AS lands",
        )
        .filter("lands > leaves")
        .groupBy("flight_date", "origin_airport", "airport_code", "leaves")
        .agg(expr("min(lands) AS arrival_minute"))
    )


def _materialize_earliest_arrivals(arrivals: DataFrame) -> Stored:
    earliest = arrivals.groupBy("flight_date", "airport_code").agg(
        expr("min(arrival_minute) AS arrival_minute"),
        expr("min(arrival_minute) IS DISTINCT FROM min(known_minute) AS improved"),
    )
    return store(earliest, "arrivals", improved="any(improved)")
