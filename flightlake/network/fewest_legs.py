"""All-pairs shortest paths, measured in legs, within each airline's own route network."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from flightlake.network.links import filter_network_flights
from flightlake.schema import ROUTE
from flightlake.sources.scratch import Stored, store

_TRIP_KEY = ("airline", *ROUTE)


def compute_fewest_legs(flights: DataFrame) -> DataFrame:
    """Return the minimum `legs` for each airline and pair of distinct airports it connects.

    Runs a breadth-first search from all airports at once. Early iterations add one leg at a time,
    which is cheapest while hubs keep the frontier large. Later ones append increasingly long known
    trips, so the number of iterations is logarithmic in the length of the longest trip.
    """
    direct_routes = (
        filter_network_flights(flights)
        .filter("airline IS NOT NULL")
        .select(*_TRIP_KEY)
        .distinct()
    )
    levels = [_materialize_trips(direct_routes.withColumn("legs", lit(1)))]
    depth = 1
    while levels[-1].metrics["longest"] == depth:
        extension_levels = levels[: max(1, len(levels) - 2)]
        frontier = levels[-1].rows.filter(f"legs = {depth}")
        extended_trips = _extend_trips(
            frontier, reduce(Stored.union, extension_levels).lookup
        )
        shortest_trips = (
            extended_trips.unionByName(reduce(Stored.union, levels).rows)
            .groupBy(*_TRIP_KEY)
            .agg(expr("min(legs) AS legs"))
        )
        levels.append(_materialize_trips(shortest_trips.filter(f"legs > {depth}")))
        depth += extension_levels[-1].metrics["longest"]
    return reduce(Stored.union, levels).rows


def _materialize_trips(trips: DataFrame) -> Stored:
    return store(trips, "trips", longest="max(legs)")


def _extend_trips(trips: DataFrame, onward_trips: DataFrame) -> DataFrame:
    inbound = trips.selectExpr(
        "airline", "origin_airport", "destination_airport AS via", "legs"
    )
    outbound = onward_trips.selectExpr(
        "airline", "origin_airport AS via", "destination_airport", "legs AS more_legs"
    )
    return (
        inbound.join(outbound, ["airline", "via"])
        .filter("origin_airport <> destination_airport")
        .selectExpr(*_TRIP_KEY, "legs + more_legs AS legs")
    )
