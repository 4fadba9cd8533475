"""Detect disruptions, such as storms, that span neighbouring airports and consecutive days."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, struct

from flightlake.functions.geography import (
    EARTH_RADIUS_MILES,
    get_airport_coordinates,
    great_circle_miles,
)
from flightlake.functions.measures import sums
from flightlake.operators.components import connected_components
from flightlake.reports.airports import bad_days
from flightlake.sources.scratch import store

NEIGHBOUR_MILES = 250

# Converts latitude and longitude to Cartesian coordinates on the unit sphere.
_CARTESIAN_COORDINATES = {
    "x": "cos(position.lat) * cos(position.lon)",
    "y": "cos(position.lat) * sin(position.lon)",
    "z": "sin(position.lat)",
}


def detect_regional_events(
    flights: DataFrame, airports: DataFrame, neighbour_miles: float = NEIGHBOUR_MILES
) -> DataFrame:
    """Return one row per connected component of `bad_days`, with its extent and flight counts.

    Disrupted airport-days on the same or consecutive dates are connected if they share an airport
    or are at most `neighbour_miles` apart. Flights are aggregated to airport-days first, so hubs
    do not cause data skew.
    """
    node = struct("flight_date", "origin_airport").alias("node")
    disrupted_days = store(bad_days(flights).select("*", node), "bad-days").rows
    same_airport_candidates = disrupted_days.selectExpr(
        "node AS a",
        "origin_airport",
        "explode(array(flight_date, flight_date + 1)) AS flight_date",
    )
    neighbour_candidates = same_airport_candidates.join(
        _find_neighbours(airports, neighbour_miles), "origin_airport"
    )
    edges = (
        same_airport_candidates.union(
            neighbour_candidates.select("a", "neighbour", "flight_date")
        )
        .join(disrupted_days, ["origin_airport", "flight_date"])
        .selectExpr("a", "node AS b")
    )
    return (
        disrupted_days.join(connected_components(edges), "node", "left")
        .groupBy(coalesce("leader", "node").alias("event"))
        .agg(
            F.expr("min(flight_date) AS first_date"),
            F.expr("min(node).origin_airport AS first_airport"),
            F.expr("max(flight_date) AS last_date"),
            F.expr("count(DISTINCT origin_airport) AS airport_count"),
            F.expr("count(*) AS airport_days"),
            *sums("total_flights", "disrupted_flights"),
        )
        .drop("event")
    )


def _find_neighbours(airports: DataFrame, radius_miles: float) -> DataFrame:
    """Pair each `origin_airport` with every other airport (`neighbour`) within `radius_miles`.

    The spatial join buckets airports into a 3D grid with that cell size and compares only the same
    or adjacent cells. Unlike a latitude/longitude grid, it needs no antimeridian or pole handling.
    """
    scale = EARTH_RADIUS_MILES / radius_miles
    cell_exprs = (
        f"floor({expr} * {scale}) AS {axis}"
        for axis, expr in _CARTESIAN_COORDINATES.items()
    )
    adjacent_cells = airport_cells = get_airport_coordinates(airports).selectExpr(
        "*", *cell_exprs
    )
    for axis in _CARTESIAN_COORDINATES:
        adjacent_cells = adjacent_cells.withColumn(
            axis, F.expr(f"explode(sequence({axis} - 1, {axis} + 1))")
        )
    return (
        adjacent_cells.toDF("origin_airport", "here", *_CARTESIAN_COORDINATES)
        .join(
            airport_cells.toDF("neighbour", "there", *_CARTESIAN_COORDINATES),
            list(_CARTESIAN_COORDINATES),
        )
        .filter("origin_airport <> neighbour")
        .filter(great_circle_miles("here", "there") <= radius_miles)
        .select("origin_airport", "neighbour")
    )
