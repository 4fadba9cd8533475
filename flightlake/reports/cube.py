"""OLAP cube of Gold metrics by airline, origin and month, for SQL analysts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flightlake.functions.dates import month_start
from flightlake.functions.measures import (
    merge_partial_means,
    partial_mean_aggs,
    sums,
    total_cancelled,
    total_delayed_flights,
    total_flights,
)
from flightlake.sources.parquet import publish

DIMENSIONS = ("airline", "origin_airport", "month_start")

_MEASURES = ("total_flights", "total_cancelled", "total_delayed_flights")


def punctuality_cube(flights: DataFrame) -> DataFrame:
    """Compute all eight grouping sets from flights pre-aggregated at the finest grain.

    `rolled_up` is the grouping ID bitmask: 4 if airline is rolled up, 2 for origin and 1 for
    month. It distinguishes a subtotal from a group whose dimension value is null.
    """
    base_aggregates = flights.groupBy(
        "airline", "origin_airport", month_start().alias("month_start")
    ).agg(
        total_flights(),
        total_cancelled(),
        total_delayed_flights(),
        *partial_mean_aggs("arrival_delay")
    )
    cube = base_aggregates.cube(*DIMENSIONS).agg(
        expr("int(grouping_id()) AS rolled_up"),
        *sums(*_MEASURES),
        merge_partial_means("arrival_delay")
    )
    return cube.select("rolled_up", *DIMENSIONS, *_MEASURES, "avg_arrival_delay")


def publish_cube(
    flights: DataFrame, path: str, view_name: str = "punctuality_cube"
) -> DataFrame:
    """Overwrite the cube at `path` and register it as the temporary view `view_name`."""
    cube = publish(punctuality_cube(flights), path, mode="overwrite")
    cube.createOrReplaceTempView(view_name)
    return cube
