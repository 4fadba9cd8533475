"""Entry points that run each schedule analysis on the flights in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from flightlake.schedule import (
    congestion,
    connections,
    rebooking,
    rotations,
    utilization,
)
from flightlake.sources.parquet import read_flights


def aircraft_turnarounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ground times per airport and count late arrivals followed by a late departure."""
    return rotations.aircraft_turnarounds(read_flights(spark, data_dir))


def delay_propagation_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace delays propagated across each aircraft's legs back to the originating flight."""
    return rotations.delay_propagation_chains(read_flights(spark, data_dir))


def departure_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute departure delay and taxi time by number of departures scheduled at a similar time."""
    return congestion.compute_departure_congestion(read_flights(spark, data_dir))


def next_flight_after_cancellation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the wait from each cancelled flight to the next completed flight on its route."""
    return rebooking.find_next_flight_after_cancellation(read_flights(spark, data_dir))


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scheduled and missed same-airline connections at each airport."""
    return connections.count_missed_connections(read_flights(spark, data_dir))


def fleet_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airline's monthly fleet size, and legs and block hours per aircraft day."""
    return utilization.fleet_utilization(read_flights(spark, data_dir))
