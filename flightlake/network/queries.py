"""Network analysis queries over the flights in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from flightlake.network import communities, components, fewest_legs, hub_rank, journeys
from flightlake.network.regional_events import detect_regional_events
from flightlake.sources.parquet import read_airports, read_flights


def airport_hub_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score airports by PageRank over the flown route network."""
    return hub_rank.compute_hub_rank(read_flights(spark, data_dir))


def airline_fewest_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum number of legs between each pair of airports an airline connects."""
    return fewest_legs.compute_fewest_legs(read_flights(spark, data_dir))


def daily_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of each day's flown route network."""
    return components.find_daily_components(read_flights(spark, data_dir))


def earliest_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's earliest arrival at every airport reachable from the busiest origin."""
    return journeys.compute_earliest_arrivals(read_flights(spark, data_dir))


def airport_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of airports that exchange most of their traffic with each other."""
    return communities.detect_communities(read_flights(spark, data_dir))


def regional_disruption_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect disruption events spanning neighbouring airports and consecutive days."""
    return detect_regional_events(
        read_flights(spark, data_dir), read_airports(spark, data_dir)
    )
