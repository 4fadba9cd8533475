"""Entry points that run the layer jobs and audits on a temporary lake built from `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from flightlake.plans import audits
from flightlake.plans.bronze import RawSource
from flightlake.plans.gold import read_gold
from flightlake.plans.lake import FLIGHTS_ENRICHED, Lake
from flightlake.plans.refresh import refresh
from flightlake.sources import parquet
from flightlake.sources.scratch import make_scratch_path


def _build_temp_lake(spark: SparkSession, data_dir: str, until: str) -> Lake:
    lake = Lake(spark, make_scratch_path(spark, "lake"))
    refresh(lake, RawSource(data_dir, "parquet"), until=until)
    return lake


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the Silver table of typed, classified and enriched January flights."""
    return _build_temp_lake(spark, data_dir, "silver").read(FLIGHTS_ENRICHED)


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both Gold tables and return their union."""
    return read_gold(_build_temp_lake(spark, data_dir, "gold"))


def silver_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the schema and row count of the persisted Silver table."""
    return audits.silver_check(_build_temp_lake(spark, data_dir, "silver"))


def gold_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each persisted Gold table is readable, with its row count and schema."""
    return audits.gold_check(_build_temp_lake(spark, data_dir, "gold"))


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each lake table to detect flights dropped or duplicated between layers."""
    return audits.layer_row_counts(_build_temp_lake(spark, data_dir, "gold"))


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each input table."""
    return audits.count_table_rows(
        {
            "flights": parquet.read_flights(spark, data_dir),
            "airlines": parquet.read_airlines(spark, data_dir),
            "airports": parquet.read_airports(spark, data_dir),
            "flight_lines": parquet.read_flight_lines(spark, data_dir),
            "flight_updates": parquet.read_flight_updates(spark, data_dir),
        }
    )
