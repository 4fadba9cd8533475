"""Parquet I/O and CSV ingestion queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from flightlake.sources.deliveries import (
    Deliveries,
    infer_schemas,
    load_permissive,
    load_or_quarantine,
)
from flightlake.sources.parquet import (
    input_path,
    publish,
    read_flight_lines,
    read_flights,
    read_parquet,
)
from flightlake.sources.scratch import make_scratch_path


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the flights table, inferring the schema from its Parquet files."""
    return read_parquet(spark, input_path(data_dir, "flights"))


def parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the flights table and read it back."""
    return publish(read_flights(spark, data_dir), make_scratch_path(spark, "flights"))


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each delivered file to expose schema drift."""
    return infer_schemas(Deliveries(read_flight_lines(spark, data_dir)))


def csv_lenient_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all delivered records into one typed Parquet table, with nulls for malformed values."""
    records_df = load_permissive(Deliveries(read_flight_lines(spark, data_dir)))
    return publish(records_df, make_scratch_path(spark, "delivered-flights"))


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the deliveries and return the quarantined lines with their rejection reasons."""
    output_dir = make_scratch_path(spark, "validated-deliveries")
    deliveries = Deliveries(read_flight_lines(spark, data_dir))
    load_or_quarantine(deliveries, f"{output_dir}/accepted", f"{output_dir}/quarantine")
    return read_parquet(spark, f"{output_dir}/quarantine")
