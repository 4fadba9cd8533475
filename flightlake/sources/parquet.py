"""Parquet I/O helpers and readers for the five input tables in a data directory."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from flightlake.schema import (
    AIRLINE_TYPES,
    AIRPORT_TYPES,
    FLIGHT_TYPES,
    LINE_TYPES,
    UPDATE_TYPES,
    to_ddl,
)
from flightlake.settings import preferring

_MIN_PARTITION_SIZE_CONF = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_MAX_FILE_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a Parquet table. Passing `schema` avoids a schema inference job."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def write_parquet(
    rows: DataFrame, path: str, *, mode: str = "error", partition_by: Sequence[str] = ()
) -> None:
    """Write a Parquet table with the given save mode. By default, fail if `path` exists."""
    rows.write.parquet(path, mode=mode, partitionBy=list(partition_by) or None)


def write_partitions(
    rows: DataFrame,
    path: str,
    column: str,
    *,
    sort_by: Sequence[str] = (),
    shuffle: bool = True,
) -> None:
    """Append rows to a table partitioned by `column`.

    Small partitions get one file and large ones get several. Opening a file costs more than
    writing a few rows to it, so even a small write uses all cores. If the rows are already
    clustered by `column`, pass `shuffle=False` to skip both the shuffle and the sort.
    """
    spark_conf = {_MIN_PARTITION_SIZE_CONF: 1}
    if shuffle:
        rows = rows.hint("rebalance", column).sortWithinPartitions(column, *sort_by)
    else:
        # One writer for each file that fits in an input split under `limit_task_size`. Above this
        # limit, Spark falls back to sorting the remaining rows.
        spark_conf[_MAX_FILE_WRITERS_CONF] = 32
    with preferring(rows.sparkSession, spark_conf):
        write_parquet(rows, path, mode="append", partition_by=[column])


def read_partitions(
    spark: SparkSession, paths: Sequence[str], schema: StructType | str
) -> DataFrame:
    """Read partition directories, listing files with one task per core instead of one per path."""
    with preferring(
        spark, {_LISTING_PARALLELISM_CONF: spark.sparkContext.defaultParallelism}
    ):
        return spark.read.schema(schema).parquet(*paths)


def write_counted(rows: DataFrame, path: str, *, mode: str = "error") -> int:
    """Write a table and return its row count, observed during the write."""
    observation = Observation()
    write_parquet(
        rows.observe(observation, expr("count(*) AS row_count")), path, mode=mode
    )
    return observation.get["row_count"]


def publish(rows: DataFrame, path: str, *, mode: str = "error") -> DataFrame:
    """Write a table and return a DataFrame that reads it back."""
    write_parquet(rows, path, mode=mode)
    return read_parquet(rows.sparkSession, path, rows.schema)


def input_path(data_dir: str, table: str) -> str:
    """Return the path of an input table in `data_dir`."""
    return f"{data_dir}/{table}.parquet"


def _read_input(
    spark: SparkSession, data_dir: str, table: str, column_types: Mapping[str, str]
) -> DataFrame:
    return read_parquet(spark, input_path(data_dir, table), to_ddl(column_types))


def read_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the flights table, with one row per reported flight leg."""
    return _read_input(spark, data_dir, "flights", FLIGHT_TYPES)


def read_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the airline lookup table."""
    return _read_input(spark, data_dir, "airlines", AIRLINE_TYPES)


def read_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the airport lookup table."""
    return _read_input(spark, data_dir, "airports", AIRPORT_TYPES)


def read_flight_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw CSV deliveries, with one row per line."""
    return _read_input(spark, data_dir, "flight_lines", LINE_TYPES)


def read_flight_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the change feed of corrections, late-arriving records and deletes."""
    return _read_input(spark, data_dir, "flight_updates", UPDATE_TYPES)
