"""Streaming file sources. Each input file must appear atomically, through a rename or upload."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from flightlake.schema import FLIGHT_TYPES, to_ddl

_BINARY_FILE_TYPES = {
    "path": "string",
    "modificationTime": "timestamp",
    "length": "bigint",
    "content": "binary",
}


def _create_stream_reader(
    spark: SparkSession, column_types: Mapping[str, str], files_per_batch: int | None
) -> DataStreamReader:
    # By default, Spark silently skips files that are more than a week older than the newest one.
    reader = spark.readStream.schema(to_ddl(column_types)).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def watch_files(
    spark: SparkSession, input_dir: str, *, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the `path` of each file in `input_dir`, for jobs that detect the schema per file."""
    return (
        _create_stream_reader(spark, _BINARY_FILE_TYPES, files_per_batch)
        .load(input_dir, "binaryFile")
        .select("path")
    )


def watch_parquet(
    spark: SparkSession,
    input_dir: str,
    column_types: Mapping[str, str] = FLIGHT_TYPES,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream rows from the Parquet files in `input_dir`, which may be another stream's output."""
    return _create_stream_reader(spark, column_types, files_per_batch).parquet(
        input_dir
    )
