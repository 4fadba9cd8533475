"""Streaming jobs for the Bronze, Silver and Gold airline tables, sharing the batch jobs' logic."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from flightlake.operators.cleaning import DEFAULT_MONTH, filter_by_month
from flightlake.operators.enrichment import silver_flights
from flightlake.operators.kpis import airline_performance
from flightlake.schema import FLIGHT_TYPES
from flightlake.sources import files
from flightlake.sources.csv_files import read_mixed_csv
from flightlake.sources.parquet import read_parquet, write_parquet
from flightlake.sources.versioned import VersionedTable
from flightlake.streaming.job import StreamJob


class BronzeStream(StreamJob):
    """Ingests flights for `month` (all months if `None`) from CSV files listed by `watch_files`.

    Flight columns use their declared types and may appear in any order or case. Missing columns
    are null, and unknown columns pass through as strings. Each micro-batch is written to a staging
    directory, which is then atomically renamed into the Parquet table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        month: int | None = DEFAULT_MONTH,
        *,
        multiline: bool = False,
    ):
        super().__init__(spark, path)
        self.month = month
        self.multiline = multiline

    def writer(self, source_df: DataFrame) -> DataStreamWriter:
        return source_df.writeStream.foreachBatch(self.process)

    def process(self, files_df: DataFrame, batch: int) -> None:
        """Ingest a micro-batch, skipping it if it was already committed before a restart."""
        batch_path, next_batch_path = (
            f"{self.path}/batch-{batch_id:012d}" for batch_id in (batch, batch + 1)
        )
        if files.exists(self.spark, next_batch_path):
            raise RuntimeError(
                f"the table at {self.path} is ahead of its stream's checkpoint"
            )
        if files.exists(self.spark, batch_path):
            return
        paths = [row.path for row in files_df.collect()]
        flights_df = read_mixed_csv(
            self.spark, paths, FLIGHT_TYPES, multiline=self.multiline
        )
        staging_path = f"{self.path}/_drafts/{uuid.uuid4().hex}"
        write_parquet(filter_by_month(flights_df, self.month), staging_path)
        files.rename(self.spark, staging_path, batch_path)

    def read(self) -> DataFrame:
        return self.spark.read.parquet(
            self.path, recursiveFileLookup=True, mergeSchema=True
        )


class SilverStream(StreamJob):
    """Classifies and enriches incoming Bronze flights and appends them to a Parquet table."""

    def __init__(
        self, spark: SparkSession, path: str, airlines: DataFrame, airports: DataFrame
    ):
        super().__init__(spark, path)
        self.lists = (airlines, airports)

    def writer(self, source_df: DataFrame) -> DataStreamWriter:
        # Readers see only committed batches, whose files the file sink records in its metadata log.
        silver_df = silver_flights(source_df, *self.lists)
        return silver_df.writeStream.format("parquet").option("path", self.path)

    def read(self) -> DataFrame:
        return read_parquet(self.spark, self.path)


class AirlinePerformanceStream(StreamJob):
    """Overwrites the Gold airline table after each micro-batch of Bronze flights."""

    def __init__(
        self, spark: SparkSession, path: str, airlines: DataFrame, airports: DataFrame
    ):
        super().__init__(spark, path)
        self.lists = (airlines, airports)
        self.table = VersionedTable(spark, path, period=lit(0))

    def writer(self, source_df: DataFrame) -> DataStreamWriter:
        performance_df = airline_performance(silver_flights(source_df, *self.lists))
        return performance_df.writeStream.outputMode("complete").foreachBatch(
            self.table.overwrite
        )

    def read(self) -> DataFrame:
        return self.table.read()
