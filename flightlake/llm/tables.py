"""Readers for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from flightlake.sources.parquet import input_path, read_parquet


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one row per document, with `doc_id`, `text`, `source` and any additional columns."""
    return read_parquet(spark, input_path(data_dir, "documents"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the binary (0 or 1) `quality` and `toxic` labels, available for a subset of `doc_id`s."""
    return read_parquet(spark, input_path(data_dir, "labels"))


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crawled pages, with `page_id` and `url`."""
    return read_parquet(spark, input_path(data_dir, "pages"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items (`item_id`, `text`) that must be excluded from training data."""
    return read_parquet(spark, input_path(data_dir, "benchmark"))
