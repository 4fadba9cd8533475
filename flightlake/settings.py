"""Spark configuration tuning scoped to a single step of a job."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

# This many full flight rows take about 100 MB in a sort or a hash table.
ROWS_PER_TASK = 250_000

# An input split under `limit_task_size` takes about 240 MB in memory, which is at most three
# times `ROWS_PER_TASK` rows.
_ROWS_PER_SPLIT = 3 * ROWS_PER_TASK


@contextmanager
def preferring(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily apply `settings` as defaults, skipping keys already set on the session.

    The settings are visible to other threads using the session, so they must not affect results.
    """
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def compute_task_count(row_count: int) -> int:
    """Return a task count that gives each task at most `ROWS_PER_TASK` rows, assuming no skew."""
    return row_count // ROWS_PER_TASK + 1


def limit_task_size(
    spark: SparkSession, row_count: int = 0
) -> AbstractContextManager[None]:
    """Temporarily size tasks to shuffle and sort up to `row_count` rows without spilling.

    Flight data is 15 times larger in memory than in Parquet, so Spark's default splits are too big.
    """
    settings: dict[str, str | int] = {
        "spark.sql.files.maxPartitionBytes": "16m",
        "spark.sql.files.openCostInBytes": "512k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    }
    task_count = compute_task_count(row_count)
    if task_count > int(spark.conf.get("spark.sql.shuffle.partitions")):
        settings["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] = (
            task_count
        )
    return preferring(spark, settings)


def estimate_row_count(flights: DataFrame) -> int:
    """Return a high row count estimate for `limit_task_size` from file sizes, without a scan."""
    with limit_task_size(flights.sparkSession):
        # A DataFrame keeps the splits from its first plan, so create a new one to force replanning.
        return flights.select("*").rdd.getNumPartitions() * _ROWS_PER_SPLIT
