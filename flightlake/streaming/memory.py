"""An append-only Parquet state store for rows that a stream has already processed."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from flightlake.sources import files
from flightlake.sources.parquet import read_partitions, write_partitions


@dataclass(frozen=True)
class RowStateStore:
    """A set of rows with the given `schema`, partitioned by an integer day.

    Each row is tagged with the ID of the batch that added it, and a batch reads only rows from
    earlier batches. A batch replayed after a failure therefore identifies the same rows as new,
    so no commit protocol is needed.
    """

    spark: SparkSession
    path: str
    schema: str

    def before(self, batch_id: int, days: Collection[int]) -> DataFrame:
        """Read rows added to `days` by earlier batches. No other partition is listed or read."""
        partition_paths = (f"{self.path}/day={day}" for day in sorted(days))
        existing_paths = [
            path for path in partition_paths if files.exists(self.spark, path)
        ]
        state_df = read_partitions(
            self.spark, existing_paths, f"{self.schema}, batch bigint"
        )
        previous_df = state_df.filter(col("batch") < batch_id).drop("batch")
        # limit(0) tells the optimizer the state is empty, so it skips scanning the batch to
        # prefilter it.
        return previous_df if existing_paths else previous_df.limit(0)

    def add(self, df: DataFrame, batch_id: int, *, sort_by: Sequence[str] = ()) -> None:
        """Append `df`, which must include a `day` column. Adding the same rows twice is safe.

        Call this last in a batch, as the write invalidates any cached data derived from `before`.
        """
        tagged_df = df.withColumn("batch", lit(batch_id).cast("bigint"))
        write_partitions(tagged_df, self.path, "day", sort_by=sort_by)
