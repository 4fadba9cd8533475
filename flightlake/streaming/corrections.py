"""Streaming jobs that handle late, out-of-order and duplicate records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.streaming import DataStreamWriter

from flightlake.changes.daily_table import DAY_COLUMNS, DailySummaryTable
from flightlake.changes.flight_table import FlightTable
from flightlake.functions.periods import flight_date_key
from flightlake.operators.screening import prefilter_by_keys
from flightlake.settings import limit_task_size
from flightlake.sources.scratch import cached
from flightlake.streaming.job import StreamJob, is_batch_committed
from flightlake.streaming.memory import RowStateStore

_DIGEST_BUCKETS = 16
_SUMMARY_INPUT_COLUMNS = (*DAY_COLUMNS, "cancelled", "departure_delay")


class UpdateStream(StreamJob):
    """Merges each micro-batch of the change feed into the existing `FlightTable` at `path`."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.table = FlightTable(spark, path)

    def writer(self, source_df: DataFrame) -> DataStreamWriter:
        return source_df.writeStream.foreachBatch(self.process)

    def process(self, updates_df: DataFrame, batch: int) -> None:
        """Merge a micro-batch, skipping it if it was already committed before a restart."""
        if not is_batch_committed(self.table.versions, batch):
            self.table.merge(updates_df, f"{self.path}/set_aside", batch)

    def read(self) -> DataFrame:
        return self.table.read()


class DailySummaryStream(StreamJob):
    """Maintains the daily summary, deduplicating rows however far apart they arrive.

    The state store holds each row's SHA-256 digest, partitioned by day and sorted by bucket. A
    micro-batch reads only its own day partitions and skips the Parquet pages of buckets it has no
    rows in.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.summary = DailySummaryTable(spark, f"{path}/summary")
        self.seen = RowStateStore(spark, f"{path}/seen", "bucket bigint, digest binary")

    def writer(self, source_df: DataFrame) -> DataStreamWriter:
        return source_df.writeStream.foreachBatch(self.process)

    def process(self, flights_df: DataFrame, batch: int) -> None:
        """Add a micro-batch's new rows to the summary in one commit, then store their digests.

        A batch replayed after that commit only updates the state store.
        """
        already_committed = is_batch_committed(self.summary.versions, batch)
        hashed_df = flights_df.selectExpr(
            "unhex(sha2(to_json(struct(*)), 256)) AS digest", *_SUMMARY_INPUT_COLUMNS
        )
        # Bucket IDs have the format YYYYMMDDbb, where bb is the hash bucket.
        bucket_col = flight_date_key().cast("bigint") * 100 + pmod(
            F.hash("digest"), _DIGEST_BUCKETS
        )
        with cached(hashed_df.withColumn("bucket", bucket_col)) as batch_df:
            bucket_counts = dict(batch_df.groupBy("bucket").count().collect())
            state_df = self.seen.before(
                batch, {bucket_id // 100 for bucket_id in bucket_counts}
            )
            state_df = state_df.filter(
                f"bucket IN ({', '.join(map(str, bucket_counts)) or 'NULL'})"
            )
            task_size_limit = limit_task_size(
                flights_df.sparkSession, 2 * sum(bucket_counts.values())
            )
            with task_size_limit, cached(
                _filter_unseen_rows(batch_df, state_df)
            ) as new_df:
                if not already_committed:
                    self.summary.add(
                        new_df,
                        {bucket_id // 10_000 for bucket_id in bucket_counts},
                        batch,
                    )
                digests_df = new_df.selectExpr(
                    "bucket", "digest", "bucket DIV 100 AS day"
                )
                self.seen.add(digests_df, batch, sort_by=["bucket"])

    def read(self) -> DataFrame:
        return self.summary.read()


def _filter_unseen_rows(batch_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Return one row for each digest in `batch_df` that is not in `state_df`.

    A single shuffle removes duplicates both within and across batches. The state is prefiltered so
    that only digests that may occur in the batch are shuffled.
    """
    candidates_df, _ = prefilter_by_keys(
        state_df.select("digest"), batch_df, ["digest"]
    )
    union_df = batch_df.unionByName(
        candidates_df.withColumn("seen", lit(True)), allowMissingColumns=True
    )
    agg_exprs = (
        F.max(name).alias(name) for name in ("seen", "bucket", *_SUMMARY_INPUT_COLUMNS)
    )
    return (
        union_df.groupBy("digest").agg(*agg_exprs).filter("seen IS NULL").drop("seen")
    )
