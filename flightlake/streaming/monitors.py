"""Streaming aggregations of departures and cancellations by airport and scheduled time."""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from flightlake.functions.dates import epoch_minutes_to_timestamp
from flightlake.functions.measures import (
    merge_partial_means,
    partial_mean_aggs,
    sums,
    total_cancelled,
    total_flights,
)
from flightlake.functions.periods import epoch_minutes_to_days
from flightlake.functions.status import is_cancelled
from flightlake.operators.cleaning import filter_timed_flights
from flightlake.sources.scratch import cached
from flightlake.sources.versioned import VersionedTable
from flightlake.streaming.job import StreamJob, is_batch_committed

WINDOW_HOURS = 3
WAVE_GAP_MINUTES = 180


class _SlotStream(StreamJob):
    """Maintains one aggregate row per airport and `slot`, a time bucket keyed by its start minute.

    Each micro-batch is pre-aggregated before any shuffle, then merged into the day partitions it
    touches.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.slots = VersionedTable(spark, path, epoch_minutes_to_days("slot"))

    @abstractmethod
    def _totals(self, flights_df: DataFrame) -> DataFrame:
        """Aggregate flights by `origin_airport` and `slot`."""

    @abstractmethod
    def _combined(self) -> list[Column]:
        """Return the expressions that merge partial aggregates for the same airport and slot."""

    def writer(self, source_df: DataFrame) -> DataStreamWriter:
        return source_df.writeStream.foreachBatch(self.process)

    def process(self, flights_df: DataFrame, batch: int) -> None:
        """Merge a micro-batch, skipping it if it was already committed before a restart."""
        if is_batch_committed(self.slots, batch):
            return
        with cached(self._totals(flights_df)) as batch_totals_df:
            affected_days = self.slots.periods_of(batch_totals_df)
            union_df = self.slots.read_like(batch_totals_df, affected_days).unionByName(
                batch_totals_df
            )
            totals_df = union_df.groupBy("origin_airport", "slot").agg(
                *self._combined()
            )
            self.slots.replace(affected_days, totals_df, batch)


def _slot_start(slot_minutes: int) -> Column:
    return expr(f"minute - pmod(minute, {slot_minutes}) AS slot")


class DelayWindowStream(_SlotStream):
    """Computes departures, cancellations and mean delay per airport over sliding windows.

    Windows slide by one hour. Only hourly aggregates are stored, and each window is computed on
    read by summing its three hours.
    """

    def _totals(self, flights_df: DataFrame) -> DataFrame:
        by_hour = filter_timed_flights(flights_df, "origin_airport").groupBy(
            "origin_airport", _slot_start(60)
        )
        return by_hour.agg(
            total_flights(), total_cancelled(), *partial_mean_aggs("departure_delay")
        )

    def _combined(self) -> list[Column]:
        delay_columns = ("departure_delay_sum", "departure_delay_count")
        return sums("total_flights", "total_cancelled", *delay_columns)

    def read(self) -> DataFrame:
        window_starts = expr(
            f"explode(sequence(slot - {60 * (WINDOW_HOURS - 1)}, slot, 60))"
        )
        return (
            self.slots.read()
            .withColumn("start", window_starts)
            .groupBy(
                "origin_airport",
                epoch_minutes_to_timestamp("start").alias("window_start"),
            )
            .agg(
                *sums("total_flights", "total_cancelled"),
                merge_partial_means("departure_delay"),
            )
        )


class CancellationWaveStream(_SlotStream):
    """Sessionizes each airport's cancellations into waves with no gap above `WAVE_GAP_MINUTES`.

    The slot length equals the session gap, so all cancellations in a slot belong to one wave and
    only their count and first and last times are stored. Slots are merged into waves on read, and
    even a hub has at most eight slots per day. A late-arriving record that bridges two waves
    therefore updates only one row.
    """

    def _totals(self, flights_df: DataFrame) -> DataFrame:
        cancellations_df = filter_timed_flights(
            flights_df.filter(is_cancelled()), "origin_airport"
        ).selectExpr(
            "*", "minute AS first", "minute AS last", "1L AS cancelled_flights"
        )
        by_slot = cancellations_df.groupBy(
            "origin_airport", _slot_start(WAVE_GAP_MINUTES)
        )
        return by_slot.agg(*self._combined())

    def _combined(self) -> list[Column]:
        time_bounds = F.min("first").alias("first"), F.max("last").alias("last")
        return [*time_bounds, *sums("cancelled_flights")]

    def read(self) -> DataFrame:
        window_sql = "OVER (PARTITION BY origin_airport ORDER BY slot)"
        return (
            self.slots.read()
            .selectExpr(
                "*", f"first - lag(last) {window_sql} > {WAVE_GAP_MINUTES} AS is_new"
            )
            .selectExpr("*", f"count_if(is_new) {window_sql} AS wave")
            .groupBy("origin_airport", "wave")
            .agg(*self._combined())
            .select(
                "origin_airport",
                epoch_minutes_to_timestamp("first").alias("wave_start"),
                epoch_minutes_to_timestamp("last").alias("wave_end"),
                "cancelled_flights",
            )
        )
