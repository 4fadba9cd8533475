"""Gold daily summary table, updated incrementally by day instead of fully rebuilt."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from flightlake.functions.measures import (
    merge_partial_means,
    partial_mean_aggs,
    round_metric,
    sums,
    total_cancelled,
    total_flights,
)
from flightlake.functions.periods import flight_month_key
from flightlake.operators.cleaning import with_flight_date
from flightlake.sources.versioned import VersionedTable

DAY_COLUMNS = ["year", "month", "day"]

_TOTAL_COLUMNS = (
    "total_flights",
    "total_cancelled",
    "departure_delay_sum",
    "departure_delay_count",
)


def _aggregate_daily_totals(flights: DataFrame) -> DataFrame:
    return flights.groupBy(DAY_COLUMNS).agg(
        total_flights(), total_cancelled(), *partial_mean_aggs("departure_delay")
    )


class DailySummaryTable:
    """Daily totals keyed by the reported year, month and day, partitioned by month.

    Invalid dates are stored as separate rows and only grouped under the null date on read, so
    correcting one invalid date never requires scanning for all the others.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.versions = VersionedTable(spark, path, flight_month_key())

    def read(self) -> DataFrame:
        """Return one row per `flight_date`, in the Gold daily summary schema."""
        daily_df = (
            with_flight_date(self.versions.read())
            .groupBy("flight_date")
            .agg(
                *sums("total_flights", "total_cancelled"),
                merge_partial_means("departure_delay")
            )
        )
        return daily_df.withColumn(
            "avg_departure_delay", round_metric("avg_departure_delay")
        )

    def rebuild(self, flights: DataFrame) -> None:
        """Recompute the totals for all days and overwrite the table."""
        self.versions.overwrite(_aggregate_daily_totals(flights))

    def replace_days(
        self,
        days: DataFrame,
        flights: DataFrame,
        periods: Collection[int],
        progress: int,
    ) -> None:
        """Recompute `days` within `periods` from all their flights, dropping days with no flights."""
        unchanged_df = self.versions.read(periods).join(days, DAY_COLUMNS, "left_anti")
        self.versions.replace(
            periods,
            unchanged_df.unionByName(_aggregate_daily_totals(flights)),
            progress,
        )

    def add(self, flights: DataFrame, periods: Collection[int], progress: int) -> None:
        """Add new flights, which must fall within `periods`, to the existing daily totals."""
        new_totals = _aggregate_daily_totals(flights)
        existing_totals = self.versions.read_like(new_totals, periods)
        totals = (
            existing_totals.unionByName(new_totals)
            .groupBy(DAY_COLUMNS)
            .agg(*sums(*_TOTAL_COLUMNS))
        )
        self.versions.replace(periods, totals, progress)
