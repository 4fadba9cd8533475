"""Silver table partitioned by month, so that a single month can be backfilled independently."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from flightlake.changes.feed import apply_updates
from flightlake.functions.measures import total_flights
from flightlake.operators.enrichment import silver_flights
from flightlake.sources.parquet import read_parquet, write_parquet

_PARTITION_COLUMNS = ("year", "month")


def _rebalance_by_month(df: DataFrame) -> DataFrame:
    """Rebalance so that a small month is written as one file. Spark splits large ones across tasks."""
    return df.hint("rebalance", *_PARTITION_COLUMNS)


class MonthlySilverTable:
    """Silver table for all months of `flights`, stored at `path` and partitioned by year and month."""

    def __init__(
        self, path: str, flights: DataFrame, airlines: DataFrame, airports: DataFrame
    ):
        self.path = path
        self._flights = flights
        self._airlines = airlines
        self._airports = airports
        self._all_months = silver_flights(flights, airlines, airports)

    def build(self) -> None:
        """Write the table. It must not exist yet, so backfilled months are never overwritten."""
        write_parquet(
            _rebalance_by_month(self._all_months),
            self.path,
            partition_by=_PARTITION_COLUMNS,
        )

    def reload_month(self, updates: DataFrame, year: int, month: int) -> None:
        """Rebuild one month with `updates` applied, leaving all other partitions unchanged."""
        month_filter = f"year = {year:d} AND month = {month:d}"
        updated_df = apply_updates(
            self._flights.filter(month_filter), updates.filter(month_filter)
        )
        silver_df = silver_flights(updated_df, self._airlines, self._airports)
        write_metrics = Observation()
        (
            _rebalance_by_month(silver_df)
            .observe(write_metrics, expr("count(*) AS row_count"))
            .write.option("partitionOverwriteMode", "dynamic")
            .parquet(self.path, mode="overwrite", partitionBy=list(_PARTITION_COLUMNS))
        )
        if write_metrics.get["row_count"] == 0:
            # Dynamic overwrite leaves the old partition in place if all its flights were deleted.
            empty_df = silver_df.drop(*_PARTITION_COLUMNS).limit(0)
            write_parquet(
                empty_df, f"{self.path}/year={year}/month={month}", mode="overwrite"
            )

    def read(self) -> DataFrame:
        """Read the stored table."""
        return read_parquet(
            self._flights.sparkSession, self.path, self._all_months.schema
        )

    def monthly_totals(self) -> DataFrame:
        """Return total and delayed flight counts for each stored month."""
        delayed_count = expr(
            "count_if(flight_status = 'Delayed') AS total_delayed_flights"
        )
        return (
            self.read().groupBy(*_PARTITION_COLUMNS).agg(total_flights(), delayed_count)
        )
