"""Gold metrics per airline and per day.

Each is a single aggregation with map-side partial aggregation, so data skewed towards one
airline or day adds no extra cost.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, expr

from flightlake.functions.measures import (
    merge_partial_means,
    partial_mean_aggs,
    percentage,
    round_metric,
    sums,
    total_cancelled,
    total_flights,
)

_AIRLINE_COLUMNS = (
    "airline_name",
    "total_flights",
    "total_cancelled",
    "avg_arrival_delay",
    "total_delayed_flights",
    "cancellation_rate",
    "delay_rate",
)
_AIRLINE_DAY_KEY = ("airline_name", "flight_date")


def _count_delayed_flights() -> Column:
    return expr("count_if(flight_status = 'Delayed') AS total_delayed_flights")


def _rounded_mean(column: str) -> Column:
    return round_metric(avg(column)).alias(f"avg_{column}")


def compute_airline_metrics(silver: DataFrame) -> DataFrame:
    """Aggregate all metrics by `airline_name`; Spark prunes those the caller does not select.

    Airline codes that share a name are grouped together, and null names form one group. Rates
    are relative to all flights, and means include early arrivals and every flight status.
    """
    totals = silver.groupBy("airline_name").agg(
        total_flights(),
        total_cancelled(),
        _count_delayed_flights(),
        _rounded_mean("arrival_delay"),
        _rounded_mean("departure_delay"),
    )
    return _with_rates(totals)


def _with_rates(totals: DataFrame) -> DataFrame:
    return totals.withColumns(
        {
            "cancellation_rate": round_metric(
                percentage("total_cancelled", "total_flights")
            ),
            "delay_rate": round_metric(
                percentage("total_delayed_flights", "total_flights")
            ),
        }
    )


def airline_performance(silver: DataFrame) -> DataFrame:
    """Compute the Gold airline performance table."""
    return compute_airline_metrics(silver).select(*_AIRLINE_COLUMNS)


def daily_summary(flights: DataFrame) -> DataFrame:
    """Compute the Gold daily summary: one row per distinct `flight_date`, including null."""
    return flights.groupBy("flight_date").agg(
        total_flights(), total_cancelled(), _rounded_mean("departure_delay")
    )


def compute_gold_totals(silver: DataFrame) -> DataFrame:
    """Compute additive totals per airline and day, from which both Gold tables can be derived."""
    return silver.groupBy(*_AIRLINE_DAY_KEY).agg(
        total_flights(),
        total_cancelled(),
        _count_delayed_flights(),
        *partial_mean_aggs("arrival_delay"),
        *partial_mean_aggs("departure_delay"),
    )


def merge_gold_totals(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge two `compute_gold_totals` results by summing their measures per airline and day."""
    measure_columns = left.drop(*_AIRLINE_DAY_KEY).columns
    return (
        left.unionByName(right).groupBy(*_AIRLINE_DAY_KEY).agg(*sums(*measure_columns))
    )


def build_gold_from_totals(totals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Roll up a `compute_gold_totals` result into `airline_performance` and `daily_summary`."""

    def roll_up(group_key: str, delay_column: str, *count_columns: str) -> DataFrame:
        aggregated_df = totals.groupBy(group_key).agg(
            *sums(*count_columns), merge_partial_means(delay_column)
        )
        return aggregated_df.withColumn(
            f"avg_{delay_column}", round_metric(f"avg_{delay_column}")
        )

    shared_count_columns = ("total_flights", "total_cancelled")
    by_airline = roll_up(
        "airline_name", "arrival_delay", *shared_count_columns, "total_delayed_flights"
    )
    by_day = roll_up("flight_date", "departure_delay", *shared_count_columns)
    return _with_rates(by_airline).select(*_AIRLINE_COLUMNS), by_day
