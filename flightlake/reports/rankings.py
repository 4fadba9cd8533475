"""Airline and day rankings built from the Silver and Gold tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_first, expr

from flightlake.functions.measures import total_cancelled, total_flights
from flightlake.operators.kpis import compute_airline_metrics
from flightlake.operators.ranking import rank_by_metric


def _rank_by_arrival_delay(
    airline_metrics: DataFrame, *metric_columns: str, top: int | None = None
) -> DataFrame:
    selected_metrics = airline_metrics.select("airline_name", *metric_columns)
    return rank_by_metric(
        selected_metrics, "avg_arrival_delay", "airline_name", top=top
    )


def airline_delay_profile(silver: DataFrame) -> DataFrame:
    """Rank airlines by mean arrival delay, including departure delay and cancellations."""
    return _rank_by_arrival_delay(
        compute_airline_metrics(silver),
        "total_flights",
        "total_cancelled",
        "cancellation_rate",
        "avg_arrival_delay",
        "avg_departure_delay",
    )


def airline_scorecard(silver: DataFrame) -> DataFrame:
    """Return all metrics for each airline, ranked by mean arrival delay."""
    return rank_by_metric(
        compute_airline_metrics(silver), "avg_arrival_delay", "airline_name"
    )


def cancellation_ranking(silver: DataFrame) -> DataFrame:
    """Rank airlines by cancellation rate."""
    cancellations = compute_airline_metrics(silver).select(
        "airline_name", "total_flights", "total_cancelled", "cancellation_rate"
    )
    return rank_by_metric(cancellations, "cancellation_rate", "airline_name")


def disrupted_days(silver: DataFrame) -> DataFrame:
    """Rank days by number of delayed flights."""
    daily_counts = silver.groupBy("flight_date").agg(
        total_flights(),
        total_cancelled(),
        expr("count_if(flight_status = 'Delayed') AS total_delayed_flights"),
    )
    return rank_by_metric(daily_counts, "total_delayed_flights", "flight_date")


def first_days(daily_summary: DataFrame, days: int = 5) -> DataFrame:
    """Return the earliest days of the Gold daily summary, with null dates first."""
    return daily_summary.orderBy(asc_nulls_first("flight_date")).limit(days)


def worst_airlines(airline_performance: DataFrame, top: int = 5) -> DataFrame:
    """Return the airlines in the Gold table with the highest mean arrival delay."""
    return _rank_by_arrival_delay(
        airline_performance,
        "total_flights",
        "cancellation_rate",
        "avg_arrival_delay",
        top=top,
    )


def top_delayed_airlines(airline_performance: DataFrame, top: int = 10) -> DataFrame:
    """Return the name and mean arrival delay of the most delayed airlines, for a bar chart."""
    return _rank_by_arrival_delay(airline_performance, "avg_arrival_delay", top=top)
