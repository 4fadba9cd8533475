"""Airline reports: trends, peer comparisons, delay causes and cancellation reasons."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, try_divide, unix_date

from flightlake.functions.measures import (
    merge_partial_means,
    partial_mean_aggs,
    percentage,
    total_delayed_flights,
    total_flights,
)
from flightlake.functions.nulls import all_not_null
from flightlake.functions.status import is_cancelled, is_delayed
from flightlake.operators.cleaning import filter_dated_flights
from flightlake.schema import DELAY_CAUSES, ROUTE

# The codes that carriers report in `cancellation_reason`.
CANCELLATION_REASONS = {
    "A": "carrier",
    "B": "weather",
    "C": "air_system",
    "D": "security",
}


def compute_monthly_trend(flights: DataFrame) -> DataFrame:
    """Compute each airline's monthly delay rate and rank, with prior-month and prior-year rates."""
    monthly = (
        filter_dated_flights(flights, "airline")
        .groupBy("airline", "year", "month")
        .agg(total_flights(), total_delayed_flights())
        .withColumn("delay_rate", percentage("total_delayed_flights", "total_flights"))
    )

    def lagged_rate_sql(lag_months: int) -> str:
        return f"""max(delay_rate) OVER (PARTITION BY airline ORDER BY year * 12 + month
                   RANGE BETWEEN {lag_months} PRECEDING AND {lag_months} PRECEDING)"""

    return monthly.selectExpr(
        "airline",
        "make_date(year, month, 1) AS month_start",
        "total_flights",
        "delay_rate",
        f"{lagged_rate_sql(1)} AS previous_month_rate",
        f"{lagged_rate_sql(12)} AS previous_year_rate",
        "rank() OVER (PARTITION BY year, month ORDER BY delay_rate) AS month_rank",
    )


def compute_rolling_punctuality(flights: DataFrame, days: int = 7) -> DataFrame:
    """Compute each airline's daily punctuality over a trailing window of `days` calendar days."""
    daily = (
        filter_dated_flights(flights)
        .groupBy("airline", "flight_date")
        .agg(
            total_flights(),
            total_delayed_flights(),
            *partial_mean_aggs("arrival_delay"),
        )
    )
    rolling_window = (
        Window.partitionBy("airline")
        .orderBy(unix_date("flight_date"))
        .rangeBetween(1 - days, 0)
    )
    flight_count, delayed_count, delay_sum, measured_count = (
        F.sum(name).over(rolling_window) for name in daily.columns[2:]
    )
    return daily.select(
        "airline",
        "flight_date",
        "total_flights",
        flight_count.alias(f"flights_{days}d"),
        percentage(delayed_count, flight_count).alias(f"delay_rate_{days}d"),
        try_divide(delay_sum, measured_count).alias(f"avg_arrival_delay_{days}d"),
    )


def compute_route_adjusted_delay(flights: DataFrame) -> DataFrame:
    """Compare each airline's mean arrival delay with its peers' on the same routes and months.

    The peer mean comes from the market totals minus the airline's own, which avoids a self-join.
    """
    market_cols = [*ROUTE, "year", "month"]
    airline_totals = (
        flights.filter(all_not_null("airline", *market_cols, "arrival_delay"))
        .groupBy("airline", *market_cols)
        .agg(*partial_mean_aggs("arrival_delay"))
    )
    over_clause = f"OVER (PARTITION BY {', '.join(market_cols)})"
    markets_with_peers = airline_totals.selectExpr(
        "*",
        f"sum(arrival_delay_sum) {over_clause} - arrival_delay_sum AS peer_minutes",
        f"sum(arrival_delay_count) {over_clause} - arrival_delay_count AS peers",
    ).filter("peers > 0")
    return markets_with_peers.groupBy("airline").agg(
        expr("sum(arrival_delay_count) AS compared_flights"),
        merge_partial_means("arrival_delay"),
        expr(
            "sum(peer_minutes / peers * arrival_delay_count) / sum(arrival_delay_count)"
            " AS peer_arrival_delay"
        ),
    )


def delay_cause_breakdown(flights: DataFrame) -> DataFrame:
    """Break down each airline's delayed flights and delay minutes by cause."""
    cause_structs_sql = ", ".join(
        f"""struct('{cause}' AS cause, count_if({cause}_delay > 0) AS affected_flights,
                   sum(greatest({cause}_delay, 0)) AS delay_minutes)"""
        for cause in DELAY_CAUSES
    )
    total_minutes_sql = " + ".join(
        f"sum(greatest({cause}_delay, 0))" for cause in DELAY_CAUSES
    )
    return (
        flights.filter(is_delayed())
        .groupBy("airline")
        .agg(
            expr(f"array({cause_structs_sql}) AS causes"),
            expr(f"{total_minutes_sql} AS all_minutes"),
        )
        .selectExpr("airline", "inline(causes)", "all_minutes")
        .withColumn("minutes_share", percentage("delay_minutes", "all_minutes"))
        .drop("all_minutes")
    )


def cancellation_reasons(flights: DataFrame) -> DataFrame:
    """Count each airline's monthly cancellations by trimmed, case-insensitive reason code."""
    count_exprs = {
        name: f"count_if(trim(cancellation_reason) IN ('{code}', '{code.lower()}'))"
        for code, name in CANCELLATION_REASONS.items()
    }
    count_exprs["unknown"] = " - ".join(["count(*)", *count_exprs.values()])
    return (
        flights.filter(is_cancelled())
        .groupBy("airline", "year", "month")
        .agg(
            expr("count(*) AS cancelled_flights"),
            *(
                expr(f"{count_sql} AS by_{name}")
                for name, count_sql in count_exprs.items()
            ),
        )
    )
