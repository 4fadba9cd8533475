"""Day-ahead forecast of the number of delayed departures at each airport.

Each scheduled flight starts from a prior delay rate. The rate is corrected in turn for hour,
airline and airport by comparing their historical delays with the expected delays, and then for the
recent trend. Every correction uses a window that ends on the previous day, so a single job
forecasts every day without data leakage and the output doubles as the backtest.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from flightlake.functions.dates import departure_hour
from flightlake.functions.measures import sums, total_delayed_flights, total_flights
from flightlake.operators.cleaning import filter_dated_flights
from flightlake.sources.scratch import store

# The delay rate assumed before there is any history.
_PRIOR_DELAY_RATE = 0.15

# Smoothing pseudo-count: a history with this many expected delays gets half weight.
_PRIOR_DELAYS = 20

# The length of the recent window in days, and the fraction of its residual that carries forward.
_RECENT_DAYS = 2
_PERSISTENCE = 0.3

_COUNT_COLUMNS = ("total_flights", "total_delayed_flights", "expected")


def forecast_delays(flights: DataFrame) -> DataFrame:
    """Return total flights, delayed flights and `forecast_delayed` per origin airport and day."""
    schedule_df = store(
        filter_dated_flights(flights, "origin_airport")
        .groupBy(
            "origin_airport",
            "flight_date",
            expr("coalesce(airline, '') AS airline"),
            coalesce(departure_hour(), lit(-1)).alias("hour"),
        )
        .agg(total_flights(), total_delayed_flights()),
        "schedule",
    ).rows.selectExpr("*", f"total_flights * {_PRIOR_DELAY_RATE}D AS expected")

    for key, persistence in (("hour", 0), ("airline", _PERSISTENCE)):
        factors_df = _compute_correction_factors(schedule_df, key, persistence).select(
            key, "flight_date", "factor"
        )
        schedule_df = (
            schedule_df.join(store(factors_df, "factors").lookup, [key, "flight_date"])
            .withColumn("expected", expr("expected * factor"))
            .drop("factor")
        )
    return _compute_correction_factors(
        schedule_df, "origin_airport", _PERSISTENCE
    ).selectExpr(
        "origin_airport",
        "flight_date",
        "total_flights",
        "total_delayed_flights",
        "least(expected * factor, total_flights) AS forecast_delayed",
    )


def _compute_correction_factors(
    schedule_df: DataFrame, key: str, persistence: float
) -> DataFrame:
    """Aggregate by `key` and day, adding a correction `factor` for `expected` from prior days."""

    def relative_residual_sql(expected: str, lookback_days: str | int) -> str:
        window = f"""OVER (PARTITION BY {key} ORDER BY unix_date(flight_date)
                            RANGE BETWEEN {lookback_days} PRECEDING AND 1 PRECEDING)"""
        return f"""coalesce(sum(total_delayed_flights - {expected}) {window}
                            / (sum({expected}) {window} + {_PRIOR_DELAYS}), 0)"""

    recent_residual = relative_residual_sql("expected * usual", _RECENT_DAYS)
    return (
        schedule_df.groupBy(key, "flight_date")
        .agg(*sums(*_COUNT_COLUMNS))
        .selectExpr(
            "*", f"1 + {relative_residual_sql('expected', 'UNBOUNDED')} AS usual"
        )
        .selectExpr("*", f"usual * (1 + {persistence} * {recent_residual}) AS factor")
    )
