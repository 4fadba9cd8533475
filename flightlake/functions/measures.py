"""Metrics shared across reports, each defined once with its output column name."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, try_divide

from flightlake.functions.status import is_delayed


def total_flights() -> Column:
    """Count all rows."""
    return expr("count(*) AS total_flights")


def total_cancelled() -> Column:
    """Sum the `cancelled` flag; null if it is null in every row."""
    return expr("sum(cancelled) AS total_cancelled")


def total_delayed_flights() -> Column:
    """Count the flights that were flown and arrived late."""
    return count_if(is_delayed()).alias("total_delayed_flights")


def sums(*columns: str) -> list[Column]:
    """Sum each column under its original name, for rolling totals up to a coarser grain."""
    return [expr(f"sum({column}) AS {column}") for column in columns]


def partial_mean_aggs(column: str) -> list[Column]:
    """Return `<column>_sum` and `<column>_count`, which unlike a mean are additive across groups."""
    return [expr(f"{agg}({column}) AS {column}_{agg}") for agg in ("sum", "count")]


def merge_partial_means(column: str) -> Column:
    """Merge `partial_mean_aggs(column)` into `avg_<column>`; null if there are no values."""
    return expr(f"try_divide(sum({column}_sum), sum({column}_count)) AS avg_{column}")


def percentage(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator` as a percentage of `denominator`; null if the denominator is zero.

    Dividing before multiplying gives equal fractions an identical double, so they tie in rankings.
    """
    return try_divide(numerator, denominator) * 100


def round_metric(value: Column | str) -> Column:
    """Round a reported metric to two decimals, with ties rounded away from zero."""
    return F.round(value, 2)
