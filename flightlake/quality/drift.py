"""Measure month-over-month distribution drift per column, which static rules cannot detect."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, get, lit

from flightlake.functions.dates import has_valid_date, month_start
from flightlake.schema import FLIGHT_COLUMNS, quoted
from flightlake.sources.scratch import store

# Calendar columns are excluded because their distributions always change between months.
CHECKED_COLUMNS = [
    c for c in FLIGHT_COLUMNS if c not in ("year", "month", "day", "day_of_week")
]


def compute_monthly_drift(
    flights: DataFrame, columns: Sequence[str] = CHECKED_COLUMNS
) -> DataFrame:
    """Compute the row count, null count and drift from the previous month per column and month.

    `drift` is the total variation distance between the two months' distributions, treating null
    as a value: 0 if identical, 1 if disjoint. `new_value_rows` counts rows with a non-null value
    not seen in the previous month. Both are null if that month has no rows. Flights without a
    valid date are excluded.
    """
    stack_args = ", ".join(
        f"{index}, string({quoted(name)})" for index, name in enumerate(columns)
    )
    dated_flights = flights.filter(has_valid_date()).withColumn(
        "month_start", month_start()
    )
    monthly_counts = dated_flights.groupBy("month_start").agg(
        expr("count(*) AS row_count")
    )
    monthly_counts = monthly_counts.selectExpr(
        "*", f"{_previous_month_sql('row_count')} AS earlier_rows"
    )
    # Increases and decreases in relative frequency have equal totals, so summing the increases is
    # enough, and values absent from the current month need no row.
    increase_sql = "greatest(uses / row_count - nvl(earlier_uses, 0) / earlier_rows, 0)"
    return (
        dated_flights.selectExpr(
            "month_start", f"stack({len(columns)}, {stack_args}) AS (place, value)"
        )
        .groupBy("place", "value", "month_start")
        .agg(expr("count(*) AS uses"))
        .selectExpr(
            "*",
            f"{_previous_month_sql('uses', 'PARTITION BY place, value')} AS earlier_uses",
        )
        .join(store(monthly_counts, "months").lookup, "month_start")
        .groupBy("place", "month_start", "row_count", "earlier_rows")
        .agg(
            expr("sum(if(value IS NULL, uses, 0)) AS null_count"),
            expr(
                "sum(if(value IS NOT NULL AND earlier_uses IS NULL, uses, 0)) AS new_rows"
            ),
            expr(f"least(sum({increase_sql}), 1) AS drift"),
        )
        .select(
            get(lit(list(columns)), "place").alias("column_name"),
            "month_start",
            "row_count",
            "null_count",
            expr("nvl2(earlier_rows, drift, NULL) AS drift"),
            expr("nvl2(earlier_rows, new_rows, NULL) AS new_value_rows"),
        )
    )


def _previous_month_sql(column: str, partition_clause: str = "") -> str:
    """Build SQL for the previous calendar month's `column` value, or null if it has no row."""
    over_clause = f"OVER ({partition_clause} ORDER BY month_start)"
    is_adjacent_sql = f"lag(month_start) {over_clause} = add_months(month_start, -1)"
    return f"if({is_adjacent_sql}, lag({column}) {over_clause}, NULL)"
