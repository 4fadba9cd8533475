"""Column profiling: null counts, exact distinct counts and min/max ranges."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, get, lit
from pyspark.sql.types import IntegralType

from flightlake.schema import quoted


def _count_values(
    df: DataFrame, columns: dict[int, str], cast_type: str, size_sql: str
) -> DataFrame:
    """Count the occurrences of each value per column index, computing `size` from `size_sql`."""
    stack_args = ", ".join(
        f"{index}, {cast_type}({quoted(name)})" for index, name in columns.items()
    )
    unpivoted = df.selectExpr(f"stack({len(columns)}, {stack_args}) AS (number, value)")
    return (
        unpivoted.groupBy("number", "value")
        .count()
        .selectExpr("number", "count AS occurrences", f"bigint({size_sql}) AS size")
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row of statistics per column.

    The min and max are values for integer columns and string lengths for all others. Each column
    is read once and only its distinct values are shuffled, regardless of skew.
    """
    integer_cols, other_cols = {}, {}
    for index, field in enumerate(df.schema):
        (integer_cols if isinstance(field.dataType, IntegralType) else other_cols)[
            index
        ] = field.name

    # A zero-count placeholder row per column keeps it in the profile when the input is empty.
    column_ids = df.sparkSession.range(len(df.columns), numPartitions=1)
    value_counts = [
        column_ids.selectExpr("int(id) AS number", "0L AS occurrences", "NULL AS size")
    ]
    if integer_cols:
        value_counts.append(_count_values(df, integer_cols, "bigint", "value"))
    if other_cols:
        value_counts.append(_count_values(df, other_cols, "string", "length(value)"))

    profile = (
        reduce(DataFrame.unionByName, value_counts)
        .groupBy("number")
        .agg(
            expr("sum(occurrences) AS row_count"),
            expr("sum(if(size IS NULL, occurrences, 0)) AS null_count"),
            expr("count(size) AS distinct_count"),
            expr("min(size) AS min_value"),
            expr("max(size) AS max_value"),
        )
    )
    column_names = lit([name.lower() for name in df.columns])
    return profile.select(
        get(column_names, "number").alias("column_name"), *profile.columns[1:]
    )
