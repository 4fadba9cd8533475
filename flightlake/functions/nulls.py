"""Null checks across multiple columns."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from flightlake.schema import quoted


def all_not_null(*columns: str) -> Column:
    """Return whether all columns are non-null, as a predicate that pushes down to Parquet."""
    return expr(
        " AND ".join(f"{quoted(column)} IS NOT NULL" for column in columns) or "true"
    )


def null_count(*columns: str) -> Column:
    """Count how many of the columns are null in each row."""
    return expr(" + ".join(f"int({quoted(column)} IS NULL)" for column in columns))
