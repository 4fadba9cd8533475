"""Sort and rank by a metric, with tie-breakers for a deterministic order."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_first, desc_nulls_last, row_number


def _descending_sort_order(metric: str, tie_breakers: tuple[str, ...]) -> list[Column]:
    return [
        desc_nulls_last(metric),
        *(asc_nulls_first(column) for column in tie_breakers),
    ]


def sort_by_metric(df: DataFrame, metric: str, *tie_breakers: str) -> DataFrame:
    """Sort a DataFrame of any size by `metric` descending, nulls last, then by `tie_breakers`."""
    return df.orderBy(_descending_sort_order(metric, tie_breakers))


def rank_by_metric(
    summary: DataFrame, metric: str, *tie_breakers: str, top: int | None = None
) -> DataFrame:
    """Add a 1-based `row_rank` in `sort_by_metric` order, optionally keeping only the `top` rows.

    The window runs in a single partition, so omit `top` only for aggregates that do not grow
    with the number of flights, such as one row per known airline or per calendar day.
    """
    sort_order = _descending_sort_order(metric, tie_breakers)
    if top is not None:
        summary = summary.orderBy(sort_order).limit(top)
    return summary.withColumn("row_rank", row_number().over(Window.orderBy(sort_order)))
