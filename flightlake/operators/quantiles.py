"""Exact quantiles from a histogram.

Delays are whole minutes, so a group of any size reduces to a few hundred counts before the
shuffle. Spark's built-in `percentile` would hold those counts in memory for every active group.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def compute_histogram_quantiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_column: str,
    weight_column: str,
    percentiles: Mapping[str, int],
    *extra_aggs: Column,
) -> DataFrame:
    """Group by `keys` and compute `extra_aggs` plus one column per entry in `percentiles`.

    In `histogram`, `weight_column` holds the frequency of `value_column`. Uses the nearest-rank
    method: percentile p of a group's n sorted non-null values is the value at position
    ceil(p * n / 100), or null if n is 0.
    """
    non_null_weight_sum = f"sum(if({value_column} IS NULL, NULL, {weight_column}))"
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    cumulative_df = histogram.selectExpr(
        "*",
        f"{non_null_weight_sum} OVER ({partition_clause} ORDER BY {value_column}) AS at_or_below",
        f"{non_null_weight_sum} OVER ({partition_clause}) AS measured",
    )
    quantile_aggs = (
        expr(
            f"min({value_column}) FILTER (WHERE at_or_below * 100 >= measured * {percentile:d}) AS {name}"
        )
        for name, percentile in percentiles.items()
    )
    return cumulative_df.groupBy(*keys).agg(*extra_aggs, *quantile_aggs)
