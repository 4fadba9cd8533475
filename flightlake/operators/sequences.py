"""Skew-tolerant row number, lag and lead within a key.

A plain window sorts each key in a single task. Here, hot keys are range-partitioned into slices
of consecutive rows. The window runs on each slice independently, and one summary row per slice
supplies the row offset and the lag and lead values across slice boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from flightlake.settings import limit_task_size, compute_task_count
from flightlake.sources.scratch import store

# Below this many rows a key is cheap to sort in one task, regardless of its share of the data.
MIN_HOT_ROWS = 50_000

_MIN_BUCKETS = 1 << 14
_BUCKETS_PER_TASK = 16
_SLICES_PER_TASK = 4


def with_sequence_columns(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    previous: Sequence[str] = (),
    following: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate `rows` and add a 1-based `position` within each key.

    Also adds `previous_<column>` (lag) for each column in `previous` and `next_<column>` (lead)
    for each column in `following`. Keys must not be null, and `order_by` must uniquely order
    the distinct rows within a key.
    """
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    row_count, is_hot = _detect_skewed_keys(rows, keys, shuffle_partitions)
    # Set the task count explicitly, as Spark would size tasks by compressed bytes, not memory use.
    num_tasks = max(
        compute_task_count(row_count),
        min(shuffle_partitions, spark.sparkContext.defaultParallelism),
    )
    non_skewed_df = rows if is_hot is None else rows.filter(~is_hot)
    # With the hot keys excluded, one shuffle serves both the distinct and the window.
    windowed_df = _apply_sequence_window(
        non_skewed_df.repartition(num_tasks, *keys).distinct(),
        keys,
        order_by,
        previous,
        following,
    )
    if is_hot is None:
        return windowed_df

    num_slices = num_tasks * _SLICES_PER_TASK
    skewed_df = (
        rows.filter(is_hot).distinct().repartitionByRange(num_slices, *keys, *order_by)
    )
    # Materialize the slices to pin the range boundaries, which could differ between evaluations.
    with limit_task_size(spark, row_count):
        sliced_df = store(
            skewed_df.withColumn("slice", spark_partition_id()), "slices"
        ).rows
    return windowed_df.unionByName(
        _apply_sliced_sequence_window(
            sliced_df, num_slices, keys, order_by, previous, following
        )
    )


def _detect_skewed_keys(
    rows: DataFrame, keys: Sequence[str], shuffle_partitions: int
) -> tuple[int, Column | None]:
    """Return the row count and a predicate matching hot keys, or None if there are no hot keys.

    A key is hot if it exceeds one task's share of the rows. Rows are counted in a fixed number of
    hash buckets, so the collected counts stay small at any key cardinality. Small keys that hash
    to a hot bucket are sliced too, which is harmless.
    """
    num_buckets = max(_MIN_BUCKETS, shuffle_partitions * _BUCKETS_PER_TASK)
    bucket = pmod(xxhash64(*keys), lit(num_buckets))
    bucket_sizes = dict(rows.groupBy(bucket).count().collect())
    row_count = sum(bucket_sizes.values())
    num_tasks = min(
        max(shuffle_partitions, compute_task_count(row_count)),
        num_buckets // _BUCKETS_PER_TASK,
    )
    skew_threshold = max(MIN_HOT_ROWS, row_count / num_tasks)
    hot_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > skew_threshold
    ]
    return row_count, bucket.isin(hot_buckets) if hot_buckets else None


def _apply_sequence_window(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    previous: Sequence[str],
    following: Sequence[str],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return rows.withColumns(
        {"position": row_number().over(window).cast("bigint")}
        | {f"previous_{column}": lag(column).over(window) for column in previous}
        | {f"next_{column}": lead(column).over(window) for column in following}
    )


def _apply_sliced_sequence_window(
    sliced_df: DataFrame,
    num_tasks: int,
    keys: Sequence[str],
    order_by: Sequence[str],
    previous: Sequence[str],
    following: Sequence[str],
) -> DataFrame:
    slice_key = [*keys, "slice"]
    sort_key = struct(*order_by)
    cross_slice_window = Window.partitionBy(*keys).orderBy("slice")
    slice_size = count("*")
    slice_boundaries = sliced_df.groupBy(slice_key).agg(
        slice_size.alias("slice_rows"),
        (F.sum(slice_size).over(cross_slice_window) - slice_size).alias("rows_before"),
        *(
            lag(max_by(name, sort_key)).over(cross_slice_window).alias(f"before_{name}")
            for name in previous
        ),
        *(
            lead(min_by(name, sort_key)).over(cross_slice_window).alias(f"after_{name}")
            for name in following
        ),
    )
    windowed_df = _apply_sequence_window(
        sliced_df.repartition(num_tasks, *slice_key),
        slice_key,
        order_by,
        previous,
        following,
    )
    adjusted_df = windowed_df.join(slice_boundaries, slice_key).withColumns(
        {"position": expr("rows_before + position")}
        | {
            f"previous_{name}": expr(
                f"if(position = 1, before_{name}, previous_{name})"
            )
            for name in previous
        }
        | {
            f"next_{name}": expr(
                f"if(position = slice_rows, after_{name}, next_{name})"
            )
            for name in following
        }
    )
    return adjusted_df.select(windowed_df.drop("slice").columns)
