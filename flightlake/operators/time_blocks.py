"""Bucket rows into time blocks so that a window over a hot key is spread across tasks."""

from pyspark.sql import DataFrame


def in_time_blocks(
    rows: DataFrame, *, width: int, back: int = 0, ahead: int = 0
) -> DataFrame:
    """Assign rows to overlapping blocks of `width` minutes based on their `minute` column.

    Each row is replicated into every `block` that needs it, and `at_home` flags the copy in the
    row's own block. For that copy, a window partitioned by `block` contains all rows from `back`
    minutes before it to `ahead` minutes after.
    """
    block_ids = f"sequence(floor((minute - {ahead}) / {width}), floor((minute + {back}) / {width}))"
    return rows.selectExpr("*", f"explode({block_ids}) AS block").selectExpr(
        "*", f"block = floor(minute / {width}) AS at_home"
    )
