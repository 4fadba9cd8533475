"""Reports based on compact sketches and histograms that are mergeable across tasks and months."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    expr,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

from flightlake.functions.measures import sums, total_flights
from flightlake.functions.nulls import all_not_null
from flightlake.functions.status import is_delayed
from flightlake.operators.cleaning import filter_dated_flights
from flightlake.operators.quantiles import compute_histogram_quantiles
from flightlake.schema import ROUTE

_MONTH_START = "trunc(flight_date, 'month') AS month_start"

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_AIRCRAFT_SKETCH_BITS = 14

# With this many counters, a count is overestimated by at most 0.022% of all rows.
_MAX_TRACKED_ROUTES = 10_000

# Pre-merge the per-task sketches into this many groups so that no single task merges them all.
_MERGE_GROUPS = 256


def compute_delay_percentiles(flights: DataFrame) -> DataFrame:
    """Compute p50, p90 and p99 arrival delay per airline and month.

    Rows with a null month cover all months. Uses a histogram with one bucket per minute of
    delay, which is as compact as a quantile sketch, faster to build and exact.
    """
    monthly_histogram = (
        filter_dated_flights(flights, "airline", "arrival_delay")
        .groupBy("airline", expr(_MONTH_START), "arrival_delay")
        .agg(expr("count(*) AS measured_flights"))
    )
    return compute_histogram_quantiles(
        monthly_histogram.withColumn(
            "month_start", expr("explode(array(month_start, NULL))")
        ),
        ["airline", "month_start"],
        "arrival_delay",
        "measured_flights",
        {"p50": 50, "p90": 90, "p99": 99},
        *sums("measured_flights"),
    )


def aircraft_sketches(flights: DataFrame) -> DataFrame:
    """Compute the departure count and a HyperLogLog sketch of aircraft per airport and month."""
    # Hash first so that empty tail numbers are counted; the sketch ignores empty strings.
    tail_number_hash = expr("if(tail_number IS NULL, NULL, xxhash64(tail_number))")
    return (
        filter_dated_flights(flights, "origin_airport")
        .groupBy("origin_airport", expr(_MONTH_START))
        .agg(
            total_flights(),
            hll_sketch_agg(tail_number_hash, _AIRCRAFT_SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_active_aircraft(sketches: DataFrame) -> DataFrame:
    """Estimate distinct aircraft per airport and month; rows with a null month cover all months."""
    return (
        sketches.withColumn("month_start", expr("explode(array(month_start, NULL))"))
        .groupBy("origin_airport", "month_start")
        .agg(
            *sums("total_flights"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("aircraft"),
        )
    )


def estimate_frequent_delayed_routes(
    flights: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Find airline routes with an estimated share of delayed flights of at least `min_share`.

    A single-pass frequent-items sketch keeps memory constant regardless of route cardinality.
    It never underestimates, so no route at or above the threshold is missed.
    """
    if not 0.0005 <= min_share <= 1:
        raise ValueError(
            "min_share must be between 0.0005 and 1 to stand out from the error"
        )
    key_columns = ("airline", *ROUTE)
    items = flights.filter(is_delayed() & all_not_null(*key_columns)).selectExpr(
        f"to_json(array({', '.join(key_columns)})) AS item",
        f"pmod(spark_partition_id(), {_MERGE_GROUPS}) AS merge_group",
    )
    merged_sketch = (
        items.groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(item, {_MAX_TRACKED_ROUTES}) AS sketch"),
            expr("count(*) AS all_delayed"),
        )
        # Group by a constant so that empty input returns no rows; a global merge would raise.
        .groupBy(lit(True))
        .agg(
            expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_ROUTES}) AS sketch"),
            *sums("all_delayed"),
        )
    )
    frequent_items = merged_sketch.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {_MAX_TRACKED_ROUTES}))", "all_delayed"
    ).filter(f"count >= all_delayed * {min_share:.6f}")
    key_values = from_json("item", "array<string>")
    return frequent_items.select(
        *(key_values[index].alias(name) for index, name in enumerate(key_columns)),
        expr("count AS delayed_flights"),
    )
