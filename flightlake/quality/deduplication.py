"""Deduplicate flights, handling both exact duplicates and conflicting records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct, when, xxhash64

from flightlake.functions.nulls import all_not_null, null_count
from flightlake.operators.screening import screen_by_hash
from flightlake.schema import FLIGHT_KEY, quoted
from flightlake.settings import limit_task_size
from flightlake.sources.scratch import store


def deduplicate_flights(flights: DataFrame) -> DataFrame:
    """Keep the most complete row per flight key, with the number of source rows as `copies`.

    Ties go to the greatest row, compared column by column, so the result is independent of input
    order. Rows with a null key column are treated as duplicates only if they are identical.
    Key hashes are counted first, so most flights without duplicates skip the sort.
    """
    with limit_task_size(flights.sparkSession, flights.count()):
        hash_counts = flights.groupBy(xxhash64(*FLIGHT_KEY).alias("key_hash")).count()
        duplicate_hashes = store(
            hash_counts.filter("count > 1").select("key_hash"), "repeated-hashes"
        ).rows
        candidates, unique_rows = screen_by_hash(flights, duplicate_hashes, FLIGHT_KEY)
        deduplicated = store(
            _select_most_complete_rows(candidates), "best-reports"
        ).rows
    return deduplicated.union(unique_rows.selectExpr("*", "1L AS copies"))


def _select_most_complete_rows(flights: DataFrame) -> DataFrame:
    """Select the row with the fewest nulls for each flight key.

    Uses an aggregation rather than a window so that duplicates are combined before the shuffle.
    """
    value_cols = [name for name in flights.columns if name.lower() not in FLIGHT_KEY]
    value_struct = expr(f"struct({', '.join(map(quoted, value_cols))})")
    fallback_key = when(~all_not_null(*FLIGHT_KEY), value_struct)
    most_complete = F.max(
        struct(-null_count(*value_cols), value_struct.alias("report"))
    )
    # Spark uses a sort-based aggregate here, and a leading hash resolves most key comparisons.
    grouped = flights.groupBy(xxhash64(*FLIGHT_KEY), *FLIGHT_KEY, fallback_key).agg(
        most_complete["report"].alias("report"), expr("count(*) AS copies")
    )
    return grouped.select(*FLIGHT_KEY, "report.*", "copies").select(
        *flights.columns, "copies"
    )
