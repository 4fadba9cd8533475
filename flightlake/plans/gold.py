"""Gold layer: the airline performance and daily summary tables."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from flightlake.operators.kpis import airline_performance, daily_summary
from flightlake.operators.ranking import sort_by_metric
from flightlake.plans.lake import (
    AIRLINE_PERFORMANCE,
    DAILY_SUMMARY,
    FLIGHTS_ENRICHED,
    Lake,
    Table,
)

log = logging.getLogger(__name__)


def build_gold(lake: Lake) -> None:
    """Rebuild both Gold tables from Silver. A failed build leaves both unchanged.

    The two aggregations share only one narrow column, so with column pruning their two scans
    cost about the same as one.
    """
    silver_build_id = lake.build_of("silver")
    silver = lake.read(FLIGHTS_ENRICHED)
    tables = sort_gold_tables(airline_performance(silver), daily_summary(silver))
    log.info(
        "Gold holds %d airlines and %d days", *lake.rebuild(tables, silver_build_id)
    )


def sort_gold_tables(
    by_airline: DataFrame, by_day: DataFrame
) -> dict[Table, DataFrame]:
    """Sort the Gold tables for storage: airlines by mean arrival delay descending, days by date."""
    return {
        AIRLINE_PERFORMANCE: sort_by_metric(
            by_airline, "avg_arrival_delay", "airline_name"
        ),
        DAILY_SUMMARY: by_day.orderBy("flight_date"),
    }


def read_gold(lake: Lake) -> DataFrame:
    """Read both Gold tables and return their union."""
    return union_gold_tables(lake.read(AIRLINE_PERFORMANCE), lake.read(DAILY_SUMMARY))


def union_gold_tables(by_airline: DataFrame, by_day: DataFrame) -> DataFrame:
    """Union both Gold tables, labelling rows by `gold_table`. Missing columns are null."""
    combined_df = by_airline.withColumn(
        "gold_table", lit(AIRLINE_PERFORMANCE.name)
    ).unionByName(
        by_day.withColumn("gold_table", lit(DAILY_SUMMARY.name)),
        allowMissingColumns=True,
    )
    keys = ["gold_table", "airline_name", "flight_date"]
    return combined_df.select(
        *keys, *(name for name in combined_df.columns if name not in keys)
    )
