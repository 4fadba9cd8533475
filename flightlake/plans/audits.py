"""Audit the row counts, schemas and readability of the stored layers."""

import json
import logging
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, from_json, inline, lit, xxhash64

from flightlake.concurrency import run_concurrently
from flightlake.plans.lake import (
    AIRLINE_PERFORMANCE,
    AIRLINES,
    AIRPORTS,
    DAILY_SUMMARY,
    FLIGHTS,
    FLIGHTS_ENRICHED,
    TABLE_ERRORS,
    Lake,
    Table,
)

log = logging.getLogger(__name__)

# SQL expression for the number of flights each table covers.
_FLIGHT_COUNT_EXPRS = {
    AIRLINES: "bigint(NULL)",
    AIRPORTS: "bigint(NULL)",
    FLIGHTS: "count(*)",
    FLIGHTS_ENRICHED: "count(*)",
    AIRLINE_PERFORMANCE: "coalesce(sum(total_flights), 0)",
    DAILY_SUMMARY: "coalesce(sum(total_flights), 0)",
}


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its `table_name` and `row_count`."""
    counts = (
        df.agg(lit(name).alias("table_name"), expr("count(*) AS row_count"))
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, counts)


def layer_row_counts(lake: Lake) -> DataFrame:
    """Return row and flight counts for all six tables, to reveal dropped or duplicated rows."""

    def count_rows(table: Table) -> DataFrame:
        return lake.read(table).selectExpr(
            f"'{table.layer}' AS layer",
            f"'{table.name}' AS table_name",
            "count(*) AS row_count",
            f"{_FLIGHT_COUNT_EXPRS[table]} AS flights_covered",
        )

    counts = run_concurrently(
        lake.spark, *(partial(count_rows, table) for table in _FLIGHT_COUNT_EXPRS)
    )
    return reduce(DataFrame.unionByName, counts)


def silver_check(lake: Lake) -> DataFrame:
    """Return one row per Silver column with its position, data type and the table's row count."""
    silver = lake.read(FLIGHTS_ENRICHED)
    column_metadata = [
        {"column_name": name.lower(), "column_position": position, "data_type": dtype}
        for position, (name, dtype) in enumerate(silver.dtypes, start=1)
    ]
    schema = (
        "array<struct<column_name: string, column_position: int, data_type: string>>"
    )
    exploded_metadata = inline(from_json(lit(json.dumps(column_metadata)), schema))
    return silver.selectExpr("count(*) AS row_count").select(
        exploded_metadata, "row_count"
    )


def gold_check(lake: Lake) -> DataFrame:
    """Report whether each Gold table is readable and, if so, its row count and schema."""

    def check_table(table: Table) -> DataFrame:
        try:
            df = lake.read(table)
            # Hash every value to force decoding of the data pages, which a plain count would skip.
            row_count = df.agg(count("*"), F.max(xxhash64(*df.columns))).first()[0]
            schema = ",".join(f"{name.lower()}:{dtype}" for name, dtype in df.dtypes)
        except TABLE_ERRORS as error:
            log.warning("Gold table %s is unreadable: %s", table.name, error)
            row_count = schema = None
        return lake.spark.sql(
            """SELECT :name AS table_name, :size IS NOT NULL AS readable,
                      bigint(:size) AS row_count, string(:schema) AS table_schema""",
            args={"name": table.name, "size": row_count, "schema": schema},
        )

    checks = (
        partial(check_table, table) for table in (AIRLINE_PERFORMANCE, DAILY_SUMMARY)
    )
    return reduce(DataFrame.unionByName, run_concurrently(lake.spark, *checks))
