"""Data quality gate that validates flights before they are promoted to Silver."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from flightlake.concurrency import run_concurrently
from flightlake.functions.dates import flight_date
from flightlake.schema import ROUTE, quoted
from flightlake.sources.parquet import read_parquet, write_counted
from flightlake.sources.scratch import store

# Failure condition for each rule, including columns that `with_failed_rules` adds.
RULES = {
    "unknown_airline": "listed_airline IS NULL",
    "unknown_origin": "listed_origin_airport IS NULL",
    "unknown_destination": "listed_destination_airport IS NULL",
    "invalid_date": "checked_date IS NULL",
    "future_date": "checked_date IS NOT NULL AND checked_date > run_date",
    "bad_flag": "(cancelled IN (0, 1) AND diverted IN (0, 1)) IS NOT TRUE",
}


def _build_code_lookup(dimension: DataFrame) -> DataFrame:
    return store(dimension.select("iata_code").distinct(), "codes").lookup


def with_failed_rules(
    flights: DataFrame,
    airlines: DataFrame,
    airports: DataFrame,
    run_date: datetime.date,
) -> DataFrame:
    """Add a `failed_rules` array of rule names, null if all pass. Preserves the row count."""
    enriched = flights.withColumns(
        {"checked_date": flight_date(), "run_date": lit(run_date)}
    )
    airline_codes, airport_codes = run_concurrently(
        flights.sparkSession,
        lambda: _build_code_lookup(airlines),
        lambda: _build_code_lookup(airports),
    )
    for column, codes in zip(
        ("airline", *ROUTE), (airline_codes, airport_codes, airport_codes)
    ):
        lookup = codes.toDF(f"listed_{column}")
        enriched = enriched.join(lookup, expr(f"{column} = listed_{column}"), "left")
    # concat_ws followed by split drops the null names while staying in whole-stage codegen.
    names_sql = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in RULES.items()
    )
    return enriched.selectExpr(
        *map(quoted, flights.columns),
        f"if({' OR '.join(RULES.values())}, split(concat_ws(',', {names_sql}), ','), NULL)"
        " AS failed_rules",
    )


def run_quality_gate(
    flights: DataFrame,
    airlines: DataFrame,
    airports: DataFrame,
    *,
    run_date: datetime.date,
    passed_path: str,
    quarantine_path: str,
) -> DataFrame:
    """Split flights into passed and quarantine tables, and return failure counts per rule.

    Neither path may already exist. The `any` rule counts all quarantined rows. Raises
    `RuntimeError` if the output row counts do not add up to the input row count.
    """
    spark = flights.sparkSession
    flagged = with_failed_rules(flights, airlines, airports, run_date)
    valid_flights = flagged.filter("failed_rules IS NULL").drop("failed_rules")
    passed_count, quarantined_count, input_count = run_concurrently(
        spark,
        lambda: write_counted(valid_flights, passed_path),
        lambda: write_counted(
            flagged.filter("failed_rules IS NOT NULL"), quarantine_path
        ),
        flights.count,
    )
    if passed_count + quarantined_count != input_count:
        raise RuntimeError(
            f"{passed_count} passed and {quarantined_count} held back, but {input_count} checked"
        )

    rule_counts_sql = ", ".join(
        f"'{name}', count_if(array_contains(failed_rules, '{name}'))" for name in RULES
    )
    return (
        read_parquet(spark, quarantine_path, flagged.schema)
        .selectExpr(f"map({rule_counts_sql}, 'any', count(*)) AS failures")
        .selectExpr(
            "explode(failures) AS (rule_name, failed_rows)",
            f"{input_count}L AS checked_rows",
        )
    )
