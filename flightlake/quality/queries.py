"""Entry points that run the data quality checks on the tables in `data_dir`."""

import datetime
import logging

from pyspark.sql import DataFrame, SparkSession

from flightlake.operators.queries import month_filter, silver_flights
from flightlake.quality import (
    code_repair,
    consistency,
    inspection,
    integrity,
    overcount,
)
from flightlake.quality.deduplication import deduplicate_flights
from flightlake.quality.drift import compute_monthly_drift
from flightlake.quality.gate import run_quality_gate
from flightlake.quality.profile import profile_columns
from flightlake.sources.parquet import (
    publish,
    read_airlines,
    read_airports,
    read_flights,
)
from flightlake.sources.scratch import make_scratch_path, store

log = logging.getLogger(__name__)

DEFAULT_RUN_DATE = datetime.date(2024, 3, 1)


def cancelled_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return January's cancelled flights with any recorded departure time and delays."""
    return inspection.cancelled_flights(month_filter(spark, data_dir))


def flight_date_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each January flight's date parts with the derived date string and date."""
    return inspection.flight_date_check(month_filter(spark, data_dir))


def silver_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date, airline, origin city and status of every Silver flight."""
    return inspection.silver_overview(silver_flights(spark, data_dir))


def distinct_airline_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct carrier codes in January's flights."""
    return integrity.distinct_airline_codes(month_filter(spark, data_dir))


def orphan_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return January's flights with no match in the airlines table, and log their count."""
    flights = month_filter(spark, data_dir)
    orphans = store(
        integrity.orphan_flights(flights, read_airlines(spark, data_dir)), "orphans"
    )
    log.info("%d flights have an unlisted carrier code", orphans.row_count)
    return orphans.rows


def unregistered_airline_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the carrier codes in January's flights that are missing from the airlines table."""
    flights = month_filter(spark, data_dir)
    return integrity.unregistered_airline_codes(flights, read_airlines(spark, data_dir))


def unknown_airport_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usage counts and date ranges for airport codes that Silver cannot enrich."""
    flights = read_flights(spark, data_dir)
    return integrity.unknown_airport_codes(flights, read_airports(spark, data_dir))


def dimension_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate airline and airport codes, which cause join fan-out in Silver."""
    return integrity.dimension_key_audit(
        read_flights(spark, data_dir),
        read_airlines(spark, data_dir),
        read_airports(spark, data_dir),
    )


def silver_quality_gate(
    spark: SparkSession, data_dir: str, run_date: datetime.date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Split flights into passed and quarantine tables, and return failure counts per rule."""
    output_dir = make_scratch_path(spark, "quality-gate")
    return run_quality_gate(
        read_flights(spark, data_dir),
        read_airlines(spark, data_dir),
        read_airports(spark, data_dir),
        run_date=run_date,
        passed_path=f"{output_dir}/passed",
        quarantine_path=f"{output_dir}/quarantine",
    )


def flight_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count, distinct count and range of each flight column."""
    return profile_columns(read_flights(spark, data_dir))


def monthly_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month distribution drift for the flight columns."""
    return compute_monthly_drift(read_flights(spark, data_dir))


def flight_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the deduplicated flights, each with its number of source rows."""
    flights = deduplicate_flights(read_flights(spark, data_dir))
    return publish(flights, make_scratch_path(spark, "distinct-flights"))


def airport_code_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a valid airport code for each misspelled or numeric origin code."""
    flights = read_flights(spark, data_dir)
    return code_repair.repair_airport_codes(flights, read_airports(spark, data_dir))


def flight_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each airline's flights with inconsistent times, delays or delay causes."""
    return consistency.check_consistency(read_flights(spark, data_dir))


def route_distance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each route's flights whose distance is implausible given the airport coordinates."""
    flights = read_flights(spark, data_dir)
    return consistency.route_distance_audit(flights, read_airports(spark, data_dir))


def gold_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare January's Gold airline metrics with and without deduplication."""
    return overcount.gold_overcount(
        month_filter(spark, data_dir),
        read_airlines(spark, data_dir),
        read_airports(spark, data_dir),
    )
