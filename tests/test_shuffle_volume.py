"""Tests that jobs shuffle only the data they need to compare, not every full input row."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from flightlake.changes.diff import diff_versions
from flightlake.changes.feed import apply_updates
from flightlake.changes.flight_table import FlightTable
from flightlake.quality.deduplication import deduplicate_flights
from flightlake.schema import FLIGHT_TYPES
from flightlake.sources import scratch
from flightlake.streaming.alerts import LateAircraftStream, movements
from flightlake.streaming.corrections import DailySummaryStream, UpdateStream
from tests.support import assert_same_rows, make_flight, measure_shuffle_bytes, values

FLIGHT_COUNT = 20_000


@pytest.fixture(scope="module")
def flights(spark):
    """Return distinct flights over two days. Synthetic values keep shuffled rows over 100 bytes."""
    columns = {name: F.hash("id", lit(name)) for name in FLIGHT_TYPES}
    columns |= {name: lit(value) for name, value in make_flight().items()}
    columns |= {"day": expr("2 + id % 2"), "flight_number": col("id")}
    columns |= {"tail_number": F.hash("id")}
    typed_columns = (
        columns[name].cast(dtype).alias(name) for name, dtype in FLIGHT_TYPES.items()
    )
    return scratch.store(
        spark.range(FLIGHT_COUNT, numPartitions=2).select(*typed_columns), "flights"
    ).rows


def make_corrections(flights, step, delay=7):
    """Build upserts that delay one in every `step` flights. Longer delays get higher update IDs."""
    selected_df = flights.filter(f"flight_number % {step} = 0")
    return selected_df.withColumn("departure_delay", lit(delay)).selectExpr(
        "*",
        f"flight_number + {delay * FLIGHT_COUNT} AS update_id",
        "TIMESTAMP_NTZ '2023-02-01' AS issued_at",
        "'upsert' AS change_type",
    )


def expected_corrected_flights(flights, step):
    return flights.withColumn(
        "departure_delay", expr(f"if(flight_number % {step} = 0, 7, 0)")
    )


def test_update_batch_does_not_shuffle_existing_partitions(spark, tmp_path, flights):
    job = UpdateStream(spark, f"{tmp_path}/flights")
    job.table.create(flights)
    job.process(make_corrections(flights, 101), 0)
    stale_updates_df = make_corrections(flights, 101, delay=3)
    assert (
        measure_shuffle_bytes(spark, lambda: job.process(stale_updates_df, 1))
        < 20 * FLIGHT_COUNT
    )
    assert_same_rows(job.read(), expected_corrected_flights(flights, 101))


def test_apply_updates_does_not_shuffle_unaffected_flights(spark, flights):
    updated_df = apply_updates(flights, make_corrections(flights, 101))
    assert measure_shuffle_bytes(spark, updated_df.toArrow) < 20 * FLIGHT_COUNT
    assert_same_rows(updated_df, expected_corrected_flights(flights, 101))


def test_diff_versions_does_not_shuffle_unchanged_rows(spark, monkeypatch, flights):
    monkeypatch.setattr(scratch, "BROADCAST_LIMIT_BYTES", -1)

    def run_diff():
        diff_df = diff_versions(flights, expected_corrected_flights(flights, 20))
        assert values(diff_df, "flight_number", "changed_columns") == [
            (flight_number, "departure_delay")
            for flight_number in range(0, FLIGHT_COUNT, 20)
        ]

    assert measure_shuffle_bytes(spark, run_diff) < 130 * FLIGHT_COUNT


def test_alert_join_does_not_shuffle_on_time_flights(spark, tmp_path, flights):
    job = LateAircraftStream(spark, f"{tmp_path}/alerts")
    job.process(movements(flights), 0)
    next_batch_df = movements(flights.withColumn("scheduled_departure", lit(1100)))
    assert (
        measure_shuffle_bytes(spark, lambda: job.process(next_batch_df, 1))
        < 80 * FLIGHT_COUNT
    )
    assert job.read().count() == 0


def test_deduplication_does_not_shuffle_unique_flights(spark, flights):
    def run_deduplication():
        deduped_df = deduplicate_flights(
            flights.union(flights.filter("flight_number < 100"))
        )
        assert_same_rows(
            deduped_df, flights.selectExpr("*", "if(flight_number < 100, 2L, 1) copies")
        )

    assert measure_shuffle_bytes(spark, run_deduplication) < 30 * FLIGHT_COUNT


def test_merge_does_not_shuffle_unaffected_flights_or_accumulate_small_files(
    spark, tmp_path, flights
):
    flight_table = FlightTable(spark, f"{tmp_path}/flights")
    flight_table.create(flights)
    deletes_df = make_corrections(flights, 101).withColumn("change_type", lit("delete"))

    def run_merge():
        flight_table.merge(deletes_df, f"{tmp_path}/aside")

    assert measure_shuffle_bytes(spark, run_merge) < 20 * FLIGHT_COUNT
    for flight_number in (1, 3):
        late_updates_df = make_corrections(flights, 1, delay=0).filter(
            f"flight_number IN (0, {flight_number})"
        )
        flight_table.merge(late_updates_df, f"{tmp_path}/aside")
    assert len(flight_table.read().inputFiles()) == 4
    assert_same_rows(flight_table.read(), flights.filter("flight_number % 101 > 0"))


def test_single_shuffle_deduplicates_within_and_across_batches(
    spark, tmp_path, flights
):
    job = DailySummaryStream(spark, f"{tmp_path}/daily")
    job.process(flights, 0)
    next_batch_df = flights.withColumn(
        "departure_delay", expr("if(flight_number < 100, 0, 1)")
    )
    assert (
        measure_shuffle_bytes(spark, lambda: job.process(next_batch_df, 1))
        < 140 * FLIGHT_COUNT
    )
    assert values(job.read(), "total_flights") == [(FLIGHT_COUNT - 50,)] * 2
