"""Tests that jobs avoid redundant scans and handle nulls, duplicates and empty inputs."""

from unittest import mock

import pytest
from pyspark.sql.functions import col, lit

from flightlake.changes import diff, flight_table
from flightlake.operators import screening
from flightlake.settings import estimate_row_count
from flightlake.sources import scratch
from flightlake.sources.parquet import read_parquet
from flightlake.sources.versioned import VersionedTable
from flightlake.streaming.alerts import LateAircraftStream, movements
from flightlake.streaming.corrections import UpdateStream
from tests.support import with_read_counter, make_flight, table, update, values


@pytest.fixture
def reads(spark):
    return spark.sparkContext.accumulator(0)


@pytest.fixture
def merging(spark, tmp_path, monkeypatch):
    """Return an update stream with a zero small-file threshold, so every file can be copied."""
    monkeypatch.setattr(flight_table, "SMALL_FILE_BYTES", 0)
    return UpdateStream(spark, f"{tmp_path}/flights")


def make_numbered_flights(count, **overrides):
    return [make_flight(flight_number=number, **overrides) for number in range(count)]


def test_row_estimate_grows_with_file_count_without_reading_rows(spark, reads):
    def estimate(num_files):
        df = spark.range(num_files, numPartitions=num_files).select(
            col("id").alias("taxi_out")
        )
        return estimate_row_count(
            with_read_counter(scratch.store(df, "rows").rows, reads)
        )

    assert 0 < estimate(1) < estimate(40)
    assert reads.value == 0


def test_table_creation_reads_input_once(spark, merging, reads):
    merging.table.create(
        with_read_counter(table(spark, make_numbered_flights(20)), reads)
    )
    assert reads.value == 20


def test_merge_planning_reads_batch_once(spark, merging, reads):
    merging.table.create(table(spark, make_numbered_flights(20)))
    updates = table(spark, [update(1, "2023-02-01")], "flight_updates")
    with mock.patch.object(VersionedTable, "replace"):
        merging.process(with_read_counter(updates, reads), 0)
    assert reads.value == 1


def test_merge_reads_existing_partitions_once(spark, merging, reads):
    merging.table.create(table(spark, make_numbered_flights(20)))
    existing = with_read_counter(merging.table.versions.read(), reads)
    with mock.patch.object(VersionedTable, "read", return_value=existing):
        merging.process(
            table(spark, [update(1, "2023-02-01", "delete")], "flight_updates"), 0
        )
    assert reads.value == 20
    assert merging.read().count() == 19


def test_existing_partitions_are_copied_without_sort(spark, merging, capsys):
    def explain(df, *_, **__):
        assert int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")) > 0
        df.explain()

    existing = table(spark, make_numbered_flights(2)).withColumn("held", lit(False))
    with mock.patch("flightlake.sources.parquet.write_parquet", explain):
        merging.table.versions.copy(existing, hold="held")
    plan = capsys.readouterr().out
    assert "Scan" in plan and "Sort" not in plan


@pytest.mark.parametrize("words", [screening.FILTER_WORDS, 1])
def test_merge_preserves_nulls_and_duplicates_in_unmatched_rows(
    spark, monkeypatch, merging, words
):
    monkeypatch.setattr(screening, "FILTER_WORDS", words)
    unmatched = [
        *make_numbered_flights(20, airline="BB"),
        make_flight(airline=None),
        make_flight(month=13),
        {},
    ] * 2
    merging.table.create(table(spark, unmatched + make_numbered_flights(100) * 2))
    deletes = [update(i, "2023-03-01", "delete", flight_number=i) for i in range(100)]
    upserts = [
        update(100, "2023-02-01", flight_number=1),
        update(101, "2023-04-01", flight_number=2, tail_number=None),
        update(102, "2023-04-01", month=14),
        update(103, "2023-04-01", airline=None),
    ]
    for batch_id, updates in enumerate([deletes, [], upserts * 2]):
        merging.process(table(spark, updates, "flight_updates"), batch_id)
    expected = [
        *unmatched,
        make_flight(flight_number=2, tail_number=None),
        make_flight(month=14),
    ]
    assert values(merging.read()) == values(table(spark, expected))
    assert values(read_parquet(spark, f"{merging.path}/set_aside"), "update_id") == [
        (103,)
    ]


def test_reconcile_reads_versions_once_for_digests_and_once_for_diffs(
    spark, tmp_path, reads
):
    old, new = (
        with_read_counter(table(spark, make_numbered_flights(count)), reads)
        for count in (20, 21)
    )
    differences = diff.reconcile(old, new, f"{tmp_path}/differences")
    assert values(differences, "flight_number", "difference") == [(20, "added")]
    assert reads.value == 2 * 41


@pytest.mark.parametrize(
    ("old", "new", "expected"),
    [
        ([], [], []),
        ([{}, {}, make_flight()], [make_flight(), {}, {}], []),
        ([{}, {}], [], [(None, "removed", 2, 0, None)]),
        (
            [{}, {"taxi_in": 1}, *make_numbered_flights(2) * 2],
            [{}, {}, *make_numbered_flights(1) * 2, make_flight()],
            [(None, "changed", 2, 2, "taxi_in"), (1, "changed", 2, 1, "")],
        ),
    ],
    ids=["empty", "equal", "emptied", "nulls and repeats"],
)
def test_reconcile_handles_edge_cases(spark, tmp_path, old, new, expected):
    old, new = (
        scratch.store(table(spark, rows), "version").rows for rows in (old, new)
    )
    differences = diff.reconcile(old, new, f"{tmp_path}/differences")
    columns = ("flight_number", "difference", "old_rows", "new_rows", "changed_columns")
    assert values(differences, *columns) == expected


def test_missed_difference_fails_row_count_check(spark, tmp_path, monkeypatch):
    def screen_with_empty_hashes(rows, hashes, keys):
        return screening.screen_by_hash(rows, hashes.limit(0), keys)

    monkeypatch.setattr(diff, "screen_by_hash", screen_with_empty_hashes)
    with pytest.raises(RuntimeError, match="add 0 rows, not 2"):
        diff.reconcile(
            table(spark, []),
            table(spark, make_numbered_flights(2)),
            f"{tmp_path}/differences",
        )


def test_alert_stream_reads_each_batch_once(spark, tmp_path, reads):
    job = LateAircraftStream(spark, f"{tmp_path}/alerts")
    legs = [
        make_flight("A-B", arrival_delay=40),
        make_flight("B-C", scheduled_departure=900),
    ]
    for batch_id, leg in enumerate(legs):
        batch_df = movements(with_read_counter(table(spark, [leg]), reads))
        job.process(batch_df, batch_id)
        assert not batch_df.storageLevel.useMemory
    assert reads.value == len(legs)
    assert values(job.read(), "shortfall_minutes") == [(70,)]


def test_prefilter_skips_batch_scan_for_empty_partitions(spark, tmp_path):
    job = LateAircraftStream(spark, f"{tmp_path}/alerts")
    batch_df = scratch.store(table(spark, [make_flight()]), "flights").rows
    candidates, _ = screening.prefilter_by_keys(
        job.movements.before(0, [1]), batch_df, ["tail_number"]
    )
    assert candidates.inputFiles() == []


def test_nulls_duplicates_and_empty_batches_add_no_alerts(spark, tmp_path):
    def make_legs(**overrides):
        inbound = make_flight("A-B", arrival_delay=40)
        outbound = make_flight("B-C", scheduled_departure=900)
        return [inbound | overrides, outbound | overrides]

    null_airport_legs = make_legs(origin_airport=None, destination_airport=None)
    invalid_rows = [
        {},
        *make_legs(tail_number=None),
        *make_legs(day=32),
        *null_airport_legs,
    ]
    job = LateAircraftStream(spark, f"{tmp_path}/alerts")
    for batch_id, rows in enumerate([[], make_legs() * 2 + invalid_rows, make_legs()]):
        job.process(movements(table(spark, rows)), batch_id)
    assert values(job.read(), "airport_code", "shortfall_minutes") == [("B", 70)]
