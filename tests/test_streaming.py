"""Tests for streaming jobs: late data, duplicates, restarts and failures between commits."""

import os
from datetime import date, datetime
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from flightlake.operators.cleaning import filter_by_month
from flightlake.operators.enrichment import silver_flights
from flightlake.operators.kpis import airline_performance
from flightlake.sources.csv_files import write_csv
from flightlake.sources.parquet import read_airlines, read_airports, read_parquet
from flightlake.streaming.alerts import LateAircraftStream
from flightlake.streaming.corrections import DailySummaryStream, UpdateStream
from flightlake.streaming.feeds import watch_files, watch_parquet
from flightlake.streaming.layers import (
    AirlinePerformanceStream,
    BronzeStream,
    SilverStream,
)
from flightlake.streaming.memory import RowStateStore
from flightlake.streaming.monitors import CancellationWaveStream, DelayWindowStream
from tests.support import (
    TABLE_TYPES,
    make_arrow_table,
    failing_commit,
    make_flight,
    table,
    update,
    values,
)


class ParquetStreamSource:
    """A file stream source for tests. Each `deliver` call adds one Parquet file to its directory."""

    def __init__(self, spark, folder, name="flights"):
        folder.mkdir()
        self.folder = folder
        self.name = name
        self.source = watch_parquet(
            spark, str(folder), TABLE_TYPES[name], files_per_batch=1
        )

    def deliver(self, *rows):
        file_index = len(list(self.folder.iterdir()))
        pq.write_table(
            make_arrow_table(rows, self.name), self.folder / f"{file_index}.parquet"
        )
        return self.source


@pytest.fixture
def inbox(spark, tmp_path):
    return ParquetStreamSource(spark, tmp_path / "inbox")


@pytest.fixture
def lists(spark, awkward_dir):
    return read_airlines(spark, awkward_dir), read_airports(spark, awkward_dir)


def crash_and_restart(job, source, commits_first=0):
    with failing_commit(commits_first), pytest.raises(StreamingQueryException):
        job.catch_up(source)
    job.catch_up(source)


def crash_after_commit_and_restart(job, source):
    original_process = job.process

    def process_and_fail(batch_df, batch):
        original_process(batch_df, batch)
        raise OSError("lost before the checkpoint was written")

    with mock.patch.object(job, "process", process_and_fail):
        with pytest.raises(StreamingQueryException, match="lost before the checkpoint"):
            job.catch_up(source)
    job.catch_up(source)


def simulate_crash_before_commit_and_restart(job, source):
    with mock.patch.object(
        RowStateStore, "add", side_effect=OSError("lost before remembering")
    ):
        with pytest.raises(StreamingQueryException, match="lost before remembering"):
            job.catch_up(source)
    job.catch_up(source)


def test_csv_files_are_ingested_into_bronze_and_silver_exactly_once(
    spark, tmp_path, lists
):
    flights_df = table(
        spark,
        [make_flight(cancellation_reason=' a, "b" ')] * 2 + [make_flight(month=2)],
    )
    bronze_job = BronzeStream(spark, f"{tmp_path}/bronze")
    silver_job = SilverStream(spark, f"{tmp_path}/silver", *lists)
    for subdir in ("first", "second", None):
        if subdir:
            write_csv(flights_df, f"{tmp_path}/inbox/{subdir}")
        bronze_job.catch_up(watch_files(spark, f"{tmp_path}/inbox"))
        silver_job.catch_up(watch_parquet(spark, bronze_job.path))
    expected_df = filter_by_month(flights_df.union(flights_df))
    assert values(bronze_job.read()) == values(expected_df)
    assert values(silver_job.read()) == values(silver_flights(expected_df, *lists))


def test_bronze_ingests_files_with_different_schemas(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "plain.csv").write_text(
        "YEAR,MONTH,DAY\n2023,1,2\n2023,2,2\n"
    )
    (tmp_path / "inbox" / "odd [1] 5%.csv").write_text(
        "Remarks,day,Month,YEAR\nlate,3,1,2024\n"
    )
    job = BronzeStream(spark, f"{tmp_path}/bronze")
    crash_and_restart(job, watch_files(spark, f"{tmp_path}/inbox"))
    assert job.read().columns == [*TABLE_TYPES["flights"], "remarks"]
    assert values(job.read(), "year", "day", "distance", "remarks") == [
        (2023, 2, None, None),
        (2024, 3, None, "late"),
    ]


def test_file_with_old_modification_time_is_ingested(spark, tmp_path, inbox):
    dimension_dfs = table(spark, [], "airlines"), table(spark, [], "airports")
    job = SilverStream(spark, f"{tmp_path}/silver", *dimension_dfs)
    job.catch_up(inbox.deliver(make_flight()))
    inbox.deliver(make_flight())
    os.utime(inbox.folder / "1.parquet", (10**9, 10**9))
    job.catch_up(inbox.source)
    assert job.read().count() == 2


def test_airline_performance_is_updated_after_each_batch(spark, tmp_path, inbox, lists):
    rows = [
        make_flight(arrival_delay=20),
        make_flight(airline="BB"),
        make_flight(airline=None, cancelled=1),
    ]

    def compute_expected(ingested_rows):
        return values(
            airline_performance(silver_flights(table(spark, ingested_rows), *lists))
        )

    job = AirlinePerformanceStream(spark, f"{tmp_path}/gold", *lists)
    query = job.start(inbox.deliver(*rows[:2]), interval="100 milliseconds")
    query.processAllAvailable()
    query.stop()
    assert values(job.read()) == compute_expected(rows[:2])
    crash_and_restart(job, inbox.deliver(*rows))
    assert values(job.read()) == compute_expected(rows[:2] + rows)


@pytest.mark.parametrize(
    "interrupted", [crash_and_restart, crash_after_commit_and_restart]
)
def test_daily_summary_counts_duplicates_once(spark, tmp_path, inbox, interrupted):
    job = DailySummaryStream(spark, f"{tmp_path}/daily")
    job.catch_up(
        inbox.deliver(make_flight(), make_flight(), make_flight(year=2032), {})
    )
    swapped_rows = [make_flight(taxi_in=1), make_flight(air_time=1)]
    late_source = inbox.deliver(
        make_flight(),
        *swapped_rows,
        make_flight(departure_delay=10),
        {},
        make_flight(day=32),
    )
    interrupted(job, late_source)
    assert values(job.read()) == [
        (None, 2, 0, 0.0),
        (date(2023, 1, 2), 4, 0, 2.5),
        (date(2032, 1, 2), 1, 0, 0.0),
    ]


def test_deduplication_state_is_recovered_after_crash(spark, tmp_path, inbox):
    job = DailySummaryStream(spark, f"{tmp_path}/daily")
    simulate_crash_before_commit_and_restart(job, inbox.deliver(make_flight()))
    job.catch_up(inbox.deliver(make_flight()))
    assert values(job.read(), "total_flights") == [(1,)]


def test_lost_checkpoint_raises_instead_of_skipping_batches(spark, tmp_path):
    job = DailySummaryStream(spark, f"{tmp_path}/daily")
    job.process(table(spark, [make_flight()]), batch=5)
    with pytest.raises(RuntimeError, match="ahead of its stream's checkpoint"):
        job.process(table(spark, [make_flight(day=3)]), batch=0)


def test_out_of_order_update_does_not_restore_deleted_flight(spark, tmp_path):
    feed = ParquetStreamSource(spark, tmp_path / "feed", "flight_updates")
    job = UpdateStream(spark, f"{tmp_path}/flights")
    job.table.create(
        table(spark, [make_flight(flight_number=1), make_flight(flight_number=2)])
    )
    job.catch_up(feed.deliver(update(1, "2023-03-01", "delete", flight_number=1)))
    feed.deliver(
        update(2, "2023-02-01", flight_number=1), update(3, "2023-02-01", day=None)
    )
    crash_and_restart(job, feed.deliver(update(4, "2023-02-01", flight_number=3)), 1)
    assert values(job.read(), "flight_number") == [(2,), (3,)]
    assert values(read_parquet(spark, f"{job.path}/set_aside"), "update_id") == [(3,)]


def test_windows_accept_late_data_after_far_future_event_time(spark, tmp_path, inbox):
    job = DelayWindowStream(spark, f"{tmp_path}/windows")
    job.catch_up(
        inbox.deliver(
            make_flight(day=1, scheduled_departure=59), make_flight(year=2032)
        )
    )
    late_row = make_flight(
        day=1, scheduled_departure=100, departure_delay=9, cancelled=1
    )
    crash_and_restart(job, inbox.deliver(late_row))
    windows = values(job.read().drop("origin_airport"))
    assert len(windows) == 7
    assert windows[:4] == [
        (datetime(2022, 12, 31, 22), 1, 0, 0.0),
        (datetime(2022, 12, 31, 23), 2, 1, 4.5),
        (datetime(2023, 1, 1, 0), 2, 1, 4.5),
        (datetime(2023, 1, 1, 1), 1, 1, 9.0),
    ]


def test_late_cancellation_merges_adjacent_waves(spark, tmp_path, inbox):
    def send_cancellations(*departure_times):
        return inbox.deliver(
            *(
                make_flight(scheduled_departure=hhmm, cancelled=1)
                for hhmm in departure_times
            )
        )

    job = CancellationWaveStream(spark, f"{tmp_path}/waves")
    job.catch_up(send_cancellations(600, 1200, 1501))
    assert job.read().count() == 3
    crash_and_restart(job, send_cancellations(900))
    assert values(job.read()) == [
        ("AAA", datetime(2023, 1, 2, 6), datetime(2023, 1, 2, 12), 3),
        ("AAA", datetime(2023, 1, 2, 15, 1), datetime(2023, 1, 2, 15, 1), 1),
    ]


@pytest.mark.parametrize(
    "interrupted", [crash_and_restart, crash_after_commit_and_restart]
)
def test_alerts_are_emitted_once_regardless_of_event_order(
    spark, tmp_path, inbox, interrupted
):
    inbound = make_flight("A-B", arrival_delay=40)
    early_outbound, later_outbound, unaffected_outbound = (
        make_flight("B-C", scheduled_departure=hhmm) for hhmm in (900, 1009, 1010)
    )
    equivalent_inbound = make_flight("A-B", scheduled_time=50, arrival_delay=50)
    job = LateAircraftStream(spark, f"{tmp_path}/alerts")
    job.catch_up(inbox.deliver(early_outbound, unaffected_outbound))
    interrupted(job, inbox.deliver(inbound))
    job.catch_up(inbox.deliver(later_outbound, early_outbound, equivalent_inbound))
    assert values(job.read()) == [
        ("T1", "B", datetime(2023, 1, 2, 8), datetime(2023, 1, 2, 9), 70),
        ("T1", "B", datetime(2023, 1, 2, 8), datetime(2023, 1, 2, 10, 9), 1),
    ]


def test_arrival_processed_before_crash_joins_later_departures(spark, tmp_path, inbox):
    job = LateAircraftStream(spark, f"{tmp_path}/alerts")
    simulate_crash_before_commit_and_restart(
        job, inbox.deliver(make_flight("A-B", arrival_delay=40))
    )
    job.catch_up(inbox.deliver(make_flight("B-C", scheduled_departure=900)))
    assert values(job.read(), "shortfall_minutes") == [(70,)]


def test_state_store_deduplicates_movements(spark, tmp_path, inbox):
    job = LateAircraftStream(spark, f"{tmp_path}/alerts")
    inbox.deliver(make_flight(), make_flight())
    job.catch_up(inbox.deliver(make_flight(), make_flight(day=3)))
    assert read_parquet(spark, job.movements.path).count() == 2


@pytest.mark.parametrize(
    ("kind", "rows"),
    [
        (DailySummaryStream, 3),
        (LateAircraftStream, 3),
        (DelayWindowStream, 18),
        (CancellationWaveStream, 3),
    ],
)
def test_batch_reads_and_writes_only_affected_date_partitions(
    spark, tmp_path, inbox, kind, rows
):
    def make_inbound(day):
        return make_flight("A-B", day=day, arrival_delay=40)

    def make_outbound(day):
        return make_flight("B-A", day=day, scheduled_departure=900, cancelled=1)

    def list_partition_files():
        return {
            path
            for path in Path(job.path).rglob("*.parquet")
            if "summary" not in path.parts
        }

    job = kind(spark, f"{tmp_path}/table")
    job.catch_up(
        inbox.deliver(
            make_inbound(9), make_outbound(9), make_inbound(11), make_outbound(11)
        )
    )
    original_files = {path: path.read_bytes() for path in list_partition_files()}
    for path in original_files:
        # Corrupt the file so that any batch that reads it fails.
        path.write_bytes(b"not a Parquet file")
    inbox.deliver(make_inbound(10))
    job.catch_up(inbox.deliver(make_outbound(10)))
    for path, content in original_files.items():
        path.write_bytes(content)
    written_partitions = {
        path.parent.name.partition("=")[2]
        for path in list_partition_files() - original_files.keys()
    }
    assert written_partitions in (
        {"20230110"},
        {str((date(2023, 1, 10) - date(1970, 1, 1)).days)},
    )
    assert job.read().count() == rows
