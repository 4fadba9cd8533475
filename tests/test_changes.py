"""Test merge, restore, backfill and incremental refresh from the update feed."""

from datetime import date
from pathlib import Path

import pytest

from flightlake.changes.backfill import MonthlySilverTable
from flightlake.changes.daily_table import DailySummaryTable
from flightlake.changes.feed import apply_updates
from flightlake.changes.flight_table import FlightTable
from flightlake.changes.incremental import catch_up, refresh_summary
from flightlake.operators.cleaning import with_flight_date
from flightlake.operators.kpis import daily_summary
from flightlake.sources.parquet import read_flight_updates, read_flights, read_parquet
from tests.support import (
    assert_same_rows,
    failing_commit,
    make_flight,
    table,
    update,
    upper_cased,
    values,
)

FLIGHTS = [
    make_flight(flight_number=1),
    make_flight(flight_number=1),
    make_flight(flight_number=2, day=3),
    make_flight(flight_number=3, year=2024),
    make_flight(flight_number=3, year=2024),
]
UPDATES = [
    update(1, "2023-03-01", flight_number=1, departure_delay=30),
    update(2, "2023-03-01", "delete", flight_number=2, day=3),
    update(3, "2023-02-01", flight_number=1, departure_delay=10),
    update(4, "2023-02-01", flight_number=2, day=3, departure_delay=20),
    update(5, "2023-02-01", flight_number=None),
]
EXPECTED_MERGED_ROWS = [(1, 30), (3, 0), (3, 0)]


@pytest.fixture
def flights(spark):
    return table(spark, FLIGHTS)


@pytest.fixture
def updates(spark):
    return table(spark, UPDATES, "flight_updates")


@pytest.fixture
def stored(spark, tmp_path, flights):
    flight_table = FlightTable(spark, f"{tmp_path}/flights")
    flight_table.create(flights)
    return flight_table


def delays(flights):
    return values(flights, "flight_number", "departure_delay")


def test_merge_ignores_stale_late_arriving_updates(spark, tmp_path, stored, updates):
    unaffected_files = stored.versions.read([20240102]).inputFiles()
    for batch_df in (
        updates.filter("update_id <= 2"),
        updates.filter("update_id > 2"),
        updates,
    ):
        stored.merge(batch_df, f"{tmp_path}/aside")
        assert delays(stored.read()) == EXPECTED_MERGED_ROWS
    assert stored.versions.read([20240102]).inputFiles() == unaffected_files != []
    assert values(read_parquet(spark, f"{tmp_path}/aside"), "update_id") == [(5,)]


def test_merge_rewrites_only_affected_partition_in_one_commit(
    tmp_path, stored, updates
):
    old_version = stored.versions.version()
    stored.merge(updates.filter("update_id = 1"), f"{tmp_path}/aside")
    new_version = stored.versions.version()
    assert new_version.number == old_version.number + 1
    changed_dirs = set(new_version.folders) ^ set(old_version.folders)
    assert [Path(partition_dir).name for partition_dir in changed_dirs] == [
        "period=20230102"
    ] * 2


def test_quarantined_updates_are_retained_across_merges(spark, tmp_path, stored):
    first, second = (
        update(update_id, "2023-02-01", airline=None) for update_id in (7, 8)
    )
    for batch in ([first], [second, second], [first, second], []):
        stored.merge(table(spark, batch, "flight_updates"), f"{tmp_path}/aside")
    assert values(read_parquet(spark, f"{tmp_path}/aside"), "update_id") == [(7,), (8,)]


def test_failed_merge_leaves_table_unchanged(tmp_path, stored, flights, updates):
    with failing_commit(), pytest.raises(OSError):
        stored.merge(updates, f"{tmp_path}/aside")
    assert values(stored.read()) == values(flights)
    stored.merge(updates, f"{tmp_path}/aside")
    assert delays(stored.read()) == EXPECTED_MERGED_ROWS


def test_column_names_are_case_insensitive(flights, updates):
    assert (
        delays(apply_updates(upper_cased(flights), upper_cased(updates)))
        == EXPECTED_MERGED_ROWS
    )


def test_create_raises_if_table_exists(stored, flights):
    with pytest.raises(FileExistsError):
        stored.create(flights)


def test_supports_time_travel_restore_and_subsequent_merge(
    tmp_path, stored, flights, updates
):
    stored.merge(updates, f"{tmp_path}/aside")
    assert values(stored.read_as_of(updates, date(2023, 2, 1))) == values(flights)
    stored.restore(updates, date(2023, 3, 1))
    assert delays(stored.read()) == [(1, 10), (2, 20), (3, 0), (3, 0)]
    stored.merge(updates, f"{tmp_path}/aside")
    assert delays(stored.read()) == EXPECTED_MERGED_ROWS


@pytest.fixture
def monthly(spark, tmp_path, flights):
    lookup_dfs = table(spark, [], "airlines"), table(spark, [], "airports")
    silver = MonthlySilverTable(f"{tmp_path}/silver", flights, *lookup_dfs)
    silver.build()
    return silver


def test_reload_month_leaves_other_partitions_unchanged(monthly, updates):
    def get_other_partition_mtimes():
        return {
            path: path.stat().st_mtime_ns
            for path in Path(monthly.path).glob("year=2024/*/*")
        }

    original_mtimes = get_other_partition_mtimes()
    for _ in range(2):
        monthly.reload_month(updates, 2023, 1)
        assert delays(monthly.read()) == EXPECTED_MERGED_ROWS
    assert original_mtimes
    assert get_other_partition_mtimes() == original_mtimes


def test_writes_one_file_per_month_regardless_of_input_partitioning(spark, tmp_path):
    flights_df = table(
        spark, [make_flight(month=month) for month in (1, 2, 3)] * 40
    ).repartition(12)
    lookup_dfs = table(spark, [], "airlines"), table(spark, [], "airports")
    silver = MonthlySilverTable(f"{tmp_path}/silver", flights_df, *lookup_dfs)
    silver.build()
    silver.reload_month(table(spark, [], "flight_updates"), 2023, 2)
    assert len(silver.read().inputFiles()) == 3


def test_reload_month_drops_partition_when_all_flights_are_deleted(spark, monthly):
    delete_event = update(1, "2024-02-01", "delete", flight_number=3, year=2024)
    monthly.reload_month(table(spark, [delete_event], "flight_updates"), 2024, 1)
    assert values(monthly.monthly_totals()) == [(2023, 1, 3, 0)]


def test_summary_applies_each_batch_exactly_once_after_restart(
    spark, tmp_path, flights, updates
):
    summary = DailySummaryTable(spark, f"{tmp_path}/summary")
    summary.rebuild(flights)
    unaffected_files = summary.versions.read([202401]).inputFiles()
    refresh_summary(summary, flights, updates, 1)
    with failing_commit(), pytest.raises(OSError):
        refresh_summary(summary, flights, updates, 2)

    restarted = DailySummaryTable(spark, f"{tmp_path}/summary")
    for _ in range(2):
        catch_up(restarted, flights, updates)
        refresh_summary(restarted, flights, updates, 1)
    assert values(restarted.read()) == [
        (date(2023, 1, 2), 1, 0, 30),
        (date(2024, 1, 2), 2, 0, 0),
    ]
    assert restarted.versions.version().number == 2
    assert restarted.versions.read([202401]).inputFiles() == unaffected_files != []


@pytest.mark.parametrize("batches", [1, 5])
def test_incremental_refresh_matches_full_rebuild(
    spark, tmp_path, awkward_dir, batches
):
    flights = read_flights(spark, awkward_dir)
    updates = read_flight_updates(spark, awkward_dir)
    summary = DailySummaryTable(spark, f"{tmp_path}/summary")
    catch_up(summary, flights, updates, batches)
    expected_df = daily_summary(with_flight_date(apply_updates(flights, updates)))
    assert_same_rows(summary.read(), expected_df)
