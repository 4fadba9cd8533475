"""Helpers for building small test tables and comparing results."""

import datetime
import math
from contextlib import contextmanager, suppress
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
from pyspark.sql.functions import udf

from flightlake import schema
from flightlake.sources import files

TABLE_TYPES = {
    "flights": schema.FLIGHT_TYPES,
    "airlines": schema.AIRLINE_TYPES,
    "airports": schema.AIRPORT_TYPES,
    "flight_lines": schema.LINE_TYPES,
    "flight_updates": schema.UPDATE_TYPES,
}

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

_DEFAULT_FLIGHT = {
    "year": 2023,
    "month": 1,
    "day": 2,
    "day_of_week": 1,
    "airline": "AA",
    "flight_number": 1,
    "tail_number": "T1",
    "origin_airport": "AAA",
    "destination_airport": "BBB",
    "scheduled_departure": 800,
    "departure_delay": 0,
    "taxi_out": 10,
    "scheduled_time": 60,
    "distance": 300,
    "arrival_delay": 0,
    "diverted": 0,
    "cancelled": 0,
}


def make_flight(route=None, **overrides):
    """Build an on-time flight record with optional overrides; `route` has the form "AAA-BBB"."""
    route_fields = dict(zip(schema.ROUTE, route.split("-"))) if route else {}
    return _DEFAULT_FLIGHT | route_fields | overrides


def update(update_id, issued_at, change_type="upsert", **overrides):
    """Build an update record for `make_flight(**overrides)`; `issued_at` is an ISO timestamp."""
    timestamp = datetime.datetime.fromisoformat(issued_at)
    return make_flight(
        update_id=update_id, issued_at=timestamp, change_type=change_type, **overrides
    )


def make_arrow_table(rows, table_name):
    """Build an Arrow table from dicts using the named table's schema; missing values are null."""
    fields = [
        (column, _ARROW_TYPES[dtype])
        for column, dtype in TABLE_TYPES[table_name].items()
    ]
    return pa.Table.from_pylist(list(rows), pa.schema(fields))


def table(spark, rows, table_name="flights"):
    """Return the result of `make_arrow_table` as a DataFrame."""
    return spark.createDataFrame(make_arrow_table(rows, table_name))


def upper_cased(rows):
    """Convert column names to upper case, matching Bronze tables ingested from CSV exports."""
    return rows.toDF(*(name.upper() for name in rows.columns))


def _to_tuples(arrow_table):
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def values(df, *columns):
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = _to_tuples((df.select(*columns) if columns else df).toArrow())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql(data_dir, sql):
    """Run a DuckDB query over the Parquet tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_name in TABLE_TYPES:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(sql).to_arrow_table()


def _to_sorted_tuples(arrow_table):
    # Use float columns as the last sort keys so rounding differences cannot change the row order.
    fields = sorted(
        arrow_table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return _to_tuples(
        arrow_table.sort_by([(field.name, "ascending") for field in fields])
    )


def assert_same_rows(actual, expected):
    """Assert that both results have the same column names, types and rows, ignoring row order."""
    actual, expected = (
        result if isinstance(result, pa.Table) else result.toArrow()
        for result in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for got, wanted in zip(_to_sorted_tuples(actual), _to_sorted_tuples(expected)):
        assert got == wanted or all(map(_is_close, got, wanted)), f"{got} != {wanted}"


def _is_close(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-9)
    return got == wanted


@contextmanager
def settings(spark, changed):
    """Temporarily override the Spark session configuration."""
    original_conf = {key: spark.conf.get(key) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def measure_shuffle_bytes(spark, action):
    """Return the size of the shuffle files written by `action` with auto-broadcast disabled."""
    disk_block_manager = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    )
    local_dirs = [Path(local_dir) for local_dir in disk_block_manager.localDirsString()]

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in local_dir.glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    total_bytes = 0
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        action()
    for path in list_shuffle_files() - existing_files:
        with suppress(FileNotFoundError):
            total_bytes += path.stat().st_size
    return total_bytes


def with_read_counter(rows, accumulator):
    """Return the flights or updates unchanged, incrementing `accumulator` for each row read."""

    def count_read(_):
        accumulator.add(1)
        return True

    return rows.filter(udf(count_read, "boolean")("taxi_out"))


@contextmanager
def failing_commit(after=0):
    """Allow the first `after` commits, then fail each later one after its data has been written."""
    original_rename = files.rename
    commit_counter = count()

    def rename_or_fail(*args):
        if next(commit_counter) >= after:
            raise OSError("lost the connection to the file system")
        original_rename(*args)

    with mock.patch.object(files, "rename", rename_or_fail):
        yield
