"""Tests for lake builds, failure handling, resumed refreshes and audits."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from flightlake.plans import audits
from flightlake.plans.bronze import RawSource, ingest_bronze
from flightlake.plans.gold import build_gold
from flightlake.plans.lake import (
    AIRLINE_PERFORMANCE,
    AIRLINES,
    AIRPORTS,
    DAILY_SUMMARY,
    FLIGHTS,
    FLIGHTS_ENRICHED,
    TABLE_ERRORS,
    Lake,
    LayerError,
)
from flightlake.plans.refresh import refresh
from flightlake.plans.silver import build_silver
from flightlake.sources.parquet import write_parquet
from tests.raw_exports import FLIGHTS_CSV, write_exports
from tests.support import values

EXPECTED_DAILY_SUMMARY = [
    (date(2015, 1, 1), 2, 0, 15.0),
    (date(2015, 1, 2), 2, 1, 70.0),
]


@pytest.fixture
def raw(tmp_path):
    return RawSource(write_exports(tmp_path))


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, f"{tmp_path}/lake")


def read_column_in_file_order(lake, table, column):
    part_files = sorted(Path(lake.path(table)).glob("part-*"))
    return [
        value
        for part_file in part_files
        for value in pq.read_table(part_file)[column].to_pylist()
    ]


def test_refresh_builds_all_layers_and_is_idempotent(lake, raw):
    for _ in range(2):
        assert refresh(lake, raw) == ["bronze", "silver", "gold"]
        assert values(audits.layer_row_counts(lake)) == [
            ("bronze", "airlines", 2, None),
            ("bronze", "airports", 2, None),
            ("bronze", "flights", 4, 4),
            ("gold", "airline_performance", 3, 4),
            ("gold", "daily_summary", 2, 4),
            ("silver", "flights_enriched", 4, 4),
        ]
    assert values(lake.read(DAILY_SUMMARY)) == EXPECTED_DAILY_SUMMARY
    assert read_column_in_file_order(lake, DAILY_SUMMARY, "flight_date") == [
        row[0] for row in EXPECTED_DAILY_SUMMARY
    ]
    assert read_column_in_file_order(lake, AIRLINE_PERFORMANCE, "airline_name") == [
        ' Beta, "B" ',
        "Alpha",
        None,
    ]
    assert ("gate change",) in values(lake.read(FLIGHTS_ENRICHED), "REMARKS")


@pytest.mark.parametrize(("month", "kept"), [(1, 4), (2, 1), (3, 0), (None, 6)])
def test_bronze_returns_ingested_flight_count(lake, raw, month, kept):
    assert ingest_bronze(lake, raw, month) == kept == lake.read(FLIGHTS).count()


def test_refresh_fails_on_missing_export_and_can_resume(lake, tmp_path):
    raw = RawSource(write_exports(tmp_path, "airlines", "airports"))
    with pytest.raises(LayerError, match="could not land flights") as exc_info:
        refresh(lake, raw)
    assert exc_info.value.layer == "bronze"
    assert all(Path(lake.path(table)).exists() for table in (AIRLINES, AIRPORTS))
    assert [path.name for path in Path(lake.root).iterdir()] == ["bronze"]

    write_exports(tmp_path, "flights")
    assert refresh(lake, raw, resume=True, until="silver") == ["bronze", "silver"]
    assert refresh(lake, raw, resume=True) == ["gold"]
    assert refresh(lake, raw, resume=True) == []
    assert values(lake.read(DAILY_SUMMARY)) == EXPECTED_DAILY_SUMMARY


def test_resume_rebuilds_when_exports_or_month_change(lake, raw, tmp_path):
    refresh(lake, raw, until="silver")
    (tmp_path / "flights.csv").write_text(
        FLIGHTS_CSV + "2015,1,3,C0,7,P0,P1,800,0,0,100,0,0,\n"
    )
    assert refresh(lake, raw, resume=True, until="silver") == ["bronze", "silver"]
    assert refresh(lake, raw, 2, resume=True, until="silver") == ["bronze", "silver"]


def test_reading_stale_or_incomplete_layer_raises(lake, raw, tmp_path):
    refresh(lake, raw)
    ingest_bronze(lake, raw)
    with pytest.raises(LayerError, match="silver layer: it is older"):
        build_gold(lake)
    with pytest.raises(LayerError, match="gold layer: it is older"):
        lake.read(DAILY_SUMMARY)

    with pytest.raises(LayerError, match="flights: .*; airlines: .*; airports: "):
        ingest_bronze(lake, RawSource(f"{tmp_path}/nowhere"))
    with pytest.raises(LayerError, match="bronze layer: its last build did not finish"):
        build_silver(lake)


@pytest.mark.parametrize("build", [build_silver, build_gold])
def test_nothing_is_written_when_input_is_unreadable(lake, build):
    with pytest.raises(AnalysisException):
        build(lake)
    assert not Path(lake.root).exists()


@pytest.mark.parametrize(
    ("build", "source"), [(build_silver, FLIGHTS), (build_gold, FLIGHTS_ENRICHED)]
)
def test_corrupt_input_leaves_downstream_tables_unchanged(lake, raw, build, source):
    refresh(lake, raw)
    downstream = [FLIGHTS_ENRICHED, AIRLINE_PERFORMANCE, DAILY_SUMMARY][
        source == FLIGHTS_ENRICHED :
    ]
    before = [
        (lake.read(table).inputFiles(), values(lake.read(table)))
        for table in downstream
    ]
    # Simulate a corrupt Parquet file.
    Path(lake.path(source), "part-99999.parquet").write_bytes(b"not a Parquet file")
    with pytest.raises(TABLE_ERRORS):
        build(lake)
    assert [
        (lake.read(table).inputFiles(), values(lake.read(table)))
        for table in downstream
    ] == before


def test_strict_resume_revalidates_non_strict_silver(lake, raw, tmp_path):
    refresh(lake, raw)
    assert refresh(lake, raw, resume=True, strict=True) == ["silver", "gold"]
    assert (
        refresh(lake, raw, resume=True, strict=True)
        == refresh(lake, raw, resume=True)
        == []
    )

    (tmp_path / "flights.csv").write_text(
        FLIGHTS_CSV + "2015,1,32,C0,7,P0,P1,800,0,0,100,0,0,\n"
    )
    refresh(lake, raw)
    with pytest.raises(LayerError, match="(?s)silver layer.*impossible date"):
        refresh(lake, raw, resume=True, strict=True)
    assert lake.read(FLIGHTS_ENRICHED).count() == 5
    assert values(lake.read(DAILY_SUMMARY)) == [
        (None, 1, 0, 0.0),
        *EXPECTED_DAILY_SUMMARY,
    ]


def test_resume_detects_same_size_edit_in_export_directory(lake, tmp_path):
    raw = RawSource(write_exports(tmp_path, "airlines", "airports"))
    part_file = tmp_path / "flights.csv" / "january.csv"
    part_file.parent.mkdir()
    part_file.write_text(FLIGHTS_CSV)
    refresh(lake, raw)
    part_file.write_text(FLIGHTS_CSV.replace("0005,70,", "0005,79,"))
    assert refresh(lake, raw, resume=True) == ["bronze", "silver", "gold"]
    assert values(lake.read(DAILY_SUMMARY), "avg_departure_delay") == [(15.0,), (79.0,)]


@pytest.mark.parametrize("other_month", ["2", "NA"])
def test_date_part_parsing_is_independent_of_inferred_type(
    lake, raw, tmp_path, other_month
):
    extra_lines = [
        f"2015,{month},3,C0,7,P0,P1,800,0,0,100,0,0,\n"
        for month in ("1.0", other_month)
    ]
    (tmp_path / "flights.csv").write_text(FLIGHTS_CSV + "".join(extra_lines))
    refresh(lake, RawSource(raw.path, infer_types=True))
    assert values(lake.read(DAILY_SUMMARY)) == [
        *EXPECTED_DAILY_SUMMARY,
        (date(2015, 1, 3), 1, 0, 0.0),
    ]


def test_silver_accepts_externally_written_bronze(spark, lake, raw):
    for table in (FLIGHTS, AIRLINES, AIRPORTS):
        write_parquet(raw.read(spark, table), lake.path(table))
    assert build_silver(lake) == 6


def test_malformed_numbers_require_schema_inference_and_fail_strict_silver(
    lake, raw, tmp_path
):
    (tmp_path / "flights.csv").write_text(
        FLIGHTS_CSV + "2015,1,3,C0,7,P0,P1,800,7.9,NA,100,0,0,\n"
    )
    inferred_source = RawSource(raw.path, infer_types=True)
    with pytest.raises(LayerError, match="bronze layer"):
        refresh(lake, raw)
    with pytest.raises(LayerError, match="(?s)silver layer.*unreadable number"):
        refresh(lake, inferred_source, strict=True)
    assert refresh(lake, inferred_source, resume=True) == ["silver", "gold"]
    assert values(lake.read(DAILY_SUMMARY)) == [
        *EXPECTED_DAILY_SUMMARY,
        (date(2015, 1, 3), 1, 0, 7.0),
    ]


def test_gold_check_reports_corrupt_table_and_continues(lake, raw):
    refresh(lake, raw)
    # Simulate a corrupt Parquet file.
    Path(lake.path(AIRLINE_PERFORMANCE), "part-99999.parquet").write_bytes(
        b"not a Parquet file"
    )
    assert values(audits.gold_check(lake), "table_name", "readable", "row_count") == [
        ("airline_performance", False, None),
        ("daily_summary", True, 2),
    ]
