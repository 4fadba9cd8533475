"""Tests for CSV and Parquet I/O, versioned tables and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql.functions import expr

from flightlake.schema import AIRLINE_TYPES, FLIGHT_COLUMNS
from flightlake.sources import scratch
from flightlake.sources.csv_files import read_csv, write_csv
from flightlake.sources.deliveries import (
    Deliveries,
    LineCounts,
    load_or_quarantine,
    read_lines,
)
from flightlake.sources.parquet import read_parquet, write_counted, write_parquet
from flightlake.sources.versioned import VersionedTable
from tests.support import settings, table, values


def write_csv_file(directory, text, file_name="table.csv"):
    (directory / file_name).write_text(text)
    return str(directory / file_name)


def test_csv_with_inferred_schema_pads_short_rows_with_nulls(spark, tmp_path):
    df = read_csv(spark, write_csv_file(tmp_path, 'N,TEXT,X\n0005,"x, y",1.5\n,z\n'))
    assert df.dtypes == [("N", "int"), ("TEXT", "string"), ("X", "double")]
    assert values(df) == [(None, "z", None), (5, "x, y", 1.5)]


def test_explicit_schema_is_matched_by_column_name(spark, tmp_path):
    path = write_csv_file(tmp_path, "EXTRA,CODE,N\n01,007,0005\n")
    assert values(read_csv(spark, path, {"n": "int", "code": "string"})) == [
        ("01", "007", 5)
    ]


def test_explicit_schema_raises_on_malformed_value(spark, tmp_path):
    df = read_csv(spark, write_csv_file(tmp_path, "N\nNA\n"), {"n": "int"})
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        df.collect()


def test_read_csv_raises_on_mismatched_headers(spark, tmp_path):
    write_csv_file(tmp_path, "A,B\n1,2\n", "one.csv")
    write_csv_file(tmp_path, "B,A\n2,1\n", "two.csv")
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_csv(spark, str(tmp_path), {"a": "int", "b": "int"}).collect()


@pytest.mark.parametrize("multiline", [False, True])
def test_csv_round_trip_preserves_strings(spark, tmp_path, multiline):
    strings = [
        " a ",
        " ",
        '"',
        '""',
        'a,"b"',
        "a\\",
        '\\"',
        "#a",
        "NA",
        "null",
        "é😀",
        "\t",
        None,
    ]
    strings += ["a\nb", "a\r\nb", "\n"] if multiline else []
    original_df = table(
        spark, [{"iata_code": text, "airline": text} for text in strings], "airlines"
    )
    write_csv(original_df, f"{tmp_path}/out")
    reloaded_df = read_csv(spark, f"{tmp_path}/out", AIRLINE_TYPES, multiline=multiline)
    assert values(reloaded_df) == values(original_df)


def test_parquet_writes_respect_save_mode(spark, tmp_path):
    path = f"{tmp_path}/out"
    assert write_counted(spark.range(5), path) == 5
    write_parquet(spark.range(2), path, mode="overwrite")
    write_parquet(spark.range(1), path, mode="append")
    with pytest.raises(AnalysisException):
        write_parquet(spark.range(9), path)
    assert values(read_parquet(spark, path)) == [(0,), (0,), (1,)]


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    raw_lines = [f"line {line_no}" * (line_no % 3) for line_no in range(1, 500)]
    for file_name in ("one.csv", "two.csv"):
        write_csv_file(tmp_path, "\n".join(raw_lines), file_name)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        rows = values(read_lines(spark, str(tmp_path)))
    assert [row[1:] for row in rows] == list(enumerate(raw_lines, start=1)) * 2


def test_load_or_quarantine_accounts_for_every_input_line(spark, tmp_path):
    # Synthetic lines, intentionally malformed.
    header = "DAY,MONTH,YEAR,DISTANCE"
    raw_lines = [
        header,
        "2,1,2023,15.9",
        "",
        header,
        "2,1",
        "2,1,2023,NA",
        "30,2,2023,1",
    ]
    rows = [
        {"file_name": "f", "line_no": n, "line_text": text}
        for n, text in enumerate(raw_lines)
    ]
    deliveries = Deliveries(table(spark, rows, "flight_lines"))
    counts = load_or_quarantine(deliveries, f"{tmp_path}/good", f"{tmp_path}/bad")
    assert counts == LineCounts(accepted=1, rejected=3, skipped=2, headers=1)
    accepted_df, rejected_df = (
        read_parquet(spark, f"{tmp_path}/{name}") for name in ("good", "bad")
    )
    assert accepted_df.columns == ["file_name", "line_no", *FLIGHT_COLUMNS]
    assert values(accepted_df, "year", "day", "distance", "tail_number") == [
        (2023, 2, 15, None)
    ]
    assert values(rejected_df, "line_no", "reason") == [
        (4, "field_count"),
        (5, "bad_number"),
        (6, "bad_date"),
    ]


@pytest.fixture
def versioned(spark, tmp_path):
    versioned_table = VersionedTable(spark, f"{tmp_path}/table", expr("id DIV 10"))
    versioned_table.overwrite(spark.range(8, 12).selectExpr("id", "'old' AS text"))
    return versioned_table


def test_upsert_preserves_other_partitions_and_earlier_versions(spark, versioned):
    original_files = versioned.read([0]).inputFiles()
    versioned.upsert(
        spark.range(11, 13).selectExpr("id", "'new' AS text"), ["id"], progress=4
    )
    assert dict(values(versioned.read())) == {
        8: "old",
        9: "old",
        10: "old",
        11: "new",
        12: "new",
    }
    assert versioned.read([0]).inputFiles() == original_files
    assert versioned.read(number=0).filter("text = 'old'").count() == 4
    assert versioned.has_reached(4)
    assert not versioned.has_reached(5)


def test_replace_with_empty_dataframe_clears_partition(versioned):
    versioned.replace([1], versioned.read().limit(0))
    assert values(versioned.read(), "id") == [(8,), (9,)]


@pytest.mark.parametrize("pointer", ["0", ""], ids=["behind", "half-written"])
def test_latest_version_is_recovered_when_pointer_is_stale_or_corrupt(
    versioned, pointer
):
    for progress in (1, 2):
        versioned.replace([1], versioned.read([1]), progress)
    Path(versioned.path, "versions", ".latest.json.crc").unlink()
    Path(versioned.path, "versions", "latest.json").write_text(pointer)
    assert versioned.version().progress == 2


def test_failed_write_leaves_rows_and_progress_unchanged(versioned):
    original_rows = values(versioned.read())
    failing_df = versioned.read().withColumn(
        "text", expr("if(id = 11, raise_error('lost'), 'new')")
    )
    with pytest.raises((SparkRuntimeException, Py4JJavaError), match="lost"):
        versioned.overwrite(failing_df, progress=1)
    assert values(versioned.read()) == original_rows
    assert not versioned.has_reached(1)


def test_scratch_store_writes_to_checkpoint_dir_and_collects_metrics(spark):
    materialized = scratch.store(
        spark.range(4).selectExpr("id", "'abc' AS text"), "t", top="max(id)"
    )
    assert (materialized.row_count, materialized.size_bytes, materialized.metrics) == (
        4,
        4 * 27,
        {"top": 3},
    )
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        path.startswith(checkpoint_uri) for path in materialized.rows.inputFiles()
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    stub_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.make_scratch_path(
            SimpleNamespace(conf={}, sparkContext=stub_context), "t"
        )


def test_scratch_path_falls_back_to_temp_dir_in_local_mode(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path / "with space"))
    stub_context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    stub_session = SimpleNamespace(
        conf={}, sparkContext=stub_context, _jvm=spark._jvm, _jsc=spark._jsc
    )
    write_parquet(spark.range(1), scratch.make_scratch_path(stub_session, "t"))
    assert list(tmp_path.glob("with space/*/t/*.parquet"))
