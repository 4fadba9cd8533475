"""End-to-end tests for the CLI commands."""

import pytest

from flightlake.catalog import discover_queries
from flightlake.changes.daily_table import DailySummaryTable
from flightlake.changes.flight_table import FlightTable
from flightlake.cli import main
from flightlake.sources.csv_files import write_csv
from flightlake.sources.parquet import read_parquet
from tests.awkward_data import write_tables
from tests.raw_exports import write_exports
from tests.support import make_flight, table, update, values

pytestmark = pytest.mark.usefixtures("spark")


def run(command):
    assert main(command.split()) == 0


@pytest.fixture
def data(tmp_path):
    rows_by_table = {
        "flights": [make_flight(), make_flight(day=9)],
        "airlines": [{"iata_code": "AA", "airline": "Alpha"}],
        "airports": [{"iata_code": "AAA"}, {"iata_code": "BBB"}],
        "flight_updates": [update(1, "2023-02-01", "delete")],
    }
    return write_tables(tmp_path, rows_by_table)


def test_layers_run_individually_and_can_be_explored(tmp_path, capsys):
    lake_option = f"--lake {tmp_path}/lake"
    run(f"bronze --raw {write_exports(tmp_path)} {lake_option} --month all")
    run(f"silver {lake_option} --strict")
    run(f"gold {lake_option}")
    run(f"explore first_days {lake_option}")
    run(f"explore gold_check {lake_option}")
    run(f"explore flights --describe {lake_option}")
    stdout = capsys.readouterr().out
    assert "2015-02-01" in stdout
    assert "daily_summary" in stdout
    assert "6 rows" in stdout


def test_failed_refresh_logs_layer_and_exits_nonzero(tmp_path, caplog):
    assert main(f"refresh --raw {tmp_path}/nowhere --lake {tmp_path}/lake".split()) == 1
    assert "bronze layer" in caplog.text


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    stdout = capsys.readouterr().out
    assert all(query.__doc__ in stdout for query in discover_queries().values())


def test_query_writes_result_to_output_path(spark, data):
    run(f"query distinct_airline_codes --data {data} --out {data}/out")
    assert values(read_parquet(spark, f"{data}/out")) == [("AA",)]


def test_query_accepts_only_supported_parameters(spark, data):
    run(
        f"query flights_as_of --data {data} --cut-offs 2023-02-01 2023-02-02 --out {data}/out"
    )
    totals = values(read_parquet(spark, f"{data}/out"), "as_of", "total_flights")
    assert [(as_of.day, flight_count) for as_of, flight_count in totals] == [
        (1, 2),
        (2, 1),
    ]
    with pytest.raises(SystemExit, match="does not take --year"):
        run(f"query flights_as_of --data {data} --year 2023")


def test_model_trained_without_cancellations_can_score(spark, data):
    run(f"train cancellation --data {data} --model {data}/model")
    run(f"score cancellation --data {data} --model {data}/model --out {data}/out")
    probabilities = values(read_parquet(spark, f"{data}/out"), "cancel_probability")
    assert [0 < probability < 0.5 for (probability,) in probabilities] == [True, True]


def test_validation_commands_write_output_tables(spark, tmp_path, data):
    (tmp_path / "delivery.csv").write_text("YEAR,MONTH,DAY\n2023,1,2\n2023,1\n")
    run(f"validate --inbox {tmp_path}/delivery.csv --out {data}/lines")
    run(f"gate --data {data} --out {data}/gate --run-date 2023-01-05")
    for name in (
        "lines/accepted",
        "lines/quarantine",
        "gate/passed",
        "gate/quarantine",
    ):
        assert read_parquet(spark, f"{data}/{name}").count() == 1


def test_update_commands_apply_update_feed(spark, data):
    flight_table = FlightTable(spark, f"{data}/merged")
    run(f"merge --data {data} --table {data}/merged")
    assert flight_table.read().count() == 1
    run(f"restore --data {data} --table {data}/merged --as-of 2023-01-31T12:00")
    assert flight_table.read().count() == 2
    run(f"summarize --data {data} --table {data}/days")
    assert DailySummaryTable(spark, f"{data}/days").read().count() == 1
    run(f"backfill --data {data} --table {data}/silver")
    run(f"backfill --data {data} --table {data}/silver --reload 2023 1")
    assert values(read_parquet(spark, f"{data}/silver"), "day") == [(9,)]


def test_incremental_loads_are_idempotent(spark, tmp_path, data):
    (tmp_path / "delivery.csv").write_text("YEAR,MONTH,DAY\n2023,1,2\n")
    for _ in range(2):
        run(
            f"deliver --data {data} --inbox {tmp_path}/delivery.csv --table {data}/lake"
        )
        run(f"star --data {data} --table {data}/star --load-id 1 --database analysts")
    assert read_parquet(spark, f"{data}/lake/runs/*/silver").count() == 3
    assert spark.table("analysts.fact_flight").count() == 2


def test_streams_can_be_chained(spark, data):
    write_csv(table(spark, [make_flight(month=2), make_flight()]), f"{data}/inbox")
    run(f"stream bronze --inbox {data}/inbox --table {data}/bronze --month 2")
    run(f"stream silver --inbox {data}/bronze --table {data}/silver --data {data}")
    assert values(read_parquet(spark, f"{data}/silver"), "month", "airline_name") == [
        (2, "Alpha")
    ]
