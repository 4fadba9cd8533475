"""Tests that physical plans scale and that large-input code paths return the same results."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import expr, lit, spark_partition_id

from flightlake.catalog import discover_queries, load_reference_sql
from flightlake.changes.feed import apply_updates
from flightlake.changes.history import airline_totals_as_of
from flightlake.operators import sequences
from flightlake.schedule.rebooking import find_next_flight_after_cancellation
from flightlake.schedule.rotations import find_turnarounds
from flightlake.sources import scratch
from tests.support import assert_same_rows, make_flight, run_sql, settings, values

QUERIES = discover_queries()


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def steps(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_silver_runs_in_one_pass_without_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(QUERIES["silver_flights"](spark, sample_dir))
    assert steps(plan).count("BroadcastHashJoin") == 3
    assert "Exchange" not in steps(plan)
    assert "EqualTo(month,1)" in plan
    assert "Python" not in plan


def test_report_prunes_unused_columns(spark, sample_dir, plan_of):
    plan = plan_of(QUERIES["top_delayed_airlines"](spark, sample_dir))
    required_fields = (
        "month:int,airline:string,origin_airport:string,destination_airport:string"
    )
    assert f"struct<{required_fields},arrival_delay:int>" in plan


def test_worst_flights_applies_group_limit_before_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(QUERIES["worst_flights_per_airport"](spark, sample_dir))
    assert "WindowGroupLimit Exchange" in " ".join(steps(plan))


def test_orphan_flights_reuses_one_join_for_count_and_result(
    spark, sample_dir, plan_of, caplog
):
    with caplog.at_level("INFO", logger="flightlake"):
        orphans = QUERIES["orphan_flights"](spark, sample_dir)
    assert f"{orphans.count()} flights have an unlisted carrier code" in caplog.messages
    assert "Join" not in plan_of(orphans)


def test_materialized_table_is_broadcast_only_within_size_limit(
    spark, monkeypatch, plan_of
):
    materialized = scratch.store(spark.range(100), "numbers")
    assert "BroadcastHashJoin" in plan_of(
        spark.range(10**9).join(materialized.lookup, "id")
    )
    monkeypatch.setattr(scratch, "BROADCAST_LIMIT_BYTES", materialized.size_bytes - 1)
    assert "Broadcast" not in plan_of(
        spark.range(10**9).join(materialized.lookup, "id")
    )


@pytest.mark.parametrize("name", ["aircraft_turnarounds", "delay_propagation_chains"])
def test_results_match_reference_when_hot_keys_are_split(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(sequences, "MIN_HOT_ROWS", 0)
    expected = run_sql(awkward_dir, load_reference_sql(QUERIES[name]))
    assert expected.num_rows > 0
    assert_same_rows(QUERIES[name](spark, awkward_dir), expected)


def test_skewed_key_is_spread_across_tasks(spark):
    df = spark.range(240_000).selectExpr(
        "if(id % 3 = 0, -1, id % 5000) AS key",
        "0 AS tied",
        "id",
        "nullif(id % 7, 0) AS value",
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        sequenced = sequences.with_sequence_columns(
            df.union(df.filter("id < 1000")),
            ["key"],
            ["tied", "id"],
            previous=["value"],
            following=["value"],
        )
        # Reference `position`, or Spark prunes the window whose tasks are measured here.
        hot_key_count = expr("count_if(key = -1 AND position > 0) AS hot")
        per_task = sequenced.groupBy(spark_partition_id()).agg(hot_key_count)
        assert max(values(per_task, "hot")) < (80_000 / 3,)
    over_clause = "OVER (PARTITION BY key ORDER BY id)"
    expected = df.selectExpr(
        "*",
        f"bigint(row_number() {over_clause}) AS position",
        f"lag(value) {over_clause} AS previous_value",
        f"lead(value) {over_clause} AS next_value",
    )
    assert_same_rows(sequenced, expected)


def count_rows_per_window_task(sequenced):
    per_task = sequenced.groupBy(spark_partition_id()).agg(
        expr("count_if(position > 0) AS rows")
    )
    return [row_count for (row_count,) in values(per_task, "rows")]


def test_sequence_task_size_stays_bounded_for_large_input(spark):
    df = spark.range(900_000).selectExpr("id % 9000 AS key", "id")
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        task_sizes = count_rows_per_window_task(
            sequences.with_sequence_columns(df, ["key"], ["id"])
        )
    assert sum(task_sizes) == 900_000
    assert max(task_sizes) <= 250_000


def test_turnaround_task_size_stays_bounded_for_large_fleet(spark):
    columns = {name: lit(value) for name, value in make_flight("AAA-AAA").items()}
    columns["tail_number"] = expr("string(id DIV 10)")
    columns["scheduled_departure"] = expr("int(id % 10 * 200)")
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        task_sizes = count_rows_per_window_task(
            find_turnarounds(spark.range(600_000).withColumns(columns))
        )
    assert sum(task_sizes) == 540_000
    assert max(task_sizes) <= 250_000


# Disable automatic broadcast joins and scale the AQE skew join thresholds down to the test data.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def one_hot_flight(spark):
    """Return flights in several partitions, with a third of the rows sharing one flight key."""
    ids = spark.range(30_000, numPartitions=6)
    base_flights = ids.select(
        "id", *(lit(value).alias(name) for name, value in make_flight().items())
    )
    overrides = {
        "flight_number": "if(id % 3 = 0, 0, id % 100)",
        "origin_airport": "string(if(id % 3 = 0, 0, id % 100))",
        "arrival_delay": "hash(id)",
        "cancelled": "int(id % 10 > 0)",
        "scheduled_departure": "if(id % 10 > 0, 800, 900)",
    }
    flights = base_flights.withColumns(
        {name: expr(sql) for name, sql in overrides.items()}
    )
    return scratch.store(flights.drop("id"), "flights").rows


@pytest.mark.parametrize(
    "job",
    [
        lambda flights, updates: apply_updates(flights, updates),
        lambda flights, updates: airline_totals_as_of(
            flights, updates, [date(2024, 1, 1)]
        ),
        lambda flights, _: find_next_flight_after_cancellation(flights),
    ],
    ids=["merge", "as of", "next flight"],
)
def test_shuffle_joins_split_skewed_partitions(one_hot_flight, plan_of, job):
    updates = one_hot_flight.selectExpr(
        "*",
        "arrival_delay AS update_id",
        "TIMESTAMP_NTZ '2023-02-01' AS issued_at",
        "'upsert' AS change_type",
    )
    with settings(updates.sparkSession, LARGE_INPUT_CONF):
        result = job(one_hot_flight, updates)
        result.toArrow()
    assert "skew=true" in plan_of(result)
