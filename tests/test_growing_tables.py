"""Test incremental loads into the delivery lake and star schema, including reruns and failures."""

from datetime import date

import pytest

from flightlake.plans.delivery_lake import DeliveryLake
from flightlake.plans.star_schema import StarSchema
from tests.support import failing_commit, make_flight, table, values


@pytest.fixture
def lists(spark):
    code_name_pairs = [("AA", "Beta"), ("AA", "Alpha"), ("ZZ", None), (None, "Nobody")]
    airlines = [{"iata_code": code, "airline": name} for code, name in code_name_pairs]
    return table(spark, airlines, "airlines"), table(spark, [], "airports")


def test_each_delivered_file_is_loaded_into_gold_exactly_once(spark, tmp_path, lists):
    # Synthetic CSV files with deliberately inconsistent headers and dirty values.
    lines_by_file = {
        "one": [
            "DAY,MONTH,YEAR,DEPARTURE_DELAY,TAXI_IN",
            "2,1,2023,15.9,7",
            "2,1,2023,NA,",
        ],
        "two": ["AIRLINE,ARRIVAL_DELAY", "AA,16.0"],
        "empty": ["YEAR"],
    }

    def load_files(*file_names):
        lines = [
            (name, *line)
            for name in file_names
            for line in enumerate(lines_by_file[name])
        ]
        rows = [
            dict(zip(("file_name", "line_no", "line_text"), line)) for line in lines
        ]
        return lake.load(table(spark, rows, "flight_lines"))

    lake = DeliveryLake(spark, f"{tmp_path}/lake", *lists)
    lake.start(table(spark, [make_flight()]))
    assert load_files("one") == 1
    gold_before_failure = values(lake.gold())
    with failing_commit(), pytest.raises(OSError):
        load_files("two")
    assert values(lake.gold()) == gold_before_failure
    assert [load_files(*lines_by_file), load_files(*lines_by_file), lake.runs()] == [
        2,
        0,
        3,
    ]

    assert values(lake.loaded_files()) == [("empty", 0), ("one", 2), ("two", 1)]
    assert values(lake.read("bronze"), "taxi_in") == [(None,)] * 3 + [(7,)]
    assert lake.read("silver").count() == 6
    assert values(lake.gold().drop("gold_table")) == [
        (None, None, 2, None, None, None, None, None, None),
        (None, None, 2, None, None, 0, None, 0.0, None),
        (None, date(2023, 1, 2), 4, 0, None, None, None, None, 5.0),
        ("Alpha", None, 2, 0, 8.0, 1, 0.0, 50.0, None),
        ("Beta", None, 2, 0, 8.0, 1, 0.0, 50.0, None),
    ]


def test_incremental_load_adds_dimension_members_and_preserves_surrogate_keys(
    spark, tmp_path, lists
):
    star = StarSchema(spark, f"{tmp_path}/star")
    star.load(1, table(spark, [make_flight(), make_flight()]), *lists)
    initial_keys = values(star.check(), "dimension", "member_code", "member_key")
    new_flights_df = table(spark, [make_flight("AAA-AAA", airline="aa", day=32), {}])
    with failing_commit(after=3), pytest.raises(OSError):
        star.load(2, new_flights_df, *lists)
    for _ in range(2):
        star.load(2, new_flights_df, *lists)

    members_df = star.check()
    assert set(initial_keys) < set(
        values(members_df, "dimension", "member_code", "member_key")
    )
    assert values(members_df.drop("member_key")) == [
        ("airline", None, None, 1),
        ("airline", "AA", "Alpha", 2),
        ("airline", "ZZ", None, 0),
        ("airline", "aa", None, 1),
        ("airport", None, None, 2),
        ("airport", "AAA", None, 4),
        ("airport", "BBB", None, 2),
        ("date", None, None, 2),
        ("date", "2023-01-02", None, 2),
    ]
    star.publish("star")
    airline_counts_df = spark.sql(
        """SELECT member_name, count(*) FROM star.fact_flight
                         JOIN star.dim_airline ON airline_key = member_key GROUP BY 1"""
    )
    assert values(airline_counts_df) == [(None, 2), ("Alpha", 2)]

    date_dimension = star.dimensions["date"]
    date_dimension.overwrite(date_dimension.read().filter("member_code IS NULL"))
    with pytest.raises(RuntimeError, match="1 keys do not name exactly one member"):
        star.check()
