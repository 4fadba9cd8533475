"""Test column expressions, using Python's `datetime` and `csv` modules as references."""

import csv
import datetime
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from flightlake.functions import csv_text, dates, measures, periods, status
from flightlake.functions.text import upper_case
from tests.support import settings, table, values


def column(spark, items):
    return spark.createDataFrame(pa.table({"x": items}))


def date_or_none(year, month, day):
    try:
        return datetime.date(year, month, day)
    except (TypeError, ValueError):
        return None


@pytest.fixture
def date_parts(spark):
    years = [None, -4, 0, 1, 23, 1582, 1900, 2000, 2023, 2024, 9999, 10000, 2**31 - 1]
    combinations = product(years, [None, *range(-1, 15)], [None, *range(-1, 34)])
    return table(
        spark, [dict(zip(("year", "month", "day"), parts)) for parts in combinations]
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_dates_match_python_datetime_and_never_raise(spark, date_parts, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed_col = dates.parse_date(dates.date_text())
        rows = values(
            date_parts, "year", "month", "day", dates.flight_date(), parsed_col
        )
        valid_count = date_parts.filter(dates.has_valid_date()).count()
    for year, month, day, flight_date, parsed_date in rows:
        assert flight_date == parsed_date == date_or_none(year, month, day)
    assert valid_count == sum(row[3] is not None for row in rows)


def test_scheduled_departure_accepts_only_valid_hhmm_times(spark):
    hhmm_values = [None, -1, 0, 5, 59, 60, 1259, 1260, 2359, 2400, 2401, 2**31 - 1]
    date_fields = {"year": 1969, "month": 12, "day": 31}
    flights_df = table(
        spark, [date_fields | {"scheduled_departure": hhmm} for hhmm in hhmm_values]
    )
    valid_df = flights_df.withColumn(
        "minute", dates.scheduled_departure_epoch_minutes()
    ).filter("minute IS NOT NULL")
    assert values(
        valid_df, "scheduled_departure", dates.epoch_minutes_to_timestamp("minute")
    ) == [
        (0, datetime.datetime(1969, 12, 31, 0, 0)),
        (5, datetime.datetime(1969, 12, 31, 0, 5)),
        (59, datetime.datetime(1969, 12, 31, 0, 59)),
        (1259, datetime.datetime(1969, 12, 31, 12, 59)),
        (2359, datetime.datetime(1969, 12, 31, 23, 59)),
        (2400, datetime.datetime(1970, 1, 1, 0, 0)),
    ]


@pytest.mark.parametrize(
    "chosen", [[], [202301], [0], [0, 202312, 202401, 202402, 101]]
)
def test_period_filter_matches_month_key(date_parts, chosen):
    filtered_df = date_parts.filter(periods.in_periods(chosen))
    assert values(filtered_df) == values(
        date_parts.filter(periods.flight_month_key().isin(chosen))
    )


def test_status_predicates_match_flight_status(spark):
    flags = [None, 0, 1, 2]
    delays = [None, -5, 15, 16, 60, 61]
    columns = ("cancelled", "diverted", "arrival_delay")
    flights_df = table(
        spark, [dict(zip(columns, row)) for row in product(flags, flags, delays)]
    )
    predicates = [
        status.is_cancelled(),
        status.is_flown(),
        status.is_delayed(),
        status.is_disrupted(),
    ]
    assert set(values(flights_df, status.flight_status(), *predicates)) == {
        ("Cancelled", True, False, False, True),
        ("Diverted", False, False, False, True),
        ("Delayed", False, True, True, True),
        ("OnTime", False, True, False, False),
    }


def test_metrics_round_half_away_from_zero(spark):
    metrics_df = column(spark, [1.005, -1.005, 0.125, 2.674])
    assert values(metrics_df, measures.round_metric("x")) == [
        (-1.01,),
        (0.13,),
        (1.01,),
        (2.67,),
    ]


def test_percentage_is_null_for_zero_denominator(spark):
    assert values(column(spark, [0, 4]), measures.percentage(lit(1), "x")) == [
        (None,),
        (25.0,),
    ]


def test_split_fields_matches_csv_module_for_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(1, 8)
        for chars in product('a," ', repeat=length)
    ]
    for line, fields in values(column(spark, lines), "x", csv_text.split_fields("x")):
        assert fields == next(csv.reader([line])), line


def test_split_fields_preserves_long_quoted_field(spark):
    line = '1,"' + 'said ""no"", ' * 50_000 + '",2'
    [(fields,)] = values(column(spark, [line]), csv_text.split_fields("x"))
    assert fields == ["1", 'said "no", ' * 50_000, "2"]


def test_integer_cast_truncates_toward_zero_and_returns_null_for_invalid_input(spark):
    valid_cases = {
        "0005": 5,
        "15.9": 15,
        "-15.9": -15,
        "-0.5": 0,
        "2147483647.9": 2**31 - 1,
    }
    invalid_cases = dict.fromkeys(
        ["", "NA", "-", " 5", "5\n", "+5", "5.", ".5", "1e3", "2147483648"]
    )
    input_df = column(spark, [*valid_cases, *invalid_cases])
    assert (
        dict(values(input_df, "x", csv_text.try_cast_integer("x")))
        == valid_cases | invalid_cases
    )


def test_upper_case_handles_non_ascii_text(spark):
    for text, upper in values(
        column(spark, ["aB1 ", "éa", "ß", ""]), "x", upper_case(col("x"))
    ):
        assert upper == text.upper()
