"""Cast, date and classify flights. These are narrow transformations that also run on streams."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when

from flightlake.functions.csv_text import try_cast_integer
from flightlake.functions.dates import (
    DATE_PARTS,
    date_text,
    flight_date,
    has_valid_date,
    has_scheduled_departure,
    scheduled_departure_epoch_minutes,
)
from flightlake.functions.nulls import all_not_null
from flightlake.functions.status import (
    DELAY_THRESHOLD_MINUTES,
    LONG_DELAY_THRESHOLD_MINUTES,
    flight_status,
    is_long_delay,
)
from flightlake.schema import quoted

DEFAULT_MONTH = 1

# The columns that Silver guarantees to be 32-bit integers.
INTEGER_COLUMNS = (
    "departure_delay",
    "arrival_delay",
    "cancelled",
    "diverted",
    "distance",
)


def filter_by_month(flights: DataFrame, month: int | None = DEFAULT_MONTH) -> DataFrame:
    """Filter flights to `month` in any year, or return all flights if `month` is `None`."""
    return (
        flights if month is None else flights.filter(try_cast_integer("month") == month)
    )


def _raise_if_null(
    value: Column, is_required: Column, error_prefix: str, raw_value: Column
) -> Column:
    message = concat(lit(f"{error_prefix}: "), raw_value.cast("string"))
    return when(is_required & value.isNull(), raise_error(message)).otherwise(value)


def cast_integers(
    flights: DataFrame,
    columns: Collection[str] = INTEGER_COLUMNS,
    *,
    strict: bool = False,
) -> DataFrame:
    """Cast `columns` to 32-bit integers, truncating fractions and preserving nulls.

    An unparseable or out-of-range value becomes null, or fails the job if `strict` is set.
    """
    casts = {}
    for name, dtype in flights.dtypes:
        if name.lower() not in columns or dtype == "int":
            continue
        raw_value = col(quoted(name))
        value = try_cast_integer(name)
        if strict:
            value = _raise_if_null(
                value, raw_value.isNotNull(), f"unreadable number in {name}", raw_value
            )
        casts[name] = value
    return flights.withColumns(casts) if casts else flights


def with_flight_date(flights: DataFrame, *, strict: bool = False) -> DataFrame:
    """Add `flight_date`. An invalid date becomes null, or fails the job if `strict` is set.

    A missing year, month or day always yields null and is never imputed.
    """
    date_part_types = {
        dtype for name, dtype in flights.dtypes if name.lower() in DATE_PARTS
    }
    date = flight_date(from_integers=date_part_types == {"int"})
    if strict:
        date = _raise_if_null(
            date, all_not_null("year", "month", "day"), "impossible date", date_text()
        )
    return flights.withColumn("flight_date", date)


def filter_dated_flights(flights: DataFrame, *required_columns: str) -> DataFrame:
    """Keep flights with a valid date and non-null `required_columns`, and add `flight_date`."""
    return with_flight_date(
        flights.filter(has_valid_date() & all_not_null(*required_columns))
    )


def filter_timed_flights(flights: DataFrame, *required_columns: str) -> DataFrame:
    """Keep flights with a scheduled departure and non-null `required_columns`.

    Adds `minute`, the scheduled departure in epoch minutes.
    """
    valid_flights = flights.filter(
        has_scheduled_departure() & all_not_null(*required_columns)
    )
    # The coalesce default is never used. It marks `minute` as non-nullable, so joins on it
    # do not add a null check that evaluates the expression a second time.
    return valid_flights.withColumn(
        "minute", coalesce(scheduled_departure_epoch_minutes(), lit(0))
    )


def clean_flights(
    flights: DataFrame,
    *,
    strict: bool = False,
    delay_minutes: int = DELAY_THRESHOLD_MINUTES,
    long_delay_minutes: int = LONG_DELAY_THRESHOLD_MINUTES,
) -> DataFrame:
    """Cast the integer columns and add `flight_date`, `flight_status` and `is_long_delay`.

    No rows or columns are dropped. Delays are truncated before classification, so a delay of
    15.9 minutes counts as on time.
    """
    typed_flights = with_flight_date(
        cast_integers(flights, strict=strict), strict=strict
    )
    return typed_flights.withColumns(
        {
            "flight_status": flight_status(delay_minutes),
            "is_long_delay": is_long_delay(long_delay_minutes),
        }
    )
