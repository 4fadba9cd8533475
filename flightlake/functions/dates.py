"""Column expressions for flight dates and times.

All times are timezone-naive and treated as directly comparable. They are represented as integer
minutes since the Unix epoch, which keeps arithmetic exact and independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, expr, trunc, try_to_date, when

from flightlake.functions.csv_text import whole_number_sql

MINUTES_PER_DAY = 1440

DATE_PARTS = ("year", "month", "day")


def _date_sql(year: str, month: str, day: str) -> tuple[str, str]:
    """Return SQL for a validity check and for the date, given three integer expressions."""
    is_valid = f"""
        {year} BETWEEN 1 AND 9999 AND {month} BETWEEN 1 AND 12 AND {day} BETWEEN 1 AND 31 AND (
            {day} <= 28
            OR {month} <> 2 AND ({day} <= 30 OR {month} NOT IN (4, 6, 9, 11))
            OR {day} = 29 AND {year} % 4 = 0 AND ({year} % 100 <> 0 OR {year} % 400 = 0))"""
    # make_date raises on an invalid date, so pass a null year for those rows instead.
    return is_valid, f"make_date(if({is_valid}, {year}, NULL), {month}, {day})"


# The casts are no-ops for integer columns; they matter when the schema was inferred from dirty CSV.
_HAS_DATE, _FLIGHT_DATE = _date_sql(*map(whole_number_sql, DATE_PARTS))


def _is_valid_hhmm_sql(column: str) -> str:
    return f"{column} BETWEEN 0 AND 2400 AND {column} % 100 < 60"


def _hhmm_to_minutes_sql(column: str) -> str:
    return f"if({_is_valid_hhmm_sql(column)}, {column} DIV 100 * 60 + {column} % 100, NULL)"


def has_valid_date() -> Column:
    """Return a predicate for a non-null `flight_date()`. Its range checks push down to Parquet."""
    return expr(_HAS_DATE)


def has_scheduled_departure() -> Column:
    """Return a predicate for a non-null `scheduled_departure_epoch_minutes()`."""
    return expr(f"{_HAS_DATE} AND {_is_valid_hhmm_sql('scheduled_departure')}")


def flight_date(*, from_integers: bool = False) -> Column:
    """Build a date from `year`, `month` and `day`; null if a part is null or the date is invalid.

    If the parts are already integers, set `from_integers` to skip the casts and speed up planning.
    """
    return expr(_date_sql(*DATE_PARTS)[1] if from_integers else _FLIGHT_DATE)


def month_start() -> Column:
    """Return the first day of the flight's month; null if the flight date is invalid."""
    return trunc(flight_date(), "month")


def date_text() -> Column:
    """Join the non-null date parts with dashes and no zero padding, as in `2023-1-5`."""
    return concat_ws("-", "year", "month", "day")


def parse_date(text: Column) -> Column:
    """Parse a year-month-day string as a date; null if incomplete or invalid."""
    return when(
        text.rlike(r"^0*[1-9]\d{0,3}-\d\d?-\d\d?\z"), try_to_date(text, "y-M-d")
    )


def hhmm_to_minutes(column: str) -> Column:
    """Convert an HHMM time, up to 2400, to minutes after midnight; null if invalid."""
    return expr(_hhmm_to_minutes_sql(column))


def departure_hour() -> Column:
    """Return the hour of `scheduled_departure`, from 0 to 24; null if the time is invalid."""
    return expr(f"{_hhmm_to_minutes_sql('scheduled_departure')} DIV 60")


def scheduled_departure_epoch_minutes() -> Column:
    """Return the scheduled departure in epoch minutes; null if the date or time is invalid."""
    midnight = f"bigint(unix_date({_FLIGHT_DATE})) * {MINUTES_PER_DAY}"
    return expr(f"{midnight} + {_hhmm_to_minutes_sql('scheduled_departure')}")


def epoch_minutes_to_timestamp(column: str) -> Column:
    """Convert a column of epoch minutes to `TIMESTAMP_NTZ`."""
    return expr(f"TIMESTAMP_NTZ '1970-01-01' + {column} * INTERVAL '1' MINUTE")
