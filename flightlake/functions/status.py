"""Flight status expressions. A null flag or delay never matches, so the results are never null."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# A flight counts as delayed or long delayed when its arrival delay exceeds these thresholds.
DELAY_THRESHOLD_MINUTES = 15
LONG_DELAY_THRESHOLD_MINUTES = 60

_IS_FLOWN_SQL = "NOT (cancelled <=> 1 OR diverted <=> 1)"
_IS_LATE_SQL = (
    f"(arrival_delay IS NOT NULL AND arrival_delay > {DELAY_THRESHOLD_MINUTES})"
)


def flight_status(delay_minutes: int = DELAY_THRESHOLD_MINUTES) -> Column:
    """Classify a flight as `Cancelled`, `Diverted`, `Delayed` or `OnTime`, in order of precedence."""
    return expr(f"""CASE WHEN cancelled = 1 THEN 'Cancelled'
                 WHEN diverted = 1 THEN 'Diverted'
                 WHEN arrival_delay > {delay_minutes:d} THEN 'Delayed'
                 ELSE 'OnTime' END""")


def is_long_delay(long_delay_minutes: int = LONG_DELAY_THRESHOLD_MINUTES) -> Column:
    """Return whether the arrival delay exceeds `long_delay_minutes`, regardless of status."""
    return expr(f"arrival_delay IS NOT NULL AND arrival_delay > {long_delay_minutes:d}")


def is_cancelled() -> Column:
    """Return whether the `cancelled` flag is exactly 1."""
    return expr("cancelled <=> 1")


def is_flown() -> Column:
    """Return whether the flight was neither cancelled nor diverted."""
    return expr(_IS_FLOWN_SQL)


def is_delayed() -> Column:
    """Return whether the flight was flown and arrived late (status `Delayed`)."""
    return expr(f"{_IS_FLOWN_SQL} AND {_IS_LATE_SQL}")


def is_disrupted() -> Column:
    """Return whether the flight was cancelled, diverted or late (any status except `OnTime`)."""
    return expr(f"NOT ({_IS_FLOWN_SQL}) OR {_IS_LATE_SQL}")
