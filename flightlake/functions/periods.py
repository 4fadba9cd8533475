"""Integer month and day keys, the granularity at which stored tables are read and rewritten.

Rows with out-of-range date parts share one period, so invalid values cannot inflate the number of
periods beyond those in the calendar.
"""

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, floor

from flightlake.functions.dates import MINUTES_PER_DAY

UNKNOWN_PERIOD = 0

_VALID_MONTH_SQL = "year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12"


def flight_month_key() -> Column:
    """Encode `year` and `month` as YYYYMM, or `UNKNOWN_PERIOD` if either is invalid."""
    return expr(f"if({_VALID_MONTH_SQL}, year * 100 + month, {UNKNOWN_PERIOD})")


def flight_date_key() -> Column:
    """Encode `year`, `month` and `day` as YYYYMMDD, using 00 for an out-of-range day."""
    day = expr(f"if({_VALID_MONTH_SQL} AND day BETWEEN 1 AND 31, day, 0)")
    return flight_month_key() * 100 + day


def epoch_minutes_to_days(column: str) -> Column:
    """Convert a column of epoch minutes to epoch days."""
    return floor(col(column) / MINUTES_PER_DAY)


def in_periods(periods: Iterable[int]) -> Column:
    """Return whether `flight_month_key()` is in `periods`, allowing partition and file pruning."""
    months_by_year = defaultdict(list)
    predicates = ["false"]
    for period in periods:
        if period == UNKNOWN_PERIOD:
            predicates.append(
                f"year IS NULL OR month IS NULL OR NOT ({_VALID_MONTH_SQL})"
            )
        else:
            months_by_year[period // 100].append(str(period % 100))
    predicates += [
        f"year = {year} AND month IN ({', '.join(months)})"
        for year, months in months_by_year.items()
    ]
    return expr(" OR ".join(predicates))
