"""Detect anomalies in each airport's daily traffic, delays and cancellations.

Each airport's baseline is a seasonal level multiplied by a weekday factor. Counts are compared with
the baseline using Freeman-Tukey residuals, which stabilize the variance so that small airports and
hubs are comparable. All window functions run over one airport's daily aggregates.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if

from flightlake.functions.measures import total_delayed_flights, total_flights
from flightlake.functions.status import is_cancelled
from flightlake.operators.cleaning import filter_dated_flights

# Maps each signal to the (numerator, denominator) of its rate.
_SIGNALS = {
    "traffic": ("total_flights", "1"),
    "delays": ("total_delayed_flights", "total_flights"),
    "cancellations": ("cancelled_flights", "total_flights"),
}

# Flights beyond a gap in service are date outliers if, averaged over the gap, they amount to less
# than this share of the airport's typical daily traffic.
_MAX_OUTLIER_SHARE = 0.02

# A gap is a closure if it lasts at least a week and would normally contain this many flights.
_MIN_FLIGHTS_FOR_CLOSURE = 12

# Converts a median absolute deviation to the standard deviation of a normal distribution.
_MAD_SCALE_FACTOR = 1.4826


def detect_anomalous_days(
    flights: DataFrame, threshold: float = 4.0, min_days: int = 28
) -> DataFrame:
    """Return each airport-day with expected counts, per-signal scores and an `is_unusual` flag.

    Each score is a signed robust z-score. `anomaly_score` is the Euclidean norm of the three, and
    exceeds 4 by chance about once in a thousand days. For anomalous days, `main_signal` names the
    signal with the largest absolute score.

    Every day in an airport's service period has a row, so a closure of any length is flagged day
    by day; closures are excluded from the baseline. When no baseline applies, `is_unusual` is null
    and `not_judged` gives the reason: `stray_date` for a date far outside the service period, or
    `short_history` for an airport with fewer than `min_days` days with flights.
    """
    expected = _aggregate_airport_days(flights, min_days).selectExpr(
        "*",
        *(
            f"{_expected_count_sql(*rate_terms)} AS expected_{signal}"
            for signal, rate_terms in _SIGNALS.items()
        ),
    )
    residuals = expected.selectExpr(
        "*",
        *(
            f"sqrt({count_col}) + sqrt({count_col} + 1) - sqrt(4 * expected_{signal} + 1) AS {signal}"
            for signal, (count_col, _) in _SIGNALS.items()
        ),
    )
    # Use the median so that anomalies such as storms do not inflate the scale estimate.
    scored = residuals.selectExpr(
        "*",
        *(
            f"""{signal} / greatest(1, {_MAD_SCALE_FACTOR}
                * percentile(if(is_ordinary, abs({signal}), NULL), 0.5)
                  OVER (PARTITION BY origin_airport)) AS {signal}_score"""
            for signal in _SIGNALS
        ),
    )
    sum_of_squares = " + ".join(f"pow({signal}_score, 2)" for signal in _SIGNALS)
    signal_structs = ", ".join(
        f"struct(abs({signal}_score) AS size, '{signal}' AS name)"
        for signal in _SIGNALS
    )
    return scored.selectExpr(
        "*",
        f"sqrt({sum_of_squares}) AS anomaly_score",
        f"if(not_judged IS NULL, anomaly_score > {threshold!r}, NULL) AS is_unusual",
        f"if(is_unusual, greatest({signal_structs}).name, NULL) AS main_signal",
    ).drop("is_ordinary", *_SIGNALS)


def _aggregate_airport_days(flights: DataFrame, min_days: int) -> DataFrame:
    """Aggregate counts per airport and day, zero-filling gaps within the service period."""
    daily_counts = (
        filter_dated_flights(flights, "origin_airport")
        .groupBy("origin_airport", "flight_date")
        .agg(
            total_flights(),
            total_delayed_flights(),
            count_if(is_cancelled()).alias("cancelled_flights"),
        )
    )
    is_closure = f"silent >= 7 AND silent * usual_traffic >= {_MIN_FLIGHTS_FOR_CLOSURE}"
    skip_reason = f"""CASE WHEN NOT in_service THEN 'stray_date'
        WHEN count_if(in_service) OVER (PARTITION BY origin_airport) < {min_days:d}
        THEN 'short_history' END AS not_judged"""
    return (
        # Repartition by airport once so that all downstream windows reuse the same shuffle.
        _with_service_period(daily_counts.repartition("origin_airport"))
        .selectExpr("*", skip_reason)
        .selectExpr(
            "*", "explode(sequence(0, if(not_judged IS NULL, silent, 0))) AS later"
        )
        .selectExpr(
            "origin_airport",
            "flight_date + later AS flight_date",
            *(
                f"if(later = 0, {count_col}, 0) AS {count_col}"
                for count_col, _ in _SIGNALS.values()
            ),
            "not_judged",
            f"in_service AND (later = 0 OR NOT ({is_closure})) AS is_ordinary",
        )
    )


def _with_service_period(daily_counts: DataFrame) -> DataFrame:
    """Add `usual_traffic`, `in_service` and `silent`, the in-service gap in days after each row."""
    airport_window = "OVER (PARTITION BY origin_airport)"
    ordered_window = "OVER (PARTITION BY origin_airport ORDER BY flight_date)"

    def quantile_date_sql(quantile: float) -> str:
        return f"min(if(so_far >= {quantile} * overall, flight_date, NULL)) {airport_window}"

    return (
        daily_counts.selectExpr(
            "*",
            f"sum(total_flights) {ordered_window} AS so_far",
            f"sum(total_flights) {airport_window} AS overall",
            f"coalesce(datediff(lead(flight_date) {ordered_window}, flight_date) - 1, 0) AS gap",
        )
        # Use the daily rate over the interquartile date range, which is robust to date outliers.
        .selectExpr(
            "*",
            f"datediff({quantile_date_sql(0.75)}, {quantile_date_sql(0.25)}) + 1 AS middle_days",
        )
        .selectExpr("*", "overall / 2 / middle_days AS usual_traffic")
        .selectExpr(
            "*",
            f"least(so_far, overall - so_far) < {_MAX_OUTLIER_SHARE} * usual_traffic * gap AS is_break",
            "is_break AND 2 * so_far >= overall AS is_end",
        )
        .selectExpr(
            "*",
            f"max(if(is_break AND NOT is_end, flight_date, NULL)) {airport_window} AS eve",
            f"min(if(is_end, flight_date, NULL)) {airport_window} AS last_day",
        )
        .selectExpr(
            "*",
            "(flight_date <= eve OR flight_date > last_day) IS NOT TRUE AS in_service",
            "if(is_break, 0, gap) AS silent",
        )
    )


def _expected_count_sql(count_col: str, denominator: str) -> str:
    """Build SQL for the expected count from the airport's seasonal rate and weekday factor."""

    def baseline_sum_sql(expr: str) -> str:
        return f"sum(if(is_ordinary, {expr}, 0))"

    def rate_sql(*partition_keys: str) -> str:
        window = f"OVER (PARTITION BY {', '.join(['origin_airport', *partition_keys])})"
        return f"try_divide({baseline_sum_sql(count_col)} {window}, {baseline_sum_sql(denominator)} {window})"

    season = "month(flight_date) DIV 3 % 4"
    weekday_factor = f"try_divide({rate_sql('weekday(flight_date)')}, {rate_sql()})"
    return f"coalesce({denominator} * coalesce({rate_sql(season)}, {rate_sql()}) * {weekday_factor}, 0)"
