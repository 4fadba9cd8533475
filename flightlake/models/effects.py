"""Estimate the effects of airline, origin, destination and weekday on arrival delay.

Raw means confound an airline with the airports it serves, so all effects are fitted jointly by
ridge regression on indicator variables. The normal equations consist of counts and sums per pair
of factor values, which a single aggregation provides.
"""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flightlake.functions.measures import sums
from flightlake.functions.nulls import all_not_null
from flightlake.models.linear_system import solve
from flightlake.sources.scratch import store

FACTORS = ("airline", "origin_airport", "destination_airport", "day_of_week")


def fit_delay_effects(flights: DataFrame, penalty: float = 100.0) -> DataFrame:
    """Estimate `effect_minutes` per `factor` and `factor_value`. Each factor's effects sum to zero.

    `penalty` is the L2 regularization strength, which shrinks the effects of values with few
    flights toward zero. The shared intercept is not penalized.
    """
    aggregated_df = (
        flights.filter(all_not_null(*FACTORS, "arrival_delay"))
        .groupBy(*FACTORS)
        .agg(expr("count(*) AS total_flights"), expr("sum(arrival_delay) AS minutes"))
        .selectExpr(
            "'' AS intercept",
            *(f"concat('{factor}=', {factor}) AS {factor}" for factor in FACTORS),
            "total_flights",
            "minutes",
        )
    )
    pairs = [
        f"{first}, {second}"
        for first, second in product(("intercept", *FACTORS), repeat=2)
    ]
    pair_totals = store(
        aggregated_df.selectExpr(
            "*", f"stack({len(pairs)}, {', '.join(pairs)}) AS (unknown, other)"
        )
        .groupBy("unknown", "other")
        .agg(*sums("total_flights", "minutes")),
        "value-pairs",
    )
    diagonal_df = pair_totals.rows.filter("unknown = other")
    effects_df = solve(
        pair_totals.rows.selectExpr(
            "unknown",
            "other",
            f"total_flights + if(unknown = other AND unknown <> '', {penalty!r}D, 0) AS weight",
        ),
        diagonal_df.selectExpr("unknown", "double(minutes) AS target"),
    )
    return (
        diagonal_df.filter("unknown <> ''")
        .join(effects_df, "unknown")
        .selectExpr(
            "substring_index(unknown, '=', 1) AS factor",
            "substring(unknown, instr(unknown, '=') + 1) AS factor_value",
            "total_flights",
            "solution AS effect_minutes",
        )
    )
