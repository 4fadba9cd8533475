"""Per-airline linear regression models that predict arrival delay at take-off.

Least squares needs only means and covariances, so a single aggregation fits all airlines without
collecting any airline's flights on one node.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flightlake.functions.nulls import all_not_null
from flightlake.functions.status import is_flown
from flightlake.sources.scratch import store

# Maps each predictor to its coefficient column.
COEFFICIENT_COLUMNS = {
    "departure_delay": "per_departure_minute",
    "taxi_out": "per_taxi_minute",
    "distance": "per_mile",
}

MIN_TRAINING_ROWS = 30

# Predictors whose correlation matrix has a smaller determinant are collinear up to rounding error.
_MIN_DETERMINANT = 1e-12


def _filter_valid_flights(flights: DataFrame) -> DataFrame:
    return flights.filter(
        is_flown() & all_not_null("airline", "arrival_delay", *COEFFICIENT_COLUMNS)
    )


def _covariance_column_name(first: str, second: str) -> str:
    return "_by_".join(sorted((first, second)))


def _determinant_sql(columns: Sequence[str]) -> str:
    """Build SQL for the determinant of the 3 x 3 covariance matrix of predictors and `columns`."""
    (a, b, c), (d, e, f), (g, h, i) = (
        [_covariance_column_name(predictor, column) for column in columns]
        for predictor in COEFFICIENT_COLUMNS
    )
    return f"""({a} * ({e} * {i} - {f} * {h})
              - {b} * ({d} * {i} - {f} * {g})
              + {c} * ({d} * {h} - {e} * {g}))"""


def fit(flights: DataFrame, min_rows: int = MIN_TRAINING_ROWS) -> DataFrame:
    """Fit an `intercept` and coefficients per airline with enough flights and a unique solution."""
    variables = [*COEFFICIENT_COLUMNS, "arrival_delay"]
    moments_df = (
        _filter_valid_flights(flights)
        .groupBy("airline")
        .agg(
            expr("count(*) AS train_rows"),
            *(expr(f"avg({name}) AS mean_{name}") for name in variables),
            *(
                expr(
                    f"covar_pop({first}, {second}) AS {_covariance_column_name(first, second)}"
                )
                for first, second in combinations_with_replacement(variables, 2)
            ),
        )
    )
    variance_product = " * ".join(
        _covariance_column_name(name, name) for name in COEFFICIENT_COLUMNS
    )
    solvable_df = moments_df.selectExpr(
        "*", f"{_determinant_sql(list(COEFFICIENT_COLUMNS))} AS determinant"
    ).filter(
        f"train_rows >= {min_rows:d} AND try_divide(determinant, {variance_product}) > {_MIN_DETERMINANT}"
    )
    # Cramer's rule: for each coefficient, replace its predictor's column with the arrival delay's.
    coefficient_exprs = (
        f"{_determinant_sql(['arrival_delay' if other == name else other for other in COEFFICIENT_COLUMNS])}"
        f" / determinant AS {coefficient}"
        for name, coefficient in COEFFICIENT_COLUMNS.items()
    )
    weighted_means = " + ".join(
        f"{coefficient} * mean_{name}"
        for name, coefficient in COEFFICIENT_COLUMNS.items()
    )
    return solvable_df.selectExpr("*", *coefficient_exprs).selectExpr(
        "airline",
        "train_rows",
        f"mean_arrival_delay - ({weighted_means}) AS intercept",
        *COEFFICIENT_COLUMNS.values(),
    )


def evaluate(models: DataFrame, flights: DataFrame) -> DataFrame:
    """Evaluate each model on `flights`, adding its `test_rows` count and `test_rmse`."""
    stored_models = store(models, "arrival-models")
    prediction = " + ".join(
        [
            "intercept",
            *(
                f"{coefficient} * {name}"
                for name, coefficient in COEFFICIENT_COLUMNS.items()
            ),
        ]
    )
    metrics_df = (
        _filter_valid_flights(flights)
        .join(stored_models.lookup, "airline")
        .groupBy("airline")
        .agg(
            expr("count(*) AS test_rows"),
            expr(f"sqrt(avg(pow({prediction} - arrival_delay, 2))) AS test_rmse"),
        )
    )
    return stored_models.rows.join(metrics_df, "airline", "left").selectExpr(
        "airline",
        "train_rows",
        "coalesce(test_rows, 0) AS test_rows",
        "intercept",
        *COEFFICIENT_COLUMNS.values(),
        "test_rmse",
    )
