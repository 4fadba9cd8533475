"""Predict the probability of a flight delay or cancellation from schedule features alone.

A logistic regression learns one coefficient per category of the selected schedule columns. Feature
hashing handles null and unseen values and keeps the model size fixed. The feature set and
regularization strength are tuned on the training data only: each candidate is fitted on the first
nine months of the year and validated on the last three.
"""

import logging
from dataclasses import dataclass
from functools import partial
from itertools import product

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, ln

from flightlake.concurrency import run_concurrently
from flightlake.functions.dates import departure_hour
from flightlake.functions.status import DELAY_THRESHOLD_MINUTES
from flightlake.sources.scratch import Stored, make_scratch_path, store

log = logging.getLogger(__name__)

_FEATURES = [
    "airline",
    "departure_hour",
    "day_of_week",
    "origin_airport",
    "destination_airport",
]
_NUM_HASHED_FEATURES = 2**14

# (features, L2 penalty) pairs, simplest first. Adds penalty / 2 * sum(coef^2) to the total log loss.
_PARAM_GRID = list(
    product((_FEATURES[:1], _FEATURES[:3], _FEATURES), (100.0, 10.0, 1.0))
)

_IS_HOLDOUT_SQL = "coalesce(try_cast(month AS int) > 9, false)"


@dataclass(frozen=True)
class RiskTarget:
    """A prediction target: its known-outcome and positive-class predicates and output columns."""

    known: str
    holds: str
    label: str
    probability: str


DELAY = RiskTarget(
    known="arrival_delay IS NOT NULL AND NOT (cancelled <=> 1 OR diverted <=> 1)",
    holds=f"arrival_delay > {DELAY_THRESHOLD_MINUTES}",
    label="is_delayed",
    probability="delay_probability",
)
CANCELLATION = RiskTarget(
    known="cancelled IN (0, 1)",
    holds="cancelled = 1",
    label="is_cancelled",
    probability="cancel_probability",
)


def label_flights(flights: DataFrame, target: RiskTarget) -> DataFrame:
    """Filter to flights with a known outcome and add it as the `target.label` column."""
    return flights.filter(target.known).withColumn(target.label, expr(target.holds))


def _with_features(flights: DataFrame) -> DataFrame:
    # MLlib column names are case-sensitive, and Bronze preserves the source casing.
    renamed = flights.withColumnsRenamed(
        {name: name.lower() for name in flights.columns}
    )
    return renamed.withColumn("departure_hour", departure_hour())


def train(flights: DataFrame, target: RiskTarget, model_path: str) -> None:
    """Fit the model and save it to `model_path`, which must not already exist.

    Flights with identical features are aggregated into weighted rows, so the optimizer iterates
    over distinct schedules rather than individual flights.
    """
    weighted_samples = (
        _with_features(label_flights(flights, target))
        .selectExpr(
            *_FEATURES,
            f"double({target.label}) AS label",
            f"{_IS_HOLDOUT_SQL} AS held_out",
        )
        .groupBy(*_FEATURES, "label", "held_out")
        .agg(expr("double(count(*)) AS weight"))
    )
    # A pseudocount of 0.5 per class keeps the odds finite when one class is never observed.
    prior = flights.sparkSession.range(2, numPartitions=1).selectExpr(
        "double(id) AS label", "0.5D AS weight", "false AS held_out"
    )
    samples = store(
        weighted_samples.unionByName(prior, allowMissingColumns=True),
        "schedules",
        flights="sum(weight)",
        earlier_flights="sum(if(held_out, 0, weight))",
    )
    features, penalty = _select_hyperparameters(samples)
    log.info("The model of %s uses %s with penalty %g", target.label, features, penalty)
    _fit_pipeline(samples.rows, features, penalty / samples.metrics["flights"]).save(
        model_path
    )


def _select_hyperparameters(samples: Stored) -> tuple[list[str], float]:
    """Return the candidate with the lowest holdout log loss, or the simplest without a holdout."""
    spark = samples.rows.sparkSession
    train_weight = samples.metrics["earlier_flights"]
    if train_weight == samples.metrics["flights"]:
        return _PARAM_GRID[0]

    def compute_holdout_loss(features: list[str], penalty: float) -> float:
        # Save and reload: a freshly fitted model references the session, so it is not serializable.
        path = make_scratch_path(spark, "candidate-model")
        _fit_pipeline(
            samples.rows.filter("NOT held_out"), features, penalty / train_weight
        ).save(path)
        label_probability = get(
            vector_to_array(col("probability")), col("label").cast("int")
        )
        predictions = PipelineModel.load(path).transform(
            samples.rows.filter("held_out")
        )
        return predictions.agg(F.sum(-col("weight") * ln(label_probability))).first()[0]

    trials = (partial(compute_holdout_loss, *candidate) for candidate in _PARAM_GRID)
    losses = run_concurrently(spark, *trials)
    return _PARAM_GRID[losses.index(min(losses))]


def _fit_pipeline(
    samples: DataFrame, features: list[str], reg_param: float
) -> PipelineModel:
    hasher = FeatureHasher(
        inputCols=features,
        categoricalCols=features,
        numFeatures=_NUM_HASHED_FEATURES,
        outputCol="features",
    )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=reg_param,
        standardization=False,
        family="binomial",
        tol=1e-3,
    )
    return Pipeline(stages=[hasher, regression]).fit(samples)


def score(flights: DataFrame, target: RiskTarget, model_path: str) -> DataFrame:
    """Add the `target.probability` column using the saved model; outcomes need not be known."""
    scored = PipelineModel.load(model_path).transform(_with_features(flights))
    probability = vector_to_array(col("probability"))[1]
    return scored.select(*flights.columns, probability.alias(target.probability))
