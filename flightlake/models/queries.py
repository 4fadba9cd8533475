"""Model queries that train on a data directory's flights and evaluate on the following year."""

from pyspark.sql import DataFrame, SparkSession

from flightlake.models import (
    arrival_delay,
    effects,
    forecast,
    risk,
    segments,
    unusual_days,
)
from flightlake.schema import FLIGHT_KEY
from flightlake.sources.parquet import read_flights
from flightlake.sources.scratch import make_scratch_path

TRAINING_YEAR = 2023


def _load_train_test_split(
    spark: SparkSession, data_dir: str, year: int
) -> tuple[DataFrame, DataFrame]:
    flights = read_flights(spark, data_dir)
    return flights.filter(f"year = {year:d}"), flights.filter(f"year = {year + 1:d}")


def _score_next_year(
    spark: SparkSession, data_dir: str, target: risk.RiskTarget, year: int
) -> DataFrame:
    train_df, test_df = _load_train_test_split(spark, data_dir, year)
    model_path = make_scratch_path(spark, "risk-model")
    risk.train(train_df, target, model_path)
    return risk.score(risk.label_flights(test_df, target), target, model_path)


def delay_risk_model(
    spark: SparkSession, data_dir: str, year: int = TRAINING_YEAR
) -> DataFrame:
    """Predict each flight's delay probability from its schedule, trained on the prior year."""
    scored = _score_next_year(spark, data_dir, risk.DELAY, year)
    return scored.select(
        *FLIGHT_KEY, "scheduled_departure", "is_delayed", "delay_probability"
    )


def cancellation_risk_model(
    spark: SparkSession, data_dir: str, year: int = TRAINING_YEAR
) -> DataFrame:
    """Predict each flight's cancellation risk from its schedule, trained on the prior year."""
    scored = _score_next_year(spark, data_dir, risk.CANCELLATION, year)
    return scored.select(*FLIGHT_KEY, "is_cancelled", "cancel_probability")


def arrival_delay_model(
    spark: SparkSession, data_dir: str, year: int = TRAINING_YEAR
) -> DataFrame:
    """Fit per-airline models predicting arrival delay at take-off and evaluate on the next year."""
    train_df, test_df = _load_train_test_split(spark, data_dir, year)
    return arrival_delay.evaluate(arrival_delay.fit(train_df), test_df)


def delay_factor_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival delay effects in minutes per airline, origin, destination and weekday."""
    return effects.fit_delay_effects(read_flights(spark, data_dir))


def airport_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster airports into five segments by size, delay rate and cancellation rate."""
    return segments.cluster_airports(read_flights(spark, data_dir))


def airport_delay_forecast(
    spark: SparkSession, data_dir: str, year: int = TRAINING_YEAR + 1
) -> DataFrame:
    """Return a year of day-ahead forecasts and actuals for each airport's delayed departures."""
    history = read_flights(spark, data_dir).filter(f"year <= {year:d}")
    return forecast.forecast_delays(history).filter(f"year(flight_date) = {year:d}")


def unusual_day_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag airport-days with anomalous traffic, delays or cancellations."""
    return unusual_days.detect_anomalous_days(read_flights(spark, data_dir))
