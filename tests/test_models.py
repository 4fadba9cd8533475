"""Tests for the models, using NumPy reference solutions and held-out flights."""

from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from flightlake.models import arrival_delay, linear_system, queries, risk
from flightlake.models.effects import FACTORS, fit_delay_effects
from flightlake.models.forecast import forecast_delays
from flightlake.models.segments import cluster_airports
from flightlake.models.unusual_days import detect_anomalous_days
from flightlake.sources.parquet import read_flights
from tests.awkward_data import write_tables
from tests.support import (
    assert_same_rows,
    make_flight,
    run_sql,
    table,
    upper_cased,
    values,
)

FLOWN_CONDITION = "cancelled IS DISTINCT FROM 1 AND diverted IS DISTINCT FROM 1"


def to_pandas(df):
    return df.toArrow().to_pandas()


def approx_row(row, **tolerance):
    return tuple(
        pytest.approx(x, **tolerance) if isinstance(x, float) else x for x in row
    )


def query_flights(data_dir, condition):
    return run_sql(data_dir, f"SELECT * FROM flights WHERE {condition}").to_pandas()


def area_under_curve(labels, scores):
    positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return u_statistic / positives / (len(labels) - positives)


def target_encode(target, train_values, test_values):
    """Map each test value to its training target mean, or to the global mean if unseen."""
    return test_values.map(target.groupby(train_values).mean()).fillna(target.mean())


def test_delay_risk_generalizes_to_holdout_year(spark, sample_dir):
    labeled = query_flights(
        sample_dir, f"arrival_delay IS NOT NULL AND {FLOWN_CONDITION}"
    )
    train = labeled[labeled.year == 2023]
    train_labels = train.arrival_delay > 15
    scored = to_pandas(queries.delay_risk_model(spark, sample_dir))
    labels = scored.is_delayed
    probabilities = scored.delay_probability
    assert len(scored) == (labeled.year == 2024).sum()
    assert probabilities.between(0, 1).all()
    assert ((probabilities - labels) ** 2).mean() < (
        (train_labels.mean() - labels) ** 2
    ).mean()
    baseline = target_encode(
        train_labels, train.airline, scored.airline
    ) + target_encode(
        train_labels,
        train.scheduled_departure // 100,
        scored.scheduled_departure // 100,
    )
    assert (
        area_under_curve(labels, probabilities)
        > area_under_curve(labels, baseline) - 0.03
    )


def test_cancellation_risk_generalizes_to_holdout_year(spark, sample_dir):
    train = query_flights(sample_dir, "cancelled IN (0, 1) AND year = 2023")
    scored = to_pandas(queries.cancellation_risk_model(spark, sample_dir))
    labels = scored.is_cancelled
    probabilities = scored.cancel_probability
    assert 1 / 3 < probabilities.mean() / train.cancelled.mean() < 3
    baseline = target_encode(train.cancelled, train.airline, scored.airline)
    assert (
        area_under_curve(labels, probabilities)
        > area_under_curve(labels, baseline) - 0.05
    )


@pytest.mark.parametrize("named", [lambda df: df, upper_cased], ids=["lower", "upper"])
def test_risk_uses_only_schedule_features_and_handles_unseen_values(
    spark, tmp_path, named
):
    train_rows = [make_flight(airline="BAD", arrival_delay=60)] * 300 + [
        make_flight()
    ] * 300
    risk.train(named(table(spark, train_rows)), risk.DELAY, f"{tmp_path}/model")
    test_rows = [
        make_flight(flight_number=1),
        make_flight(flight_number=2, departure_delay=500, arrival_delay=500),
        {"flight_number": 3, "airline": "NEW"},
        make_flight(flight_number=4, airline="BAD"),
    ]
    scored = risk.score(named(table(spark, test_rows)), risk.DELAY, f"{tmp_path}/model")
    low_risk, same_schedule, unseen, high_risk = dict(
        values(scored, "flight_number", "delay_probability")
    ).values()
    assert 0 < low_risk == same_schedule < unseen < high_risk < 1


@pytest.mark.parametrize(
    "query", [queries.delay_risk_model, queries.cancellation_risk_model]
)
def test_holdout_labels_do_not_leak_into_probabilities(spark, tmp_path_factory, query):
    def make_year_of_flights(year, risky_airline):
        outcomes = [{}, {}, {"arrival_delay": 60}, {"cancelled": 1}]
        return [
            make_flight(
                year=year,
                month=month,
                airline=code,
                **(outcome if code == risky_airline else {}),
            )
            for code in ("AA", "BB")
            for month in (2, 11)
            for outcome in outcomes * 10
        ]

    probabilities = []
    for risky_holdout_airline in ("AA", "BB"):
        rows = make_year_of_flights(2023, "AA") + make_year_of_flights(
            2024, risky_holdout_airline
        )
        scored = query(
            spark, write_tables(tmp_path_factory.mktemp("years"), {"flights": rows})
        )
        probabilities.append(dict(values(scored, "airline", scored.columns[-1])))
    assert probabilities[0] == pytest.approx(probabilities[1], abs=1e-12)
    assert probabilities[0]["AA"] > 2 * probabilities[0]["BB"]


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_arrival_models_match_numpy_least_squares(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    predictors = ["one", *arrival_delay.COEFFICIENT_COLUMNS]
    flown = query_flights(data_dir, FLOWN_CONDITION).assign(one=1.0)
    expected = []
    for airline, rows in flown.dropna(subset=["arrival_delay", *predictors]).groupby(
        "airline"
    ):
        train = rows[rows.year == 2023]
        test = rows[rows.year == 2024]
        if len(train) >= 30:
            weights = np.linalg.lstsq(
                train[predictors], train.arrival_delay, rcond=1e-15
            )[0]
            errors = test[predictors] @ weights - test.arrival_delay
            rmse = np.sqrt((errors**2).mean()) if len(test) else None
            row = (airline, len(train), len(test), *weights, rmse)
            expected.append(approx_row(row, rel=1e-6, abs=1e-9))
    assert values(queries.arrival_delay_model(spark, data_dir)) == expected


def test_airline_without_unique_fit_gets_no_model(spark):
    distance_fns = {
        "FINE": lambda n: n * n,
        "CONSTANT": lambda n: 333,
        "DEPENDENT": lambda n: 7 * n + 3 * (n % 7) + 1000,
    }
    rows = [
        make_flight(
            airline=code,
            departure_delay=n,
            taxi_out=n % 7,
            distance=distance_fn(n),
            arrival_delay=n + 4,
        )
        for code, distance_fn in distance_fns.items()
        for n in range(30)
    ]
    models = arrival_delay.fit(table(spark, rows))
    assert values(models) == [pytest.approx(("FINE", 30, 4, 1, 0, 0), abs=1e-9)]
    assert values(arrival_delay.fit(table(spark, rows[1:]))) == []


def assert_ridge_effects(flights):
    rows = to_pandas(flights.dropna(subset=[*FACTORS, "arrival_delay"]))
    indicators = pd.get_dummies(
        rows[list(FACTORS)].astype(str), prefix_sep="|", dtype=float
    )
    design = np.column_stack([np.ones(len(rows)), indicators])
    penalty = np.diag([0.0] + [100.0] * indicators.shape[1])
    solution = np.linalg.solve(
        design.T @ design + penalty, design.T @ rows.arrival_delay
    )
    expected = sorted(
        (*name.split("|"), indicators[name].sum(), effect)
        for name, effect in zip(indicators, solution[1:])
    )
    expected_approx = [approx_row(row, rel=1e-7, abs=1e-7) for row in expected]
    assert values(fit_delay_effects(flights)) == expected_approx


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_effects_match_ridge_regression(spark, request, folder):
    assert_ridge_effects(read_flights(spark, request.getfixturevalue(folder)))


def test_effects_converge_in_few_iterations(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(linear_system, "_MAX_STEPS", 20)
    totals = (
        fit_delay_effects(read_flights(spark, sample_dir))
        .groupBy("factor")
        .sum("effect_minutes")
    )
    assert dict(values(totals)) == pytest.approx(dict.fromkeys(FACTORS, 0), abs=1e-7)


def test_effects_are_zero_without_delays(spark):
    assert_ridge_effects(
        table(
            spark, [make_flight(arrival_delay=0), make_flight("B-C", arrival_delay=0)]
        )
    )


def test_collinear_factors_share_effects(spark):
    rows = [
        make_flight(route, airline=airline, arrival_delay=delay)
        for route, airline, delay in [
            ("A-B", "AA", 30),
            ("A-B", "BB", -4),
            ("C-B", "BB", 9),
        ]
        for _ in range(delay + 50)
    ]
    assert_ridge_effects(table(spark, rows))


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_clustering_assigns_nearest_centroid_deterministically(spark, request, folder):
    flights = read_flights(spark, request.getfixturevalue(folder))
    clustered = cluster_airports(flights)
    airports = to_pandas(clustered).set_index("origin_airport")
    flight_counts = to_pandas(flights).origin_airport.value_counts()
    assert (
        airports.total_flights.to_dict() == flight_counts[flight_counts >= 20].to_dict()
    )

    features = airports.filter(like="_share").assign(ln=np.log(airports.total_flights))
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(airports.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert centroids.ln.is_monotonic_increasing
    distances = np.linalg.norm(
        features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(distances.argmin(axis=1)) == list(airports.segment)
    assert_same_rows(cluster_airports(flights.repartition(5)), clustered)


@pytest.mark.parametrize(
    ("sizes", "segments"),
    [([20, 20, 20], [0, 0, 0]), ([20, 20, 30, 90, 19], [0, 0, 1, 2])],
)
def test_fewer_distinct_points_than_clusters_get_one_segment_each(
    spark, sizes, segments
):
    rows = [make_flight(f"P{n}-X") for n, size in enumerate(sizes) for _ in range(size)]
    assert [row[-1] for row in values(cluster_airports(table(spark, rows)))] == segments


def test_forecast_beats_prior_year_baseline(spark, sample_dir):
    delayed_condition = f"coalesce(arrival_delay > 15 AND {FLOWN_CONDITION}, false)"
    delay_rate = run_sql(
        sample_dir,
        f"SELECT avg({delayed_condition}::INT) FROM flights WHERE year = 2023",
    )
    days = to_pandas(queries.airport_delay_forecast(spark, sample_dir))
    assert {day.year for day in days.flight_date} == {2024}
    assert days.forecast_delayed.between(0, days.total_flights).all()
    baseline = days.total_flights * delay_rate[0][0].as_py()
    errors = [
        prediction - days.total_delayed_flights
        for prediction in (days.forecast_delayed, baseline)
    ]
    assert (errors[0] ** 2).sum() < (errors[1] ** 2).sum()


def test_forecast_has_no_same_day_or_future_leakage(spark, awkward_dir):
    flights = read_flights(spark, awkward_dir)
    perturbed_delay = expr("if((year, month, day) >= (2023, 1, 5), 999, arrival_delay)")
    original, perturbed = (
        forecast_delays(df)
        .where("flight_date <= '2023-01-05'")
        .drop("total_delayed_flights")
        for df in (flights, flights.withColumn("arrival_delay", perturbed_delay))
    )
    assert_same_rows(perturbed, original)
    assert original.where(
        "(forecast_delayed BETWEEN 0 AND total_flights) IS NOT TRUE"
    ).isEmpty()


def test_anomaly_detection_accounts_for_weekday_and_season(spark):
    # Date -> (total flights, delayed flights, cancelled flights).
    anomalies = {
        date(2023, 4, 5): (0, 0, 0),
        date(2023, 7, 4): (60, 30, 1),
        date(2023, 9, 1): (60, 6, 25),
    }
    rows = [
        make_flight("NEW-X", cancelled=1),
        make_flight(year=2032),
        make_flight(year=2032, day=9),
    ]
    for day in (date(2023, 1, 1) + timedelta(offset) for offset in range(365)):
        traffic = 20 if day.isoweekday() == 6 else 60
        baseline = (traffic, traffic // (2 if day.month in (12, 1, 2) else 10), 1)
        total, delayed, cancelled = anomalies.get(day, baseline)
        outcomes = [{"arrival_delay": 40}] * delayed + [{"cancelled": 1}] * cancelled
        outcomes += [{}] * (total - len(outcomes))
        rows += [
            make_flight(month=day.month, day=day.day, **outcome) for outcome in outcomes
        ]
    flagged = detect_anomalous_days(table(spark, rows)).where("is_unusual")
    assert values(flagged, "flight_date", "main_signal") == list(
        zip(anomalies, ["traffic", "delays", "cancellations"])
    )


@pytest.mark.parametrize("length", [15, 60, 150])
def test_every_closure_day_is_flagged_regardless_of_length(spark, length):
    all_dates = [date(2023, 1, 1) + timedelta(offset) for offset in range(365)]
    closed_dates = all_dates[140 : 140 + length]
    rows = [
        make_flight(month=day.month, day=day.day)
        for day in all_dates
        if day not in closed_dates
    ] * 60
    outlier_rows = [
        make_flight(year=2032),
        make_flight(year=1999),
        make_flight("NEW-X"),
    ]
    columns = ("flight_date", "is_unusual", "not_judged")
    results = values(detect_anomalous_days(table(spark, rows + outlier_rows)), *columns)
    assert [row[:2] for row in results if not row[2]] == [
        (day, day in closed_dates) for day in all_dates
    ]
    assert [row for row in results if row[2]] == [
        (date(1999, 1, 2), None, "stray_date"),
        (date(2023, 1, 2), None, "short_history"),
        (date(2032, 1, 2), None, "stray_date"),
    ]


def test_anomaly_rate_is_low_on_sample_data(spark, sample_dir):
    # Use sf0.1: in the smaller sample, even the hub has too few daily flights to detect a storm.
    days = to_pandas(
        queries.unusual_day_detection(spark, str(Path(sample_dir).with_name("sf0.1")))
    )
    assert (
        days.drop(columns=["main_signal", "is_unusual", "not_judged"])
        .notna()
        .all()
        .all()
    )
    assert (days.is_unusual.isna() == days.not_judged.notna()).all()
    assert 0.001 < days.is_unusual.dropna().mean() < 0.01
    assert days[days.total_flights == 0].flight_date.max() < date(2024, 3, 1)
