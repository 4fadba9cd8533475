"""Test the SVM solver for optimality, and the quality classifier on unseen texts."""

from collections import Counter

import numpy as np
import pytest

from flightlake.llm.quality_classifier import (
    QualityModel,
    dual_coordinate_descent,
    fit_quality_model,
    filter_by_quality_score,
    log_count_ratios,
    score_quality,
)
from flightlake.llm.samples import sample_labelled_documents
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    labels,
    generate_text,
)

# Transformations that deliberately corrupt synthetic text to create low-quality examples.
TEXT_CORRUPTIONS = (
    str.upper,
    lambda text: text.replace(" ", " | "),
    lambda text: " ".join(word for word in text.split()[:9] for _ in range(7)),
)


def example(number):
    text = generate_text(number, 20 + number % 7 * 30)
    return (
        (number, text) if number % 4 else (number, TEXT_CORRUPTIONS[number % 3](text))
    )


@pytest.fixture(scope="module")
def training(spark):
    label_rows = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(120)]
    label_rows += [(row[0], 1) for row in EDGE_CASE_ROWS]
    return documents(spark, [*map(example, range(120)), *EDGE_CASE_ROWS]), labels(
        spark, "quality", label_rows
    )


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory, training):
    path = f"{tmp_path_factory.mktemp('quality')}/model.npz"
    fit_quality_model(*training).save(spark, path)
    return QualityModel.load(spark, path)


def test_classifies_unseen_texts(spark, model):
    input_df = documents(spark, map(example, range(200, 300)))
    filtered_df = filter_by_quality_score(input_df, model, 0.3)
    assert filtered_df.dtypes == input_df.dtypes
    assert collect_multiset(filtered_df, "doc_id") == Counter(
        (n,) for n in range(200, 300) if n % 4
    )


def test_edge_case_scores_depend_only_on_text(spark, model):
    scored_rows = score_quality(documents(spark, EDGE_CASE_ROWS), model).collect()
    assert [row.doc_id for row in scored_rows] == [row[0] for row in EDGE_CASE_ROWS]
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert scored_rows[0].score == scored_rows[1].score == scored_rows[2].score
    assert (
        score_quality(documents(spark, EDGE_CASE_ROWS[::-1]), model).collect()
        == scored_rows[::-1]
    )


def test_model_is_independent_of_partitioning(training, model):
    retrained_model = fit_quality_model(*(df.repartition(5) for df in training))
    assert np.array_equal(retrained_model.weights, model.weights)


@pytest.mark.parametrize("bound", ["max_examples", "max_indicators"])
def test_scores_are_one_half_without_training_examples(training, bound):
    model = fit_quality_model(*training, **{bound: 0})
    assert set(
        collect_multiset(score_quality(training[0].limit(3), model), "score")
    ) == {(0.5,)}


def test_sample_deduplicates_documents_and_excludes_invalid_labels(spark):
    input_df = documents(
        spark, [(1, "a"), (1, "b"), (2, None), (3, "c"), (4, "d"), (None, "e")]
    )
    label_rows = [
        (1, 1),
        (1, 1),
        (2, 0),
        (3, 0),
        (3, 1),
        (4, None),
        (4, 7),
        (5, 1),
        (None, 1),
    ]
    sample_df = sample_labelled_documents(
        input_df, labels(spark, "quality", label_rows), "quality", 2
    )
    assert collect_multiset(sample_df, "doc_id", "text", "label") == Counter(
        [(1, "b", 1), (2, "", 0)]
    )


def test_log_count_ratios_use_smoothed_frequencies():
    features = [np.array(indices) for indices in ([0, 1], [0, 2], [1])]
    ratios = log_count_ratios(features, np.array([1, 1, -1]), 3)
    assert ratios == pytest.approx([np.log(3 / 7 * 4), np.log(2 / 7 * 2), 0])


def test_solver_minimizes_hinge_objective():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(80, 3))
    signs = np.sign(points @ [1, -2, 0] + 1 + rng.normal(size=80))
    weights, bias = dual_coordinate_descent(
        [np.arange(3)] * 80,
        list(points),
        signs,
        3,
        0.5,
        tolerance=1e-9,
        max_epochs=100_000,
    )

    def objective(params):
        margins = signs * (points @ params[:3] + params[3])
        return params @ params / 2 + 0.5 * np.maximum(0, 1 - margins).sum()

    solution = np.append(weights, bias)
    assert objective(solution) < min(
        map(objective, solution + rng.normal(0, 0.002, (2000, 4)))
    )
