"""Test the CRF against brute-force enumeration and the span tagger on unseen text."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from flightlake.llm import crf
from flightlake.llm.toxic_labels import label_words
from flightlake.llm.toxicity import MIN_SCORE, SpanTagger, fit_span_tagger, tag_toxicity
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    labels,
    split_normalized_words,
    generate_text,
)

# Made-up words used as placeholders for real insults.
INSULTS = ("grobnik", "zlurp", "fnargle")


@pytest.fixture
def field():
    rng = np.random.default_rng(1)
    weights = rng.normal(0, 2, crf.FIRST_FEATURE + 4)
    weights[crf.ABSENT] = 0
    is_first = np.array([1, 0, 0, 0, 0, 1, 1, 0, 0], bool)
    return (
        crf.SequenceBatch(rng.integers(crf.ABSENT, len(weights), (2, 9)), is_first),
        weights,
    )


def test_marginals_and_likelihood_match_brute_force(field):
    batch, weights = field
    unary_scores = weights[crf.BIAS] + weights[batch.features].sum(axis=0)
    unary_scores += weights[crf.START] * batch.is_first + weights[crf.END] * np.roll(
        batch.is_first, -1
    )
    tag_sequences = np.array(list(product([False, True], repeat=9)))
    continuation_counts = (
        tag_sequences[:, 1:] & tag_sequences[:, :-1] & ~batch.is_first[1:]
    ).sum(axis=1)
    probabilities = np.exp(
        tag_sequences @ unary_scores + weights[crf.CONTINUE] * continuation_counts
    )
    probabilities /= probabilities.sum()
    assert batch.marginals(weights) == pytest.approx(probabilities @ tag_sequences)
    assert batch.loss(weights, tag_sequences[219])[0] == pytest.approx(
        -np.log(probabilities[219])
    )


def test_gradient_matches_finite_differences(field):
    batch, weights = field
    tags = np.array([1, 1, 0, 0, 1, 1, 0, 1, 1], bool)
    loss, gradient = batch.loss(weights, tags)
    steps = 1e-6 * np.diag(np.arange(len(weights)) != crf.ABSENT)
    numerical_gradient = [
        (batch.loss(weights + step, tags)[0] - loss) / 1e-6 for step in steps
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-4)


@pytest.fixture(scope="module")
def examples(spark):
    rows = [(n, generate_text(n), 0) for n in range(150)]
    rows += [
        (n, f"{generate_text(n, n % 9)} {INSULTS[n % 3]}, {generate_text(-n)}", 1)
        for n in range(150, 186)
    ]
    # Add duplicates containing a rare, non-toxic word, and toxic-labelled documents with no insults.
    rows += [
        (n, f"bystander {generate_text('copied')} zlurp", 1) for n in range(200, 230)
    ]
    rows += [(*row[:2], int(row[0] == 9006)) for row in EDGE_CASE_ROWS]
    labels_df = labels(spark, "toxic", [(doc_id, label) for doc_id, _, label in rows])
    return label_words(documents(spark, [row[:2] for row in rows]), labels_df)


def test_document_labels_are_attributed_only_to_insults(examples):
    labelled_rows = examples.collect()
    assert 9006 not in {row.doc_id for row in labelled_rows}
    for _, text, positions in labelled_rows:
        assert positions == [
            i for i, word in enumerate(split_normalized_words(text)) if word in INSULTS
        ]


def test_tags_insult_spans_in_unseen_text(spark, tmp_path, examples):
    fit_span_tagger(examples).save(spark, f"{tmp_path}/tagger.npz")
    tagger = SpanTagger.load(spark, f"{tmp_path}/tagger.npz")
    expected_spans = {
        f"😀 École {generate_text(900)} GROBNIK! {generate_text(901)} (fnargle) ba": [
            "GROBNIK",
            "fnargle",
        ],
        f"{LONG_TEXT} zlurp ba": ["zlurp"],
    }
    rows = [
        *enumerate([*expected_spans, f"bystander {generate_text(902)}"]),
        *EDGE_CASE_ROWS,
    ]
    tagged_rows = tag_toxicity(documents(spark, rows), tagger).collect()
    for (doc_id, text, *_), row in zip(rows, tagged_rows, strict=True):
        assert row.doc_id == doc_id
        assert [
            text[span.start : span.end] for span in row.spans
        ] == expected_spans.get(text, [])
        assert (
            row.score > 0.5 if text in expected_spans else MIN_SCORE <= row.score < 0.1
        )


def test_hand_labelled_phrases_are_tagged_only_when_contiguous(spark):
    rows = [
        (f"{generate_text(n, 5)} go away {generate_text(-n, 5)}", [5, 6, 99, -1, None])
        for n in range(20)
    ]
    rows += [
        (f"{generate_text(n, 5)} go {generate_text(n + 1, 1 + n % 3)} away ba", None)
        for n in range(20)
    ]
    rows += [(None, [0])]
    train_df = spark.createDataFrame(
        pa.table(list(zip(*rows)), ["text", "toxic_words"])
    )
    input_df = documents(spark, [(1, "ba Go, away! ba"), (2, "ba go ba away ba")])
    contiguous_row, separated_row = tag_toxicity(
        input_df, fit_span_tagger(train_df)
    ).collect()
    assert [span[:2] for span in contiguous_row.spans] == [(3, 11)]
    assert contiguous_row.expected_toxic_words == pytest.approx(2, abs=0.4)
    assert separated_row.spans == []


def test_tagger_trained_without_toxic_examples_returns_no_spans(spark, examples):
    tagger = fit_span_tagger(examples.filter("size(toxic_words) = 0"))
    tagged_rows = tag_toxicity(
        documents(spark, [(1, "zlurp"), (2, None)]), tagger
    ).collect()
    assert [(row.score, row.spans) for row in tagged_rows] == [(MIN_SCORE, [])] * 2
