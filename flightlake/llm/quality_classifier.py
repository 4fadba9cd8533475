"""Text quality classifier: an SVM with naive Bayes features (NBSVM; Wang and Manning, 2012).

Each text is represented by binary hashed n-gram features in two namespaces: words and word shapes.
Shapes capture capitalization, symbols and repeated tokens regardless of vocabulary or language.
Features are L2-normalized per namespace, so that text length does not dominate the score, and
scaled by their log-count ratio between the classes.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from flightlake.llm.executors import distribute_library
from flightlake.llm.model_files import load_arrays, save_arrays
from flightlake.llm.samples import sample_labelled_documents
from flightlake.llm.text import null_to_empty
from flightlake.llm.text_blocks import (
    ALPHANUMERIC,
    NOT_SPACE,
    TextBlock,
    Words,
    combine_hashes,
    group_into_lists,
    mark_run_starts,
    iter_text_blocks,
)
from flightlake.sources.scratch import store

MAX_EXAMPLES = 10_000
MAX_NONZERO_FEATURES = 12_000_000

_FEATURE_HASH_BITS = 20
_NUM_FEATURES = 2 << _FEATURE_HASH_BITS
_WORD_NGRAM_ORDER = 2
_SHAPE_NGRAM_ORDER = 3

# Slope of the logistic link. Maps SVM margins of -1 and +1 to scores of 0.02 and 0.98.
_SIGMOID_SCALE = 4.0

_BYTE_SHAPES = np.full(256, ord("a"), np.uint64)
_BYTE_SHAPES[list(ascii_uppercase.encode())] = ord("A")
_BYTE_SHAPES[list(digits.encode())] = ord("0")
_BYTE_SHAPES[list(punctuation.encode())] = list(punctuation.encode())


@dataclass(frozen=True)
class QualityModel:
    """Linear model with one weight per hashed n-gram, premultiplied by its log-count ratio.

    The weights take 8 MB regardless of corpus size.
    """

    weights: np.ndarray
    bias: float

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new file."""
        save_arrays(spark, path, weights=self.weights, bias=self.bias)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a saved model from `path`."""
        arrays = load_arrays(spark, path)
        return cls(arrays["weights"], float(arrays["bias"]))

    def scores(self, block: TextBlock) -> np.ndarray:
        """Return a score in [0, 1] for each text; higher means label 1 is more likely."""
        features, text_indices = _extract_binary_features(block)
        contributions = self.weights[features] * _compute_l2_scales(
            features, text_indices
        )
        margins = self.bias + np.bincount(text_indices, contributions, len(block))
        return 0.5 + 0.5 * np.tanh(0.5 * _SIGMOID_SCALE * margins)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    *,
    cost: float = 1.0,
    max_examples: int = MAX_EXAMPLES,
    max_nonzero_features: int = MAX_NONZERO_FEATURES,
) -> QualityModel:
    """Fit the model on a sample drawn by `sample_labelled_documents`.

    `cost` is the SVM's C parameter, which trades off hinge loss against margin width.

    Sampling and feature extraction run in Spark. Coordinate descent is sequential, so it runs on
    the driver, on at most `max_examples` untruncated texts and `max_nonzero_features` n-grams in
    total. With no examples, every text scores 0.5; with a single class, every score is biased
    towards that class.
    """
    distribute_library(documents.sparkSession)

    @arrow_udf("array<int>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                group_into_lists(*_extract_binary_features(block), len(block))
                for block in iter_text_blocks(texts)
            ]
        )

    sample = sample_labelled_documents(documents, labels, label, max_examples)
    sample = store(
        sample.select("draw", "label", extract_features("text").alias("features")),
        "sample",
    )
    within_budget = (
        sample.rows.selectExpr(
            "draw", "sum(size(features)) OVER (ORDER BY draw) AS total"
        )
        .filter(col("total") <= max_nonzero_features)
        .hint("broadcast")
    )
    examples = sample.rows.join(within_budget, "draw", "left_semi").toArrow()
    order = np.argsort(examples["draw"].to_numpy())
    targets = 2.0 * examples["label"].to_numpy()[order] - 1
    features = [examples["features"][index].values.to_numpy() for index in order]

    ratios = log_count_ratios(features, targets, _NUM_FEATURES).astype(np.float32)
    values = [ratios[indices] * _compute_l2_scales(indices, 0) for indices in features]
    weights, bias = dual_coordinate_descent(
        features, values, targets, _NUM_FEATURES, cost
    )
    return QualityModel((weights * ratios).astype(np.float32), bias)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id` and the full-text `score` for each input row, in one scan with no shuffle.

    The score of a null or empty text depends only on the bias. Duplicate rows and rows with null
    ids are each scored. Other columns are ignored regardless of name, and empty input returns no
    rows.
    """
    return documents.select(
        "doc_id", _score(documents.sparkSession, model).alias("score")
    )


def filter_by_quality_score(
    documents: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the input rows, unchanged, whose `score_quality` score is at least `threshold`."""
    return documents.filter(_score(documents.sparkSession, model) >= threshold)


def log_count_ratios(
    features: Sequence[np.ndarray], targets: np.ndarray, num_features: int
) -> np.ndarray:
    """Compute each feature's log-count ratio of class 1 to class -1, with add-one smoothing.

    Features seen in only one example get zero, since they would just memorize its label.
    """
    counts = np.ones((2, num_features))
    for indices, target in zip(features, targets):
        counts[int(target > 0), indices] += 1
    negative, positive = counts / counts.sum(axis=1, keepdims=True)
    return np.where((counts - 1).sum(axis=0) > 1, np.log(positive / negative), 0.0)


def dual_coordinate_descent(
    features: Sequence[np.ndarray],
    values: Sequence[np.ndarray],
    targets: np.ndarray,
    num_features: int,
    cost: float,
    *,
    tolerance: float = 0.05,
    max_epochs: int = 200,
) -> tuple[np.ndarray, float]:
    """Train a linear hinge-loss SVM on sparse rows (Hsieh et al., 2008); return weights and bias.

    Each step maximizes the dual objective over one example's Lagrange multiplier. Examples whose
    multiplier stays at a bound are skipped until the active set converges (shrinking). Training
    stops when no example's projected gradient exceeds `tolerance`, or after `max_epochs`.
    """
    weights, bias = np.zeros(num_features), 0.0
    alphas = [0.0] * len(targets)
    hessian_diag = [1.0 + float(row_values @ row_values) for row_values in values]
    rng = np.random.default_rng(0)
    all_rows = active_rows = range(len(targets))
    for _ in range(max_epochs):
        max_violation, updated_rows = 0.0, []
        for row in rng.permutation(active_rows).tolist():
            gradient = (
                targets[row] * (weights.take(features[row]) @ values[row] + bias) - 1
            )
            new_alpha = min(max(alphas[row] - gradient / hessian_diag[row], 0.0), cost)
            if new_alpha != alphas[row]:
                step = (new_alpha - alphas[row]) * targets[row]
                weights[features[row]] += step * values[row]
                bias += step
                alphas[row] = new_alpha
                max_violation = max(max_violation, abs(gradient))
                updated_rows.append(row)
        if max_violation <= tolerance and active_rows is all_rows:
            break
        active_rows = updated_rows if max_violation > tolerance else all_rows
    return weights, float(bias)


def _score(spark: SparkSession, model: QualityModel) -> Column:
    distribute_library(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    @arrow_udf("double")
    def quality_score(texts: pa.Array) -> pa.Array:
        scores = [
            broadcast_model.value.scores(block) for block in iter_text_blocks(texts)
        ]
        return pa.array(np.concatenate(scores))

    return quality_score(null_to_empty())


def _extract_binary_features(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct feature indices and the matching text indices, sorted by text."""
    words = block.words(ALPHANUMERIC)
    tokens = block.words(NOT_SPACE)
    namespaces = (
        (words, words.hashes(), _WORD_NGRAM_ORDER),
        (tokens, _compute_token_shapes(tokens), _SHAPE_NGRAM_ORDER),
    )
    keys = []
    for namespace, (spans, unigrams, order) in enumerate(namespaces):
        ngram_hashes = np.zeros_like(unigrams)
        for offset in range(min(order, len(spans))):
            ngram_hashes = combine_hashes(
                ngram_hashes[: len(spans) - offset], unigrams[offset:]
            )
            text_indices = spans.owners[: len(ngram_hashes)]
            key = (2 * text_indices + namespace << _FEATURE_HASH_BITS) + (
                ngram_hashes >> 64 - _FEATURE_HASH_BITS
            ).view(np.int64)
            keys.append(key[text_indices == spans.owners[offset:]])
    keys = np.sort(np.concatenate(keys)) if keys else np.zeros(0, np.int64)
    keys = keys[mark_run_starts(keys)]
    return (keys % _NUM_FEATURES).astype(np.int32), keys // _NUM_FEATURES


def _compute_token_shapes(tokens: Words) -> np.ndarray:
    """Encode each token's first, middle and last byte class, and whether it repeats the last token."""
    data = np.frombuffer(tokens.block.data, np.uint8)
    shapes = mark_run_starts(tokens.hashes(), tokens.owners).astype(np.uint64)
    for positions in (
        tokens.starts,
        (tokens.starts + tokens.ends) // 2,
        tokens.ends - 1,
    ):
        shapes = shapes << 8 | _BYTE_SHAPES[data[positions]]
    return shapes


def _compute_l2_scales(
    features: np.ndarray, text_indices: np.ndarray | int
) -> np.ndarray:
    """Return 1 / sqrt(n) per feature, where n is its text's feature count in that namespace."""
    group_ids = 2 * text_indices + (features >> _FEATURE_HASH_BITS)
    return (np.maximum(np.bincount(group_ids), 1) ** -0.5).astype(np.float32)[group_ids]
