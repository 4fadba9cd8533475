"""Tag toxic spans with a linear-chain conditional random field (CRF).

Words are runs of letters, digits and non-ASCII characters, with ASCII letters lowercased. Each
word has four features: the word itself, its stem, the previous word and the next word.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from flightlake.llm import crf
from flightlake.llm.executors import distribute_library
from flightlake.llm.model_files import load_arrays, save_arrays
from flightlake.llm.text_blocks import (
    ALPHANUMERIC,
    Words,
    build_byte_class,
    group_into_lists,
    mark_run_starts,
    iter_text_blocks,
)
from flightlake.sources.scratch import store

MAX_FEATURES = 50_000

# Lower scores are noise: they only reflect which benign words appeared near toxic ones in training.
MIN_SCORE = 0.001

_NUM_FEATURE_TEMPLATES = 4
_STEM_BYTES = 5
_UTF8_CONTINUATION_BYTES = build_byte_class(range(0x80, 0xC0))

_TRAINING_BLOCK_SCHEMA = (
    "features binary, is_first binary, inside binary, n_toxic bigint"
)
_TAGGED_SCHEMA = """doc_id bigint, score double, expected_toxic_words double,
    spans array<struct<start bigint, end bigint, probability double>>"""


@dataclass(frozen=True)
class SpanTagger:
    """A trained tagger: its feature hashes and its weight vector, in the layout `crf` expects."""

    features: pd.Index
    weights: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the tagger to a new file."""
        save_arrays(
            spark, path, features=self.features.to_numpy(), weights=self.weights
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SpanTagger":
        """Load the tagger saved at `path`."""
        arrays = load_arrays(spark, path)
        return cls(pd.Index(arrays["features"]), arrays["weights"])


def fit_span_tagger(
    examples: DataFrame,
    *,
    penalty: float = 0.1,
    max_features: int = MAX_FEATURES,
    max_steps: int = 50,
    tolerance: float = 0.005,
) -> SpanTagger:
    """Fit the tagger on rows of `text` and `toxic_words` (the positions of the toxic words).

    Maximizes the log-likelihood minus an L2 term of `penalty` / 2 times the squared weights, using
    the `max_features` features most frequent on toxic words. Executors run forward-backward on
    their partitions, and only losses and gradients are collected. Out-of-range positions are
    ignored. If the examples contain no toxic words, the resulting tagger tags nothing.
    """
    spark = examples.sparkSession
    distribute_library(spark)
    examples = store(examples.select("text", "toxic_words"), "tagged-texts").rows
    top_features = (
        examples.where("size(toxic_words) > 0")
        .mapInArrow(_extract_toxic_features, "feature bigint")
        .groupBy("feature")
        .count()
        .orderBy(desc("count"), "feature")
        .limit(max_features)
        .toArrow()
    )
    features = pd.Index(top_features["feature"].to_numpy())
    counts = top_features["count"].to_numpy()
    weights = np.zeros(crf.FIRST_FEATURE + len(features))
    if features.empty:
        weights[crf.BIAS] = -np.inf
        return SpanTagger(features, weights)

    blocks_df = _build_training_blocks(examples, features).persist()
    try:
        toxic_count, word_count = blocks_df.selectExpr(
            "sum(n_toxic)", "sum(length(inside))"
        ).first()
        weights[crf.BIAS] = np.log(toxic_count / (word_count - toxic_count + 1))
        penalties = np.where(np.arange(len(weights)) == crf.BIAS, 0.0, penalty)

        def objective(trial_weights: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = _compute_loss_and_gradient(blocks_df, trial_weights)
            return (
                loss + 0.5 * penalties @ trial_weights**2,
                gradient + penalties * trial_weights,
            )

        curvature = penalty + np.concatenate(
            [np.full(crf.FIRST_FEATURE, toxic_count), counts + 10]
        )
        weights = crf.minimize_lbfgs(
            objective, weights, curvature, max_steps=max_steps, tolerance=tolerance
        )
    finally:
        blocks_df.unpersist()
    return SpanTagger(features, weights)


def tag_toxicity(
    documents: DataFrame, tagger: SpanTagger, threshold: float = 0.5
) -> DataFrame:
    """Return `doc_id`, `score`, `expected_toxic_words` and `spans` per row, without a shuffle.

    `score` is the maximum of the words' marginal probabilities of being toxic, so it does not
    accumulate over a long clean text, and `expected_toxic_words` is their sum. A span is a run of
    words at or above `threshold`, given as `start` and exclusive `end` offsets in code points and
    its maximum probability.

    Scores are floored at MIN_SCORE; a null or empty text gets that score and no spans. Texts are
    not truncated. Duplicate rows and rows with null ids each produce a result.
    Extra columns are ignored regardless of name, and empty input produces no rows.
    """
    distribute_library(documents.sparkSession)
    broadcast_tagger = documents.sparkSession.sparkContext.broadcast(tagger)

    def tag_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in iter_text_blocks(batch["text"]):
                words = block.words(ALPHANUMERIC)
                marginals = _build_sequence_batch(
                    words, broadcast_tagger.value.features
                ).marginals(broadcast_tagger.value.weights)
                scores = np.full(len(block), MIN_SCORE)
                expected_counts = np.zeros(len(block))
                np.maximum.at(scores, words.owners, marginals)
                np.add.at(expected_counts, words.owners, marginals)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][block.rows],
                        "score": scores,
                        "expected_toxic_words": expected_counts,
                        "spans": _extract_spans(words, marginals, threshold),
                    }
                )

    return documents.selectExpr("bigint(doc_id) AS doc_id", "text").mapInArrow(
        tag_partition, _TAGGED_SCHEMA
    )


def _hash_features(words: Words) -> np.ndarray:
    """Return feature hashes, one row per template. Neighbours past a text boundary hash to zero."""
    word_hashes = words.hashes()
    is_first = mark_run_starts(words.owners)
    prev_hashes = np.roll(word_hashes, 1) * ~is_first
    next_hashes = np.roll(word_hashes * ~is_first, -1)
    hashes = np.stack(
        [word_hashes, words.hashes(_STEM_BYTES), prev_hashes, next_hashes]
    ).view(np.int64)
    return hashes ^ np.arange(_NUM_FEATURE_TEMPLATES)[:, None]


def _build_sequence_batch(words: Words, features: pd.Index) -> crf.SequenceBatch:
    # get_indexer returns -1 for unknown features, which the offset maps to crf.ABSENT.
    weight_indices = (
        features.get_indexer(_hash_features(words).ravel()) + crf.FIRST_FEATURE
    )
    return crf.SequenceBatch(
        weight_indices.reshape(_NUM_FEATURE_TEMPLATES, -1),
        mark_run_starts(words.owners),
    )


def _iter_tagged_words(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[Words, np.ndarray]]:
    for batch in batches:
        for block in iter_text_blocks(batch["text"]):
            words = block.words(ALPHANUMERIC)
            position_lists = batch["toxic_words"][block.rows]
            doc_indices = position_lists.value_parent_indices().to_numpy()
            positions = position_lists.flatten().fill_null(-1).to_numpy()
            in_bounds = (positions >= 0) & (
                positions < np.diff(words.offsets)[doc_indices]
            )
            is_toxic = np.zeros(len(words), bool)
            is_toxic[(words.offsets[doc_indices] + positions)[in_bounds]] = True
            if len(words):
                yield words, is_toxic


def _extract_toxic_features(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for words, is_toxic in _iter_tagged_words(batches):
        yield pa.record_batch({"feature": _hash_features(words)[:, is_toxic].ravel()})


def _build_training_blocks(examples: DataFrame, features: pd.Index) -> DataFrame:
    """Encode the examples as arrays of weight indices and tags, partitioned evenly across cores."""

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, is_toxic in _iter_tagged_words(batches):
            sequences = _build_sequence_batch(words, features)
            yield pa.record_batch(
                {
                    "features": [sequences.features.astype(np.int32).tobytes()],
                    "is_first": [sequences.is_first.tobytes()],
                    "inside": [is_toxic.tobytes()],
                    "n_toxic": [np.count_nonzero(is_toxic)],
                }
            )

    repartitioned_df = examples.repartition(
        examples.sparkSession.sparkContext.defaultParallelism
    )
    return repartitioned_df.mapInArrow(encode_partition, _TRAINING_BLOCK_SCHEMA)


def _compute_loss_and_gradient(
    blocks_df: DataFrame, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(1 + len(weights))
        for batch in batches:
            for row in zip(batch["features"], batch["is_first"], batch["inside"]):
                features, is_first, is_toxic = (
                    np.frombuffer(value.as_buffer(), dtype)
                    for value, dtype in zip(row, (np.int32, bool, bool))
                )
                sequences = crf.SequenceBatch(
                    features.reshape(_NUM_FEATURE_TEMPLATES, -1), is_first
                )
                sums += np.hstack(sequences.loss(weights, is_toxic))
        yield pa.record_batch({"sums": [sums.tobytes()]})

    partial_sums = blocks_df.mapInArrow(aggregate_partition, "sums binary").collect()
    total = sum(np.frombuffer(row.sums) for row in partial_sums)
    return total[0], total[1:]


def _extract_spans(
    words: Words, marginals: np.ndarray, threshold: float
) -> pa.ListArray:
    toxic_indices = np.flatnonzero(marginals >= threshold)
    is_span_start = mark_run_starts(
        toxic_indices - np.arange(len(toxic_indices)), words.owners[toxic_indices]
    )
    first_words = toxic_indices[is_span_start]
    last_words = toxic_indices[np.roll(is_span_start, -1)]
    doc_indices = words.owners[first_words]
    continuation_offsets = np.flatnonzero(words.block.marks(_UTF8_CONTINUATION_BYTES))
    doc_starts, span_starts, span_ends = (
        byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
        for byte_offsets in (
            words.block.offsets[doc_indices],
            words.starts[first_words],
            words.ends[last_words],
        )
    )
    max_probabilities = np.maximum.reduceat(
        marginals[toxic_indices], np.flatnonzero(is_span_start)
    )
    spans = pa.StructArray.from_arrays(
        [span_starts - doc_starts, span_ends - doc_starts, max_probabilities],
        ["start", "end", "probability"],
    )
    return group_into_lists(spans, doc_indices, len(words.block))
