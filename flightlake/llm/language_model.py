"""Train a trigram language model on a full corpus and score texts with it.

The model keeps every n-gram, so it grows with the corpus and is never broadcast. It is stored as a
directory of `ngram_trie` shards. Both training and scoring shuffle each trigram to its shard, in
serialized batches (see `parcels`) of about seven bytes per trigram. A scoring task memory-maps only
the shards it serves, then shuffles each document's partial scores in the same format for
aggregation. That second shuffle also routes unseen bigrams that end in another shard's rare word
to the shard holding that word's count, where they are scored.

Texts are split on ASCII whitespace, A to Z are lower-cased, and one end token is appended.
Words are identified by 62 bits of their hash.
"""

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, nullif

from flightlake.llm import parcels
from flightlake.llm.executors import distribute_library
from flightlake.llm.ngram_trie import (
    BEGIN,
    END,
    QUANTISATION_STEPS,
    RARE_ID_SQL,
    NUM_TOP_IDS,
    SmoothingConfig,
    TrieShard,
    Trigrams,
    UnigramStats,
    build_shard,
    top_pair_index,
)
from flightlake.llm.text_blocks import (
    NOT_SPACE,
    TextBlock,
    combine_hashes,
    iter_text_blocks,
)
from flightlake.settings import preferring
from flightlake.sources import files
from flightlake.sources.parquet import read_parquet, write_parquet
from flightlake.sources.scratch import store

MAX_FREQUENT_WORDS = 1 << 20
TOKENS_PER_SHARD = 1_000_000

_WORD_COUNT_SCHEMA = "word bigint, count bigint"
_PAIR_COUNT_SCHEMA = "pair bigint, count bigint"
_COUNT_COLUMNS = ("n_tokens", "n_known", "n_texts")
_SCORE_COLUMNS = ("unigram_score", "score")
# Unigram scores are shuffled as fixed-point integers, with an error below 1e-12 per token.
_FIXED_POINT_SCALE = 2.0**40
_NULL_ID_SENTINEL = -(1 << 63)
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class LanguageModel:
    """A handle to a stored model: its path, shard count and the statistics that fit in memory."""

    path: str
    shards: int
    unigrams: UnigramStats

    def shard_of(self, trigrams: Trigrams) -> np.ndarray:
        """Return the shard of each trigram (u, v, w).

        The partition key is v. To limit skew, it also includes w if v is frequent, and u if the
        bigram (v, w) is a hot key.
        """
        u, v, w, _ = trigrams
        is_hot = (
            10 * self.unigrams.pair_counts(v, w, 0)
            > self.unigrams.tokens // self.shards
        )
        keys = combine_hashes(
            combine_hashes(v, w * self.unigrams.is_frequent(v)), u * is_hot
        )
        return parcels.hash_to_partition(keys, self.shards)

    def own_shard(self, rare_ids: np.ndarray) -> np.ndarray:
        """Return the shard that holds all trigrams centred on each rare word.

        A word missing from that shard was not seen in training.
        """
        placeholder = np.zeros_like(rare_ids)
        return self.shard_of(Trigrams(placeholder, rare_ids, placeholder, placeholder))

    def to_shards(self, trigrams: Trigrams) -> pa.RecordBatch:
        """Serialize the trigrams, keyed by destination shard."""
        return parcels.serialize_records(self.shard_of(trigrams), trigrams)

    def locate(self, shard: int) -> tuple[fs.FileSystem, str]:
        """Return a shard's file system and path. Local files are memory-mapped, others fetched."""
        uri = f"{self.path}/shard-{shard:08d}.trie"
        if uri.startswith("file:"):
            return fs.LocalFileSystem(use_mmap=True), uri.removeprefix("file:")
        return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))

    @contextmanager
    def open_shard(self, shard: int) -> Iterator[TrieShard]:
        file_system, shard_path = self.locate(shard)
        with file_system.open_input_file(shard_path) as file:
            yield TrieShard(file.read_buffer())


def train_language_model(
    documents: DataFrame,
    path: str,
    smoothing: SmoothingConfig = SmoothingConfig(),
    *,
    tokens_per_shard: int = TOKENS_PER_SHARD,
    max_frequent_words: int = MAX_FREQUENT_WORDS,
) -> LanguageModel:
    """Count all n-grams of the full texts and write the model to `path`, a new shared directory.

    A task needs about 250 bytes of memory per token in `tokens_per_shard`. Up to
    `max_frequent_words` words are broadcast to every task, given short ids and spread across the
    shards. The counts of all other words are stored in the shards, so neither setting affects
    scores. A null or empty text consists of just the end token, and duplicate rows are each
    counted. A model trained on no texts assigns probability 1 to every text.
    """
    spark = documents.sparkSession
    distribute_library(spark)
    path = files.make_new_folder(spark, path)
    texts_df = documents.select("text")
    # Spark would otherwise keep these shuffle files until a later garbage collection.
    with preferring(spark, {_SHUFFLE_CLEANUP_CONF: "true"}):
        totals, rare_words_df = _write_frequent_words(
            texts_df, path, max_frequent_words
        )
        metadata = {
            "shards": max(1, math.ceil(totals["tokens"] / tokens_per_shard)),
            "totals": totals,
            "smoothing": asdict(smoothing),
        }
        _write_top_pairs(texts_df, path, _load_unigrams(spark, path, metadata))
        model = _build_model(spark, path, metadata)
        _write_shards(texts_df, rare_words_df, model)
    files.write_json(spark, f"{path}/model.json", metadata)
    return model


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load a fully trained model from `path`."""
    metadata = files.read_json(spark, f"{path}/model.json")
    if metadata is None:
        raise FileNotFoundError(f"no finished language model at {path}")
    return _build_model(spark, files.qualify_path(spark, path), metadata)


def score_texts(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `n_tokens`, `n_known`, `unigram_score`, `score`, `perplexity`, `n_texts` per `doc_id`.

    `score` is the log10 probability of the full text, and `unigram_score` is its log10 probability
    under the exact word counts with add-one smoothing. `n_known` is the number of tokens seen in
    training. Spark splits a hot shard's records across several tasks, which memory-map the same
    file.

    A null or empty text consists of just the end token. Rows with the same id, including null,
    are treated as the `n_texts` parts of one document, and their metrics are summed.
    Other columns are ignored regardless of name, and empty input returns no rows.
    """
    spark = documents.sparkSession
    distribute_library(spark)
    broadcast_model = spark.sparkContext.broadcast(model)
    num_reducers = _get_shuffle_partitions(spark)

    def compute_local_metrics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        unigrams = broadcast_model.value.unigrams
        for block, doc_ids in _iter_blocks_with_ids(batches):
            yield _score_frequent_words(_trigrams(block, unigrams, doc_ids), unigrams)

    def route_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, doc_ids in _iter_blocks_with_ids(batches):
            yield broadcast_model.value.to_shards(
                _trigrams(block, broadcast_model.value.unigrams, doc_ids)
            )

    def score_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, chunks in groupby(
            parcels.deserialize_records(batches, 4), key=lambda chunk: chunk[0]
        ):
            with broadcast_model.value.open_shard(shard) as trie:
                for _, fields in chunks:
                    yield from _score_shard_trigrams(
                        trie, Trigrams(*fields), broadcast_model.value, num_reducers
                    )

    def reduce_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _append_shard_scores(batches, broadcast_model.value)

    metrics_schema = ", ".join(
        [
            "doc_id bigint",
            *(f"{name} double" for name in _COUNT_COLUMNS + _SCORE_COLUMNS),
        ]
    )
    texts_df = documents.selectExpr("bigint(doc_id) AS doc_id", "text")
    partial_scores_df = _shuffle_by_address(
        texts_df.mapInArrow(route_trigrams, parcels.SCHEMA)
    ).mapInArrow(score_trigrams, parcels.SCHEMA)
    return (
        _shuffle_by_address(partial_scores_df)
        .mapInArrow(reduce_scores, metrics_schema)
        .unionByName(texts_df.mapInArrow(compute_local_metrics, metrics_schema))
        .groupBy("doc_id")
        .agg(
            *(F.sum(col(name).cast("bigint")).alias(name) for name in _COUNT_COLUMNS),
            *(F.sum(name).alias(name) for name in _SCORE_COLUMNS),
        )
        .withColumn("doc_id", nullif("doc_id", lit(_NULL_ID_SENTINEL)))
        .withColumn("score", expr("least(score, 0)"))
        .withColumn("perplexity", expr("pow(10, -score / n_tokens)"))
        .select(
            "doc_id", "n_tokens", "n_known", *_SCORE_COLUMNS, "perplexity", "n_texts"
        )
    )


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _shuffle_by_address(serialized_df: DataFrame) -> DataFrame:
    """Rebalance and sort partitions by `address`. Spark splits a hot key across several tasks."""
    return serialized_df.hint("rebalance", "address").sortWithinPartitions("address")


def _build_model(spark: SparkSession, path: str, metadata: dict) -> LanguageModel:
    unigrams = _load_unigrams(spark, path, metadata)
    pairs = read_parquet(spark, f"{path}/top_pairs", _PAIR_COUNT_SCHEMA).toArrow()
    unigrams.top_pair_counts[pairs["pair"].to_numpy()] = pairs["count"].to_numpy()
    return LanguageModel(path, metadata["shards"], unigrams)


def _load_unigrams(spark: SparkSession, path: str, metadata: dict) -> UnigramStats:
    words = read_parquet(spark, f"{path}/frequent_words", _WORD_COUNT_SCHEMA).toArrow()
    words = words.sort_by([("count", "descending"), ("word", "ascending")])
    return UnigramStats(
        words["word"].to_numpy(),
        words["count"].to_numpy(),
        np.zeros(NUM_TOP_IDS**2, np.int64),
        smoothing=SmoothingConfig(**metadata["smoothing"]),
        **metadata["totals"],
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield word counts per block. The end token is represented by a null word."""
    for batch in batches:
        yield pa.record_batch({"word": pa.nulls(1, pa.int64()), "count": [len(batch)]})
        for block in iter_text_blocks(batch["text"]):
            words, counts = np.unique(
                block.words(NOT_SPACE).hashes(), return_counts=True
            )
            yield pa.record_batch({"word": words.view(np.int64), "count": counts})


def _write_frequent_words(
    texts_df: DataFrame, path: str, max_words: int
) -> tuple[dict, DataFrame]:
    """Write the words above a count cutoff, and return the corpus totals and the rare words.

    The cutoff is chosen so that at most `max_words` words exceed it.
    """
    word_counts = store(
        texts_df.mapInArrow(_count_words, _WORD_COUNT_SCHEMA)
        .groupBy("word")
        .agg(F.sum("count").alias("count")),
        "word-counts",
        tokens="coalesce(sum(count), 0)",
        texts="coalesce(sum(if(word IS NULL, count, 0)), 0)",
    )
    words_df = word_counts.rows.where("word IS NOT NULL")
    # The unpartitioned window is small: there are fewer than sqrt(2 * tokens) distinct counts.
    (cutoff,) = (
        words_df.groupBy("count")
        .agg(expr("sum(count(*)) OVER (ORDER BY count DESC) AS reached"))
        .where(col("reached") > max_words)
        .selectExpr("coalesce(max(count), 0)")
        .first()
    )
    write_parquet(words_df.where(col("count") > cutoff), f"{path}/frequent_words")
    totals = word_counts.metrics | {"distinct_tokens": word_counts.row_count}
    return totals, words_df.where(col("count") <= cutoff)


def _write_top_pairs(texts_df: DataFrame, path: str, unigrams: UnigramStats) -> None:
    """Write bigram counts for the most frequent words, so their trigrams can span several shards."""
    broadcast_unigrams = texts_df.sparkSession.sparkContext.broadcast(unigrams)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(NUM_TOP_IDS**2, np.int64)
        for trigrams in _iter_trigram_counts(batches, broadcast_unigrams.value):
            pairs = top_pair_index(trigrams.v, trigrams.w)
            counts += np.bincount(pairs[pairs >= 0], minlength=len(counts))
        yield pa.record_batch(
            {"pair": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    pair_counts_df = (
        texts_df.mapInArrow(count_pairs, _PAIR_COUNT_SCHEMA)
        .groupBy("pair")
        .agg(F.sum("count").alias("count"))
    )
    write_parquet(pair_counts_df, f"{path}/top_pairs")
    broadcast_unigrams.unpersist()


def _rare_counts(
    texts_df: DataFrame, rare_words_df: DataFrame, broadcast_model: Broadcast
) -> DataFrame:
    """Return serialized counts of the rare u and w words in each shard, deduplicated per shard.

    Each count is encoded as the sentinel trigram (END, END, word), which cannot occur in a text.
    """

    def emit_lookup_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = broadcast_model.value
        for trigrams in _iter_trigram_counts(batches, model.unigrams):
            for ids in (trigrams.u, trigrams.w):
                rare_indices = np.flatnonzero(~model.unigrams.is_frequent(ids))
                yield pa.record_batch(
                    {
                        "id": ids[rare_indices],
                        "shard": model.shard_of(trigrams.take(rare_indices)),
                    }
                )

    def serialize_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, shards, counts = (
                batch[name].to_numpy() for name in ("id", "shard", "count")
            )
            end_tokens = np.full_like(ids, END)
            yield parcels.serialize_records(
                shards, Trigrams(end_tokens, end_tokens, ids, counts)
            )

    lookup_keys_df = (
        texts_df.mapInArrow(emit_lookup_keys, "id bigint, shard bigint")
        .repartition("id")
        .distinct()
    )
    rare_counts_df = rare_words_df.selectExpr(f"{RARE_ID_SQL} AS id", "count")
    joined_df = lookup_keys_df.join(
        rare_counts_df.hint("merge"), "id"
    ).sortWithinPartitions("shard")
    return joined_df.mapInArrow(serialize_counts, parcels.SCHEMA)


def _write_shards(
    texts_df: DataFrame, rare_words_df: DataFrame, model: LanguageModel
) -> None:
    spark = texts_df.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for trigrams in _iter_trigram_counts(batches, broadcast_model.value.unigrams):
            yield broadcast_model.value.to_shards(trigrams.merged())

    def write_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        content = build_shard(
            *_merge_shard_counts(batches), broadcast_model.value.unigrams
        )
        file_system, shard_path = broadcast_model.value.locate(key[0].as_py())
        # Task retries write identical bytes, and the rename keeps partial files from being read.
        temp_path = f"{shard_path}.{uuid.uuid4().hex}"
        with file_system.open_output_stream(temp_path) as file:
            file.write(content)
        file_system.move(temp_path, shard_path)
        yield pa.record_batch({"bytes": [len(content)]})

    # Add an empty row per shard so that every shard gets a file and a missing file is an error.
    placeholders_df = spark.range(model.shards).selectExpr(
        "int(id)", "0 AS size", "X'' AS content"
    )
    counts_df = texts_df.mapInArrow(count_trigrams, parcels.SCHEMA).union(
        placeholders_df
    )
    counts_df = counts_df.union(_rare_counts(texts_df, rare_words_df, broadcast_model))
    by_shard = counts_df.repartitionById(
        _get_shuffle_partitions(spark), "address"
    ).groupBy("address")
    by_shard.applyInArrow(write_shard, "bytes bigint").agg(F.sum("bytes")).collect()
    broadcast_model.unpersist()


def _trigrams(
    block: TextBlock, unigrams: UnigramStats, text_values: np.ndarray
) -> Trigrams:
    """Return one trigram per token in the block, with its text's `text_values` entry as `extra`."""
    words = block.words(NOT_SPACE)
    w = np.insert(unigrams.ids(words.hashes()), words.offsets[1:], END)
    v = np.roll(w, 1)
    v[v == END] = BEGIN
    u = np.roll(v, 1)
    u[v == BEGIN] = BEGIN
    return Trigrams(u, v, w, np.repeat(text_values, np.diff(words.offsets) + 1))


def _iter_trigram_counts(
    batches: Iterator[pa.RecordBatch], unigrams: UnigramStats
) -> Iterator[Trigrams]:
    for batch in batches:
        for block in iter_text_blocks(batch["text"]):
            yield _trigrams(block, unigrams, np.ones(len(block), np.int64))


def _merge_shard_counts(
    batches: Iterator[pa.RecordBatch],
) -> tuple[Trigrams, np.ndarray, np.ndarray]:
    """Return a shard's trigram counts, plus the rare word ids and counts from `_rare_counts`.

    Counts are merged incrementally so that duplicate trigrams cannot exhaust memory.
    """
    buffered = Trigrams(*np.zeros((4, 0), np.int64))
    merge_threshold = 3 * parcels.MAX_RECORDS_PER_BATCH
    for _, fields in parcels.deserialize_records(batches, 4):
        buffered = Trigrams(*map(np.concatenate, zip(buffered, fields)))
        if len(buffered.w) > merge_threshold:
            buffered = buffered.merged()
            merge_threshold = max(merge_threshold, 2 * len(buffered.w))
    is_word_count = buffered.v == END
    return (
        buffered.take(np.flatnonzero(~is_word_count)),
        buffered.w[is_word_count],
        buffered.extra[is_word_count],
    )


def _iter_blocks_with_ids(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[TextBlock, np.ndarray]]:
    for batch in batches:
        doc_ids = batch["doc_id"].fill_null(_NULL_ID_SENTINEL).to_numpy()
        for block in iter_text_blocks(batch["text"]):
            yield block, doc_ids[block.rows]


def _score_frequent_words(trigrams: Trigrams, unigrams: UnigramStats) -> pa.RecordBatch:
    """Compute the partial document metrics that need no shard lookup."""
    counts = unigrams.counts(trigrams.w, of_rare=0)
    return _aggregate_document_metrics(
        trigrams.extra,
        n_tokens=np.ones(len(counts)),
        n_known=counts > 0,
        n_texts=trigrams.w == END,
        unigram_score=np.log10(unigrams.add_one(counts)),
    )


def _score_shard_trigrams(
    trie: TrieShard, trigrams: Trigrams, model: LanguageModel, num_reducers: int
) -> Iterator[pa.RecordBatch]:
    """Yield each document's partial score, known rare word count and unigram score adjustment.

    These records are routed to the reducers, whose addresses start after the shard addresses. A
    bigram that this shard cannot score is deferred to the shard that owns its last word, in a
    record padded to the same width.
    """
    quantised_scores, v_counts, deferred = trie.score(trigrams, model.unigrams)
    rare_counts = v_counts * ~model.unigrams.is_frequent(trigrams.v)
    doc_indices, doc_ids = pd.factorize(trigrams.extra)
    terms = (
        quantised_scores,
        rare_counts > 0,
        np.log10(rare_counts + 1) * _FIXED_POINT_SCALE,
    )
    score, n_known, unigram_delta = (
        np.rint(np.bincount(doc_indices, term)).astype(np.int64) for term in terms
    )
    addresses = model.shards + parcels.hash_to_partition(
        combine_hashes(doc_ids, doc_ids), num_reducers
    )
    # Zigzag-encode the score so that small negative values serialize compactly.
    yield parcels.serialize_records(
        addresses, [score << 1 ^ score >> 63, n_known, unigram_delta, doc_ids]
    )
    w = trigrams.w[deferred]
    yield parcels.serialize_records(
        model.own_shard(w),
        [v_counts[deferred], w, np.zeros_like(w), trigrams.extra[deferred]],
    )


def _append_shard_scores(
    batches: Iterator[pa.RecordBatch], model: LanguageModel
) -> Iterator[pa.RecordBatch]:
    for address, chunks in groupby(
        parcels.deserialize_records(batches, 4), key=lambda chunk: chunk[0]
    ):
        if address < model.shards:
            with model.open_shard(address) as trie:
                for _, (v_counts, w, _, doc_ids) in chunks:
                    quantised_scores = trie.score_unseen_pairs(
                        v_counts, w, model.unigrams
                    )
                    yield _aggregate_document_metrics(
                        doc_ids, score=quantised_scores / QUANTISATION_STEPS
                    )
            continue
        for _, (score, n_known, unigram_delta, doc_ids) in chunks:
            score = (score >> 1 ^ -(score & 1)) / QUANTISATION_STEPS
            yield _aggregate_document_metrics(
                doc_ids,
                n_known=n_known,
                unigram_score=unigram_delta / _FIXED_POINT_SCALE,
                score=score,
            )


def _aggregate_document_metrics(
    doc_ids: np.ndarray, **metrics: np.ndarray
) -> pa.RecordBatch:
    """Sum `metrics` per document, filling omitted metrics with zero."""
    doc_indices, unique_doc_ids = pd.factorize(doc_ids)
    sums = dict.fromkeys(_COUNT_COLUMNS + _SCORE_COLUMNS, np.zeros(len(unique_doc_ids)))
    sums |= {name: np.bincount(doc_indices, values) for name, values in metrics.items()}
    return pa.record_batch({"doc_id": unique_doc_ids} | sums)
