"""Queries that run each corpus operator with production settings on a data directory's tables."""

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from flightlake.llm.decontamination import find_contamination
from flightlake.llm.frames import create_literal_df, with_columns_evaluated_once
from flightlake.llm.host_rules import evaluate_documents
from flightlake.llm.language_model import score_texts, train_language_model
from flightlake.llm.license_rules import CORE_PHRASE_RULES, RULES
from flightlake.llm.licenses import scan_licenses
from flightlake.llm.packing import pack_chunks
from flightlake.llm.production import (
    LANGUAGE_MODEL_FOLD,
    QUALITY_FOLD,
    SCORE_THRESHOLD,
    MAX_SEQUENCE_LENGTH,
    TOXICITY_FOLD,
    URL_RULES,
    train_quality_classifier,
    build_training_chunks,
)
from flightlake.llm.quality_classifier import score_quality
from flightlake.llm.samples import in_fold
from flightlake.llm.simhash import find_near_duplicate_groups
from flightlake.llm.tables import (
    read_benchmark,
    read_documents,
    read_labels,
    read_pages,
)
from flightlake.llm.token_files import read_token_files, write_token_files
from flightlake.llm.tokenization import get_tokenizer_path
from flightlake.llm.toxic_labels import label_words
from flightlake.llm.toxicity import fit_span_tagger, tag_toxicity
from flightlake.llm.url_filter import evaluate_urls
from flightlake.sources.scratch import make_scratch_path


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and match count and positions for the core phrases."""
    core_rule_ids = [RULES.index(rule) for rule in CORE_PHRASE_RULES]
    scanned = with_columns_evaluated_once(
        scan_licenses(read_documents(spark, data_dir)),
        base=F.filter(
            "detections", lambda detection: detection.rule.isin(core_rule_ids)
        ),
    )
    return scanned.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_union(base.label, labels)), ',') AS labels",
        "score",
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out fold's labels."""
    documents = read_documents(spark, data_dir)
    model = train_quality_classifier(documents, read_labels(spark, data_dir))
    return _build_predictions(score_quality(documents, model), in_fold(*QUALITY_FOLD))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and spans, training without the held-out labels."""
    documents = read_documents(spark, data_dir)
    held_out = in_fold(*TOXICITY_FOLD)
    tagger = fit_span_tagger(
        label_words(documents, read_labels(spark, data_dir).filter(~held_out))
    )
    return _build_predictions(
        tag_toxicity(documents, tagger, SCORE_THRESHOLD), held_out
    )


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under models trained without the held-out fold."""
    documents = read_documents(spark, data_dir)
    held_out = in_fold(*LANGUAGE_MODEL_FOLD)
    model = train_language_model(
        documents.filter(~held_out), make_scratch_path(spark, "language-model")
    )
    return score_texts(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.unigrams.tokens).cast("bigint").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and whether it and its source pass the quality rules."""
    return evaluate_documents(read_documents(spark, data_dir))


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest `doc_id` in its near-duplicate group."""
    return find_near_duplicate_groups(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def token_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and read back each one's offset, length and checksum."""

    def compute_checksums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token_lists = batch["token_ids"]
            token_ids, offsets = (
                token_lists.values.to_numpy().view("<u4"),
                token_lists.offsets.to_pylist(),
            )
            checksums = [
                zlib.crc32(token_ids[start:stop])
                for start, stop in zip(offsets, offsets[1:])
            ]
            yield batch.drop_columns("token_ids").append_column(
                "ids_crc32", pa.array(checksums)
            )

    path = make_scratch_path(spark, "token-files")
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json")
    write_token_files(read_documents(spark, data_dir), path, tokenizer_path, end_id=1)
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    return read_token_files(spark, path).mapInArrow(compute_checksums, schema)


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host and path with the verdict of the longest matching rule."""
    rules = create_literal_df(
        spark, URL_RULES, "verdict string, host string, path string"
    )
    return evaluate_urls(read_pages(spark, data_dir), rules)


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the assigned sequence, offset and token id checksum of every document chunk."""
    chunks = build_training_chunks(read_documents(spark, data_dir))
    return pack_chunks(chunks.drop("tokens"), MAX_SEQUENCE_LENGTH)


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matched item ids."""
    contamination = find_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def _build_predictions(scored: DataFrame, held_out: Column) -> DataFrame:
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= SCORE_THRESHOLD).cast("int").alias("predicted"),
        *scored.drop("doc_id", "score").columns,
    )
