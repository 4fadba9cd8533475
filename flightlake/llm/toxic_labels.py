"""Derive word-level training labels for the toxicity tagger from document-level labels."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    ln,
    min_by,
    sort_array,
)

from flightlake.llm.executors import distribute_library
from flightlake.llm.samples import sample_labelled_documents
from flightlake.llm.text_blocks import ALPHANUMERIC, group_into_lists, iter_text_blocks
from flightlake.sources.scratch import store

MAX_EXAMPLES = 10_000

_MIN_DOCUMENT_FREQUENCY = 3

# To explain a document's label, a word needs at least this fraction of the highest log-likelihood
# ratio in that document.
_MIN_EVIDENCE_RATIO = 0.25


def label_words(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    *,
    min_precision: float = 0.7,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Sample `max_examples` documents and return their `text` and `toxic_words` (0-based positions).

    Documents are drawn with `sample_labelled_documents`. A word is considered toxic if at least
    `min_precision` of the documents containing it are toxic, the association is significant after
    correcting for vocabulary size, and it does not always co-occur with a much stronger predictor.
    Texts are deduplicated first, since otherwise every rare word in a repeated text would qualify.
    Every occurrence of a toxic word in a toxic document is labelled. Toxic documents without any
    such word provide no word-level signal and are dropped.
    """
    distribute_library(documents.sparkSession)

    @arrow_udf("array<bigint>")
    def hash_words(texts: pa.Array) -> pa.Array:
        word_blocks = (block.words(ALPHANUMERIC) for block in iter_text_blocks(texts))
        return pa.concat_arrays(
            [
                group_into_lists(w.hashes().view(np.int64), w.owners, len(w.block))
                for w in word_blocks
            ]
        )

    sample_df = sample_labelled_documents(documents, labels, label, max_examples)
    sample_df = store(
        sample_df.withColumn("words", hash_words("text")), "toxicity-sample"
    ).rows
    positions_df = (
        sample_df.filter("label = 1")
        .selectExpr("doc_id", "posexplode(words) AS (position, word)")
        .join(_select_toxic_words(sample_df, min_precision), "word")
        .groupBy("doc_id")
        .agg(sort_array(collect_list("position")).alias("toxic_words"))
    )
    return (
        sample_df.join(store(positions_df, "toxic-words").lookup, "doc_id", "left")
        .filter("label = 0 OR toxic_words IS NOT NULL")
        .selectExpr("doc_id", "text", "coalesce(toxic_words, array()) AS toxic_words")
    )


def _select_toxic_words(sample_df: DataFrame, min_precision: float) -> DataFrame:
    # Near-duplicates usually share the same MinHash over word trigrams.
    minhash_sql = """array_min(transform(
        words, (word, i) -> xxhash64(word, get(words, i + 1), get(words, i + 2))))"""
    deduplicated = store(
        sample_df.groupBy(expr(minhash_sql).alias("family"), "label").agg(
            array_distinct(min_by("words", "draw")).alias("words")
        ),
        "original-texts",
        base_rate="(sum(label) + 1) / (count(*) + 2)",
    )
    occurrences_df = deduplicated.rows.withColumn("word", explode("words"))
    base_rate = deduplicated.metrics["base_rate"] or 0.5
    toxic_rate = avg("label")
    doc_count = count("*")
    # Log-likelihood ratio of the word's toxic rate against the base rate.
    log_likelihood_ratio = doc_count * sum(
        coalesce(observed * ln(observed / expected), lit(0.0))
        for observed, expected in (
            (toxic_rate, base_rate),
            (1 - toxic_rate, 1 - base_rate),
        )
    )
    word_stats = store(
        occurrences_df.groupBy("word")
        .agg(
            doc_count.alias("total"),
            toxic_rate.alias("rate"),
            log_likelihood_ratio.alias("evidence"),
        )
        .filter(col("total") >= _MIN_DOCUMENT_FREQUENCY),
        "word-evidence",
    )
    candidates_df = word_stats.rows.filter(
        (col("rate") >= max(min_precision, base_rate))
        & (col("evidence") >= math.log(word_stats.row_count + 1))
    )
    max_evidence = expr("max(evidence) OVER (PARTITION BY family)")
    explanatory_words_df = (
        occurrences_df.filter("label = 1")
        .select("family", "word")
        .join(word_stats.as_lookup(candidates_df), "word")
        .withColumn("explains", col("evidence") >= _MIN_EVIDENCE_RATIO * max_evidence)
        .filter("explains")
    )
    return word_stats.as_lookup(explanatory_words_df.select("word").distinct())
