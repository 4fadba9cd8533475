"""Folds and bounded samples of labelled documents, deterministic across runs and partitionings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32

from flightlake.llm.text import null_to_empty


def in_fold(num_folds: int, fold: int) -> Column:
    """Test whether the CRC-32 of the `doc_id` string modulo `num_folds` is `fold`; false if null."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(fold)


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` rows of `doc_id`, `text`, `label` and the sampling hash `draw`.

    `labels` must contain `doc_id` and the column named by `label_col`. Labels other than 0 and 1,
    conflicting labels and null ids are ignored. If several texts share an id, the lexicographically
    largest is used. Only the sampled texts are shuffled.
    """
    sampled_labels = (
        labels.select("doc_id", col(label_col).try_cast("int").alias("label"))
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
        .selectExpr("doc_id", "label", "xxhash64(bigint(doc_id)) AS draw")
        .orderBy("draw")
        .limit(max_examples)
    )
    return (
        documents.select("doc_id", null_to_empty().alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label", "draw")
        .agg(F.max("text").alias("text"))
    )
