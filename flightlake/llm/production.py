"""Production operator settings shared by the queries and the corpus pipeline."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import crc32

from flightlake.llm.packing import chunk_documents
from flightlake.llm.quality_classifier import QualityModel, fit_quality_model
from flightlake.llm.samples import in_fold
from flightlake.llm.tokenization import get_tokenizer_path

# Held-out fold for each model, as the (num_folds, fold) arguments to `in_fold`.
QUALITY_FOLD = (5, 0)
TOXICITY_FOLD = (4, 2)
LANGUAGE_MODEL_FOLD = (7, 2)

# Classifiers predict label 1 for scores at or above this threshold.
SCORE_THRESHOLD = 0.3

MAX_SEQUENCE_LENGTH = 2048

URL_RULES = [
    {"verdict": "block", "host": "net", "path": "/"},
    {"verdict": "allow", "host": "example.net", "path": "/en/"},
    {"verdict": "block", "host": "example.com", "path": "/de/"},
    {"verdict": "allow", "host": "org", "path": "/fr/"},
]


def train_quality_classifier(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Train the quality classifier, excluding labels in the held-out fold."""
    return fit_quality_model(documents, labels.filter(~in_fold(*QUALITY_FOLD)))


def build_training_chunks(documents: DataFrame) -> DataFrame:
    """Split documents into chunks that fit a sequence and add the token checksum `ids_crc32`."""
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json")
    chunks = chunk_documents(
        documents, tokenizer_path, end_id=0, capacity=MAX_SEQUENCE_LENGTH
    )
    return chunks.withColumn("ids_crc32", crc32("tokens"))
