"""Pipeline from raw documents to packed training sequences: filter, deduplicate, decontaminate, pack.

Every stage takes (spark, docs, sf_dir), where `sf_dir` is the data directory with the `labels` and
`benchmark` tables. All stages except the last only filter rows and preserve the input schema,
regardless of column names. Texts are never truncated, and empty input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from flightlake.llm import production
from flightlake.llm.decontamination import drop_contaminated
from flightlake.llm.host_rules import filter_passing_documents
from flightlake.llm.packing import assemble_sequences, pack_chunks
from flightlake.llm.quality_classifier import filter_by_quality_score
from flightlake.llm.simhash import drop_near_duplicates
from flightlake.llm.tables import read_benchmark, read_documents, read_labels
from flightlake.sources.parquet import publish, write_parquet
from flightlake.sources.scratch import make_scratch_path


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a quality classifier on the labelled subset of `docs` and drop low-scoring documents.

    Null and empty texts are scored by the bias term only, and duplicate rows get the same score.
    If there are no labels, all rows are kept.
    """
    model = production.train_quality_classifier(docs, read_labels(spark, sf_dir))
    return filter_by_quality_score(docs, model, production.SCORE_THRESHOLD)


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, too short or repetitive texts, and all documents from sources that mostly fail.

    Rows without a source are evaluated individually, and duplicate rows get the same result.
    """
    return filter_passing_documents(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each group of near duplicates.

    Null and empty texts form a single group, and exact duplicates are reduced to one row.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps with the benchmark.

    Null and empty texts are kept, and duplicate rows get the same result.
    """
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its sequence, offset in the sequence and `tokens`.

    A null or empty text yields only the end token. Duplicate rows and null ids are packed normally.
    """
    packed_df = pack_chunks(
        production.build_training_chunks(docs), production.MAX_SEQUENCE_LENGTH
    )
    return packed_df.select(*packed_df.drop("tokens").columns, "tokens")


STAGES = [
    ("quality_classifier", filter_by_classifier),
    ("quality_rules", filter_by_rules),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, writing each result to shared scratch storage."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = publish(stage(spark, docs, sf_dir), make_scratch_path(spark, name))
    return docs


def main(arguments: list[str] | None = None) -> None:
    """Run the pipeline on a data directory and write one row per training sequence."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="folder with documents, labels and benchmark"
    )
    parser.add_argument("--out", required=True, help="new folder for the sequences")
    args = parser.parse_args(arguments)
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    write_parquet(assemble_sequences(run(spark, args.data)), args.out)


if __name__ == "__main__":
    main()
