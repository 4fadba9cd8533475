"""End-to-end tests of the queries and pipeline on realistic, synthetic and empty datasets."""

import zlib
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from flightlake.catalog import load_reference_sql
from flightlake.llm import queries
from flightlake.sources.parquet import publish
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    split_normalized_words,
    generate_text,
)
from tests.llm.test_host_rules import reference_metrics
from tests.llm.test_tokens import reference_token_ids
from tests.support import TABLE_TYPES, assert_same_rows

TABLES = ("documents", "labels", "pages", "benchmark")
NATIVE_QUERIES = [
    queries.license_scan,
    queries.quality_rules,
    queries.url_filter,
    queries.benchmark_decontamination,
]
NON_NATIVE_QUERIES = [
    queries.quality_classifier,
    queries.toxicity,
    queries.lm_scoring,
    queries.simhash_near_dedup,
    queries.token_output,
    queries.best_fit_packing,
    corpus_pipeline.run,
]


def column(data_dir, table_name, column_name):
    columns = (
        pq.read_table(f"{data_dir}/{table_name}.parquet").sort_by("doc_id").to_pydict()
    )
    return dict(zip(columns["doc_id"], columns[column_name]))


@pytest.mark.parametrize(
    "query", [queries.url_filter, queries.benchmark_decontamination]
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as connection:
        for name in (*TABLES, *TABLE_TYPES):
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(load_reference_sql(query)).to_arrow_table()
    assert_same_rows(query(spark, sample_dir), expected)


def test_license_scan_counts_and_labels_core_phrases(spark, sample_dir):
    phrases = {
        "cc by": "cc-by",
        "general public license": "gpl",
        "all rights reserved": "reserved",
    }
    texts = column(sample_dir, "documents", "text")
    for row in queries.license_scan(spark, sample_dir).collect():
        words = split_normalized_words(texts.pop(row.doc_id))
        ngrams = (
            (i, " ".join(words[i : i + n])) for i in range(len(words)) for n in (2, 3)
        )
        matches = {i: phrases[ngram] for i, ngram in ngrams if ngram in phrases}
        bounds = min(matches, default=None), max(matches, default=None)
        assert row[1:6] == (
            len(words),
            len(matches),
            *bounds,
            ",".join(sorted(set(matches.values()))),
        )
        assert set(matches.values()) <= set(row.labels.split(","))
    assert not texts


def test_quality_rules_reject_only_failing_documents_from_good_hosts(spark, sample_dir):
    texts = column(sample_dir, "documents", "text")
    expected_metrics = {
        doc_id: reference_metrics(text) for doc_id, text in texts.items()
    }
    actual = {
        row[0]: row[1:8] for row in queries.quality_rules(spark, sample_dir).collect()
    }
    assert actual == {
        doc_id: (*metrics, not metrics[-1])
        for doc_id, metrics in expected_metrics.items()
    }


@pytest.mark.parametrize(
    ("query", "label", "fold", "accuracy"),
    [
        (queries.quality_classifier, "quality", (5, 0), 0.98),
        (queries.toxicity, "toxic", (4, 2), 0.93),
    ],
)
def test_classifier_meets_held_out_accuracy(
    spark, sample_dir, query, label, fold, accuracy
):
    true_labels = column(sample_dir, "labels", label)
    rows = query(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == list(
        column(sample_dir, "documents", "text")
    )
    for row in rows:
        assert row.held_out == (
            zlib.crc32(str(row.doc_id).encode()) % fold[0] == fold[1]
        )
        assert row.predicted == (0.3 <= row.score <= 1)
    is_correct = [
        row.predicted == true_labels[row.doc_id]
        for row in rows
        if row.held_out and row[0] in true_labels
    ]
    assert sum(is_correct) / len(is_correct) >= accuracy


def test_trigram_model_outperforms_unigram_baseline_on_held_out_texts(
    spark, sample_dir
):
    splits = (
        queries.lm_scoring(spark, sample_dir).toArrow().to_pandas().groupby("held_out")
    )
    train_pdf, held_out_pdf = (splits.get_group(flag) for flag in (False, True))
    assert {train_pdf.n_tokens.sum(), train_pdf.n_known.sum()} == set(
        held_out_pdf.train_tokens
    )
    assert held_out_pdf.n_known.sum() < held_out_pdf.n_tokens.sum()
    assert (held_out_pdf.score > held_out_pdf.base_score).mean() > 0.8


def test_token_checksums_match_reference_tokenizer(spark, sample_dir):
    expected, start = Counter(), 0
    for doc_id, text in column(sample_dir, "documents", "text").items():
        ids = reference_token_ids("word_bpe_49k.json", text, 1)
        token_bytes = b"".join(token.to_bytes(4, "little") for token in ids)
        expected[doc_id, start, len(ids), zlib.crc32(token_bytes)] += 1
        start += len(ids)
    assert collect_multiset(queries.token_output(spark, sample_dir)) == expected


@pytest.fixture(scope="module")
def no_corpus(sample_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("no-corpus")
    for name in TABLES:
        schema = pq.read_schema(f"{sample_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("query", NATIVE_QUERIES + NON_NATIVE_QUERIES)
def test_empty_input_returns_no_rows(spark, no_corpus, query):
    result_df = query(spark, no_corpus)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert query not in NATIVE_QUERIES or not any(
        node in plan for node in ("Python", "Arrow", "RDD")
    )
    assert result_df.collect() == []


def test_each_stage_removes_its_target_documents(spark, tmp_path):
    # A synthetic benchmark item, and documents built to fail one stage each.
    benchmark_text = generate_text("benchmark", 30)
    clean = [(n, generate_text(n, 90), "a") for n in range(60)]
    uppercase = [(n, generate_text(n).upper(), "a") for n in range(100, 120)]
    short = (200, generate_text(1, 9), "a")
    duplicate = (201, clean[7][1], "b")
    contaminated = (202, benchmark_text, "a")
    label_rows = [(row[0], 1) for row in clean[:40]] + [
        (row[0], 0) for row in uppercase[:14]
    ]
    pq.write_table(
        pa.table(list(zip(*label_rows)), ["doc_id", "quality"]),
        tmp_path / "labels.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        tmp_path / "benchmark.parquet",
    )

    docs_df = input_df = documents(
        spark, [*clean, *uppercase, short, duplicate, contaminated, *EDGE_CASE_ROWS]
    )
    remaining_ids = {
        row[0] for row in (*clean, *uppercase, short, duplicate, contaminated)
    }
    dropped_by_stage = [uppercase, [short], [duplicate], [contaminated]]
    for (name, stage), dropped_rows in zip(corpus_pipeline.STAGES, dropped_by_stage):
        docs_df = publish(stage(spark, docs_df, str(tmp_path)), f"{tmp_path}/{name}")
        remaining_ids -= {row[0] for row in dropped_rows}
        assert docs_df.dtypes == input_df.dtypes
        assert collect_multiset(
            docs_df.where("doc_id BETWEEN 0 AND 999"), "doc_id"
        ) == Counter(zip(remaining_ids))

    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path))
    assert collect_multiset(packed_df.where("piece = 0"), "doc_id") == collect_multiset(
        docs_df, "doc_id"
    )
    assert collect_multiset(docs_df, "doc_id") == Counter(
        zip([*remaining_ids, 9005, 9007, 9007, None, -(2**62)])
    )


def test_cli_writes_densely_packed_sequences(spark, sample_dir, tmp_path):
    corpus_pipeline.main(["--data", sample_dir, "--out", f"{tmp_path}/sequences"])
    token_counts = pq.read_table(tmp_path / "sequences")["n_tokens"].to_numpy()
    assert 0.99 * 2048 < token_counts.mean() <= token_counts.max() == 2048
