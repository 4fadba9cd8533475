"""Test text metrics against a pure-Python reference, and host-level filtering."""

import random
from collections import Counter

import numpy as np
import pytest

from flightlake.llm.host_rules import (
    METRIC_COLUMNS,
    fit_beta_prior,
    evaluate_documents,
    filter_passing_documents,
)
from flightlake.sources import scratch
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    generate_text,
    split_on_whitespace,
)


def reference_metrics(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    )


def test_metrics_match_reference(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "A ", "ab ", "😀# ", "\n", "a b\n", "<|>\t", "\r\n"]
    texts = ["".join(rng.choices(fragments, k=size)) for size in range(0, 200, 2)]
    repeated_ngram = "a b c d e X a b c d e "
    texts += [
        repeated_ngram + generate_text(1, 39),
        repeated_ngram + generate_text(1, 38),
    ]
    texts += ["a " * 5, "a " * 6, "a bc d e f ab c d e f"]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    actual = collect_multiset(
        evaluate_documents(documents(spark, rows)),
        "doc_id",
        *METRIC_COLUMNS,
        "base_failed",
    )
    assert actual == Counter((row[0], *reference_metrics(row[1])) for row in rows)


@pytest.mark.parametrize("broadcast_limit", [scratch.BROADCAST_LIMIT_BYTES, -1])
def test_drops_valid_documents_only_for_hosts_with_many_failures(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(scratch, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    # Document counts per host: (valid, too short, symbol-heavy).
    hosts = {f"good{n}": (18, 2, 0) for n in range(12)}
    hosts |= {
        "farm": (4, 20, 20),
        "unlucky": (1, 2, 0),
        "coder": (9, 0, 1),
        None: (1, 40, 0),
    }
    rows = [
        (text, host)
        for host, (n_valid, n_short, n_symbol_heavy) in hosts.items()
        for text in [generate_text(host)] * n_valid
        + ["too short"] * n_short
        + [generate_text(1) + "#" * 30] * n_symbol_heavy
    ]
    rows = [(doc_id, *row) for doc_id, row in enumerate(rows)] + EDGE_CASE_ROWS
    input_df = documents(spark, rows)
    filtered_df = filter_passing_documents(input_df)
    assert filtered_df.dtypes == input_df.dtypes
    assert collect_multiset(filtered_df, "doc_id", "text", "source") == Counter(
        row for row in rows if row[2] != "farm" and not reference_metrics(row[1])[-1]
    )


def test_beta_prior_fit_recovers_true_parameters():
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 60, 50_000)
    rates = rng.binomial(sizes, rng.beta(3, 12, len(sizes))) / sizes
    fitted = fit_beta_prior(rates.mean(), rates.var(), np.mean(1 / sizes))
    assert fitted == pytest.approx((3, 12), rel=0.05)
