"""Test benchmark contamination detection against a brute-force search, and its removal."""

from collections import Counter

import pyarrow as pa
import pytest

from flightlake.llm.decontamination import (
    remove_benchmark_spans,
    drop_contaminated,
    find_contamination,
)
from flightlake.sources import scratch
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    split_normalized_words,
    generate_text,
)

QUESTION = " ".join(f"q{i}" for i in range(20))
WINDOW = " ".join(QUESTION.split()[:13])

# Synthetic benchmark items.
BENCHMARK_ITEMS = [
    (2, QUESTION),
    (2, QUESTION),
    (10, WINDOW.upper()),
    (3, "Name, the É-river?"),
    (None, "anonymous"),
    (4, "?!"),
    (5, None),
]
TEXTS = [
    QUESTION.replace(" ", ",\n"),
    " ".join(QUESTION.split()[:12]),
    f"{WINDOW} {generate_text(1, 247)}",
    f"{WINDOW} {generate_text(1, 248)}",
    "(So) NAME the É river; then name the é river, Anonymous!",
    f"{LONG_TEXT} {QUESTION}",
    f"{QUESTION} " * 100,
    *(
        f"{generate_text(2, prefix_length)} {WINDOW}"
        for prefix_length in (499, 500, 511, 512, 513)
    ),
]
ROWS = [
    *enumerate(TEXTS),
    (0, TEXTS[0]),
    (0, "clean"),
    (None, QUESTION),
    *EDGE_CASE_ROWS,
]


def reference_search(text):
    words = split_normalized_words(text)
    hits = set()
    item_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        item_words = split_normalized_words(item_text)
        size = min(13, len(item_words))
        ngrams = {
            tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)
        }
        for i in range(len(words) * bool(size)):
            if tuple(words[i : i + size]) in ngrams:
                hits.update(range(i, i + size))
                item_ids.add(item_id)
    contaminated = bool(hits) and 20 * len(hits) >= len(words)
    return (
        len(words),
        len(hits),
        tuple(sorted(hits)),
        tuple(sorted(item_ids - {None})),
        contaminated,
    )


@pytest.fixture
def benchmark(spark):
    return spark.createDataFrame(
        pa.table(list(zip(*BENCHMARK_ITEMS)), ["item_id", "text"])
    )


@pytest.mark.parametrize("broadcast_limit", [scratch.BROADCAST_LIMIT_BYTES, -1])
def test_hits_match_reference_search(spark, benchmark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(scratch, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    actual = Counter()
    for row in find_contamination(documents(spark, ROWS), benchmark).collect():
        hits = tuple(
            position for first, last in row.spans for position in range(first, last + 1)
        )
        actual[
            row.doc_id,
            row.n_words,
            row.n_hit,
            hits,
            tuple(row.item_ids),
            row.contaminated,
        ] += 1
    assert actual == Counter((row[0], *reference_search(row[1])) for row in ROWS)


def test_drops_only_contaminated_rows(spark, benchmark):
    input_df = documents(spark, ROWS)
    filtered_df = drop_contaminated(input_df, benchmark)
    assert filtered_df.dtypes == input_df.dtypes
    expected = Counter(row[:2] for row in ROWS if not reference_search(row[1])[-1])
    assert collect_multiset(filtered_df, "doc_id", "text") == expected


def test_empty_benchmark_drops_no_rows(spark, benchmark):
    assert drop_contaminated(documents(spark, ROWS), benchmark.limit(0)).count() == len(
        ROWS
    )


def test_span_removal_preserves_remaining_text(spark, benchmark):
    input_df = documents(
        spark, [(1, TEXTS[4]), (2, TEXTS[0]), (3, "Clean!"), (4, None)]
    )
    cleaned_df = remove_benchmark_spans(input_df, benchmark)
    assert cleaned_df.dtypes == input_df.dtypes
    assert dict(list(collect_multiset(cleaned_df, "doc_id", "text"))) == {
        1: "(So) then name the é river, ",
        2: "",
        3: "Clean!",
        4: None,
    }
