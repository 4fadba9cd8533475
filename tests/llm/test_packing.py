"""Test bin-packing reduction against optimal packings, and packed sequences against token IDs."""

import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest

from flightlake.llm.bin_patterns import (
    best_fit_decreasing,
    fix_dominant_sets,
    plan_bins,
)
from flightlake.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from flightlake.llm.tokenization import get_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.llm.test_tokens import reference_token_ids
from tests.support import settings

TOKENIZER_NAME = "byte_bpe_50k.json"


def generate_instances(count, max_items):
    rng = random.Random(1)
    for _ in range(count):
        min_length = rng.choice([1, 4, 7])
        yield Counter(
            rng.randint(min_length, 22) for _ in range(rng.randint(0, max_items))
        )


def count_packed_items(patterns):
    counts = (
        Counter({length: copies * n_bins})
        for pattern, n_bins in patterns
        for length, copies in pattern
    )
    return sum(counts, Counter())


def get_bin_loads(patterns):
    return sorted(
        sum(n * k for n, k in pattern)
        for pattern, n_bins in patterns
        for _ in range(n_bins)
    )


@cache
def fewest_bins(items, room=0):
    def min_bins_starting_with(index):
        item = items[index]
        rest = items[:index] + items[index + 1 :]
        return (
            fewest_bins(rest, room - item)
            if item <= room
            else 1 + fewest_bins(rest, 30 - item)
        )

    return min(map(min_bins_starting_with, range(len(items))), default=0)


def test_fixing_dominant_sets_preserves_optimal_bin_count():
    set_sizes = Counter()
    for histogram in generate_instances(600, 8):
        fixed, remaining = fix_dominant_sets(histogram, 30)
        assert count_packed_items(fixed) + Counter(remaining) == histogram
        assert all(load <= 30 for load in get_bin_loads(fixed))
        before, after = (
            tuple(sorted(Counter(counts).elements()))
            for counts in (histogram, remaining)
        )
        assert len(get_bin_loads(fixed)) + fewest_bins(after) == fewest_bins(before)
        set_sizes.update(sum(copies for _, copies in pattern) for pattern, _ in fixed)
    assert set(set_sizes) == {1, 2, 3}


def test_histogram_best_fit_matches_per_item_best_fit():
    for histogram in generate_instances(200, 150):
        bins = []
        for item in sorted(histogram.elements(), reverse=True):
            bins.append(0)
            bins[bins.index(max(load for load in bins if load + item <= 30))] += item
        patterns = best_fit_decreasing(histogram, 30)
        assert count_packed_items(patterns) == histogram
        assert get_bin_loads(patterns) == sorted(filter(None, bins))


def test_plan_size_does_not_grow_with_chunk_count():
    histogram = {length: 10**12 // (length + 7) for length in range(1, 2049)}
    patterns = plan_bins(histogram, 2048)
    assert len(patterns) < 4 * 2048
    total_tokens = sum(length * count for length, count in histogram.items())
    assert sum(n_bins for _, n_bins in patterns) < 1.0001 * total_tokens / 2048


def test_sequences_contain_every_document_intact_or_in_full_length_chunks(spark):
    rows = [(n, generate_text(n, n)) for n in range(60)]
    rows += [(70, " the" * 63), (71, " the" * 128), *EDGE_CASE_ROWS]
    packed_df = pack_chunks(
        chunk_documents(
            documents(spark, rows), get_tokenizer_path(TOKENIZER_NAME), 0, 64
        ),
        64,
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }

    expected = Counter()
    for doc_id, text, *_ in rows:
        ids = reference_token_ids(TOKENIZER_NAME, text, 0)
        stops = sorted(range(len(ids), 0, -64))
        for chunk_index, (start, stop) in enumerate(zip([0, *stops], stops)):
            expected[(doc_id, chunk_index, start, *ids[start:stop])] += 1
    actual = Counter()
    for row in packed_df.collect():
        ids = np.frombuffer(sequences[row.sequence_id].tokens, "<u4").tolist()
        actual[
            (
                row.doc_id,
                row.piece,
                row.start,
                *ids[row.offset : row.offset + row.length],
            )
        ] += 1
    assert actual == expected
    assert sorted(sequences) == list(range(len(sequences)))
    assert all(
        len(row.tokens) == 4 * row.n_tokens <= 4 * 64 for row in sequences.values()
    )
    assert len(sequences) <= 1.01 * sum(row.n_tokens for row in sequences.values()) / 64


def test_skewed_length_is_distributed_across_partitions_and_packed_contiguously(spark):
    length_expr = "if(id % 3 = 0, 30, id % 100 + 1) AS length"
    chunks_df = spark.range(9000).selectExpr("id", length_expr, "'stale' AS offset")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        packed_rows = (
            pack_chunks(chunks_df, 100)
            .selectExpr("*", "spark_partition_id() AS task")
            .collect()
        )
    assert (
        max(Counter(row.task for row in packed_rows if row.length == 30).values())
        < 3000 / 4
    )
    assert sorted(row.id for row in packed_rows) == list(range(9000))
    next_offsets = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == next_offsets[row.sequence_id] <= 100 - row.length
        next_offsets[row.sequence_id] += row.length


def test_rejects_out_of_range_chunk_lengths(spark):
    with pytest.raises(ValueError, match="2 pieces have no length from 1 to 3"):
        pack_chunks(spark.range(5).selectExpr("id AS length"), 3)
