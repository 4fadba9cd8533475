"""Test SimHash fingerprints and near-duplicate groups against brute-force implementations."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
import xxhash

from flightlake.llm.simhash import (
    build_hamming_edges,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from flightlake.sources import scratch
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    lower_ascii,
    generate_text,
    split_on_whitespace,
)

BASE_TEXT = generate_text("base", 400)
TEXTS = [f"{BASE_TEXT} {generate_text(seed, 3)}" for seed in range(12)]
TEXTS += [
    BASE_TEXT,
    BASE_TEXT.replace(" ", "\t\n"),
    "one",
    "ONE",
    "one two",
    "a b c d",
    generate_text(1),
    generate_text(2),
]
ROWS = [
    *((100 - i, text) for i, text in enumerate(TEXTS)),
    (None, BASE_TEXT),
    *EDGE_CASE_ROWS,
]


def reference_fingerprint(text):
    words = split_on_whitespace(lower_ascii(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def partition(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        components.update(
            dict.fromkeys(components[a] | components[b], components[a] | components[b])
        )
    return components


def brute_force_pairs(fingerprints, radius):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


@pytest.fixture(scope="module")
def expected():
    fingerprints = [reference_fingerprint(row[1]) for row in ROWS]
    groups = partition(fingerprints, brute_force_pairs(set(fingerprints), 2))
    assert max(map(len, groups.values())) > 2

    def get_canonical_row(fingerprint):
        members = [
            row
            for row, other in zip(ROWS, fingerprints)
            if other in groups[fingerprint]
        ]
        return min(members, key=lambda row: (row[0] is None, row[0]))

    return [
        (row, fingerprint, get_canonical_row(fingerprint))
        for row, fingerprint in zip(ROWS, fingerprints)
    ]


@pytest.mark.parametrize("broadcast_limit", [scratch.BROADCAST_LIMIT_BYTES, -1])
def test_groups_match_brute_force(spark, expected, monkeypatch, broadcast_limit):
    monkeypatch.setattr(scratch, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    actual = find_near_duplicate_groups(documents(spark, ROWS)).collect()
    assert Counter(
        (doc_id, fingerprint % 2**64, canonical_id)
        for doc_id, fingerprint, canonical_id in actual
    ) == Counter(
        (row[0], fingerprint, canonical_row[0])
        for row, fingerprint, canonical_row in expected
    )


def test_deduplication_keeps_one_row_per_group(spark, expected):
    input_df = documents(spark, ROWS)
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.dtypes == input_df.dtypes
    assert collect_multiset(deduplicated_df, "doc_id", "text") == Counter(
        {canonical_row[:2] for _, _, canonical_row in expected}
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4])
def test_hamming_edges_match_brute_force_connected_components(spark, radius):
    rng = random.Random(radius)
    fingerprints = [0, -1, -(2**63)]
    for _ in range(80):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(63), rng.randint(1, radius + 1))
        )
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    fingerprints = sorted(set(fingerprints))
    edges = build_hamming_edges(
        spark.createDataFrame(pa.table({"fingerprint": fingerprints})), radius
    ).collect()
    assert partition(fingerprints, edges) == partition(
        fingerprints, brute_force_pairs(fingerprints, radius)
    )
