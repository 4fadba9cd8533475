"""Near-duplicate detection using the Hamming distance between SimHash fingerprints.

Two fingerprints within distance r share a variant within ceil(r / 2) bit flips of each. Every
distinct fingerprint therefore emits its variants, and shuffling by variant co-locates neighbours.
Fingerprints are deduplicated first, so a variant's group never exceeds the size of that Hamming
ball: 65 for r = 2.
"""

from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    collect_set,
    explode,
    expr,
    min_by,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_digest

from flightlake.llm.executors import distribute_library
from flightlake.llm.frames import typed_literal, document_key, join_salted, compute_salt
from flightlake.llm.text import null_to_empty
from flightlake.operators.components import connected_components
from flightlake.sources.scratch import Stored, store

SHINGLE_SIZE = 3
MAX_HAMMING_DISTANCE = 2

_SEED = 42
_SHINGLE_BATCH_SIZE = 16_384


def fingerprint(text: bytes, shingle_size: int = SHINGLE_SIZE) -> int:
    """Compute the SimHash of a text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on
    ASCII whitespace, and only A-Z are lowercased. A text with fewer than `shingle_size` words forms
    a single shingle, and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shingles = zip(*(words[offset:] for offset in range(min(shingle_size, len(words)))))
    hashes = map(xxh64_digest, map(b" ".join, shingles), repeat(_SEED))
    votes = np.zeros(64, np.int64)
    while hash_batch := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(hash_batch, np.uint8)).reshape(-1, 64)
        votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(bits)
    return int.from_bytes(np.packbits(votes > 0).tobytes(), "big", signed=True)


def find_near_duplicate_groups(
    documents: DataFrame,
    *,
    shingle_size: int = SHINGLE_SIZE,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each input row.

    Documents are connected if their fingerprints differ in at most `max_distance` bits, and
    `component_id` is the smallest id in the connected component. Null and empty texts have
    fingerprint zero and are matched like any other; long texts are not truncated. Duplicate rows
    each produce a result. Rows with a null id can connect other rows but never supply the
    component id. Other columns are ignored regardless of name, and empty input returns no rows.
    """
    fingerprints, groups = _cluster_documents(documents, shingle_size, max_distance)
    return join_salted(fingerprints, groups, "fingerprint").selectExpr(
        "key.doc_id", "fingerprint", "first.doc_id AS component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    shingle_size: int = SHINGLE_SIZE,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each `find_near_duplicate_groups` group.

    Null ids sort last, ties are broken by text hash, and exact duplicate rows are kept only once.
    """
    fingerprints, groups = _cluster_documents(documents, shingle_size, max_distance)
    duplicate_keys = store(
        join_salted(fingerprints, groups, "fingerprint")
        .groupBy("key", expr("key = first AS stays"))
        .count()
        .filter("NOT stays OR count > 1"),
        "surplus-rows",
        repeated="count_if(stays)",
    )
    keyed_rows = documents.select(
        document_key().alias("key"), struct("*").alias("document")
    )
    deduplicated = keyed_rows.join(duplicate_keys.lookup, "key", "left_anti")
    if duplicate_keys.metrics["repeated"]:
        tied_rows = keyed_rows.join(
            duplicate_keys.lookup.filter("stays"), "key", "left_semi"
        )
        representative = min_by("document", xxhash64(to_json("document"))).alias(
            "document"
        )
        deduplicated = deduplicated.unionByName(
            tied_rows.groupBy("key").agg(representative)
        )
    return deduplicated.select("document.*")


def build_hamming_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Build edges (`a`, `b`) that connect all distinct fingerprints within `max_distance` bits.

    Each member of a variant's group is paired only with the member nearest to the variant. If two
    fingerprints are within range, then at the variant halfway between them the nearest member is
    within range of both. The connected components therefore match those of an all-pairs
    comparison. The result may contain duplicate edges.
    """
    masks = [
        sum(1 << bit for bit in bits)
        for num_flips in range((max_distance + 1) // 2 + 1)
        for bits in combinations(range(64), num_flips)
    ]
    signed_masks = np.array(masks, np.uint64).view(np.int64).tolist()
    nearest_mask_sql = """first(mask) OVER (
        PARTITION BY variant ORDER BY bit_count(mask), mask ROWS UNBOUNDED PRECEDING)"""
    return (
        fingerprints.withColumn(
            "mask", explode(typed_literal(signed_masks, "array<bigint>"))
        )
        .selectExpr("fingerprint ^ mask AS variant", "mask")
        .selectExpr("variant ^ mask AS a", f"variant ^ {nearest_mask_sql} AS b")
        .filter(expr("bit_count(a ^ b)").between(1, max_distance))
    )


def _cluster_documents(
    documents: DataFrame, shingle_size: int, max_distance: int
) -> tuple[DataFrame, Stored]:
    """Return each row's `key`, `fingerprint` and `salt`, and a lookup table of groups.

    The lookup table maps each fingerprint to `first`, the smallest key in its group.
    """
    if shingle_size < 1 or not 0 <= max_distance <= 6:
        raise ValueError(
            "shingles need a word, and the distance must be from 0 to 6 bits"
        )
    distribute_library(documents.sparkSession)

    @arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), shingle_size) for text in texts], pa.int64()
        )

    fingerprints = documents.select(
        document_key().alias("key"),
        compute_fingerprints(null_to_empty().cast("binary")).alias("fingerprint"),
    )
    fingerprints = store(fingerprints, "fingerprints").rows.withColumn(
        "salt", compute_salt("key")
    )
    distinct_fingerprints = fingerprints.groupBy("fingerprint").agg(
        F.min("key").alias("first_copy"), collect_set("salt").alias("salts")
    )
    distinct_fingerprints = store(distinct_fingerprints, "distinct-fingerprints").rows
    components = connected_components(
        build_hamming_edges(distinct_fingerprints.select("fingerprint"), max_distance)
    )
    members = distinct_fingerprints.join(
        components.toDF("fingerprint", "leader"), "fingerprint", "left"
    )
    min_keys = (
        members.filter("leader IS NOT NULL").groupBy("leader").agg(F.min("first_copy"))
    )
    min_keys = store(min_keys.toDF("leader", "first"), "first-documents")
    groups = members.join(min_keys.lookup, "leader", "left").selectExpr(
        "fingerprint", "salts", "coalesce(first, first_copy) AS first"
    )
    return fingerprints, store(groups, "fingerprint-groups")
