"""Pack documents into training sequences, splitting only those too long for one sequence.

Spark builds a histogram of chunk lengths, with at most one row per possible length. The driver
solves it as a single bin-packing problem, so the result is as tight as single-machine packing and
independent of partitioning. Spark then ranks the chunks of each length and joins them to slots.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, get, pmod, when

from flightlake.llm.bin_patterns import BinPattern, plan_bins
from flightlake.llm.frames import typed_literal
from flightlake.llm.tokenization import broadcast_encoder
from flightlake.sources.scratch import store

_CHUNK_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, tokens binary"
_SLOT_FIELDS = (
    "length",
    "copies",
    "first_rank",
    "last_rank",
    "first_sequence",
    "first_offset",
)


def chunk_documents(
    documents: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each full text, append `end_id`, and split it if it exceeds `capacity` tokens.

    Returns `doc_id`, `piece` (0-based chunk index), `start` (token offset in the document),
    `length` and `tokens` (token ids as little-endian uint32). Only a document's first chunk can be
    shorter than `capacity`. A null or empty text yields just `end_id`. Duplicate rows and null ids
    each get their own chunks. Extra columns are ignored regardless of name, and empty input
    returns no rows.
    """
    encoder = broadcast_encoder(documents.sparkSession, tokenizer_path, end_id)

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, token_ids in encoder.value.encode(
                batch["text"], release_memory=True
            ):
                yield _build_chunk_batch(batch["doc_id"][rows], token_ids, capacity)

    texts_df = documents.selectExpr(
        "bigint(doc_id) AS doc_id", "make_valid_utf8(text) AS text"
    )
    return texts_df.mapInArrow(tokenize_and_chunk, _CHUNK_SCHEMA)


def pack_chunks(
    chunks: DataFrame, capacity: int, *, bucket_rows: int = 10_000
) -> DataFrame:
    """Assign each chunk a `sequence_id` (0-based) and a token `offset` within that sequence.

    To avoid skew, chunks of equal length are ranked in hash buckets of up to roughly `bucket_rows`
    rows, which spreads a common length over many tasks. Ties and duplicate rows each get their own
    slot. Existing `sequence_id` and `offset` columns are replaced. Raises ValueError if any
    `length` is null or outside the range 1 to `capacity`.
    """
    df = chunks.drop("sequence_id", "offset").selectExpr(
        "struct(*) AS piece", "bigint(length) AS length", "xxhash64(*) AS draw"
    )
    df = store(df, "pieces").rows
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    # Safe to broadcast: the slot table's size is bounded by the capacity, not the chunk count.
    slots_df = broadcast(
        df.sparkSession.createDataFrame(
            _build_slot_table(plan_bins(histogram, capacity))
        )
    )
    return (
        _rank_within_length(df, histogram, capacity, bucket_rows)
        .join(slots_df, "length")
        .filter("rank BETWEEN first_rank AND last_rank")
        .selectExpr(
            "piece.*",
            "first_sequence + (rank - first_rank) DIV copies AS sequence_id",
            "first_offset + (rank - first_rank) % copies * length AS offset",
        )
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return `n_tokens`, `tokens` and `segments` (for attention masking) per `sequence_id`."""
    segment_sql = "struct(offset, length, doc_id, piece)"
    return packed_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        expr("listagg(tokens) WITHIN GROUP (ORDER BY offset) AS tokens"),
        expr(f"sort_array(collect_list({segment_sql})) AS segments"),
    )


def _build_chunk_batch(
    doc_ids: pa.Array, token_ids: pa.ListArray, capacity: int
) -> pa.RecordBatch:
    doc_lengths = np.diff(token_ids.offsets.to_numpy()).astype(np.int64)
    chunk_counts = -(-doc_lengths // capacity)
    doc_idx = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
    chunk_idx = (
        np.arange(len(doc_idx)) - (np.cumsum(chunk_counts) - chunk_counts)[doc_idx]
    )
    stop = doc_lengths[doc_idx] - (chunk_counts[doc_idx] - 1 - chunk_idx) * capacity
    start = np.maximum(stop - capacity, 0)
    byte_offsets = np.pad(np.cumsum(4 * (stop - start)), (1, 0)).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(token_ids.values.to_numpy().astype("<u4")),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": chunk_idx.astype(np.int32),
            "start": start,
            "length": stop - start,
            "tokens": pa.Array.from_buffers(pa.binary(), len(doc_idx), buffers),
        }
    )


def _rank_within_length(
    df: DataFrame, histogram: Mapping[int, int], capacity: int, bucket_rows: int
) -> DataFrame:
    """Assign each row a 0-based `rank` among the rows with the same length."""
    # Also cap the bucket size at about 0.1% of the input.
    bucket_rows = min(bucket_rows, sum(histogram.values()) // 1000 + 1)
    buckets_per_length = [
        histogram.get(length, 0) // bucket_rows + 1 for length in range(capacity + 1)
    ]
    bucket_count = get(
        typed_literal(buckets_per_length, "array<bigint>"), col("length").cast("int")
    )
    df = df.withColumn("bucket", pmod("draw", bucket_count))
    bucket_offset_sql = (
        "sum(count) OVER (PARTITION BY length ORDER BY bucket) - count AS earlier"
    )
    bucket_offsets_df = (
        df.groupBy("length", "bucket")
        .count()
        .selectExpr("length", "bucket", bucket_offset_sql)
    )
    return (
        df.selectExpr(
            "*", "row_number() OVER (PARTITION BY length, bucket ORDER BY draw) AS nth"
        )
        .join(store(bucket_offsets_df, "bucket-starts").lookup, ["length", "bucket"])
        .selectExpr("piece", "length", "earlier + nth - 1 AS rank")
    )


def _build_slot_table(patterns: Sequence[BinPattern]) -> pa.Table:
    """Map each run of equal lengths in a bin pattern to the range of chunk ranks that fills it."""
    slots = []
    assigned_counts = Counter()
    sequence_id = 0
    for length_runs, num_bins in patterns:
        offset = 0
        for length, copies in length_runs:
            first_rank = assigned_counts[length]
            assigned_counts[length] += num_bins * copies
            slots.append(
                (
                    length,
                    copies,
                    first_rank,
                    assigned_counts[length] - 1,
                    sequence_id,
                    offset,
                )
            )
            offset += length * copies
        sequence_id += num_bins
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_FIELDS)).T
    return pa.table(dict(zip(_SLOT_FIELDS, columns)))
