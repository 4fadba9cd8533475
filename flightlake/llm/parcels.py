"""Compact serialization of small integer records for shuffling.

Each Spark row adds about 25 bytes of shuffle overhead. To amortize it, all records that a block
sends to the same partition are packed into one row, at one or two bytes per field.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from flightlake.llm.succinct import decode_varints, encode_varints
from flightlake.llm.text_blocks import mark_run_starts

SCHEMA = "address int, size int, content binary"

MAX_RECORDS_PER_BATCH = 400_000


def hash_to_partition(hashes: np.ndarray, num_partitions: int) -> np.ndarray:
    """Map uniformly distributed 64-bit hashes to partition ids in `[0, num_partitions)`."""
    return ((hashes >> 32) * num_partitions >> 32).view(np.int64)


def serialize_records(
    partition_ids: np.ndarray, fields: Sequence[np.ndarray]
) -> pa.RecordBatch:
    """Pack records into one row per partition, preserving their order within each partition.

    Partition ids must be below 2 ** 31. The last field is XOR-delta encoded against the previous
    record, which works well for ids.
    """
    order = np.sort(partition_ids << 32 | np.arange(len(partition_ids)))
    partition_ids, order = order >> 32, order & 0xFFFFFFFF
    fields = [field[order] for field in fields]
    is_first = mark_run_starts(partition_ids)
    xor_deltas = fields[-1] ^ np.roll(fields[-1], 1) * ~is_first
    data, ends = encode_varints(np.column_stack([*fields[:-1], xor_deltas]).ravel())
    stops = np.flatnonzero(np.roll(is_first, -1)) + 1
    offsets = np.pad(ends[len(fields) * stops - 1], (1, 0)).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.record_batch(
        {
            "address": partition_ids[is_first].astype(np.int32),
            "size": np.diff(stops, prepend=0).astype(np.int32),
            "content": pa.Array.from_buffers(pa.binary(), len(stops), buffers),
        }
    )


def deserialize_records(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the partition id and `width` fields of consecutive rows, in chunks to bound memory."""
    for batch in batches:
        partition_ids = batch["address"].to_numpy()
        sizes = batch["size"].to_numpy()
        starts = np.flatnonzero(
            mark_run_starts(partition_ids, np.cumsum(sizes) // MAX_RECORDS_PER_BATCH)
        )
        for chunk in map(slice, starts, [*starts[1:], len(batch)]):
            content = b"".join(batch["content"][chunk].to_pylist())
            fields = (
                decode_varints(np.frombuffer(content, np.uint8))
                .reshape(-1, width)
                .T.copy()
            )
            prefix_xor = np.pad(np.bitwise_xor.accumulate(fields[-1]), (1, 0))
            row_starts = np.cumsum(sizes[chunk]) - sizes[chunk]
            fields[-1] = prefix_xor[1:] ^ np.repeat(
                prefix_xor[row_starts], sizes[chunk]
            )
            yield int(partition_ids[chunk.start]), fields
