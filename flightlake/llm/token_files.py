"""Store a tokenized corpus as Parquet list columns, optimized for selective reads.

`<path>/tokens` holds one row per document in ascending `doc_id` order, one file per shard. Row
groups and pages are small and indexed, so reading a few documents skips the rest, and reading
lengths and offsets never scans the token column. `<path>/shards`, written last, records each
shard's offset in the global token stream.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, lit

from flightlake.llm.frames import document_key
from flightlake.llm.tokenization import broadcast_encoder
from flightlake.sources.parquet import read_parquet, write_parquet

_TOKEN_SCHEMA = "doc_id bigint, shard int, shard_offset bigint, n_tokens bigint, token_ids array<int>"
_SHARD_SCHEMA = "shard int, shard_start bigint, shard_tokens bigint, longest bigint"


@dataclass(frozen=True)
class TokenFileLayout:
    """Parquet encoding, compression, row group and page settings for token files.

    Dictionary encoding packs token ids into as few bits as the vocabulary in use needs. Delta
    encoding suits vocabularies too large for a dictionary page.
    """

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 16 * 1024 * 1024
    page_bytes: int = 256 * 1024
    page_rows: int = 1024
    compression: str = "zstd"

    def writer_options(self) -> dict[str, str | int | bool]:
        """Return Spark's Parquet writer options. Writer v2 delta-encodes non-dictionary integers."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"unknown encoding {self.encoding!r}")
        return {
            "compression": self.compression,
            "parquet.writer.version": "PARQUET_2_0",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#token_ids.list.element": self.encoding
            == "dictionary",
            "parquet.column.statistics.enabled#token_ids.list.element": False,
            "parquet.size.statistics.enabled": False,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # By default, size checks can be 10,000 rows apart, which is many pages of tokens.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 8,
        }


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    layout: TokenFileLayout = TokenFileLayout(),
) -> None:
    """Tokenize each text in full, append `end_id`, and write the ids to the new directory `path`.

    A null or empty text produces only `end_id`. Every row is written: rows with the same `doc_id`
    are ordered by text hash, and rows with a null `doc_id` come last.
    Extra columns are ignored regardless of name, and empty input produces no rows.
    """
    spark = documents.sparkSession
    encoder = broadcast_encoder(spark, tokenizer_path, end_id)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in batches:
            for row_slice, token_ids in encoder.value.encode(batch["text"]):
                offsets = token_ids.offsets.to_numpy().astype(np.int64)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice],
                        "shard": batch["shard"][row_slice],
                        "shard_offset": tokens_written + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "token_ids": token_ids,
                    }
                )
                tokens_written += offsets[-1]

    sharded_df = (
        documents.select(document_key().alias("key"), "text")
        .repartitionByRange("key")
        .sortWithinPartitions("key")
        .selectExpr(
            "key.doc_id",
            "spark_partition_id() AS shard",
            "make_valid_utf8(text) AS text",
        )
    )
    tokens_df = sharded_df.mapInArrow(encode_partition, _TOKEN_SCHEMA)
    tokens_df.write.options(**layout.writer_options()).parquet(f"{path}/tokens")

    shard_sizes_df = (
        read_parquet(spark, f"{path}/tokens", _TOKEN_SCHEMA)
        .groupBy("shard")
        .agg(
            F.sum("n_tokens").alias("shard_tokens"), F.max("n_tokens").alias("longest")
        )
    )
    shard_start = expr("sum(shard_tokens) OVER (ORDER BY shard) - shard_tokens")
    write_parquet(
        shard_sizes_df.withColumn("shard_start", shard_start), f"{path}/shards"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's `doc_id`, `start` (global token offset), `n_tokens` and `token_ids`.

    Filters on `doc_id` skip row groups and pages, and `token_ids` is pruned unless selected.
    """
    return _add_global_offsets(
        spark, path, read_parquet(spark, f"{path}/tokens", _TOKEN_SCHEMA)
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the tokens at global offsets [`start`, `stop`), with the `read_token_files` schema."""
    overlapping_shards_df = read_parquet(spark, f"{path}/shards", _SHARD_SCHEMA).filter(
        (col("shard_start") < stop) & (expr("shard_start + shard_tokens") > start)
    )
    first_shard, last_shard = overlapping_shards_df.selectExpr(
        "min(struct(*))", "max(struct(*))"
    ).first()
    predicate = lit(False)
    if first_shard is not None and start < stop:
        # Compare stored columns directly so the predicate can be pushed down to the page indexes.
        shard = col("shard")
        offset = col("shard_offset")
        predicate = (
            shard.between(first_shard.shard, last_shard.shard)
            & (
                (shard > first_shard.shard)
                | (offset > start - first_shard.shard_start - first_shard.longest)
            )
            & ((shard < last_shard.shard) | (offset < stop - last_shard.shard_start))
        )
    tokens_df = _add_global_offsets(
        spark,
        path,
        read_parquet(spark, f"{path}/tokens", _TOKEN_SCHEMA).filter(predicate),
    )
    slice_start = greatest("start", lit(start))
    slice_length = least(expr("start + n_tokens"), lit(stop)) - slice_start
    return tokens_df.filter(slice_length > 0).select(
        "doc_id",
        slice_start.alias("start"),
        slice_length.alias("n_tokens"),
        F.slice("token_ids", slice_start - col("start") + 1, slice_length).alias(
            "token_ids"
        ),
    )


def _add_global_offsets(
    spark: SparkSession, path: str, tokens_df: DataFrame
) -> DataFrame:
    return tokens_df.join(
        read_parquet(spark, f"{path}/shards", _SHARD_SCHEMA), "shard"
    ).selectExpr(
        "doc_id", "shard_start + shard_offset AS start", "n_tokens", "token_ids"
    )
