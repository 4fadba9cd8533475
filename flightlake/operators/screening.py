"""Bloom filter prefiltering that keeps rows with no possible match out of a shuffle join."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# 128 million bits, giving a false positive rate of about 5% at 18 million keys.
FILTER_WORDS = 1 << 21


@dataclass(frozen=True)
class PrefilterResult:
    """Rows flagged with `is_candidate`. Unpacks into candidate and non-candidate DataFrames.

    Each of the two scans the full input, so a job that writes both can save a scan by using the
    flag in `marked` directly.
    """

    marked: DataFrame

    def __iter__(self) -> Iterator[DataFrame]:
        yield self.marked.filter("is_candidate").drop("is_candidate")
        yield self.marked.filter("NOT is_candidate").drop("is_candidate")


def prefilter_by_keys(
    rows: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> PrefilterResult:
    """Split `rows` into those whose `keys` may occur in `build_df` and those that cannot match.

    Key comparison is null-safe. The candidates include every match plus some false positives,
    so an exact join or aggregation must follow.
    """
    probe_types, build_types = (
        [dtype for _, dtype in df.select(*keys).dtypes] for df in (rows, build_df)
    )
    if probe_types != build_types:
        # Equal values of different types hash differently, so treat every row as a candidate.
        return PrefilterResult(rows.withColumn("is_candidate", lit(True)))
    return screen_by_hash(
        rows, build_df.select(xxhash64(*keys).alias("key_hash")), keys
    )


def screen_by_hash(
    rows: DataFrame, hashes: DataFrame, keys: Sequence[str]
) -> PrefilterResult:
    """Like `prefilter_by_keys`, but take the build keys as `xxhash64` values in `key_hash`.

    Only a Bloom filter of bounded size is broadcast, and `rows` is not shuffled. The false
    positive rate grows with the number of keys, but there are no false negatives.
    """

    def word_index(key_hash: Column) -> Column:
        return pmod(key_hash, lit(FILTER_WORDS))

    def bit_mask(key_hash: Column) -> Column:
        # Only the low six bits of a shift amount are used, so each offset selects one of 64 bits.
        first_bit, second_bit, third_bit = (
            call_function(
                "shiftleft", expr("1L"), shiftright(key_hash, offset).cast("int")
            )
            for offset in (40, 46, 52)
        )
        return first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)

    build_hash = col("key_hash")
    probe_hash = xxhash64(*keys)
    bloom_filter = hashes.groupBy(word_index(build_hash).alias("filter_word")).agg(
        bit_or(bit_mask(build_hash)).alias("filter_bits")
    )
    probed_df = rows.join(
        broadcast(bloom_filter), word_index(probe_hash) == col("filter_word"), "left"
    )
    may_match = expr("coalesce(filter_bits, 0L)").bitwiseAND(
        bit_mask(probe_hash)
    ) == bit_mask(probe_hash)
    return PrefilterResult(
        probed_df.withColumn("is_candidate", may_match).drop(*bloom_filter.columns)
    )
