"""Bloom filter cascade for exact set membership over a known universe of keys.

The first level stores the member keys. The second stores the first level's false positives from
the universe, the third stores the members that pass the second, and so on until a level has no
false positives (Larisch et al., "CRLite", 2017). A key is a member if it passes an odd number of
consecutive levels. Size is linear in the member count and logarithmic in the universe size.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    forall,
    get,
    getbit,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from flightlake.llm.frames import typed_literal
from flightlake.sources.scratch import Stored, store

MAX_BYTES = 32 * 1024 * 1024

# Target ratio of a level's false positives, which form the next level, to its own key count.
_LEVEL_SHRINK_FACTOR = 0.25


@dataclass(frozen=True)
class _Hashing:
    seed: int
    probes: int
    words: int

    @classmethod
    def sized(cls, seed: int, member_count: int, non_member_count: int) -> "_Hashing":
        num_probes = max(
            1,
            math.ceil(
                math.log2(
                    max(non_member_count, 1) / (member_count * _LEVEL_SHRINK_FACTOR)
                )
            ),
        )
        return cls(
            seed, num_probes, math.ceil(member_count * num_probes / math.log(2) / 64)
        )

    def probe_numbers(self) -> Column:
        return lit(list(range(self.probes)))

    def bit(self, key: Column, probe: Column) -> Column:
        return pmod(xxhash64(lit(self.seed), probe, key), lit(64 * self.words))


@dataclass(frozen=True)
class _Level:
    hashing: _Hashing
    bits: Column

    def passes(self, key: Column) -> Column:
        def is_bit_set(probe: Column) -> Column:
            bit_index = self.hashing.bit(key, probe)
            return (
                getbit(
                    get(self.bits, shiftright(bit_index, 6).cast("int")), bit_index % 64
                )
                == 1
            )

        return forall(self.hashing.probe_numbers(), is_bit_set)


@dataclass(frozen=True)
class BloomCascade:
    """A cascade of Bloom filters, sent to the executors as literals in the query plan."""

    levels: tuple[_Level, ...]

    def contains(self, key: Column) -> Column:
        """Return whether `key` is a member. Exact for all keys in the member set or the universe."""
        is_member = lit(False)
        for level in reversed(self.levels):
            is_member = level.passes(key) & ~is_member
        return is_member


def build_cascade(
    members_df: DataFrame, universe_df: DataFrame, max_bytes: int = MAX_BYTES
) -> BloomCascade:
    """Build a cascade from the `key` columns of `members_df` and `universe_df`.

    Both inputs may contain duplicates. The universe is scanned twice, and only its keys that pass
    the first level are shuffled. If a level would take the cascade over `max_bytes`, ValueError is
    raised before that level's bits are collected to the driver.
    """
    level_keys = store(members_df.select("key").dropna().distinct(), "listed-keys")
    candidates_df = universe_df.select("key").dropna()
    candidate_count = candidates_df.count()
    levels = []
    while level_keys.row_count:
        hashing = _Hashing.sized(len(levels), level_keys.row_count, candidate_count)
        if (
            8 * (hashing.words + sum(level.hashing.words for level in levels))
            > max_bytes
        ):
            raise ValueError(
                f"the list needs over {max_bytes} bytes; raise max_bytes or split it"
            )
        level = _Level(hashing, _build_bit_array(level_keys, hashing))
        false_positives_df = candidates_df.filter(level.passes(col("key")))
        if not levels:
            false_positives_df = false_positives_df.distinct().join(
                level_keys.lookup, "key", "left_anti"
            )
        levels.append(level)
        candidates_df = level_keys.rows
        candidate_count = level_keys.row_count
        level_keys = store(false_positives_df, "false-positives")
    return BloomCascade(tuple(levels))


def _build_bit_array(level_keys: Stored, hashing: _Hashing) -> Column:
    words = dict(
        level_keys.rows.select("key", explode(hashing.probe_numbers()).alias("probe"))
        .select(hashing.bit(col("key"), col("probe")).alias("bit"))
        .groupBy(shiftright("bit", 6))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))"))
        .collect()
    )
    return typed_literal(
        [words.get(index, 0) for index in range(hashing.words)], "array<bigint>"
    )
