"""Splitting and hashing the words of many texts at once, inside a task."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from string import ascii_letters, digits, whitespace

import numpy as np
import pyarrow as pa
import xxhash

# The arrays made from a block take some 50 times its size, which bounds a task's memory.
BLOCK_BYTES = 2 * 1024 * 1024

_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LONG_WORD_BYTES = 64


def build_byte_class(members: Iterable[int]) -> bytes:
    """A table for `TextBlock.marks`."""
    chosen = set(members)
    return bytes(byte in chosen for byte in range(256))


NOT_SPACE = build_byte_class(set(range(256)) - set(whitespace.encode()))
ALPHANUMERIC = build_byte_class([*(ascii_letters + digits).encode(), *range(128, 256)])


@dataclass(frozen=True)
class TextBlock:
    """Consecutive texts as UTF-8; text `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: bytes
    offsets: np.ndarray
    rows: slice

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def marks(self, table: bytes) -> np.ndarray:
        """Whether each byte is of a `byte_class`."""
        return np.frombuffer(self.data.translate(table), bool)

    def words(self, alphabet: bytes) -> "Words":
        """The runs of bytes of the `byte_class` `alphabet`; none crosses from text to text."""
        inside = np.pad(self.marks(alphabet), 1)
        joined = inside[:-1] & inside[1:]
        joined[self.offsets] = False
        starts = np.flatnonzero(inside[1:] & ~joined)
        ends = np.flatnonzero(inside[:-1] & ~joined)
        return Words(self, starts, ends, np.searchsorted(starts, self.offsets))


@dataclass(frozen=True)
class Words:
    """Byte ranges of a block; text `i` has the words from `offsets[i]` up to `offsets[i + 1]`."""

    block: TextBlock
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.block)), np.diff(self.offsets))

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """A 64-bit hash of each word, or of its first `max_bytes`, with A to Z lower-cased."""
        data = self.block.data.lower() + bytes(8)
        eight_from = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
        sizes = self.ends - self.starts
        if max_bytes is not None:
            sizes = np.minimum(sizes, max_bytes)
        hashes = combine_hashes(
            sizes, eight_from[self.starts] & _PREFIX_BYTE_MASKS[np.minimum(sizes, 8)]
        )
        longer = np.flatnonzero(sizes > 8)
        for done in range(8, _LONG_WORD_BYTES, 8):
            left = sizes[longer] - done
            part = (
                eight_from[self.starts[longer] + done]
                & _PREFIX_BYTE_MASKS[np.minimum(left, 8)]
            )
            hashes[longer] = combine_hashes(hashes[longer], part)
            longer = longer[left > 8]
        for word in longer:
            start = self.starts[word]
            hashes[word] = xxhash.xxh64_intdigest(data[start : start + sizes[word]])
        return hashes


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[TextBlock]:
    """The texts, nulls as empty ones, in blocks of up to `block_bytes` or of one longer text."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if len(texts) == 0:
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    first = 0
    while first < len(texts):
        begin = offsets[first]
        stop = max(
            first + 1, int(np.searchsorted(offsets, begin + block_bytes, "right")) - 1
        )
        content = data[begin : offsets[stop]].to_pybytes()
        yield TextBlock(content, offsets[first : stop + 1] - begin, slice(first, stop))
        first = stop


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One well-mixed hash of each pair of 64-bit integers (the SplitMix64 finaliser)."""
    mixed = first.view(np.uint64) * _HASH_MULTIPLIER + second.view(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it in any of the columns."""
    differs = np.ones(len(columns[0]), bool)
    differs[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return differs


def group_into_lists(
    values: np.ndarray | pa.Array, owners: np.ndarray, count: int
) -> pa.ListArray:
    """One list for each of `count` owners, given the ascending owner of every value."""
    offsets = np.searchsorted(owners, np.arange(count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)
