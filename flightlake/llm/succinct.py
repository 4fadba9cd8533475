"""Succinct integer sequences with vectorized, in-place random access.

Each structure is a view over a single array of 64-bit words, such as part of a memory-mapped file.
"""

from functools import cached_property

import numpy as np

# For each byte value, the positions of its set bits (lowest first), followed by its unset bits.
_SELECT_IN_BYTE = np.array(
    [sorted(range(8), key=lambda bit: not byte >> bit & 1) for byte in range(256)],
    np.uint8,
).ravel()

# One random-access lookup costs about as much as decoding this many values sequentially.
_DECODED_PER_LOOKUP = 8

# Decode varints in batches small enough for the working arrays to fit in the CPU cache.
_VARINT_BATCH_SIZE = 1 << 15


class PackedInts:
    """Bit-packed integers, stored as fixed-width offsets from a base value (frame of reference)."""

    def __init__(self, storage: np.ndarray):
        self.storage = storage
        self._width, self._least = storage[:2].view(np.int64).tolist()
        self._bits = storage[2:]

    @classmethod
    def build(cls, values: np.ndarray) -> "PackedInts":
        base = int(values.min(initial=0))
        values = (values - base).view(np.uint64)
        width = int(values.max(initial=0)).bit_length()
        bits = np.zeros(len(values) * width // 64 + 2, np.uint64)
        word, shift = _word_and_shift(np.arange(len(values)) * width)
        np.add.at(bits, word, values << shift)
        np.add.at(bits, word + 1, values >> 1 >> 63 - shift)
        return cls(np.concatenate([np.array([width, base]).view(np.uint64), bits]))

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        word, shift = _word_and_shift(positions * self._width)
        aligned_bits = (
            self._bits[word] >> shift | self._bits[word + 1] << 1 << 63 - shift
        )
        return (aligned_bits & (1 << self._width) - 1).view(np.int64) + self._least


class EliasFano:
    """Elias-Fano encoding of n sorted integers in [0, u], using about 2 + log2(u / n) bits each.

    The low bits are bit-packed. The high bits are unary coded: a zero starts each bucket of equal
    high bits, followed by a one for each of its values. Small batches of lookups are served in
    place; large batches decode the whole sequence once and cache it.
    """

    def __init__(self, storage: np.ndarray):
        self.storage = storage
        self._size, self._low_width, self._largest, num_high_words = storage[
            :4
        ].tolist()
        self._high = storage[4 : 4 + num_high_words]
        self._low = PackedInts(storage[4 + num_high_words :])

    @classmethod
    def build(cls, values: np.ndarray) -> "EliasFano":
        size = len(values)
        max_value = int(values.max(initial=0))
        low_width = max((max_value // max(size, 1)).bit_length() - 1, 0)
        unary = np.zeros(((max_value >> low_width) + size + 3) // 64 * 64 + 64, bool)
        unary[(values >> low_width) + np.arange(1, size + 1)] = True
        high = np.packbits(unary, bitorder="little").view(np.uint64)
        low = PackedInts.build(values & (1 << low_width) - 1)
        header = np.array([size, low_width, max_value, len(high)], np.uint64)
        return cls(np.concatenate([header, high, low.storage]))

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        if self._are_many(positions):
            return self._values[positions]
        high = self._select(positions, ones=True) - positions - 1
        return high << self._low_width | self._low[positions]

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        if self._are_many(targets):
            lower_bound = np.searchsorted(self._values, targets)
            return lower_bound, self._values.take(lower_bound, mode="clip") == targets
        targets = np.minimum(targets, self._largest + 1)
        bucket = targets >> self._low_width
        low = targets & (1 << self._low_width) - 1
        lower_bound = self._select(bucket, ones=False) - bucket
        upper_bound = self._select(bucket + 1, ones=False) - bucket - 1
        is_match = np.zeros(len(targets), bool)
        active = np.flatnonzero(lower_bound < upper_bound)
        while len(active):
            begin = lower_bound[active]
            end = upper_bound[active]
            middle = (begin + end) >> 1
            diff = self._low[middle] - low[active]
            is_match[active[diff == 0]] = True
            lower_bound[active] = begin = np.where(diff < 0, middle + 1, begin)
            upper_bound[active] = end = np.where(diff < 0, end, middle)
            active = active[np.flatnonzero(begin < end)]
        return lower_bound, is_match

    def _are_many(self, lookups: np.ndarray) -> bool:
        return 0 < self._size <= _DECODED_PER_LOOKUP * len(lookups)

    @cached_property
    def _values(self) -> np.ndarray:
        unary = np.unpackbits(self._high.view(np.uint8), bitorder="little").view(bool)
        positions = np.arange(self._size)
        high = np.flatnonzero(unary) - positions - 1
        return (
            high << self._low_width | self._low[positions] if self._low_width else high
        )

    @cached_property
    def _ones_before(self) -> np.ndarray:
        counts = np.bitwise_count(self._high)
        return np.cumsum(counts, dtype=np.int64) - counts

    def _select(self, ranks: np.ndarray, *, ones: bool) -> np.ndarray:
        """Return the positions in the high bits of the ones (or zeros) with the given ranks."""
        prefix_counts = (
            self._ones_before
            if ones
            else 64 * np.arange(len(self._high)) - self._ones_before
        )
        word_index = np.searchsorted(prefix_counts, ranks, "right") - 1
        word = self._high[word_index] if ones else ~self._high[word_index]
        remaining_rank = (ranks - prefix_counts[word_index]).astype(np.uint8)
        bit_offset = np.zeros(len(ranks), np.uint8)
        for width in (32, 16, 8):
            lower_count = np.bitwise_count(word & (1 << width) - 1)
            in_upper_half = (remaining_rank >= lower_count).view(np.uint8)
            remaining_rank -= lower_count * in_upper_half
            bit_offset += width * in_upper_half
            word >>= width * in_upper_half
        return (
            64 * word_index
            + bit_offset
            + _SELECT_IN_BYTE[(word & 255).view(np.int64) * 8 + remaining_rank]
        )


def encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode 64-bit integers as unsigned LEB128 varints; return the bytes and the end offsets."""
    remaining = values.view(np.uint64)
    indices = np.arange(len(values))
    sizes = np.ones(len(values), np.uint8)
    byte_planes = []
    while len(remaining):
        has_more = remaining > 127
        byte_planes.append(
            (indices, remaining.astype(np.uint8) | has_more.view(np.uint8) << 7)
        )
        has_more = np.flatnonzero(has_more)
        remaining = remaining[has_more] >> 7
        indices = indices[has_more]
        sizes[indices] = len(byte_planes) + 1
    ends = np.cumsum(sizes, dtype=np.int64)
    data = np.empty(ends[-1] if len(ends) else 0, np.uint8)
    starts = ends - sizes
    for byte_offset, (indices, byte_plane) in enumerate(byte_planes):
        data[byte_offset:][starts[indices]] = byte_plane
    return data, ends


def decode_varints(data: np.ndarray) -> np.ndarray:
    """Decode integers written by `encode_varints`."""
    starts = np.flatnonzero(np.roll(data < 128, 1))
    uint32_windows = np.ndarray(len(data), "<u4", np.pad(data, (0, 4)), strides=(1,))
    batches = np.array_split(starts, len(starts) // _VARINT_BATCH_SIZE + 1)
    return np.concatenate(
        [_decode_varints_at(uint32_windows, batch) for batch in batches]
    ).view(np.int64)


def _decode_varints_at(uint32_windows: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the varints that begin at `starts`, reading four bytes at a time."""
    words = uint32_windows[starts]
    stop_bits = ~words & 0x80808080
    # Mask off everything after the first terminating byte; keep all bits if there is none.
    words &= stop_bits ^ stop_bits - 1
    halves = words & 0x007F007F | words >> 1 & 0x3F803F80
    values = (halves & 0x3FFF | halves >> 16 << 14).astype(np.uint64)
    unterminated = np.flatnonzero(stop_bits == 0)
    if len(unterminated):
        values[unterminated] |= (
            _decode_varints_at(uint32_windows, starts[unterminated] + 4) << 28
        )
    return values


def _word_and_shift(bit_positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return bit_positions >> 6, (bit_positions & 63).view(np.uint64)
