"""Bin packing on a histogram of item lengths.

Items of equal length are interchangeable, so runtime and output size scale with the bin capacity
rather than the number of items.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from itertools import islice, repeat
from typing import NamedTuple


class BinPattern(NamedTuple):
    """A layout shared by `bins` bins. `content` lists (length, copies) pairs in packing order."""

    content: tuple[tuple[int, int], ...]
    bins: int


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Pack all items by applying dominance reduction, then best-fit decreasing to the remainder."""
    fixed_patterns, remaining_histogram = fix_dominant_sets(histogram, capacity)
    return fixed_patterns + best_fit_decreasing(remaining_histogram, capacity)


def fix_dominant_sets(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[BinPattern], dict[int, int]]:
    """Return bins guaranteed to be in some optimal packing, and a histogram of the remaining items.

    Implements the reduction procedure of Martello and Toth (1990). Set A dominates set B if B can
    be partitioned into groups that each fit within a distinct item of A. A set that dominates all
    others containing the same item can be fixed without losing optimality. Removing items only
    removes alternatives, so the set is fixed as many times as the remaining items allow.
    """
    inventory = _ItemInventory(histogram)
    fixed_patterns = []
    while True:
        previous_count = len(fixed_patterns)
        for length in inventory.lengths[::-1]:
            while inventory.counts[length] and (
                dominant_set := _find_dominant_set(inventory, length, capacity)
            ):
                fixed_patterns.append(inventory.take_all(dominant_set))
        if len(fixed_patterns) == previous_count:
            return fixed_patterns, dict(+inventory.counts)


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[BinPattern]:
    """Place each item, longest first, in the fullest bin that fits it, batching identical bins."""
    bin_groups = [(capacity, BinPattern((), sum(histogram.values())))]
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            free_space, (content, num_bins) = bin_groups.pop(
                bisect_left(bin_groups, (length,))
            )
            copies = min(free_space // length, remaining)
            num_filled = min(num_bins, remaining // copies)
            remaining -= num_filled * copies
            insort(
                bin_groups,
                (
                    free_space - copies * length,
                    BinPattern((*content, (length, copies)), num_filled),
                ),
            )
            if num_filled < num_bins:
                insort(
                    bin_groups, (free_space, BinPattern(content, num_bins - num_filled))
                )
    return [pattern for _, pattern in bin_groups if pattern.content]


class _ItemInventory:
    """A multiset of items not yet assigned to a bin. Queries exclude the `reserved` items."""

    def __init__(self, histogram: Mapping[int, int]):
        self.counts = +Counter(histogram)
        self.lengths = sorted(self.counts)

    def longest(self, max_length: int, reserved: Sequence[int]) -> int | None:
        for index in reversed(range(bisect_right(self.lengths, max_length))):
            length = self.lengths[index]
            if self.counts[length] > reserved.count(length):
                return length
        return None

    def some_fit(
        self, count: int, free_space: int, reserved: Sequence[int], longer_than: int = 0
    ) -> bool:
        shortest = list(islice(self._ascending(longer_than, reserved), count))
        return len(shortest) == count and sum(shortest) <= free_space

    def take_all(self, items: Sequence[int]) -> BinPattern:
        content = tuple(sorted(Counter(items).items(), reverse=True))
        num_bins = min(self.counts[length] // copies for length, copies in content)
        for length, copies in content:
            self.counts[length] -= num_bins * copies
            if not self.counts[length]:
                self.lengths.remove(length)
        return BinPattern(content, num_bins)

    def _ascending(self, longer_than: int, reserved: Sequence[int]) -> Iterator[int]:
        for length in self.lengths[bisect_right(self.lengths, longer_than) :]:
            yield from repeat(length, self.counts[length] - reserved.count(length))


def _find_dominant_set(
    inventory: _ItemInventory, item: int, capacity: int
) -> tuple[int, ...] | None:
    """Return a dominant set of up to three items containing `item`, or None if none is found."""
    free_space = capacity - item
    second = inventory.longest(free_space, [item])
    if second is None:
        return (item,)
    if second == free_space or not inventory.some_fit(2, free_space, [item]):
        return (item, second)
    if inventory.some_fit(3, free_space, [item]):
        return None
    third = inventory.longest(free_space - second, [item, second])
    if third is not None:
        # Dominance requires every other pair to have one item <= `second` and one <= `third`.
        has_undominated_pair = inventory.some_fit(
            2, free_space, [item], longer_than=third
        )
        return None if has_undominated_pair else (item, second, third)
    for shorter in inventory.lengths[
        : bisect_right(inventory.lengths, free_space // 2)
    ]:
        if inventory.longest(shorter, [item]) == shorter:
            if (
                shorter
                + (inventory.longest(free_space - shorter, [item, shorter]) or 0)
                > second
            ):
                return None
    return (item, second)
