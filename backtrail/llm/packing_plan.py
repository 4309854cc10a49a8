"""Bin packing on a histogram of sizes.

Items of the same size are interchangeable, so each step processes all identical bins at once. The
running time and plan size depend on the capacity, not on the number of items.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import islice
from typing import NamedTuple


class BinPattern(NamedTuple):
    """`bins` identical bins, each holding `copies` items of `size` for every (size, copies)."""

    bins: int
    contents: tuple[tuple[int, int], ...]


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Apply dominance reduction, then pack the remaining items with best-fit decreasing."""
    fixed, remaining = reduce_by_dominance(histogram, capacity)
    return fixed + best_fit_decreasing(remaining, capacity)


def reduce_by_dominance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[BinPattern], dict[int, int]]:
    """Apply the Martello and Toth (1990) reduction and return the fixed bins and remaining items.

    A bin of up to three items is fixed if it dominates every other bin containing its first item:
    the other bin's items can be grouped so that each group is no larger than a corresponding item
    in this bin. Some optimal packing then contains it. Removing items only removes alternatives,
    so the bin is repeated until its items run out.
    """
    pool = _ItemPool(histogram)
    fixed = []
    changed = True
    while changed:
        changed = False
        for size in pool.sizes[::-1]:
            while pool.counts[size] and (
                sizes := _find_dominant_bin(pool, size, capacity)
            ):
                contents = Counter(sizes)
                bins = min(
                    pool.counts[item] // copies for item, copies in contents.items()
                )
                pool.remove(contents, bins)
                fixed.append(
                    BinPattern(bins, tuple(sorted(contents.items(), reverse=True)))
                )
                changed = True
    return fixed, {size: pool.counts[size] for size in pool.sizes}


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[BinPattern]:
    """Place items in decreasing order of size, each into the fullest bin that can hold it."""
    by_free_space: list[tuple[int, BinPattern]] = []
    for size, n_items in sorted(histogram.items(), reverse=True):
        while n_items:
            best_index = bisect_left(by_free_space, (size,))
            if best_index < len(by_free_space):
                free_space, pattern = by_free_space.pop(best_index)
            else:
                free_space, pattern = capacity, BinPattern(n_items, ())
            copies = min(free_space // size, n_items)
            bins = min(pattern.bins, n_items // copies)
            filled = BinPattern(bins, (*pattern.contents, (size, copies)))
            insort(by_free_space, (free_space - size * copies, filled))
            if pattern.contents and bins < pattern.bins:
                insort(
                    by_free_space,
                    (free_space, BinPattern(pattern.bins - bins, pattern.contents)),
                )
            n_items -= bins * copies
    return [pattern for _, pattern in by_free_space]


class _ItemPool:
    """A multiset of unassigned items. Lookups exclude the items listed in `reserved`."""

    def __init__(self, histogram: Mapping[int, int]):
        self.counts = +Counter(histogram)
        self.sizes = sorted(self.counts)

    def ascending(self, reserved: tuple[int, ...], above: int = 0) -> Iterator[int]:
        for index in range(bisect_right(self.sizes, above), len(self.sizes)):
            size = self.sizes[index]
            for _ in range(self.counts[size] - reserved.count(size)):
                yield size

    def largest(self, free_space: int, reserved: tuple[int, ...]) -> int | None:
        for index in reversed(range(bisect_right(self.sizes, free_space))):
            size = self.sizes[index]
            if self.counts[size] > reserved.count(size):
                return size
        return None

    def fit(
        self, n_items: int, free_space: int, reserved: tuple[int, ...], above: int = 0
    ) -> bool:
        smallest = list(islice(self.ascending(reserved, above), n_items))
        return len(smallest) == n_items and sum(smallest) <= free_space

    def fullest_pair(self, free_space: int, reserved: tuple[int, ...]) -> int:
        sums = (
            size + other_size
            for size in self.sizes[: bisect_right(self.sizes, free_space // 2)]
            if self.counts[size] > reserved.count(size)
            and (other_size := self.largest(free_space - size, (*reserved, size)))
        )
        return max(sums, default=0)

    def remove(self, contents: Mapping[int, int], bins: int) -> None:
        for size, copies in contents.items():
            self.counts[size] -= bins * copies
            if not self.counts[size]:
                self.sizes.remove(size)


def _find_dominant_bin(
    pool: _ItemPool, size: int, capacity: int
) -> tuple[int, ...] | None:
    free_space, reserved = capacity - size, (size,)
    second = pool.largest(free_space, reserved)
    if second is None:
        return reserved
    if second == free_space:
        return size, second
    if pool.fit(3, free_space, reserved):
        return None
    if pool.fullest_pair(free_space, reserved) <= second:
        return size, second
    third = pool.largest(free_space - second, (size, second))
    if third and not pool.fit(2, free_space, reserved, above=third):
        return size, second, third
    return None
