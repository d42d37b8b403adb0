"""Bin packing by bin completion (Korf, 2002 and 2003), a branch-and-bound search seeded with best-fit decreasing."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np

Bin = tuple[int, ...]


def _lowest_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Put each item, largest first, into the fullest bin that has room for it."""
    bins_by_free_space = defaultdict(list)
    free_space_mask = 0
    for size in sorted(sizes, reverse=True):
        free_space, bin_items = capacity, []
        if free_space_mask >> size:
            free_space = size + _lowest_bit(free_space_mask >> size)
            bin_items = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        bin_items.append(size)
        bins_by_free_space[free_space - size].append(bin_items)
        free_space_mask |= 1 << free_space - size
    return [
        tuple(bin_items) for bins in bins_by_free_space.values() for bin_items in bins
    ]


def bin_lower_bound_from_counts(counts: np.ndarray) -> int:
    """Compute a lower bound on the number of bins from the item counts for each size from 0 to the capacity.

    The bound covers the total item size plus the space left beside large items that small items cannot fill.
    """
    capacity = len(counts) - 1
    residuals = np.arange((capacity + 1) // 2)
    waste = np.cumsum(
        residuals * (counts[capacity - residuals] - counts[residuals])
    ).max()
    return -(-int(counts @ np.arange(capacity + 1) + waste) // capacity)


def bin_lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Compute ``bin_lower_bound_from_counts`` for the given item sizes."""
    return bin_lower_bound_from_counts(np.bincount(sizes, minlength=capacity + 1))


class _RemainingItems:
    """Multiset of unpacked items. Items yielded by one of its generators are removed while that generator is suspended."""

    def __init__(self, sizes: Sequence[int], capacity: int, steps: float):
        self.capacity, self.steps_left = capacity, steps
        self.counts = np.bincount(sizes, minlength=capacity + 1).tolist()
        self.present = sum(1 << size for size in set(sizes))

    def _add(self, size: int, delta: int) -> None:
        previous_count = self.counts[size]
        self.counts[size] += delta
        if not previous_count or not self.counts[size]:
            self.present ^= 1 << size

    def _subsets(self, target_sum: int, max_size: int) -> Iterator[Bin]:
        """Yield the subsets of items no larger than ``max_size`` that sum to ``target_sum``, largest items first."""
        if target_sum == 0:
            yield ()
        candidate_mask = self.present & (2 << min(target_sum, max_size)) - 1
        if not candidate_mask:
            return
        # The first item must be at least the target divided by the most items that can fit, and must either
        # reach the target exactly or leave room for the smallest item.
        min_size = _lowest_bit(candidate_mask)
        candidate_mask &= -1 << -(-target_sum // (target_sum // min_size))
        candidate_mask &= (2 << target_sum - min_size) - 1 | 1 << target_sum
        while candidate_mask and self.steps_left > 0:
            size = candidate_mask.bit_length() - 1
            candidate_mask ^= 1 << size
            for count in range(min(self.counts[size], target_sum // size), 0, -1):
                self.steps_left -= 1
                if not 0 < target_sum - size * count < min_size:
                    self._add(size, -count)
                    for rest in self._subsets(target_sum - size * count, size - 1):
                        yield (size,) * count + rest
                    self._add(size, count)

    def _is_dominated(self, subset: Bin, waste: int) -> bool:
        """Check whether an unpacked item could be added to the bin, or replace items in it without increasing waste."""
        single_item_sums = multi_item_sums = 0
        for size in subset:
            multi_item_sums |= (single_item_sums | multi_item_sums) << size
            single_item_sums |= 1 << size
        dominating_sizes = multi_item_sums
        for gain in range(1, waste + 1):
            dominating_sizes |= (1 | single_item_sums | multi_item_sums) << gain
        return bool(dominating_sizes & self.present)

    def fillings(self, max_waste: int) -> Iterator[Bin]:
        """Yield the undominated bins that contain the largest item and waste at most ``max_waste``, fullest first."""
        largest = self.present.bit_length() - 1
        free_space = self.capacity - largest
        self._add(largest, -1)
        for waste in range(min(max_waste, free_space) + 1):
            self.steps_left -= 1
            for subset in self._subsets(free_space - waste, largest):
                if not self._is_dominated(subset, waste):
                    yield (largest, *subset)
        self._add(largest, 1)


def solve_bin_packing(
    sizes: Sequence[int],
    capacity: int,
    max_steps: float,
    initial_packing: list[Bin] | None = None,
) -> list[Bin]:
    """Pack items of size 1 to ``capacity`` into the fewest bins found within ``max_steps`` search steps.

    Best-fit decreasing gives the first incumbent, unless ``initial_packing`` is better. A branch is pruned once it wastes
    too much space to save a bin. The result contains every item and is optimal unless the step budget ran out.
    """
    if not sizes:
        return []
    best_packing = min(
        filter(None, [best_fit_decreasing(sizes, capacity), initial_packing]), key=len
    )
    lower_bound = bin_lower_bound(sizes, capacity)
    total_size = sum(sizes)
    remaining, current_bins, total_waste = (
        _RemainingItems(sizes, capacity, max_steps),
        [],
        0,
    )

    def get_waste_budget() -> int:
        return (len(best_packing) - 1) * capacity - total_size - total_waste

    branches = [remaining.fillings(get_waste_budget())]
    while branches and len(best_packing) > lower_bound and remaining.steps_left > 0:
        remaining.steps_left -= 1
        if len(current_bins) == len(branches):
            total_waste -= capacity - sum(current_bins.pop())
        completion = next(branches[-1], None)
        if completion is None:
            branches.pop()
            continue
        current_bins.append(completion)
        total_waste += capacity - sum(completion)
        if get_waste_budget() >= 0 and remaining.present:
            branches.append(remaining.fillings(get_waste_budget()))
        elif get_waste_budget() >= 0:
            best_packing = list(current_bins)
    return best_packing
