"""Bin packing by bin completion (Korf, "An improved algorithm for optimal bin packing", IJCAI 2003).

The search fills one bin at a time. It takes the largest remaining item and branches on the undominated
completions of its bin, fullest first. Best fit decreasing provides the initial incumbent, and a branch
is pruned once its waste plus a lower bound on the remaining waste rules out using fewer bins.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np

Bin = tuple[int, ...]


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Assign each item, largest first, to the fullest bin that can fit it."""
    bins: list[list[int]] = []
    bins_by_residual: dict[int, list[list[int]]] = defaultdict(list)
    residual_mask = 0
    for size in sorted(sizes, reverse=True):
        if feasible_mask := residual_mask >> size:
            residual = size + (feasible_mask & -feasible_mask).bit_length() - 1
            best_bin = bins_by_residual[residual].pop()
            residual_mask ^= (not bins_by_residual[residual]) << residual
        else:
            residual, best_bin = capacity, []
            bins.append(best_bin)
        best_bin.append(size)
        bins_by_residual[residual - size].append(best_bin)
        residual_mask |= 1 << (residual - size)
    return list(map(tuple, bins))


def complete_bins(sizes: Sequence[int], capacity: int, max_steps: int) -> list[Bin]:
    """Return the best packing found within ``max_steps`` search steps, for sizes from 1 to ``capacity``.

    The result never uses more bins than best fit decreasing, and is optimal if the search runs to completion.
    On large inputs only the first descent matters, and no tie-break between equally full bins suits all inputs.
    Half of the step budget therefore prefers conserving small items, and half prefers packing large ones.
    """
    incumbent = best_fit_decreasing(sizes, capacity)
    for spares_small in (False, True):
        incumbent = _BinCompletionSearch(
            sizes, capacity, max_steps // 2, spares_small
        ).improve(incumbent)
    return incumbent


class _BinCompletionSearch:
    def __init__(
        self, sizes: Sequence[int], capacity: int, max_steps: int, spares_small: bool
    ):
        self.capacity = capacity
        self.total = sum(sizes)
        self.left = np.bincount(np.asarray(sizes, np.int64), minlength=capacity + 1)
        self.steps_left = max_steps
        self.spares_small = spares_small

    def improve(self, incumbent: list[Bin]) -> list[Bin]:
        min_bins = -(-(self.total + self._least_waste()) // self.capacity)
        # Store each branch's index rather than its iterator, since the path has one level per bin.
        path: list[tuple[Bin, int]] = []
        total_waste, branch_index = 0, 0
        while len(incumbent) > min_bins and self.steps_left > 0:
            self.steps_left -= 1
            max_waste = (len(incumbent) - 1) * self.capacity - self.total - total_waste
            bin_items = None
            if not self.left.any():
                incumbent = [bin_items for bin_items, _ in path]
            elif self._least_waste() <= max_waste:
                bin_items = next(
                    islice(self._completions(max_waste), branch_index, None), None
                )
            if bin_items:
                np.subtract.at(self.left, list(bin_items), 1)
                path.append((bin_items, branch_index))
                total_waste = total_waste + self.capacity - sum(bin_items)
                branch_index = 0
            elif path:
                bin_items, branch_index = path.pop()
                np.add.at(self.left, list(bin_items), 1)
                total_waste = total_waste - self.capacity + sum(bin_items)
                branch_index = branch_index + 1
            else:
                break
        return incumbent

    def _least_waste(self) -> int:
        """Return a lower bound on waste in bins with an item over half capacity, allowing smaller items to be split."""
        residuals = np.arange((self.capacity + 1) // 2)
        return int(
            np.cumsum(
                residuals
                * (self.left[self.capacity - residuals] - self.left[residuals])
            ).max()
        )

    def _completions(self, max_waste: int) -> Iterator[Bin]:
        """Yield the undominated bins that contain the largest remaining item, fullest first."""
        remaining = self.left.copy()
        largest = int(np.flatnonzero(remaining)[-1])
        remaining[largest] -= 1
        residual = self.capacity - largest
        if remaining[residual]:
            yield largest, residual
            return
        subsets = _SubsetSums(remaining[: residual + 1], self.spares_small)
        available_mask = int.from_bytes(
            np.packbits(remaining > 0, bitorder="little").tobytes(), "little"
        )
        for waste in range(min(max_waste, residual) + 1):
            for subset in subsets.summing_to(residual - waste):
                self.steps_left -= 1
                if self.steps_left <= 0:
                    return
                exhausted_mask = sum(
                    1 << size
                    for size, count in Counter(subset).items()
                    if count == remaining[size]
                )
                if not _find_dominating_sizes(subset, waste) & (
                    available_mask - exhausted_mask
                ):
                    yield largest, *subset


class _SubsetSums:
    """Subset-sum enumerator over the size histogram ``counts``, for sums below ``len(counts)``.

    Reachable sums are stored as an integer bitset in which bit ``s`` represents the sum ``s``. They are
    precomputed for every prefix of the sizes, so the enumeration never explores an infeasible branch.
    """

    def __init__(self, counts: np.ndarray, spares_small: bool):
        self._direction = -1 if spares_small else 1
        self._sizes = np.flatnonzero(counts)[:: self._direction].tolist()
        self._counts = counts[self._sizes].tolist()
        full_mask = (1 << len(counts)) - 1
        self._sums = [sums := 1]
        for size, count in zip(self._sizes, self._counts):
            if sums != full_mask:
                for _ in range(min(count, len(counts) // size)):
                    sums |= sums << size
                sums &= full_mask
            self._sums.append(sums)

    def summing_to(self, target: int, prefix_len: int | None = None) -> Iterator[Bin]:
        """Yield the subsets that sum to ``target``, using the first ``prefix_len`` distinct sizes (default: all)."""
        if target == 0:
            yield ()
            return
        min_prefix_len = bisect_left(self._sums, 1, key=lambda sums: sums >> target & 1)
        for index in range(len(self._sizes))[min_prefix_len - 1 : prefix_len][
            :: -self._direction
        ]:
            size = self._sizes[index]
            for copies in range(1, min(self._counts[index], target // size) + 1)[
                :: -self._direction
            ]:
                if self._sums[index] >> (target - copies * size) & 1:
                    for rest in self.summing_to(target - copies * size, index):
                        yield (size,) * copies + rest


def _find_dominating_sizes(completion: Bin, waste: int) -> int:
    """Return a bitset of the sizes that could extend a completion, or replace some of its items, to dominate it."""
    subset_sums, dominating_mask = 1, 0
    for size in completion:
        dominating_mask |= (subset_sums - 1) << size
        subset_sums |= subset_sums << size
    for slack in range(1, waste + 1):
        dominating_mask |= subset_sums << slack
    return dominating_mask
