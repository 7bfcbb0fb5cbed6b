"""Best-fit decreasing bin packing within a partition, and a lower bound on the bin count."""

from __future__ import annotations

import numpy as np

_ROUNDING_STEPS = np.arange(1, 21)[:, None]


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item, longest first, to the fullest bin with enough remaining capacity.

    Returns each item's bin id (the index of the first item placed in that bin) and its offset
    within the bin. Items of equal length are processed in input order.
    """
    bin_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    bins_by_free_space: dict[int, list[int]] = {}
    # Bit n is set if some bin has exactly n units of free space.
    free_space_mask = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        bin_id, free_space = item, capacity
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        bin_ids[item], offsets[item] = bin_id, capacity - free_space
        bins_by_free_space.setdefault(free_space - length, []).append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    return bin_ids, offsets


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack these items.

    A dual-feasible function transforms lengths so that any items that fit in a bin still fit. The
    transformed total divided by the capacity is therefore a lower bound. This returns the best
    bound over the two families of Fekete and Schepers ("New classes of fast lower bounds for bin
    packing problems", 2001) and their compositions, using exact integer arithmetic.
    """
    sizes, counts = np.unique(lengths, return_counts=True)
    best_bound = 0
    # Only try thresholds at which another large item size starts to count as a full bin.
    for threshold in [0, *(capacity + 1 - sizes[2 * (sizes - 1) >= capacity])]:
        adjusted_sizes = np.where(
            sizes > capacity - threshold, capacity, sizes * (sizes >= threshold)
        )
        # With k steps, round each length down to a multiple of 1/(k+1) and count each unit as 1/k.
        quotient, remainder = np.divmod(
            adjusted_sizes * (_ROUNDING_STEPS + 1), capacity
        )
        rounded_sizes = np.where(
            remainder == 0, adjusted_sizes * _ROUNDING_STEPS, quotient * capacity
        )
        rounding_bounds = -(
            -(rounded_sizes @ counts) // (capacity * _ROUNDING_STEPS[:, 0])
        )
        best_bound = max(
            best_bound, -(-(adjusted_sizes @ counts) // capacity), rounding_bounds.max()
        )
    return int(best_bound)
