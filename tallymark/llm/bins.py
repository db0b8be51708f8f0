"""Best-fit decreasing bin packing for a single partition, and lower bounds on the number of bins."""

from collections import defaultdict

import numpy as np

from tallymark.llm.arrays import lengths_to_offsets

_ROUNDING_STEPS = range(1, 21)


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's zero-based bin index. Items are placed longest first, each in the tightest bin that fits."""
    order = np.argsort(-lengths, kind="stable")
    bins_by_free_space = defaultdict(list)
    assignments = []
    num_bins = 0
    # Bit r is set while some bin has exactly r units of free space.
    free_space_mask = 0
    for length in lengths[order].tolist():
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_index = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_index = num_bins
            num_bins = num_bins + 1
        bins_by_free_space[free_space - length].append(bin_index)
        free_space_mask |= 1 << (free_space - length)
        assignments.append(bin_index)
    bins = np.empty(len(lengths), np.int64)
    bins[order] = assignments
    return bins


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the bin count, using the dual feasible functions of Fekete and Schepers (2001).

    These functions transform lengths while preserving feasibility, so the transformed total gives a bound. Each
    rounding is combined with each threshold: items below it count as zero, and those within it of capacity fill a bin.
    """
    sizes, counts = np.unique(lengths, return_counts=True)
    thresholds = np.append(0, np.minimum(sizes, capacity - sizes + 1))
    thresholds = thresholds[2 * thresholds <= capacity + 1]
    starts = np.searchsorted(sizes, thresholds)
    stops = np.searchsorted(sizes, capacity - thresholds, side="right")
    full_bins = len(lengths) - lengths_to_offsets(counts)[stops]

    def compute_bound(scaled_sizes: np.ndarray, scaled_capacity: int) -> int:
        prefix_sums = lengths_to_offsets(scaled_sizes * counts)
        return int(
            np.max(
                full_bins
                - (prefix_sums[starts] - prefix_sums[stops]) // scaled_capacity
            )
        )

    def round_sizes(steps: int) -> np.ndarray:
        quotient, remainder = np.divmod((steps + 1) * sizes, capacity)
        return np.where(remainder == 0, steps * sizes, quotient * capacity)

    rounding_bounds = (
        compute_bound(round_sizes(steps), steps * capacity) for steps in _ROUNDING_STEPS
    )
    return max(min(len(lengths), 1), compute_bound(sizes, capacity), *rounding_bounds)
