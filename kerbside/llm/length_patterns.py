"""Plan sequence packing from a length histogram using non-negative least squares (NNLS).

A pattern is up to three lengths that fill a sequence exactly (Krell, Kosec, Perez and Fitzgibbon,
2021). Repeat counts for all patterns are fitted to the histogram and rounded, and the remaining
chunks are packed by best fit. Time and memory depend on sequence length, not corpus size.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np

PRICING_PASSES = 40
DESCENT_STEPS = 100


class PackingLayout(NamedTuple):
    """A layout shared by ``repeats`` sequences. Each run is a ``(length, copies)`` chunk group."""

    runs: tuple[tuple[int, int], ...]
    repeats: int


def enumerate_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return a column of three lengths for each way to fill a sequence. Zero is an unused slot."""
    capacity = len(histogram) - 1
    usable = np.append(True, histogram[1:] > 0)
    lengths = np.flatnonzero(usable)
    patterns = []
    for shortest in lengths[3 * lengths <= capacity]:
        middle = lengths[(lengths >= shortest) & (shortest + 2 * lengths <= capacity)]
        middle = middle[usable[capacity - shortest - middle]]
        patterns.append(
            [capacity - shortest - middle, middle, np.full_like(middle, shortest)]
        )
    return np.hstack(patterns)


def _compute_demand(patterns: np.ndarray, repeats: np.ndarray, size: int) -> np.ndarray:
    """Count the chunks of each length required by the patterns at the given repeat counts."""
    return np.bincount(patterns.ravel(), np.tile(repeats, len(patterns)), size)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit non-negative repeat counts whose chunk demand best matches the histogram.

    Residuals are weighted by token count, since short leftover chunks are easy to pack. Each pass
    activates the unused patterns with the steepest gradient, optimises the active set by
    accelerated projected gradient descent, and drops patterns that reach zero. The solution is
    sparse, which limits rounding error.
    """
    size = len(histogram)
    weights = (np.arange(size) / size) ** 2

    def weighted_residual(selected: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return weights * (histogram - _compute_demand(selected, counts, size))

    repeats = np.zeros(patterns.shape[1])
    for _ in range(PRICING_PASSES):
        active = np.flatnonzero(repeats)
        gain = weighted_residual(patterns[:, active], repeats[active])[patterns].sum(
            axis=0
        ) * (repeats == 0)
        best_gain = np.zeros(size)
        np.maximum.at(best_gain, patterns[0], gain)
        active = np.flatnonzero(
            (repeats > 0) | ((gain > 0) & (gain == best_gain[patterns[0]]))
        )
        selected = patterns[:, active]
        step_size = 1 / (
            weights * _compute_demand(selected, np.ones(len(active)), size)
        )[selected].sum(axis=0)
        counts = lookahead = repeats[active]
        for i in range(DESCENT_STEPS):
            updated = np.maximum(
                lookahead
                + step_size
                * weighted_residual(selected, lookahead)[selected].sum(axis=0),
                0,
            )
            counts, lookahead = updated, updated + i / (i + 3) * (updated - counts)
        repeats[active] = counts
    return repeats


def _round_repeats(
    patterns: np.ndarray, repeats: np.ndarray, remaining: list[int]
) -> list[PackingLayout]:
    """Round repeat counts into layouts, largest first, capped by the available chunks.

    Decrements the per-length counts in ``remaining`` in place.
    """
    layouts = []
    rounded = np.rint(repeats)
    for index in np.argsort(-repeats, kind="stable")[: np.count_nonzero(rounded)]:
        runs = tuple(Counter(filter(None, patterns[:, index].tolist())).items())
        if count := min(
            int(rounded[index]),
            *(remaining[length] // copies for length, copies in runs),
        ):
            layouts.append(PackingLayout(runs, count))
            for length, copies in runs:
                remaining[length] -= copies * count
    return layouts


def best_fit_decreasing(histogram: list[int]) -> list[PackingLayout]:
    """Pack a length histogram by best-fit decreasing, batching sequences with the same layout."""
    capacity = len(histogram) - 1
    bins = [(capacity, PackingLayout((), sum(histogram)))]
    for length in range(capacity, 0, -1):
        remaining = histogram[length]
        while remaining:
            free_space, (runs, repeats) = bins.pop(bisect_left(bins, (length,)))
            copies = min(free_space // length, remaining)
            filled = min(repeats, remaining // copies)
            insort(
                bins,
                (
                    free_space - copies * length,
                    PackingLayout((*runs, (length, copies)), filled),
                ),
            )
            if filled < repeats:
                insort(bins, (free_space, PackingLayout(runs, repeats - filled)))
            remaining -= copies * filled
    return [layout for _, layout in bins if layout.runs]


def plan_layouts(histogram: np.ndarray) -> list[PackingLayout]:
    """Plan sequence layouts with exactly one slot per chunk.

    ``histogram[n]`` is the number of chunks of length ``n``. Its last index is the sequence
    capacity.
    """
    patterns = enumerate_patterns(histogram)
    remaining = histogram.tolist()
    fitted_layouts = _round_repeats(
        patterns, fit_repeats(patterns, histogram), remaining
    )
    return fitted_layouts + best_fit_decreasing(remaining)
