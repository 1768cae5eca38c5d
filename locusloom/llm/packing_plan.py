"""Plan sequence packing from a histogram of chunk lengths (NNLS packing; Krell et al. 2021).

Runtime and plan size depend on the window length, not on the corpus size.
"""

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# For the least-squares problem, lengths are rounded up into this many buckets per window.
N_LENGTH_BUCKETS = 256


class PackingStrategy(NamedTuple):
    """A packing pattern for ``repeats`` windows, each holding ``pieces[length]`` chunks of each length."""

    pieces: Counter
    repeats: int


def _iter_length_combinations(
    capacity: int, depth: int, max_length: int
) -> Iterator[tuple[int, ...]]:
    """Yield all non-increasing tuples of ``depth`` lengths, zero included, that sum to ``capacity``."""
    if depth == 1:
        yield (capacity,)
        return
    for first in range(min(capacity, max_length), math.ceil(capacity / depth) - 1, -1):
        for rest in _iter_length_combinations(capacity - first, depth - 1, first):
            yield first, *rest


def solve_repeats(
    combinations: np.ndarray, target_counts: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Solve for the repeat count of each length combination that best approximates ``target_counts``.

    Uses the Lawson-Hanson active-set method for non-negative least squares. Each row of ``combinations`` lists
    indices into ``target_counts``; residuals are scaled by ``weights``. The full sparse matrix is never materialized.
    """
    target = weights * target_counts
    active = np.zeros(0, int)
    coeffs = np.zeros(0)
    matrix = np.zeros((len(target_counts), 0))
    lengths_by_position = np.ascontiguousarray(combinations.T)
    error = np.inf
    while (residual := target - matrix @ coeffs) @ residual < error:
        error, weighted_residual = residual @ residual, weights * residual
        gains = sum(weighted_residual[lengths] for lengths in lengths_by_position)
        best = gains.argmax()
        if gains[best] <= 1e-8 * np.linalg.norm(target):
            break
        active = np.append(active, best)
        coeffs = np.append(coeffs, 0)
        matrix = np.column_stack(
            [
                matrix,
                weights * np.bincount(combinations[best], minlength=len(target_counts)),
            ]
        )
        while (
            unconstrained := np.linalg.solve(matrix.T @ matrix, matrix.T @ target)
        ).min(initial=1) <= 0:
            step_sizes = np.where(
                unconstrained <= 0,
                coeffs / np.maximum(coeffs - unconstrained, 1e-300),
                np.inf,
            )
            keep_mask = np.arange(len(active)) != step_sizes.argmin()
            coeffs = coeffs + step_sizes.min() * (unconstrained - coeffs)
            active = active[keep_mask]
            coeffs = coeffs[keep_mask]
            matrix = matrix[:, keep_mask]
        coeffs = unconstrained
    repeats = np.zeros(len(combinations))
    repeats[active] = coeffs
    return repeats


def _allocate_pieces(
    remaining: np.ndarray, length_counts: Counter, max_repeats: float = math.inf
) -> PackingStrategy:
    """Repeat a pattern as often as ``remaining`` and ``max_repeats`` allow, decrementing ``remaining`` in place."""
    repeats = int(
        min(
            max_repeats,
            *(remaining[length] // count for length, count in length_counts.items()),
        )
    )
    for length, count in length_counts.items():
        remaining[length] -= repeats * count
    return PackingStrategy(length_counts, repeats)


def _apply_length_combination(
    remaining: np.ndarray, buckets: np.ndarray, bucket_width: int, repeats: int
) -> Iterator[PackingStrategy]:
    """Fill up to ``repeats`` windows with the longest remaining chunk from each bucket, until a bucket is empty."""
    while repeats:
        length_counts = Counter()
        for bucket in buckets[buckets > 0]:
            candidates = range(bucket * bucket_width, (bucket - 1) * bucket_width, -1)
            length = next(
                (
                    length
                    for length in candidates
                    if remaining[length] > length_counts[length]
                ),
                None,
            )
            if length is None:
                return
            length_counts[length] += 1
        strategy = _allocate_pieces(remaining, length_counts, repeats)
        repeats -= strategy.repeats
        yield strategy


def _first_fit_decreasing(remaining: np.ndarray) -> Iterator[PackingStrategy]:
    while remaining.any():
        length_counts = Counter()
        capacity = len(remaining) - 1
        max_length = capacity
        while len(
            candidates := np.flatnonzero(remaining[: min(capacity, max_length) + 1])
        ):
            length = int(candidates[-1])
            length_counts[length] = int(min(remaining[length], capacity // length))
            capacity = capacity - length * length_counts[length]
            max_length = length - 1
        yield _allocate_pieces(remaining, length_counts)


def plan_windows(histogram: np.ndarray, depth: int = 3) -> list[PackingStrategy]:
    """Return strategies that pack exactly ``histogram[length]`` chunks of each length.

    The window length is the histogram's last index. Enumerates all combinations of up to ``depth`` bucketed lengths
    that fill a window, solves for their repeat counts by least squares, and greedily packs the chunks left over
    after rounding those counts.
    """
    remaining = histogram.copy()
    window = len(histogram) - 1
    bucket_width = math.ceil(window / N_LENGTH_BUCKETS)
    n_buckets = window // bucket_width
    combinations = np.array(
        list(_iter_length_combinations(n_buckets, depth, n_buckets))
    )
    target_counts = np.bincount(-(-np.arange(window + 1) // bucket_width), remaining)[
        : n_buckets + 1
    ]
    # Weight long chunks more heavily, since short leftovers are easier to pack.
    repeats = (
        solve_repeats(
            combinations, target_counts, np.sqrt(np.arange(n_buckets + 1) / n_buckets)
        )
        .round()
        .astype(int)
    )
    strategies = []
    for combination_idx in sorted(
        np.flatnonzero(repeats), key=lambda index: -repeats[index]
    ):
        strategies += _apply_length_combination(
            remaining,
            combinations[combination_idx],
            bucket_width,
            repeats[combination_idx],
        )
    return [*strategies, *_first_fit_decreasing(remaining)]
