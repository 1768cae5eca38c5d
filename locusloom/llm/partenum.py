"""PartEnum signatures for Jaccard similarity (Arasu, Ganti and Kaushik 2006), and exact set intersection sizes.

Two similar sets of known sizes have a bounded Hamming distance. The domain is split into more partitions than
half that bound, so some partition contains at most one difference. Each partition has three parts, and every
pair of parts is hashed into a signature; the pair that excludes the difference matches for both sets.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations

import numpy as np

from locusloom.llm.ragged import Ragged, cross_join_ranges, slice_by_size
from locusloom.llm.text import GOLDEN_GAMMA, mix64

PARTS = 3
_SUBSETS = [list(subset) for subset in combinations(range(PARTS), PARTS - 1)]

# Greater than 0.5, so that similar sets share several signatures and a single chance match can be discarded.
PARTITIONS_PER_DIFFERENCE = 0.55

# Ratio between the upper bounds of adjacent size bands, chosen to minimize the number of signatures.
BAND_RATIO = Fraction(3, 2)


@dataclass(frozen=True)
class BandAssignment:
    """Indices of selected sets in a batch, each with the size band it generates signatures for."""

    sets: np.ndarray
    bands: np.ndarray
    n_signatures: np.ndarray
    # Minimum number of signatures the set shares with any similar set it is compared with in this band.
    min_shared: np.ndarray


class PartEnum:
    """The signature scheme for a Jaccard similarity ``threshold``.

    Two sets are compared in the size band of the larger one, so a set generates signatures for its own band and,
    if a match could fall there, for the next. The lowest signature bit stores the band parity to distinguish them.
    """

    def __init__(self, threshold: Fraction):
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")
        self.threshold = threshold
        upper_bounds = [1]
        while upper_bounds[-1] < 1 << 31:
            upper_bounds.append(
                math.ceil(upper_bounds[-1] * max(BAND_RATIO, 1 / threshold))
            )
        self.tops = np.array(upper_bounds)

    def _most_differences(self, combined_sizes: np.ndarray) -> np.ndarray:
        ratio = (1 - self.threshold) / (1 + self.threshold)
        return combined_sizes * ratio.numerator // ratio.denominator

    def signing(self, sizes: np.ndarray, parity: int) -> BandAssignment:
        """Assign sets to size bands of the given parity, skipping sets so small that only exact duplicates match."""
        max_match_size = sizes * self.threshold.denominator // self.threshold.numerator
        own_band = np.searchsorted(self.tops, sizes)
        max_band = np.searchsorted(self.tops, max_match_size)
        bands = own_band + (own_band + parity) % 2
        max_distances = self._most_differences(
            sizes + np.minimum(max_match_size, self.tops[bands])
        )
        set_indices = np.flatnonzero((bands <= max_band) & (max_distances > 0))
        bands = bands[set_indices]
        max_distances = max_distances[set_indices]
        n_partitions = (
            np.ceil(
                PARTITIONS_PER_DIFFERENCE * self._most_differences(2 * self.tops[bands])
            ).astype(int)
            + 1
        )
        # The first difference in a partition changes all but one of its signatures; the second can change the last.
        min_shared = np.maximum(
            PARTS * n_partitions - (PARTS - 1) * max_distances,
            2 * n_partitions - max_distances,
        )
        return BandAssignment(set_indices, bands, PARTS * n_partitions, min_shared)

    def signatures(self, sets: Ragged) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return all signatures for the given sets of hashes, each with its set's row index and ``min_shared``."""
        results = []
        for parity in (0, 1):
            assignment = self.signing(sets.lengths, parity)
            elements = sets.rows(assignment.sets)
            parts = Ragged.ranges(assignment.bands << 40, assignment.n_signatures)
            part_indices = (elements.values >> 33).view(np.int64) * elements.spread(
                assignment.n_signatures
            ) >> 31
            part_hashes = mix64(parts.values.view(np.uint64) + GOLDEN_GAMMA)
            np.add.at(
                part_hashes,
                elements.spread(parts.offsets[:-1]) + part_indices,
                elements.values,
            )
            hashes_by_part = part_hashes.reshape(-1, PARTS).T
            subset_hashes = np.stack(
                [sum(hashes_by_part[part] for part in subset) for subset in _SUBSETS],
                axis=1,
            )
            signatures = (mix64(subset_hashes.ravel()) << 1 | parity).view(np.int64)
            results.append(
                (
                    signatures,
                    parts.spread(assignment.sets),
                    parts.spread(assignment.min_shared),
                )
            )
        return tuple(map(np.concatenate, zip(*results)))

    def similar(self, left: Ragged, right: Ragged) -> np.ndarray:
        """Return a mask of the pairs that share a signature and whose exact Jaccard similarity meets the threshold."""
        matches = (
            count_overlaps(
                *(self.signatures(sets)[:2] for sets in (left, right)),
                (len(left), len(right))
            )
            > 0
        )
        if left is right:
            np.fill_diagonal(matches, False)
        rows = np.flatnonzero(matches.any(1))
        columns = np.flatnonzero(matches.any(0))
        left, right = left.rows(rows), right.rows(columns)
        overlaps = count_overlaps(
            (left.values, left.owners),
            (right.values, right.owners),
            (len(left), len(right)),
        )
        numer = self.threshold.numerator
        denom = self.threshold.denominator
        matches[np.ix_(rows, columns)] &= overlaps * (
            numer + denom
        ) >= numer * np.add.outer(left.lengths, right.lengths)
        return matches


def _build_inverted_index(
    values: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, Ragged]:
    """Return the distinct values and a posting list of row indices for each."""
    order = np.argsort(values)
    values = values[order]
    group_starts = np.flatnonzero(
        np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]
    )
    return values[group_starts], Ragged(
        rows.astype(np.int32)[order], np.append(group_starts, len(values))
    )


def count_overlaps(
    left: tuple[np.ndarray, ...], right: tuple[np.ndarray, ...], shape: tuple[int, int]
) -> np.ndarray:
    """Count the values shared by each pair of left and right rows. Each side is given as (values, row indices).

    Rare values are counted by enumerating row pairs, and frequent values by matrix multiplication.
    """
    (left_values, left_postings), (right_values, right_postings) = (
        _build_inverted_index(*left),
        _build_inverted_index(*right),
    )
    _, left_idx, right_idx = np.intersect1d(
        left_values, right_values, assume_unique=True, return_indices=True
    )
    postings = left_postings.rows(left_idx), right_postings.rows(right_idx)
    n_pairs = postings[0].lengths * postings[1].lengths
    is_frequent = 512 * n_pairs > shape[0] * shape[1]
    rare = np.flatnonzero(~is_frequent)
    frequent = np.flatnonzero(is_frequent)
    counts = np.zeros(shape, np.int64)
    for batch in slice_by_size(n_pairs[rare], 1 << 19):
        i, j = cross_join_ranges(
            *(
                bound[rare[batch]]
                for side in postings
                for bound in (side.offsets, side.lengths)
            )
        )
        np.add.at(
            counts.ravel(), postings[0].values[i] * shape[1] + postings[1].values[j], 1
        )
    for batch in slice_by_size(np.full(len(frequent), sum(shape)), 1 << 22):
        indicators = [
            np.zeros((len(frequent[batch]), n_rows), np.float32) for n_rows in shape
        ]
        for matrix, side in zip(indicators, postings):
            batch_postings = side.rows(frequent[batch])
            matrix[batch_postings.owners, batch_postings.values] = 1
        counts += (indicators[0].T @ indicators[1]).astype(np.int32)
    return counts
