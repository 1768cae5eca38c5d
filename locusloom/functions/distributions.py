"""NumPy implementations of tail probability functions that Spark SQL lacks."""

import math
from statistics import NormalDist

import numpy as np


def _apply_elementwise(func, values: np.ndarray) -> np.ndarray:
    return np.fromiter(map(func, values), float, len(values))


def normal_p_value(z: np.ndarray) -> np.ndarray:
    """Return two-sided p-values for standard normal statistics."""
    return _apply_elementwise(math.erfc, np.abs(z) / math.sqrt(2))


def chi_square_isf(p: np.ndarray) -> np.ndarray:
    """Evaluate the chi-square inverse survival function with one degree of freedom. Requires ``p`` > 0."""
    return _apply_elementwise(NormalDist().inv_cdf, p / 2) ** 2


def student_t_p_value(t: np.ndarray, df: np.ndarray) -> np.ndarray:
    """Return two-sided Student's t p-values via the incomplete beta function I(df / (df + t^2); df / 2, 1 / 2)."""
    half_df, odds = df / 2, t * t / df
    log_beta = (
        _apply_elementwise(math.lgamma, half_df)
        + math.lgamma(0.5)
        - _apply_elementwise(math.lgamma, half_df + 0.5)
    )
    prefactor = np.sqrt(odds) * np.exp(-(half_df + 0.5) * np.log1p(odds) - log_beta)
    # The continued fraction converges quickly on only one side of the mode, so use the complement on the other.
    in_tail = odds > 1.5 / (half_df + 1)
    a = np.where(in_tail, half_df, 0.5)
    b = np.where(in_tail, 0.5, half_df)
    incomplete_beta = (
        prefactor
        / a
        / _beta_continued_fraction(a, b, np.where(in_tail, 1, odds) / (1 + odds))
    )
    return np.where(in_tail, incomplete_beta, 1 - incomplete_beta)


def _beta_continued_fraction(
    a: np.ndarray, b: np.ndarray, x: np.ndarray, depth: int = 120
) -> np.ndarray:
    """Evaluate the incomplete beta continued fraction by backward recurrence (Abramowitz and Stegun 26.5.8)."""
    value = np.ones_like(x)
    for m in range(depth, -1, -1):
        value = 1 - (a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1)) / value
        if m:
            value = 1 + m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)) / value
    return value


def hardy_weinberg_p_value(n_hom_ref: int, n_het: int, n_hom_alt: int) -> float:
    """Return the Hardy-Weinberg exact test p-value for genotype counts (Wigginton, Cutler and Abecasis 2005).

    Heterozygote counts more than 20 * sqrt(n) from the expected count are skipped because their probabilities
    underflow, so the cost is O(sqrt(n)) for n subjects.
    """
    n = n_hom_ref + n_het + n_hom_alt
    n_minor = n_het + 2 * min(n_hom_ref, n_hom_alt)
    expected_het = n_minor * (2 * n - n_minor) // (2 * n)
    max_deviation = 20 * math.isqrt(n) + 400
    low = max(0, expected_het - max_deviation)
    high = min(n_minor, expected_het + max_deviation)
    low += (low - n_minor) % 2
    if not low <= n_het <= high:
        return 0.0
    het_counts = np.arange(low, high - 1, 2, dtype=float)
    log_ratios = np.log(
        (n_minor - het_counts)
        * (2 * n - n_minor - het_counts)
        / ((het_counts + 1) * (het_counts + 2))
    )
    log_weights = np.concatenate([[0.0], np.cumsum(log_ratios)])
    weights = np.exp(log_weights - log_weights.max())
    in_tail = log_weights <= log_weights[(n_het - low) // 2] + math.log(1.0000001)
    return min(1.0, weights[in_tail].sum() / weights.sum())
