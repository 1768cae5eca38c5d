"""Batched least squares on cross-product matrices [X y]^T V^-1 [X y], with the outcome in the last column.

Singular matrices do not raise: they produce non-finite results without affecting the rest of the batch.
"""

from typing import NamedTuple

import numpy as np

# A column is collinear if the preceding columns leave less than this fraction of its sum of squares unexplained.
COLLINEARITY_TOLERANCE = 1e-10


class Solution(NamedTuple):
    inverse: np.ndarray
    coefficients: np.ndarray
    rss: np.ndarray

    def standard_errors(self, residual_df: np.ndarray) -> np.ndarray:
        return np.sqrt(
            np.einsum("sjj->sj", self.inverse) * (self.rss / residual_df)[:, None]
        )


def compute_pivots(gram: np.ndarray) -> np.ndarray:
    """Return each column's residual sum of squares after regressing on the preceding columns."""
    schur = np.ascontiguousarray(np.moveaxis(gram, (-2, -1), (0, 1)))
    pivots = []
    while len(schur):
        pivots.append(schur[0, 0])
        schur = schur[1:, 1:] - schur[1:, :1] * (schur[:1, 1:] / schur[0, 0])
    return np.stack(pivots, axis=-1)


def find_independent_columns(gram: np.ndarray) -> np.ndarray:
    """Return a mask of the columns that are linearly independent of the preceding columns."""
    return compute_pivots(gram) > COLLINEARITY_TOLERANCE * np.einsum(
        "...jj->...j", gram
    )


def solve(gram: np.ndarray) -> Solution:
    """Regress the last column on the others with the sweep operator."""
    swept = np.moveaxis(gram, 0, -1).copy()
    for k in range(len(swept) - 1):
        column = swept[k].copy()
        pivot = swept[k, k].copy()
        swept -= column[:, None] * (column / pivot)
        swept[k] = swept[:, k] = column / pivot
        swept[k, k] = -1 / pivot
    swept = np.moveaxis(swept, -1, 0).copy()
    return Solution(-swept[:, :-1, :-1], swept[:, :-1, -1], swept[:, -1, -1])


def reml_deviance(gram: np.ndarray, residual_df: np.ndarray) -> np.ndarray:
    """Return the profiled REML deviance, df * log(RSS) + log det(X^T V^-1 X), omitting log det(V) and a constant."""
    log_pivots = np.log(compute_pivots(gram))
    return residual_df * log_pivots[..., -1] + log_pivots[..., :-1].sum(axis=-1)


def deviance_derivatives(
    fit: Solution, d_gram: np.ndarray, d2_gram: np.ndarray, residual_df: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Differentiate the deviance with respect to the variance parameters, given the cross-product derivatives.

    ``d_gram`` has shape (batch, a, q, q) and ``d2_gram`` (batch, a, a, q, q) for ``a`` parameters. Returns the
    gradient and Hessian of ``reml_deviance``, and the gradient of each coefficient's log variance.
    """
    residual = (
        np.concatenate([-fit.coefficients, np.ones((len(fit.rss), 1))], axis=1)
        / np.sqrt(fit.rss)[:, None]
    )
    weights = residual_df[:, None, None] * residual[:, :, None] * residual[:, None, :]
    weights[:, :-1, :-1] += fit.inverse
    d_score = np.einsum("saij,sj->sai", d_gram, residual)
    d_log_rss = np.einsum("sai,si->sa", d_score, residual)
    inv_d_gram = fit.inverse[:, None] @ d_gram[:, :, :-1, :-1]
    correction = (
        2 * d_score[:, :, :-1] @ fit.inverse @ d_score[:, :, :-1].mT
        + d_log_rss[:, :, None] * d_log_rss[:, None, :]
    )
    hessian = (
        np.einsum("sabij,sij->sab", d2_gram, weights)
        - np.einsum("saij,sbji->sab", inv_d_gram, inv_d_gram)
        - residual_df[:, None, None] * correction
    )
    d_log_inv_diag = (
        -np.einsum("sajk,skj->saj", inv_d_gram, fit.inverse)
        / np.einsum("sjj->sj", fit.inverse)[:, None]
    )
    return (
        np.einsum("saij,sij->sa", d_gram, weights),
        hessian,
        d_log_inv_diag + d_log_rss[:, :, None],
    )
