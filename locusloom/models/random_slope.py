"""A scan for effects on the rate of change, with a correlated random intercept and slope per subject.

For a subject with Z = [1, time] and model columns [X y], let A = ZᵀZ and C = Zᵀ[X y]. With D the
covariance of the random effects relative to the residual variance, and U = (I + AD)⁻¹C,

    [X y]ᵀV⁻¹[X y] = [X y]ᵀ[X y] - CᵀDU        det V = det(I + AD)

so only 2 x 2 systems are solved per subject, regardless of their number of visits. D is parameterized by
its Cholesky factor, which covers every positive semi-definite D, including singular ones.
"""

import numpy as np
from pyspark.sql import DataFrame

from locusloom.functions.batches import triangles_to_symmetric
from locusloom.functions.sql import identifier
from locusloom.models import least_squares, newton
from locusloom.models.moments import compute_subject_moments
from locusloom.operators.blocks import GenotypeMatrix
from locusloom.operators.cohort import Trait

# A basis E of the symmetric 2 x 2 matrices, and its products needed for derivatives with respect to D.
_BASIS = np.array([[[1.0, 0], [0, 0]], [[0, 1], [1, 0]], [[0, 0], [0, 1]]])
_TRACE_2 = np.einsum("cij,aji->ca", _BASIS, _BASIS)
_TRACE_4 = np.einsum("cij,ajk,dkl,bli->cdab", _BASIS, _BASIS, _BASIS, _BASIS)
_SANDWICH = np.einsum("aij,cjk,bkl->abcil", _BASIS, _BASIS, _BASIS)
_SANDWICH = (_SANDWICH + _SANDWICH.swapaxes(0, 1)).reshape(9, 12)

# Second derivatives of D's coordinates (l₀², l₀l₁, l₁² + l₂²) with respect to the Cholesky entries.
_CHOLESKY = np.array(
    [np.diag([2.0, 0, 0]), [[0, 1, 0], [1, 0, 0], [0, 0, 0]], np.diag([0, 2.0, 2.0])]
)


class RandomSlopeLikelihood:
    """The REML likelihood for ``newton``, on rows from ``compute_subject_moments`` with time as the last covariate.

    Model columns are the intercept, the covariates, the dosage, the dosage-by-time interaction, and the outcome.
    """

    tolerance = 1e-8
    starts = np.array([[1.0, 0.3, 0.3], [1.0, 0.0, 1.0], [0.3, -0.3, 0.1]])

    def __init__(self, n_variables: int):
        self.n_variables = n_variables
        self.n_columns = n_variables + 3

    def prepare(self, rows):
        v = self.n_variables
        columns = np.ascontiguousarray(rows.mT)
        n_visits = columns[:, :1]
        dosage = columns[:, -1:]
        within = columns[:, 1 + v : -1]
        covariates = columns[:, 1:v]
        time = columns[:, v - 1 : v]
        outcome = columns[:, v : v + 1]
        means = np.hstack(
            [np.ones_like(time), covariates, dosage, dosage * time, outcome]
        )
        variable_time_products = within[
            :, triangles_to_symmetric(np.arange(within.shape[1]))[v - 2]
        ]
        zero = np.zeros_like(time)
        term_time_products = np.hstack(
            [
                zero,
                variable_time_products[:, :-1],
                zero,
                dosage * variable_time_products[:, -2:-1],
                variable_time_products[:, -1:],
            ]
        )
        within_gram = np.zeros((len(rows), self.n_columns, self.n_columns))
        variable_indices = np.r_[1:v, v + 2]
        within_gram[:, variable_indices[:, None], variable_indices] = (
            triangles_to_symmetric(within.sum(axis=-1))
        )
        within_gram[:, v + 1] = within_gram[:, :, v + 1] = (
            dosage * term_time_products
        ).sum(axis=-1)
        totals = n_visits * means
        return (
            totals,
            totals * time + term_time_products,
            totals @ means.mT + within_gram,
        )

    def sums(self, data, params):
        c0, c1, gram = data
        q = self.n_columns
        a00 = c0[:, :1]
        a01 = c1[:, :1]
        a11 = c1[:, q - 4 : q - 3]
        d00, d01, d11 = (np.einsum("aij,si,sj->as", _CHOLESKY, params, params) / 2)[
            :, :, None, None
        ]
        p00 = 1 + a00 * d00 + a01 * d01
        p01 = a00 * d01 + a01 * d11
        p10 = a01 * d00 + a11 * d01
        p11 = 1 + a01 * d01 + a11 * d11
        det = p00 * p11 - p01 * p10
        u = np.hstack(
            [p11 / det * c0 - p01 / det * c1, p00 / det * c1 - p10 / det * c0]
        )
        # ZᵀV⁻¹Z is part of U, as the intercept and time are model columns too.
        r = u[:, [0, q, 2 * q - 4]]
        c0_u, c1_u = c0 @ u.mT, c1 @ u.mT
        explained = (
            d00 * c0_u[:, :, :q]
            + d01 * (c0_u[:, :, q:] + c1_u[:, :, :q])
            + d11 * c1_u[:, :, q:]
        )
        weighted = [
            (u * weight) @ u.mT for weight in (1, r[:, :1], r[:, 1:2], r[:, 2:])
        ]
        parts = (
            np.log(det).sum(axis=-1),
            r.sum(axis=-1),
            r @ r.mT,
            gram,
            gram - explained,
            *weighted,
        )
        return np.hstack([part.reshape(len(params), -1) for part in parts])

    def _unpack(self, sums):
        q = self.n_columns
        log_det, r, rr, grams, uu = np.split(
            sums, np.cumsum([1, 3, 9, 2 * q * q]), axis=1
        )
        gram, products = grams.reshape(-1, 2, q, q).swapaxes(0, 1)
        uu = uu.reshape(-1, 4, 2, q, 2, q).swapaxes(3, 4).reshape(-1, 16, q * q)
        return log_det[:, 0], r, rr, gram, products, uu, gram[:, 0, 0] - (q - 1)

    def assess(self, sums, params):
        q = self.n_columns
        log_det, r, rr, gram, products, uu, residual_df = self._unpack(sums)
        first_derivatives = -(_BASIS.reshape(3, 4) @ uu[:, :4]).reshape(-1, 3, q, q)
        second_derivatives = (_SANDWICH @ uu[:, 4:]).reshape(-1, 3, 3, q, q)
        fit = least_squares.solve(products)
        gradient, hessian, _ = least_squares.deviance_derivatives(
            fit, first_derivatives, second_derivatives, residual_df
        )
        gradient += r @ _TRACE_2
        hessian -= (rr @ _TRACE_4.reshape(9, 9)).reshape(-1, 3, 3)
        jacobian = np.einsum("aij,sj->sai", _CHOLESKY, params)
        return (
            least_squares.reml_deviance(products, residual_df) + log_det,
            np.einsum("sa,sai->si", gradient, jacobian),
            jacobian.mT @ hessian @ jacobian
            + np.einsum("sa,aij->sij", gradient, _CHOLESKY),
            ~least_squares.find_independent_columns(gram).all(axis=1)
            | (fit.rss < least_squares.COLLINEARITY_TOLERANCE * gram[:, -1, -1]),
        )

    def effect(self, sums, params):
        *_, products, _, residual_df = self._unpack(sums)
        fit = least_squares.solve(products)
        return fit.coefficients[:, -1], fit.standard_errors(residual_df)[:, -1]


def random_slope_scan(
    visits: DataFrame,
    trait: Trait,
    time_column: str,
    matrix: GenotypeMatrix,
    min_subjects: int = 20,
    rows_per_piece: int = newton.ROWS_PER_CHUNK,
) -> DataFrame:
    """Test the dosage-by-time interaction for each SNP with at least ``min_subjects`` observed at 3+ distinct times."""
    time_adjusted_trait = trait.adjusted_for(time_column)
    subjects = compute_subject_moments(
        visits,
        time_adjusted_trait,
        f"count(DISTINCT {identifier(time_column)}) >= 3 AS followed",
    )
    return newton.fit_each_snp(
        matrix.with_subjects(subjects.as_lookup()),
        [name for name in subjects.frame.columns if name not in ("PTID", "followed")],
        RandomSlopeLikelihood(len(time_adjusted_trait.columns)),
        {"followed": min_subjects},
        rows_per_piece,
    ).drop("n_followed")
