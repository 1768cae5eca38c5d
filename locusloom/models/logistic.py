"""Case-control association scan with one logistic regression per SNP."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from locusloom.functions.sql import identifier
from locusloom.models import least_squares, newton
from locusloom.models.moments import measure_and_centre
from locusloom.operators.blocks import GenotypeMatrix


class LogisticLikelihood:
    """Logistic likelihood for the ``newton`` solver, evaluated on rows of (is_case, 1, covariates..., dosage)."""

    tolerance = 1e-14

    def __init__(self, n_terms: int):
        self.starts = np.zeros((1, n_terms))

    def prepare(self, rows):
        design = np.ascontiguousarray(rows[:, :, 1:].mT)
        return rows[:, :, 0], design, design @ design.mT

    def sums(self, data, params):
        cases, design, gram = data
        log_odds = (params[:, None, :] @ design)[:, 0]
        exp_neg_abs = np.exp(-np.abs(log_odds))
        probability = np.where(log_odds > 0, 1, exp_neg_abs) / (1 + exp_neg_abs)
        loss = design[:, 0] * (
            np.log1p(exp_neg_abs) + np.maximum(log_odds, 0) - cases * log_odds
        )
        gradient = design @ (probability - cases)[:, :, None]
        information = (
            design * (exp_neg_abs / (1 + exp_neg_abs) ** 2)[:, None]
        ) @ design.mT
        return np.hstack(
            [
                part.reshape(len(params), -1)
                for part in (loss.sum(axis=1), gradient, information, gram)
            ]
        )

    def _unpack(self, sums):
        n_terms = self.starts.shape[1]
        information, gram = (
            sums[:, 1 + n_terms :].reshape(-1, 2, n_terms, n_terms).swapaxes(0, 1)
        )
        return sums[:, 0], sums[:, 1 : 1 + n_terms], information, gram

    def assess(self, sums, params):
        loss, gradient, information, gram = self._unpack(sums)
        direction = newton.newton_direction(gradient, information)
        # Detect separation: the likelihood has plateaued, but each step still changes some log odds by about 1.
        sq_decrement = -np.einsum("si,si->s", gradient, direction)
        is_separated = (sq_decrement < 1e-7) & (
            np.einsum("si,sij,sj->s", direction, gram, direction) > 0.25
        )
        is_collinear = ~least_squares.find_independent_columns(gram).all(axis=1)
        return 2 * loss, 2 * gradient, 2 * information, is_separated | is_collinear

    def effect(self, sums, params):
        return (
            params[:, -1],
            least_squares.compute_pivots(self._unpack(sums)[2])[:, -1] ** -0.5,
        )


def logistic_scan(
    subjects: DataFrame,
    covariates: Sequence[str],
    matrix: GenotypeMatrix,
    min_per_group: int = 10,
    rows_per_piece: int = newton.ROWS_PER_CHUNK,
) -> DataFrame:
    """Test each SNP's log odds ratio, given one row of (PTID, is_case, covariates...) per subject.

    SNPs are omitted if they have too few cases or controls, or no unique finite maximum likelihood estimate.
    """
    covar_cols = [f"covariate_{i}" for i in range(len(covariates))]
    design = subjects.selectExpr(
        "PTID", "is_case", "NOT is_case", "1D", *map(identifier, covariates)
    )
    centred = measure_and_centre(
        design.toDF("PTID", "cases", "controls", "intercept", *covar_cols), covar_cols
    )
    return newton.fit_each_snp(
        matrix.with_subjects(centred.as_lookup()),
        ["cases", "intercept", *covar_cols],
        LogisticLikelihood(len(covariates) + 2),
        {"cases": min_per_group, "controls": min_per_group},
        rows_per_piece,
    )
