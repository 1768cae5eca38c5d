"""Final stage of a random-intercept fit: compute batched REML estimates from statistics aggregated in Spark.

With λ the ratio of subject to residual variance, the generalised cross-products are

    M(λ) = W + Σₖ Bₖ · k / (1 + kλ)

where W holds the cross-products of within-subject deviations, and Bₖ those of the means of subjects with
k observations. Each fit therefore reduces to a one-dimensional optimisation over λ ≥ 0 (Bates et al. 2015).
"""

from typing import NamedTuple

import numpy as np

from locusloom.models import least_squares

# Variance ratios for the initial grid search. An optimum beyond the last value implies zero residual variance.
_GRID = np.concatenate([[0], 10.0 ** np.r_[-7:-3:1, -3:3:0.2, 3:8.1:0.5]])


class Strata(NamedTuple):
    """Sufficient statistics for a batch of models.

    Holds k and Bₖ per (model, stratum), and W per model. Column 0 is the intercept.
    """

    size: np.ndarray
    between: np.ndarray
    within: np.ndarray

    @property
    def n_subjects(self) -> np.ndarray:
        return self.between[:, :, 0, 0]

    @property
    def residual_df(self) -> np.ndarray:
        return (self.size * self.n_subjects).sum(axis=1) - (self.within.shape[-1] - 1)

    def take(self, models: np.ndarray) -> "Strata":
        return Strata(*(field[models] for field in self))

    def shifted(self, offsets: np.ndarray) -> "Strata":
        """Return the statistics after adding an offset to each non-intercept column."""
        transform = np.eye(len(offsets) + 1)
        transform[1:, 0] = offsets
        return self._replace(between=transform @ self.between @ transform.T)

    def weights(self, ratios: np.ndarray) -> np.ndarray:
        """Return the weights of the subject means, with shape (model, ratio, stratum)."""
        return self.size[:, None] / (1 + self.size[:, None] * ratios[:, :, None])

    def weighted(self, weights: np.ndarray) -> np.ndarray:
        flat = weights @ self.between.reshape(*self.size.shape, -1)
        return flat.reshape(*flat.shape[:2], *self.within.shape[1:])

    def products(self, ratios: np.ndarray) -> np.ndarray:
        return self.within[:, None] + self.weighted(self.weights(ratios))

    def deviance(self, ratios: np.ndarray) -> np.ndarray:
        log_det = (
            self.n_subjects[:, None] * np.log1p(self.size[:, None] * ratios[:, :, None])
        ).sum(axis=-1)
        value = (
            least_squares.reml_deviance(
                self.products(ratios), self.residual_df[:, None]
            )
            + log_det
        )
        return np.where(np.isfinite(value), value, np.inf)

    def fit_at(
        self, ratio: np.ndarray
    ) -> tuple[least_squares.Solution, np.ndarray, np.ndarray, np.ndarray]:
        """Solve each model at the given variance ratio.

        Returns the solution, the first and second derivatives of the deviance, and the derivative of each
        coefficient's log variance.
        """
        weights = self.weights(ratio[:, None])
        value, deriv1, deriv2 = self.weighted(
            np.hstack([weights, -(weights**2), 2 * weights**3])
        ).swapaxes(0, 1)
        solution = least_squares.solve(self.within + value)
        slope, curvature, log_var_grad = least_squares.deviance_derivatives(
            solution, deriv1[:, None], deriv2[:, None, None], self.residual_df
        )
        weight_sums = self.n_subjects * weights[:, 0]
        slope = slope[:, 0] + weight_sums.sum(axis=1)
        curvature = curvature[:, 0, 0] - (weight_sums * weights[:, 0]).sum(axis=1)
        return solution, slope, curvature, log_var_grad[:, 0]


def _optimize_ratios(strata: Strata) -> np.ndarray:
    """Return the variance ratio that minimises each model's deviance, or NaN if there is no optimum.

    Every local minimum on the grid is refined with bracketed Newton iterations.
    """
    grid_deviance = strata.deviance(_GRID[None])
    prev_deviance = np.pad(
        grid_deviance[:, :-2], ((0, 0), (1, 0)), constant_values=np.inf
    )
    model_idx, grid_idx = np.nonzero(
        (grid_deviance[:, :-1] < prev_deviance)
        & (grid_deviance[:, :-1] <= grid_deviance[:, 1:])
    )
    ratio = _GRID[grid_idx]
    low = _GRID[np.maximum(grid_idx - 1, 0)]
    high = _GRID[grid_idx + 1]
    best_ratio = np.full(len(grid_deviance), np.nan)
    if not len(model_idx):
        return best_ratio
    active = np.arange(len(model_idx))
    for _ in range(80):
        current = ratio[active]
        _, slope, curvature, _ = strata.take(model_idx[active]).fit_at(current)
        low[active], high[active] = np.where(slope < 0, current, low[active]), np.where(
            slope < 0, high[active], current
        )
        newton_ratio = current - slope / curvature
        in_bracket = (newton_ratio >= low[active]) & (newton_ratio <= high[active])
        ratio[active] = np.where(
            in_bracket, newton_ratio, (low[active] + high[active]) / 2
        )
        active = active[np.abs(ratio[active] - current) > 1e-9 * current]
        if not len(active):
            break
    refined_deviance = strata.take(model_idx).deviance(ratio[:, None])[:, 0]
    min_deviance = grid_deviance[:, -1] - 1e-5
    np.minimum.at(min_deviance, model_idx, refined_deviance)
    is_best = refined_deviance == min_deviance[model_idx]
    best_ratio[model_idx[is_best]] = ratio[is_best]
    return best_ratio


def fit(
    strata: Strata, fixed_ratio: float | None = None, centres: np.ndarray | None = None
) -> dict[str, np.ndarray]:
    """Fit a batch of models, estimating the variance ratio by REML unless ``fixed_ratio`` is given.

    If the variables were centred, pass their ``centres`` to restore the intercept to the original scale.

    Returns counts, ``status`` and variances per model, and (model, term) arrays of test results,
    which are NaN unless the status is ``ok``. Degrees of freedom use Satterthwaite's approximation with
    the observed information (Kuznetsova, Brockhoff and Christensen 2017).
    """
    n_models = len(strata.size)
    n_terms = strata.within.shape[-1] - 1
    n_subjects = strata.n_subjects.sum(axis=1)
    residual_df = strata.residual_df
    insufficient_data = (n_subjects <= n_terms) | (strata.size.max(axis=1) < 2)
    is_independent = least_squares.find_independent_columns(
        strata.products(np.zeros((1, 1)))[:, 0]
    )
    is_estimable = ~insufficient_data & is_independent.all(axis=1)
    ratio = np.full(n_models, np.nan)
    if is_estimable.any():
        ratio[is_estimable] = (
            _optimize_ratios(strata.take(is_estimable))
            if fixed_ratio is None
            else fixed_ratio
        )
    solution, _, curvature, log_var_grad = (
        strata if centres is None else strata.shifted(centres)
    ).fit_at(ratio)
    std_err = solution.standard_errors(residual_df)
    t_value = solution.coefficients / std_err
    is_estimated = (ratio > 0) & (fixed_ratio is None)
    dof = 1 / (
        1 / residual_df[:, None]
        + np.where(
            is_estimated[:, None], log_var_grad**2 / curvature[:, None], 0 * std_err
        )
    )
    failures = {
        "too_few": insufficient_data,
        "rank_deficient": ~is_independent[:, :-1].all(axis=1),
        "no_fit": np.isnan(ratio),
    }
    return {
        "n_observations": (residual_df + n_terms).astype(np.int64),
        "n_subjects": n_subjects.astype(np.int64),
        "status": np.select(list(failures.values()), list(failures), "ok"),
        "subject_variance": ratio * solution.rss / residual_df,
        "residual_variance": solution.rss / residual_df,
        "Estimate": solution.coefficients,
        "std": std_err,
        "df": dof,
        "t_value": t_value,
    }
