"""Brute-force reference models that work on individual observations and share no code with the library."""

import math
from itertools import product

import numpy as np
import pandas as pd


class DenseMixedModel:
    """A linear mixed model that builds and inverts each subject's full covariance matrix."""

    def __init__(
        self,
        rows: pd.DataFrame,
        fixed: list[str],
        random: list[str] = (),
        outcome: str = "MMSE",
    ):
        self.table = np.column_stack(
            [np.ones(len(rows)), rows[[*fixed, outcome]].to_numpy(float)]
        )
        random_design = np.column_stack(
            [np.ones(len(rows)), rows[list(random)].to_numpy(float)]
        )
        subject_rows = list(rows.groupby("PTID").indices.values())
        self.sizes = [len(group) for group in subject_rows]
        rows_by_size = (
            np.array([group for group in subject_rows if len(group) == size])
            for size in set(self.sizes)
        )
        self.groups = [
            (self.table[index], random_design[index]) for index in rows_by_size
        ]
        self.n_terms = len(fixed) + 1
        self.residual_df = len(rows) - self.n_terms

    def status(self) -> str:
        if not self.sizes:
            return "no_data"
        if len(self.sizes) <= self.n_terms or max(self.sizes) < 2:
            return "too_few"
        return (
            "ok"
            if np.linalg.matrix_rank(self.table[:, :-1]) == self.n_terms
            else "rank_deficient"
        )

    def solve(self, relative_cov: np.ndarray):
        """Return the coefficients, their unscaled covariance, the RSS and the sum of the two log determinants."""
        products, log_det = 0, 0
        for table, random_design in self.groups:
            covariance = random_design @ np.atleast_2d(
                relative_cov
            ) @ random_design.mT + np.eye(table.shape[1])
            products = products + (table.mT @ np.linalg.solve(covariance, table)).sum(
                axis=0
            )
            log_det += np.linalg.slogdet(covariance)[1].sum()
        inverse = np.linalg.inv(products[:-1, :-1])
        beta = inverse @ products[:-1, -1]
        return (
            beta,
            inverse,
            products[-1, -1] - beta @ products[:-1, -1],
            log_det - np.linalg.slogdet(inverse)[1],
        )

    def deviance(self, relative_cov) -> float:
        _, _, rss, log_dets = self.solve(relative_cov)
        return self.residual_df * math.log(rss) + log_dets

    def effects(self, relative_cov) -> tuple[np.ndarray, np.ndarray, float]:
        """Return the coefficients, their standard errors and the residual variance."""
        beta, inverse, rss, _ = self.solve(relative_cov)
        return (
            beta,
            np.sqrt(np.diag(inverse) * rss / self.residual_df),
            rss / self.residual_df,
        )

    def best_ratio(self) -> float:
        grid = np.concatenate([[0], np.geomspace(1e-3, 1e4, 36)])
        best_index = int(np.argmin([self.deviance(ratio) for ratio in grid]))
        low = grid[max(best_index - 1, 0)]
        high = grid[min(best_index + 1, len(grid) - 1)]
        for _ in range(30):
            middle = (low + high) / 2
            step = 1e-3 * middle + 1e-5
            low, high = (
                (middle, high)
                if self.deviance(middle + step) < self.deviance(middle - step)
                else (low, middle)
            )
        return low

    def satterthwaite(self, ratio: float) -> np.ndarray:
        """Estimate degrees of freedom using finite differences in the subject and residual variances."""
        if ratio == 0:
            return np.full(self.n_terms, float(self.residual_df))

        def evaluate(variances):
            _, inverse, rss, log_dets = self.solve(variances[0] / variances[1])
            deviance = (
                self.residual_df * math.log(variances[1])
                + rss / variances[1]
                + log_dets
            )
            return np.append(np.diag(inverse) * variances[1], deviance)

        x0 = np.array([ratio, 1]) * self.effects(ratio)[2]
        steps = np.diag(2e-3 * (x0 + 0.05 * x0[1]))
        gradient = np.array(
            [(evaluate(x0 + h) - evaluate(x0 - h))[:-1] / 2 for h in steps]
        )
        signs = list(product((1, -1), repeat=2))
        hessian = [
            [
                sum(a * b * evaluate(x0 + a * h + b * k)[-1] for a, b in signs) / 4
                for h in steps
            ]
            for k in steps
        ]
        return evaluate(x0)[:-1] ** 2 / (
            gradient * np.linalg.solve(hessian, gradient)
        ).sum(axis=0)

    def tests(self) -> pd.DataFrame:
        """Fit the random-intercept model and return one row of test statistics per term."""
        ratio = self.best_ratio()
        beta, std, variance = self.effects(ratio)
        df = self.satterthwaite(ratio)
        columns = dict(
            Estimate=beta,
            std=std,
            df=df,
            t_value=beta / std,
            p_value=list(map(student_p, beta / std, df)),
        )
        return pd.DataFrame(columns).assign(
            subject_variance=ratio * variance, residual_variance=variance
        )

    def best_covariance(self) -> np.ndarray:
        """Estimate the relative covariance of a random intercept and slope using multi-start Nelder-Mead."""

        def covariance(x):
            factor = np.array([[x[0], 0], [x[1], x[2]]])
            return factor @ factor.T

        starts = [[1.2, 0.1, 0.4], [0.3, -0.5, 0.1], [0.3, 0.5, 1.0]]
        candidates = (
            covariance(nelder_mead(lambda x: self.deviance(covariance(x)), np.array(x)))
            for x in starts
        )
        return min(candidates, key=self.deviance)


def nelder_mead(objective, start: np.ndarray) -> np.ndarray:
    """Minimise ``objective`` using the Nelder-Mead simplex method."""

    def evaluate(point):
        return objective(point), tuple(point)

    simplex = sorted(map(evaluate, [start, *(start + 0.3 * np.eye(len(start)))]))
    for _ in range(600):
        points = np.array([point for _, point in simplex])
        if np.ptp(points, axis=0).max() < 1e-5:
            break
        centroid = points[:-1].mean(axis=0)
        trial = evaluate(2 * centroid - points[-1])
        if trial < simplex[0]:
            trial = min(trial, evaluate(3 * centroid - 2 * points[-1]))
        elif trial >= simplex[-2]:
            trial = evaluate((centroid + points[-1]) / 2)
        simplex = sorted(
            [*simplex[:-1], trial]
            if trial < simplex[-1]
            else map(evaluate, (points + points[0]) / 2)
        )
    return np.array(simplex[0][1])


_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(400)


def student_p(t: float, df: float) -> float:
    """Compute the two-sided Student's t p-value by integrating the density over the angle arctan(t / sqrt(df))."""
    start = math.atan(abs(t) / math.sqrt(df))
    half_width = (math.pi / 2 - start) / 2
    integral = (
        half_width * _WEIGHTS @ np.cos(start + half_width * (_NODES + 1)) ** (df - 1)
    )
    return (
        2
        * integral
        * math.exp(math.lgamma((df + 1) / 2) - math.lgamma(df / 2))
        / math.sqrt(math.pi)
    )


def scan(
    observations: pd.DataFrame, fixed: list[str], key: str = "SNP"
) -> pd.DataFrame:
    """Test the last fixed effect for each key whose model can be fitted."""
    models = {
        name: DenseMixedModel(rows, fixed) for name, rows in observations.groupby(key)
    }
    return pd.DataFrame(
        {
            name: model.tests().iloc[-1]
            for name, model in models.items()
            if model.status() == "ok"
        }
    ).T


def fit_logistic(design: np.ndarray, cases: np.ndarray) -> tuple[float, float] | None:
    """Fit by IRLS and return the last coefficient and its standard error, or None if there is no unique finite MLE."""
    if np.linalg.matrix_rank(design) < design.shape[1]:
        return None
    beta = np.zeros(design.shape[1])
    for _ in range(20):
        probability = 0.5 + np.tanh(design @ beta / 2) / 2
        covariance = np.linalg.inv(
            design.T @ (design * (probability * (1 - probability))[:, None])
        )
        step = covariance @ design.T @ (cases - probability)
        beta += step
    return (
        (beta[-1], math.sqrt(covariance[-1, -1])) if np.abs(step).max() < 1e-7 else None
    )


def greedy_cover(ordered_nodes: list[str], edges) -> dict[str, str]:
    """Assign each node, in order, to its first adjacent lead node, or make it a lead if there is none."""
    edge_set, cover = set(map(frozenset, edges)), {}
    for node in ordered_nodes:
        cover[node] = next(
            (
                lead
                for lead in cover
                if cover[lead] == lead and {lead, node} in edge_set
            ),
            node,
        )
    return cover


def principal_components(matrix: pd.DataFrame) -> tuple[pd.Series, np.ndarray]:
    """Return each subject's count of dosages used and top two PC scores from a (subject, SNP) matrix with NaNs."""
    valid = matrix.loc[
        :, (5 * matrix.count() >= 4 * len(matrix)) & (matrix.nunique() > 1)
    ]
    u, s, _ = np.linalg.svd(
        ((valid - valid.mean()) / valid.std(ddof=0)).fillna(0), full_matrices=False
    )
    return valid.count(axis=1), u[:, :2] * s[:2]


def duplicate_pairs(calls: pd.DataFrame) -> set[tuple]:
    """Return (a, b, n_snps, n_equal) for each pair of rows with at least 100 shared calls and 95% concordance."""
    is_called = calls.notna().to_numpy("float32")
    n_shared = is_called @ is_called.T
    n_equal = sum(
        mask @ mask.T
        for mask in ((calls == dosage).to_numpy("float32") for dosage in range(3))
    )
    pairs = np.argwhere(np.triu((n_shared >= 100) & (20 * n_equal >= 19 * n_shared), 1))
    return {
        (calls.index[i], calls.index[j], int(n_shared[i, j]), int(n_equal[i, j]))
        for i, j in pairs
    }
