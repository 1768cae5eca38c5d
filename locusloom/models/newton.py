"""Per-SNP likelihood fits by Newton's method, for models that need a pass over the subjects at every iteration.

A SNP's subjects are split into chunks of bounded size. Single-chunk SNPs are fitted in batches within a task.
Larger SNPs are fitted across the cluster: at each iteration every chunk produces partial sums, Spark
aggregates them, and the step is computed from the totals. Both paths use the same arithmetic.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, posexplode

from locusloom.functions.batches import (
    Columns,
    as_matrix,
    map_batches,
    map_groups,
    iter_padded_groups,
)
from locusloom.functions.distributions import normal_p_value
from locusloom.functions.sql import exprs
from locusloom.operators import transpose
from locusloom.operators.blocks import GenotypeMatrix, chunk_indices
from locusloom.runtime import (
    checkpoint,
    broadcast_if_small,
    materialize_with_metrics,
    salted_join,
    stage,
)

ROWS_PER_CHUNK = 250_000

# Subjects and SNPs per chunk in a distributed fit. A chunk's SNPs share one copy of the subjects' features.
_PIECE_SUBJECTS, _PIECE_SNPS = 32_768, 64

# Iteration limit, far above what a fit normally needs. A SNP still running at the limit is reported with null results.
MAX_STEPS = 1000

# Rows per batch within a task: enough to amortize NumPy overhead, few enough to stay in cache.
_ROW_BATCH_SIZE = 16_384

_RESULT_SCHEMA = (
    "SNP string, Estimate double, std double, z_value double, p_value double"
)
_RUNNING, _CONVERGED, _FAILED = 0, 1, 2


class Likelihood(Protocol):
    """A model whose deviance is a function of sums over subjects. All arrays are batched, with one entry per fit."""

    # Initial parameter values. Every SNP is optimized from each, and the best optimum is kept.
    starts: np.ndarray
    # A fit has converged when a full step would lower the deviance by less than about this.
    tolerance: float

    def prepare(self, rows: np.ndarray) -> tuple[np.ndarray, ...]:
        """Build working arrays from (fit, subject, feature) rows, with the dosage last. All-zero rows are padding."""

    def sums(self, data: Sequence[np.ndarray], params: np.ndarray) -> np.ndarray:
        """Compute the sums over subjects at ``params``. They are additive across a SNP's chunks."""

    def assess(
        self, sums: np.ndarray, params: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the deviance, its gradient and Hessian, and a flag for fits found to have no optimum."""

    def effect(
        self, sums: np.ndarray, params: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the tested coefficient and its standard error."""


def newton_direction(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    """Return the Newton step, modified to descend along negative curvature so that it escapes saddle points."""
    is_finite = np.isfinite(hessian).all(axis=(1, 2), keepdims=True)
    hessian = np.where(is_finite, hessian, np.eye(gradient.shape[1]))
    scale = 1 / np.sqrt(np.maximum(np.abs(np.einsum("sjj->sj", hessian)), 1e-30))
    eigenvalues, eigenvectors = np.linalg.eigh(
        hessian * scale[:, :, None] * scale[:, None, :]
    )
    eigen_step = -np.einsum("sji,sj->si", eigenvectors, gradient * scale) / np.maximum(
        np.abs(eigenvalues), 1e-14
    )
    eigen_step = np.where(
        eigenvalues < -1e-3,
        np.copysign(np.maximum(np.abs(eigen_step), 0.1), eigen_step),
        eigen_step,
    )
    return scale * np.einsum("sij,sj->si", eigenvectors, eigen_step)


class _Searches(NamedTuple):
    """Optimizer state for a batch of fits: the next trial point, and the best point so far with its deviance."""

    status: np.ndarray
    deviance: np.ndarray
    trial: np.ndarray
    best: np.ndarray

    @classmethod
    def begin(cls, start: np.ndarray, n: int) -> "_Searches":
        points = np.tile(start, (n, 1))
        return cls(np.full(n, _RUNNING), np.full(n, 1e300), points, points)

    @classmethod
    def unpack(cls, rows: np.ndarray) -> "_Searches":
        return cls(rows[:, 0], rows[:, 1], *np.hsplit(rows[:, 2:], 2))

    def pack(self) -> np.ndarray:
        return np.column_stack(self)

    def step(self, model: Likelihood, sums: np.ndarray) -> "_Searches":
        """Take a Newton step if the trial point did not raise the deviance; otherwise backtrack by step halving."""
        deviance, gradient, hessian, no_optimum = model.assess(sums, self.trial)
        direction = np.nan_to_num(newton_direction(gradient, hessian))
        accepted = np.isfinite(deviance) & (
            deviance <= self.deviance + 1e-11 * np.abs(self.deviance)
        )
        converged = accepted & (
            np.abs(np.vecdot(gradient, direction)) < model.tolerance
        )
        # Cap the step size so that, far from the optimum, it can at most roughly double the parameters.
        relative_step = np.linalg.norm(direction, axis=1) / (
            1 + np.linalg.norm(self.trial, axis=1)
        )
        next_trial = self.trial + direction / np.maximum(relative_step, 1)[:, None]
        return _Searches(
            status=np.select([no_optimum, converged], [_FAILED, _CONVERGED], _RUNNING),
            deviance=np.where(accepted, deviance, self.deviance),
            trial=np.where(accepted[:, None], next_trial, (self.trial + self.best) / 2),
            best=np.where(accepted[:, None], self.trial, self.best),
        )


def _wald_tests(estimate: np.ndarray, std: np.ndarray) -> dict[str, np.ndarray]:
    return {
        "Estimate": estimate,
        "std": std,
        "z_value": estimate / std,
        "p_value": normal_p_value(estimate / std),
    }


def _minimize_deviance(
    model: Likelihood, data: Sequence[np.ndarray], start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (deviance, estimate, std) per fit, NaN unless it converged, and a mask of the fits still running."""
    results, active_ids = np.full((len(data[0]), 3), np.nan), np.arange(len(data[0]))
    state = _Searches.begin(start, len(active_ids))
    for _ in range(MAX_STEPS):
        if not len(active_ids):
            break
        active_data = (
            data
            if len(active_ids) == len(results)
            else [array[active_ids] for array in data]
        )
        sums = model.sums(active_data, state.trial)
        state = state.step(model, sums)
        converged = state.status == _CONVERGED
        running = state.status == _RUNNING
        if converged.any():
            estimate, std = model.effect(sums[converged], state.best[converged])
            results[active_ids[converged]] = np.column_stack(
                [state.deviance[converged], estimate, std]
            )
        active_ids, state = active_ids[running], _Searches.unpack(state.pack()[running])
    return results, np.isin(np.arange(len(results)), active_ids)


def _fit_in_task(
    slices: pa.Table, model: Likelihood, n_features: int
) -> Iterator[Columns]:
    snps, rows, lengths = transpose.gather(slices, n_features)
    for snp_indices, padded_rows in iter_padded_groups(rows, lengths, _ROW_BATCH_SIZE):
        with np.errstate(all="ignore"):
            data = model.prepare(padded_rows)
            results, running = map(
                np.array,
                zip(
                    *(_minimize_deviance(model, data, start) for start in model.starts)
                ),
            )
        best = results[
            np.nan_to_num(results[:, :, 0], nan=np.inf).argmin(axis=0),
            np.arange(len(snp_indices)),
        ]
        should_report = np.isfinite(best[:, 0]) | running.any(axis=0)
        yield _wald_tests(best[should_report, 1], best[should_report, 2]) | {
            "SNP": snps[snp_indices[should_report]]
        }


def _fit_across_tasks(
    slices: DataFrame, model: Likelihood, n_features: int
) -> DataFrame:
    def serialize_chunk(chunk: pa.Table) -> Iterator[Columns]:
        snps, features, dosages = transpose.gather_piece(chunk, n_features)
        arrays = {"features": [features.tobytes()], "dosages": [dosages.T.tobytes()]}
        yield arrays | {"task": [chunk["task"][0]], "snps": [snps]}

    def compute_partial_sums(batch: pa.RecordBatch) -> Iterator[Columns]:
        for i in range(len(batch)):
            features = np.frombuffer(batch["features"][i].as_buffer()).reshape(
                -1, n_features
            )
            dosages = np.frombuffer(batch["dosages"][i].as_buffer()).reshape(
                -1, len(features)
            )
            pending_fits = pa.RecordBatch.from_struct_array(batch["due"][i].values)
            for snp_index in np.unique(pending_fits["column"]):
                snp_fits, genotyped = pending_fits.filter(
                    pending_fits["column"].to_numpy() == snp_index
                ), np.flatnonzero(dosages[snp_index] >= 0)
                trials, partial_sums = (
                    _Searches.unpack(as_matrix(snp_fits["search"])).trial,
                    [],
                )
                for rows in (
                    genotyped[indices]
                    for indices in chunk_indices(len(genotyped), _ROW_BATCH_SIZE // 4)
                ):
                    with np.errstate(all="ignore"):
                        data = model.prepare(
                            np.column_stack([features[rows], dosages[snp_index, rows]])[
                                None
                            ]
                        )
                        partial_sums.append(
                            [model.sums(data, trial[None])[0] for trial in trials]
                        )
                if partial_sums:
                    yield {
                        "SNP": snp_fits["SNP"],
                        "start": snp_fits["start"],
                        "sums": list(np.sum(partial_sums, axis=0)),
                    }

    def apply_newton_step(batch: pa.RecordBatch) -> Iterator[Columns]:
        sums = as_matrix(batch["sums"])
        with np.errstate(all="ignore"):
            state = _Searches.unpack(as_matrix(batch["search"])).step(model, sums)
            tests = _wald_tests(
                *np.where(
                    state.status == _CONVERGED, model.effect(sums, state.best), np.nan
                )
            )
        yield tests | {
            "SNP": batch["SNP"],
            "start": batch["start"],
            "search": list(state.pack()),
        }

    chunks = stage(
        map_groups(
            slices,
            ["task"],
            serialize_chunk,
            "task long, snps array<string>, features binary, dosages binary",
        )
    )
    chunk_snps = checkpoint(
        chunks.selectExpr("task", "posexplode(snps) AS (column, SNP)")
    )
    initial_states = F.array(
        *(lit(_Searches.begin(start, 1).pack()[0].tolist()) for start in model.starts)
    )
    unfinished = (
        chunk_snps.select("SNP")
        .distinct()
        .select("SNP", posexplode(initial_states).alias("start", "search"))
    )
    results, fit_keys = [], ["SNP", "start"]
    for _ in range(MAX_STEPS):
        running = materialize_with_metrics(unfinished.select(*fit_keys, "search"))
        pending_agg = exprs("collect_list(struct(SNP, column, start, search)) AS due")
        trials = chunks.join(
            broadcast_if_small(
                salted_join(chunk_snps, running, ["SNP"])
                .groupBy("task")
                .agg(*pending_agg)
            ),
            "task",
        )
        totals = (
            map_batches(
                trials,
                compute_partial_sums,
                "SNP string, start int, sums array<double>",
            )
            .selectExpr(*fit_keys, "posexplode(sums) AS (i, part)")
            .groupBy(*fit_keys, "i")
            .agg(*exprs("sum(coalesce(part, double('nan'))) AS total"))
            .groupBy(fit_keys)
            .agg(*exprs("sort_array(collect_list(struct(i, total))).total AS sums"))
            .join(running.as_lookup(), fit_keys)
        )
        updated = materialize_with_metrics(
            map_batches(
                totals,
                apply_newton_step,
                f"{_RESULT_SCHEMA}, start int, search array<double>",
            ),
            f"count_if(search[0] = {_RUNNING}) AS n_running",
        )
        results.append(updated.frame.where(f"search[0] = {_CONVERGED}"))
        unfinished = updated.frame.where(f"search[0] = {_RUNNING}")
        if not updated.figures["n_running"]:
            break
    best_fit_sql = "min_by(struct(Estimate, std, z_value, p_value), struct(Estimate IS NULL, search[1], start)) AS best"
    return (
        reduce(DataFrame.union, results, unfinished)
        .groupBy("SNP")
        .agg(*exprs(best_fit_sql))
        .select("SNP", "best.*")
    )


def fit_each_snp(
    matrix: GenotypeMatrix,
    features: Sequence[str],
    model: Likelihood,
    min_counts: Mapping[str, int],
    rows_per_piece: int = ROWS_PER_CHUNK,
) -> DataFrame:
    """Fit ``model`` for each SNP, using the ``features`` columns of the matrix rows followed by the dosage.

    ``min_counts`` maps boolean columns to the minimum number of flagged subjects a SNP needs to be fitted.
    Returns, for each SNP with an optimum, the subject counts as ``n_<column>`` and the Wald test at the best optimum.
    """
    is_eligible = " AND ".join(
        f"n_{column} >= {min_count}" for column, min_count in min_counts.items()
    )
    snps = materialize_with_metrics(
        transpose.count_subjects(matrix, list(min_counts)).where(is_eligible),
        "coalesce(max(n), 0) AS largest",
    )
    chunk_shape = min(rows_per_piece, _PIECE_SUBJECTS), _PIECE_SNPS
    slices = transpose.slices_by_snp(
        matrix, snps.frame, features, rows_per_piece, rows_per_piece, chunk_shape
    )
    fit_locally = partial(_fit_in_task, model=model, n_features=len(features))
    fits = map_groups(slices.where("whole"), ["task"], fit_locally, _RESULT_SCHEMA)
    if snps.figures["largest"] > rows_per_piece:
        fits = fits.union(
            _fit_across_tasks(slices.where("NOT whole"), model, len(features))
        )
    return snps.as_lookup().drop("n").join(fits, "SNP")
