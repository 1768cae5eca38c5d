"""Impute missing dosages from correlated SNPs.

Correlations are estimated across all subject blocks for every pair of SNPs observed in the same subject, regardless
of column position. Each missing dosage is imputed with the best linear prediction from whichever of its most
correlated SNPs are observed for that subject, so no SNP position map or haplotype reference panel is needed.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame

from locusloom.functions.batches import Columns
from locusloom.functions.sql import exprs
from locusloom.operators.blocks import (
    Block,
    Blocks,
    GenotypeMatrix,
    SnpDetails,
    chunk_indices,
)
from locusloom.runtime import checkpoint, salted_join

# Maps subjects and SNPs to a boolean mask of the cells to hold out from the model.
Holdout = Callable[[np.ndarray, np.ndarray], np.ndarray]

N_PREDICTORS = 6

# Retain extra candidates per SNP so that the correlations among its predictors are also available.
_N_CANDIDATE_PREDICTORS = 24
_TARGET_BATCH_SIZE = 256

# A correlation must be this many standard errors from 0 to count as significant.
_MIN_EVIDENCE = 3.5
_RIDGE = 0.1

_SUM_COLUMNS = ("n", "x", "y", "xx", "yy", "xy")


def same_last_character(subjects: np.ndarray, snps: np.ndarray) -> np.ndarray:
    """Return a deterministic holdout mask of about 10% of cells, where the subject and SNP share a last character."""
    return np.equal.outer(
        *([ord(name[-1]) for name in names] for names in (subjects, snps))
    )


def _mask_holdout(
    block: Block, columns: np.ndarray, holdout: Holdout | None
) -> np.ndarray:
    mask = holdout(block.subjects, block.snps[columns]) if holdout else False
    return np.where(mask, np.nan, block.dense(columns))


def _compute_pair_sums(
    block: Block, snps: SnpDetails, window: int | None, holdout: Holdout | None
) -> Iterator[Columns]:
    """Yield a block's partial correlation sums for each SNP pair, optionally only within ``window`` columns.

    If the block holds all ``n`` dosages of either SNP, the sums are final and the pair is emitted only if significant.
    """
    column_order = np.argsort(snps["column"])
    chunks = []
    for chunk in (
        column_order[chunk]
        for chunk in chunk_indices(len(column_order), _TARGET_BATCH_SIZE)
    ):
        observed = _mask_holdout(block, snps["column"][chunk], holdout)
        rows = np.flatnonzero((observed >= 0).any(axis=1))
        chunks.append(
            (
                snps["column"][chunk],
                rows,
                observed[rows],
                (observed >= 0).sum(axis=0) == snps["n"][chunk],
            )
        )
    for chunk_a, chunk_b in combinations_with_replacement(chunks, 2):
        (left_cols, left_rows, left, left_is_final), (
            right_cols,
            right_rows,
            right,
            right_is_final,
        ) = (chunk_a, chunk_b)
        _, left_idx, right_idx = np.intersect1d(
            left_rows, right_rows, assume_unique=True, return_indices=True
        )
        max_distance = len(block.snps) if window is None else window
        if not len(left_idx) or right_cols[0] - left_cols[-1] > max_distance:
            continue
        (has_x, x), (has_y, y) = (
            (1.0 - np.isnan(v), np.nan_to_num(v))
            for v in (left[left_idx].T, right[right_idx])
        )
        sums = np.array(
            [
                has_x @ has_y,
                x @ has_y,
                has_x @ y,
                (x * x) @ has_y,
                has_x @ (y * y),
                x @ y,
            ]
        )
        n, x, y, xx, yy, xy = sums
        # Use a slightly looser threshold than the post-aggregation filter so rounding error cannot drop a pair here.
        is_significant = n * (n * xy - x * y) ** 2 > 0.99 * _MIN_EVIDENCE**2 * (
            n * xx - x * x
        ) * (n * yy - y * y)
        distances = right_cols - left_cols[:, None]
        is_final = left_is_final[:, None] | right_is_final
        i, j = np.nonzero(
            (n > 0)
            & (distances > 0)
            & (distances <= max_distance)
            & (is_significant | ~is_final)
        )
        a = block.snps[left_cols[i]]
        b = block.snps[right_cols[j]]
        pair_sums = sums[:, i, j]
        is_ordered = a < b
        pair_sums = np.where(is_ordered, pair_sums, pair_sums[[0, 2, 1, 4, 3, 5]])
        yield dict(
            zip(_SUM_COLUMNS, pair_sums),
            a=np.where(is_ordered, a, b),
            b=np.where(is_ordered, b, a),
        )


def _find_correlated_snps(
    blocks: Blocks, totals: DataFrame, window: int | None, holdout: Holdout | None
) -> DataFrame:
    """Return each SNP's candidate predictors (``partners``) and their ``correlations``, most significant first."""
    schema = ", ".join(
        ["a string", "b string", *(f"{name} double" for name in _SUM_COLUMNS)]
    )
    has_variance = "n * xx - x * x > 1e-9 AND n * yy - y * y > 1e-9"
    correlation = f"if({has_variance}, round((n * xy - x * y) / sqrt((n * xx - x * x) * (n * yy - y * y)), 9), 0)"
    # Skip SNPs with too few dosages for even a perfect correlation to be significant.
    counts = salted_join(
        blocks.snps(),
        totals.where(f"n > {_MIN_EVIDENCE**2}").select("SNP", "n"),
        ["SNP"],
    )
    return (
        blocks.map_with_details(
            counts, partial(_compute_pair_sums, window=window, holdout=holdout), schema
        )
        .groupBy("a", "b")
        .agg(*exprs(*(f"sum({name}) AS {name}" for name in _SUM_COLUMNS)))
        .selectExpr("a", "b", "n", f"{correlation} AS r")
        .where(f"abs(r) * sqrt(n) > {_MIN_EVIDENCE}")
        .selectExpr("n", "r", "stack(2, a, b, b, a) AS (SNP, partner)")
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY SNP ORDER BY r * r * n DESC, partner) AS place",
        )
        .where(f"place <= {_N_CANDIDATE_PREDICTORS}")
        .groupBy("SNP")
        .agg(*exprs("sort_array(collect_list(struct(place, partner, r))) AS best"))
        .selectExpr("SNP", "best.partner AS partners", "best.r AS correlations")
    )


def _predict_standardized_dosages(
    values: np.ndarray, corr_matrix: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Predict the missing cells at (``rows``, ``columns``) of a standardised subject-by-SNP matrix."""
    abs_corr = np.abs(corr_matrix) - np.eye(len(corr_matrix))
    predictors = np.argsort(-abs_corr, axis=1, kind="stable")[:, :N_PREDICTORS]
    # Pairwise correlations over different subjects may not be positive semidefinite, so clip negative eigenvalues.
    eigvals, eigvecs = np.linalg.eigh(
        corr_matrix[predictors[:, :, None], predictors[:, None, :]]
    )
    psd_corr = eigvecs * np.maximum(eigvals, 0)[:, None, :] @ eigvecs.mT
    predictor_cols = predictors[columns]
    predictor_values = values[rows[:, None], predictor_cols]
    usable = (abs_corr[columns[:, None], predictor_cols] > 0) & ~np.isnan(
        predictor_values
    )
    gram = psd_corr[columns] * usable[:, :, None] * usable[
        :, None, :
    ] + _RIDGE * np.eye(predictor_cols.shape[1])
    weights = np.linalg.solve(
        gram, (corr_matrix[columns[:, None], predictor_cols] * usable)[:, :, None]
    )[:, :, 0]
    return np.nansum(weights * predictor_values, axis=1)


def _impute_block(
    block: Block, snps: SnpDetails, holdout: Holdout | None
) -> Iterator[Columns]:
    snp_to_id = {name: i for i, name in enumerate(snps["SNP"])}
    column_order = np.argsort(snps["column"])
    snp_ids = np.repeat(np.arange(len(snp_to_id)), list(map(len, snps["partners"])))
    partner_ids = np.array(
        [snp_to_id.get(name, -1) for name in np.concatenate(snps["partners"])], int
    )
    correlations = np.concatenate(snps["correlations"])
    for targets in (
        column_order[chunk]
        for chunk in chunk_indices(len(column_order), _TARGET_BATCH_SIZE)
    ):
        batch_ids = column_order[
            np.isin(
                column_order, np.append(targets, partner_ids[np.isin(snp_ids, targets)])
            )
        ]
        local_idx = np.full(len(snp_to_id) + 1, -1)
        local_idx[batch_ids] = np.arange(len(batch_ids))
        in_batch = (local_idx[snp_ids] >= 0) & (local_idx[partner_ids] >= 0)
        corr_matrix = np.eye(len(batch_ids))
        corr_matrix[local_idx[snp_ids[in_batch]], local_idx[partner_ids[in_batch]]] = (
            correlations[in_batch]
        )
        corr_matrix[local_idx[partner_ids[in_batch]], local_idx[snp_ids[in_batch]]] = (
            correlations[in_batch]
        )
        values = (
            _mask_holdout(block, snps["column"][batch_ids], holdout)
            - snps["mean"][batch_ids]
        ) / snps["sd"][batch_ids]
        raw_dosages = block.dense(snps["column"][targets], absent=-1.0)
        rows, cols = np.nonzero(
            np.isnan(values[:, local_idx[targets]]) & (raw_dosages != -1)
        )
        z_scores = _predict_standardized_dosages(
            values, corr_matrix, rows, local_idx[targets[cols]]
        )
        yield {
            "PTID": block.subjects[rows],
            "SNP": snps["SNP"][targets[cols]],
            "hidden_dosage": raw_dosages[rows, cols],
            "imputed": np.clip(
                snps["mean"][targets[cols]] + snps["sd"][targets[cols]] * z_scores, 0, 2
            ),
        }


def impute(
    matrix: GenotypeMatrix, holdout: Holdout | None = None, window: int | None = None
) -> DataFrame:
    """Return (PTID, SNP, hidden_dosage, imputed) for each missing or held-out dosage whose SNP has an observed value.

    The predictor search covers all SNPs in a file, so its cost is quadratic in the number of columns. For very wide
    files in genome order, ``window`` limits the search to that many columns on each side.
    Held-out values are masked from the model and returned alongside its predictions for measuring accuracy.
    """

    def sum_observed(block: Block, columns: np.ndarray) -> list[np.ndarray]:
        observed = _mask_holdout(block, columns, holdout)
        return [
            (observed >= 0).sum(axis=0),
            np.nansum(observed, axis=0),
            np.nansum(observed**2, axis=0),
        ]

    blocks = matrix.in_blocks()
    totals = checkpoint(matrix.snp_sums(sum_observed, "n", "total", "squares"))
    models = (
        totals.where("n > 0")
        .join(_find_correlated_snps(blocks, totals, window, holdout), "SNP", "left")
        .selectExpr(
            "SNP",
            "round(total / n, 9) AS mean",
            "round(sqrt(abs(n * squares - total * total)) / n, 6) + 1e-6 AS sd",
            "nvl(partners, array()) AS partners",
            "nvl(correlations, array()) AS correlations",
        )
    )
    return blocks.map_with_details(
        salted_join(blocks.snps(), models, ["SNP"]),
        partial(_impute_block, holdout=holdout),
        "PTID string, SNP string, hidden_dosage double, imputed double",
    )
