"""Estimate a scan-wide significance threshold by permutation testing.

Each permutation reassigns subjects' entire visit histories to other subjects' genotypes, which preserves linkage
and missingness. It is then scanned as in ``fixed_variance_scan``, on the clean dosages: every SNP gets its own
generalised least-squares fit of all terms, at the base model's variance ratio.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from locusloom.functions.batches import (
    Columns,
    map_batches,
    map_groups,
    triangles_to_symmetric,
)
from locusloom.functions.distributions import student_t_p_value
from locusloom.functions.sql import exprs
from locusloom.models import least_squares, mixed_model
from locusloom.models.tiles import SnpTiles, Tile, read_tiles
from locusloom.operators.blocks import GenotypeMatrix, chunk_indices
from locusloom.operators.cohort import Trait
from locusloom.runtime import Measured

# Per-task batch sizes, in (subject, permutation) pairs, for index lookups and for matrix multiplication.
_PERMUTED_INDEX_BATCH_SIZE = 1 << 25
_RECORD_BATCH_SIZE = 1 << 15

# Models solved per batch; few enough to stay in cache.
_TEST_BATCH_SIZE = 2048


def permute_subjects(n_subjects: int, permutation: int, seed: int = 0) -> np.ndarray:
    """Return, for each subject in PTID order, the index of the subject whose visits are paired with their genotypes."""
    return np.random.default_rng([seed, permutation]).permutation(n_subjects)


def _compute_subject_cross_products(
    moments: np.ndarray, n_variables: int, ratio: float
) -> np.ndarray:
    """Return each subject's GLS cross-products (upper triangle; intercept, covariates, outcome) and visit count."""
    n_visits, means, within = np.split(moments, [1, 1 + n_variables], axis=1)
    means, (i, j) = np.column_stack([np.ones(len(means)), means]), np.triu_indices(
        1 + n_variables
    )
    subject_stats = np.empty((len(means), len(i) + 1))
    weights = n_visits[:, 0] / (1 + n_visits[:, 0] * ratio)
    for column, (a, b) in enumerate(zip(i, j)):
        subject_stats[:, column] = weights * means[:, a] * means[:, b]
    subject_stats[:, 1 + n_variables : -1] += within
    subject_stats[:, -1:] = n_visits
    return subject_stats


def _with_permuted_indices(
    tiles: list[Tile], n_subjects: int, n_permutations: int, seed: int
) -> Iterator[tuple[Tile, np.ndarray]]:
    """Yield each tile with its (subject, permutation) indices. Permutations are generated once per batch of tiles."""
    sizes = np.array([len(tile.places) for tile in tiles], int)
    batch_ids = np.cumsum(sizes) * n_permutations // _PERMUTED_INDEX_BATCH_SIZE
    for tile_indices in (
        np.flatnonzero(batch_ids == batch_id) for batch_id in np.unique(batch_ids)
    ):
        subject_indices = np.concatenate([tiles[i].places for i in tile_indices])
        permuted_indices = np.empty((n_permutations, len(subject_indices)), np.int32)
        for permutation in range(n_permutations):
            permuted_indices[permutation] = permute_subjects(
                n_subjects, permutation, seed
            )[subject_indices]
        yield from zip(
            (tiles[i] for i in tile_indices),
            np.split(permuted_indices.T, np.cumsum(sizes[tile_indices])),
        )


def _compute_tile_sums(
    tile: Tile, permuted_indices: np.ndarray, subject_stats: np.ndarray, n_terms: int
) -> np.ndarray:
    """Sum a tile's subject statistics, subject counts and dosage cross-products by (SNP, permutation)."""
    genotyped, dosages = (array.T for array in tile.decode())
    squared_dosages = dosages**2
    n_stats = subject_stats.shape[1]
    sums = np.empty((len(genotyped), permuted_indices.shape[1], n_stats + n_terms + 2))
    sums[:, :, n_stats] = genotyped.sum(axis=1, keepdims=True)
    for chunk in chunk_indices(
        permuted_indices.shape[1], max(1, _RECORD_BATCH_SIZE // len(permuted_indices))
    ):
        permuted_stats = subject_stats.take(permuted_indices[:, chunk], axis=0)
        sums[:, chunk, :n_stats] = np.tensordot(genotyped, permuted_stats, 1)
        sums[:, chunk, n_stats + 1 : -1] = np.tensordot(
            dosages, permuted_stats[:, :, :n_terms], 1
        )
        sums[:, chunk, -1] = squared_dosages @ permuted_stats[:, :, 0].copy()
    return sums


def _compute_t_statistics(sums: np.ndarray, n_terms: int) -> np.ndarray:
    """Return |t| and degrees of freedom for each row of SNP totals; both are 0 if the model cannot be fitted."""
    triangles, counts, dosage_products = np.split(
        sums, [-n_terms - 3, -n_terms - 1], axis=1
    )
    base_indices = np.r_[: n_terms - 1, n_terms]
    products = np.empty((len(sums), n_terms + 1, n_terms + 1))
    products[:, base_indices[:, None], base_indices] = triangles_to_symmetric(triangles)
    products[:, -2, base_indices] = products[:, base_indices, -2] = dosage_products[
        :, :-1
    ]
    products[:, -2, -2] = dosage_products[:, -1]
    n_observations, n_subjects = counts.T
    with np.errstate(all="ignore"):
        pivots = least_squares.compute_pivots(products)
        dof = n_observations - n_terms
        # The dosage's explained sum of squares is the increase in the last pivot (the RSS) when it is dropped.
        reduced_rss = least_squares.compute_pivots(triangles_to_symmetric(triangles))[
            :, -1
        ]
        t_values = np.sqrt(dof * np.maximum(reduced_rss / pivots[:, -1] - 1, 0))
    is_full_rank = (
        pivots > least_squares.COLLINEARITY_TOLERANCE * np.einsum("sjj->sj", products)
    ).all(axis=1)
    return np.where(
        is_full_rank & (n_subjects > n_terms) & (n_observations > n_subjects),
        [t_values, dof],
        0,
    )


def _compute_min_p_values(
    tile_sums: Iterable[np.ndarray], n_terms: int, n_permutations: int
) -> Iterator[Columns]:
    """Yield the minimum p-value and test count per permutation from fully aggregated ``_compute_tile_sums`` output."""
    candidates, n_snps = [], 0
    for sums in tile_sums:
        rows = sums.reshape(-1, sums.shape[-1])
        tests = np.hstack(
            [
                _compute_t_statistics(rows[chunk], n_terms)
                for chunk in chunk_indices(len(rows), _TEST_BATCH_SIZE)
            ]
        )
        tests = tests.reshape(2, -1, n_permutations)
        t_values, dof = np.take_along_axis(
            tests, np.argsort(-tests[:1], axis=1), axis=1
        )
        # A test cannot have the minimum p-value if another has a greater |t| and no fewer degrees of freedom.
        is_candidate = np.diff(np.maximum.accumulate(dof), axis=0, prepend=0) > 0
        candidates.append(
            [t_values[is_candidate], dof[is_candidate], np.nonzero(is_candidate)[1]]
        )
        n_snps += (dof > 0).sum(axis=0)
    if candidates:
        t_values, dof, permutation_ids = np.hstack(candidates)
        min_p = np.ones(n_permutations)
        if len(permutation_ids):
            np.minimum.at(
                min_p, permutation_ids.astype(int), student_t_p_value(t_values, dof)
            )
        yield {
            "permutation": np.arange(n_permutations),
            "min_p": min_p,
            "n_snps": n_snps,
        }


def compute_permutation_min_p(
    matrix: GenotypeMatrix,
    moments: Measured,
    trait: Trait,
    n_permutations: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Return (permutation, min_p, n_snps): the minimum p-value and number of SNPs tested in each permuted scan."""
    base_model = mixed_model.BaseModel.fit(
        moments, matrix.rows.selectExpr("PTID", "1L AS copies"), trait
    )
    cohort = SnpTiles.of(
        matrix, moments.frame if base_model else moments.frame.limit(0)
    )
    moment_matrix = cohort.subject_columns(moments.frame.drop("PTID").columns)
    subject_stats = _compute_subject_cross_products(
        moment_matrix, len(trait.columns), base_model.ratio if base_model else 0
    )
    n_terms = len(trait.columns) + 1

    def iter_tile_sums(batch: pa.RecordBatch) -> Iterator[tuple[Tile, np.ndarray]]:
        for tile, permuted_indices in _with_permuted_indices(
            list(read_tiles(batch)), len(subject_stats), n_permutations, seed
        ):
            yield tile, _compute_tile_sums(
                tile, permuted_indices, subject_stats, n_terms
            )

    def scan_single_tile_snps(batch: pa.RecordBatch) -> Iterator[Columns]:
        return _compute_min_p_values(
            (sums for _, sums in iter_tile_sums(batch)), n_terms, n_permutations
        )

    def compute_partial_sums(batch: pa.RecordBatch) -> Iterator[Columns]:
        return (
            {"SNP": tile.snps, "sums": [snp_sums.tobytes() for snp_sums in sums]}
            for tile, sums in iter_tile_sums(batch)
        )

    def merge_sums_and_test(group: pa.Table) -> Iterator[Columns]:
        total = sum(
            np.frombuffer(partial_sum.as_buffer()) for partial_sum in group["sums"]
        )
        return _compute_min_p_values(
            [total.reshape(1, n_permutations, -1)], n_terms, n_permutations
        )

    schema = "permutation bigint, min_p double, n_snps bigint"
    min_p_values = map_batches(cohort.whole_tiles, scan_single_tile_snps, schema)
    if cohort.wide:
        partial_sums = map_batches(
            cohort.wide_tiles, compute_partial_sums, "SNP string, sums binary"
        )
        min_p_values = min_p_values.union(
            map_groups(partial_sums, ["SNP"], merge_sums_and_test, schema)
        )
    return min_p_values.groupBy("permutation").agg(
        *exprs("min(min_p) AS min_p", "sum(n_snps) AS n_snps")
    )


def compute_fwer_threshold(
    min_p_values: DataFrame, n_permutations: int = 200, alpha: float = 0.05
) -> DataFrame:
    """Return one row with ``p_threshold``, the ``alpha`` quantile of the permutations' minimum p-values.

    The row includes a 95% confidence interval from order statistics, and the Bonferroni threshold for comparison.
    """
    quantile_rank = alpha * (n_permutations + 1)
    rank_margin = 1.96 * math.sqrt(n_permutations * alpha * (1 - alpha))

    def order_statistic_sql(rank: float) -> str:
        return f"element_at(minima, {min(max(int(rank), 1), n_permutations)})"

    return (
        min_p_values.agg(
            *exprs("sort_array(collect_list(min_p)) AS minima", "max(n_snps) AS n_snps")
        )
        .where("n_snps > 0")
        .selectExpr(
            f"{alpha}D AS alpha",
            "size(minima) AS n_permutations",
            "n_snps",
            f"{order_statistic_sql(quantile_rank)} AS p_threshold",
            f"{order_statistic_sql(quantile_rank - rank_margin)} AS p_threshold_low",
            f"{order_statistic_sql(quantile_rank + rank_margin + 1)} AS p_threshold_high",
            f"{alpha}D / n_snps AS p_bonferroni",
        )
    )
