"""Ancestry inference from genotypes: PCA, followed by k-means clustering on the first two components."""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame, Row

from locusloom.functions.batches import Columns
from locusloom.functions.sql import exprs
from locusloom.models import panel
from locusloom.operators.blocks import Block, GenotypeMatrix
from locusloom.runtime import materialize_with_metrics

# Target number of entries across the direction vectors in one pass. A pass always oversamples the requested components.
DIRECTION_ENTRIES = 1 << 19
_N_OVERSAMPLES = 10

_TOLERANCE = 1e-9
_GRID_CELLS = 128


def compute_principal_components(
    matrix: GenotypeMatrix,
    n_components: int = 2,
    min_call_rate: Fraction = Fraction(4, 5),
    direction_entries: int = DIRECTION_ENTRIES,
) -> DataFrame:
    """Return each subject's principal component scores on the standardised dosages as (PTID, n_snps, pc1, pc2, ...).

    Only SNPs that meet ``min_call_rate`` are used, so the panel is not much larger than a single subject's SNP set.
    Missing dosages are imputed with the SNP mean, and components beyond the rank of the matrix are 0.
    """
    snp_panel = panel.Panel.of(panel.common_snps(matrix, min_call_rate))
    pc_cols = [f"pc{i + 1}" for i in range(n_components)]
    n_directions = max(
        n_components + _N_OVERSAMPLES, direction_entries // max(len(snp_panel.snps), 1)
    )
    axes = _compute_principal_axes(matrix, snp_panel, n_components, n_directions)

    def project(block: Block) -> Iterator[Columns]:
        n_snps = (block.dense(block.columns_of(snp_panel.snps)) >= 0).sum(axis=1)
        yield dict(
            zip(pc_cols, (snp_panel.standardised(block) @ axes).T),
            PTID=block.subjects,
            n_snps=n_snps,
        )

    return matrix.map_rows(
        project,
        ", ".join(
            ["PTID string", "n_snps bigint", *(f"{col} double" for col in pc_cols)]
        ),
    )


def _compute_principal_axes(
    matrix: GenotypeMatrix, snp_panel: panel.Panel, n_components: int, n_directions: int
) -> np.ndarray:
    """Compute the top eigenvectors of the SNP cross-product matrix by thick-restart block Lanczos (Wu and Simon 2000).

    Each iteration is one partition-local pass over the subject rows. Runs until the requested axes converge.
    """

    def multiply_gram(directions: np.ndarray) -> np.ndarray:
        def compute_partial_product(block: Block) -> np.ndarray:
            dosages = snp_panel.standardised(block)
            return dosages.T @ (dosages @ directions)

        return panel.sum_over_blocks(matrix, compute_partial_product, directions.shape)

    if not len(snp_panel.snps):
        return np.zeros((0, n_components))
    basis = products = np.zeros((len(snp_panel.snps), 0))
    new_vectors = np.random.default_rng(0).normal(
        size=(len(basis), min(n_directions, len(basis)))
    )
    while True:
        new_vectors = np.linalg.qr(np.hstack([basis, new_vectors]))[0][
            :, basis.shape[1] :
        ]
        basis, products = np.hstack([basis, new_vectors]), np.hstack(
            [products, multiply_gram(new_vectors)]
        )
        eigvals, eigvecs = (
            part[..., : -3 * n_directions - 1 : -1]
            for part in np.linalg.eigh(basis.T @ products)
        )
        basis, products = basis @ eigvecs.copy(), products @ eigvecs.copy()
        new_vectors = (products - basis * eigvals)[:, :n_directions]
        if np.linalg.norm(new_vectors[:, :n_components]) <= _TOLERANCE * eigvals[0]:
            break
    axes = np.pad(basis * (eigvals > 1e-12 * eigvals[0]), ((0, 0), (0, n_components)))[
        :, :n_components
    ]
    return axes * np.sign(
        axes[np.abs(axes).round(9).argmax(axis=0), np.arange(n_components)]
    )


def _init_centroids(
    points: np.ndarray, weights: np.ndarray, k: int, n_init: int = 30
) -> np.ndarray:
    """Return the lowest-inertia centroids from ``n_init`` weighted k-means++ runs on a small summary of the points."""
    rng = np.random.default_rng(0)

    def sq_distances(centroids: np.ndarray) -> np.ndarray:
        return sum(
            (coords[None, :] - means[:, None]) ** 2
            for coords, means in zip(points.T, centroids.T)
        )

    def run_kmeans() -> np.ndarray:
        centroids = points[rng.choice(len(points), 1, p=weights / weights.sum())]
        while len(centroids) < min(k, len(points)):
            costs = weights * sq_distances(centroids).min(axis=0)
            centroids = np.vstack(
                [centroids, points[rng.choice(len(points), p=costs / costs.sum())]]
            )
        for _ in range(50):
            member_weights = (
                sq_distances(centroids).argmin(axis=0)
                == np.arange(len(centroids))[:, None]
            ) * weights
            member_weights = member_weights[member_weights.any(axis=1)]
            prev_centroids = centroids
            centroids = (
                member_weights @ points / member_weights.sum(axis=1, keepdims=True)
            )
            if np.array_equal(prev_centroids, centroids):
                break
        return centroids

    return min(
        (run_kmeans() for _ in range(n_init)),
        key=lambda centroids: weights @ sq_distances(centroids).min(axis=0),
    )


def _nearest_centroid_sql(centroids: list[list[float]]) -> str:
    """Return SQL for a struct of the nearest centroid's squared distance (``gap``) and index (``number``)."""
    distances = (
        f"pow(pc1 - ({x!r}D), 2) + pow(pc2 - ({y!r}D), 2)" for x, y in centroids
    )
    candidates = ", ".join(
        f"struct({distance} AS gap, {i} AS number)"
        for i, distance in enumerate(distances)
    )
    return f"array_min(array({candidates}))"


def _aggregate_to_grid(points: DataFrame, span: float) -> tuple[np.ndarray, np.ndarray]:
    """Bin the points into a grid of bounded size and return the mean and count of each non-empty cell."""
    cell_size = 2.0 ** math.ceil(math.log2((span or 1) / _GRID_CELLS))
    cells = points.groupBy(
        *exprs(f"round(pc1 / {cell_size!r}D)", f"round(pc2 / {cell_size!r}D)")
    )
    summary = np.array(
        sorted(cells.agg(*exprs("avg(pc1)", "avg(pc2)", "count(*)")).collect())
    )
    return summary[:, 2:4], summary[:, 4]


def _lloyd_step(
    points: DataFrame, centroids: list[list[float]], prev_centroids: list[list[float]]
) -> list[Row]:
    """Return one row per non-empty cluster, with its mean and how many points ``moved`` since ``prev_centroids``."""
    agg_exprs = exprs(
        "min(PTID) AS first",
        "count(*) AS size",
        "array(avg(pc1), avg(pc2)) AS mean",
        "count_if(own.number != before) AS moved",
        "max(array(own.gap, pc1, pc2)) AS furthest",
    )
    assigned = points.selectExpr(
        "*",
        f"{_nearest_centroid_sql(centroids)} AS own",
        f"{_nearest_centroid_sql(prev_centroids)}.number AS before",
    )
    return sorted(assigned.groupBy("own.number").agg(*agg_exprs).collect())


def cluster_subjects(components: DataFrame, k: int = 3) -> DataFrame:
    """Run k-means on (pc1, pc2) and return (PTID, cluster, cluster_size), numbering clusters by their smallest PTID.

    Centroids are initialised from the best of many runs on a grid summary. Lloyd iterations then run over all
    subjects until at most 0.1% of them would be reassigned.
    """
    span_sql = "greatest(max(pc1) - min(pc1), max(pc2) - min(pc2)) AS span"
    points = materialize_with_metrics(components.select("PTID", "pc1", "pc2"), span_sql)
    if not points.n_rows:
        return points.frame.selectExpr("PTID", "0 AS cluster", "0L AS cluster_size")
    centroids = _init_centroids(
        *_aggregate_to_grid(points.frame, points.figures["span"]), k
    ).tolist()
    prev_centroids, prev_clusters = centroids, []
    while True:
        clusters = _lloyd_step(points.frame, centroids, prev_centroids)
        max_sq_distance, *furthest_point = max(row.furthest for row in clusters)
        # Reseed an empty cluster at the point furthest from its assigned centroid.
        new_seeds = (
            [furthest_point] if len(clusters) < k and max_sq_distance > 1e-18 else []
        )
        converged = (
            len(prev_clusters) == len(clusters)
            and 1000 * sum(row.moved for row in clusters) <= points.n_rows
        )
        if converged and not new_seeds:
            break
        prev_centroids, prev_clusters = centroids, clusters
        centroids = [row.mean for row in clusters] + new_seeds
    when_clauses = " ".join(
        f"WHEN {row.number} THEN struct({label} AS cluster, {row.size}L AS cluster_size)"
        for label, row in enumerate(sorted(prev_clusters, key=lambda row: row.first))
    )
    labelled = points.frame.selectExpr(
        "PTID",
        f"CASE {_nearest_centroid_sql(prev_centroids)}.number {when_clauses} END AS own",
    )
    return labelled.select("PTID", "own.*")
