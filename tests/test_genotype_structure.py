"""Validate linkage, relatedness and fitted models using brute-force references or held-out accuracy."""

from dataclasses import replace
from functools import cache

import numpy as np
import pandas as pd
import pytest

from locusloom.models import ancestry, imputation
from locusloom.operators import linkage
from locusloom.operators.blocks import GenotypeMatrix
from locusloom.operators.cohort import COGNITIVE_SCORE
from locusloom.queries import subjects
from locusloom.queries.definitions import build_query_sql
from locusloom.queries.study import Study
from locusloom.sources.genotype_files import GenotypeFiles
from tests import brute_force
from tests.helpers import data_dir, make_lines_df, collect_sorted, run_sql


@cache
def wide(folder: str, value: str) -> pd.DataFrame:
    return (
        run_sql(build_query_sql("subject_dosages"), folder)
        .to_pandas()
        .pivot(index="PTID", columns="SNP", values=value)
    )


def make_genotype_matrix(spark, **files: pd.DataFrame) -> GenotypeMatrix:
    lines_by_file = {
        name: table.to_csv(index_label="PTID", na_rep="NA").splitlines()
        for name, table in files.items()
    }
    return GenotypeMatrix.from_files(
        GenotypeFiles(make_lines_df(spark, **lines_by_file))
    )


@pytest.fixture(scope="module")
def sample(spark) -> Study:
    return Study(spark, data_dir("sf0.01"))


def make_plates(n_plates: int) -> dict[str, pd.DataFrame]:
    """Build plates with 120 unique SNPs each and duplicate controls; only the first two have a third duplicate."""
    rng, files = np.random.default_rng(7), {}
    for plate in range(n_plates):
        calls = rng.integers(3, size=(3, 120))[[0, 0, 0 if plate < 2 else 1, 2]]
        subject_ids = [
            "CONTROL1",
            "CONTROL2",
            "TWIN" if plate < 2 else f"A{plate}",
            f"B{plate}",
        ]
        files[f"plate{plate}"] = pd.DataFrame(calls, subject_ids).add_prefix(
            f"rs{plate}_"
        )
    files["plate3"] = files["plate3"].drop("CONTROL2")
    return files


def test_linkage_pairs_with_over_1000_snps_per_window(spark):
    calls = (
        pd.DataFrame(np.random.default_rng(0).integers(3, size=(40, 1300)))
        .add_prefix("rs")
        .rename("P{}".format)
    )
    positions_df = spark.createDataFrame(
        [(name, "1", 200 * i) for i, name in enumerate(calls)], ["SNP", "CH", "POS"]
    )
    scaled_cov = 40 * calls.T.to_numpy() @ calls.to_numpy() - np.outer(
        calls.sum(), calls.sum()
    )
    ld_pairs = np.argwhere(
        np.triu(
            5 * scaled_cov**2 > np.outer(np.diag(scaled_cov), np.diag(scaled_cov)), 1
        )
    )
    expected = sorted(
        tuple(sorted(calls.columns[[i, j]])) for i, j in ld_pairs if j - i <= 1250
    )
    assert (
        collect_sorted(
            linkage.linkage_pairs(make_genotype_matrix(spark, f=calls), positions_df),
            "snp_a",
            "snp_b",
        )
        == expected
    )


def test_linkage_prune_matches_sequential_greedy_pruning(spark, odd_study):
    positions, pairs = (
        run_sql(build_query_sql(name), odd_study).to_pandas()
        for name in ("placed_snps", "linkage_pairs")
    )
    sorted_snps = positions.sort_values(["CH", "POS", "SNP"]).SNP
    tags = brute_force.greedy_cover(
        sorted_snps, pairs[pairs.r2 > 0.5][["snp_a", "snp_b"]].to_numpy()
    )
    expected = sorted((snp, snp == tag, tag) for snp, tag in tags.items())
    assert (
        collect_sorted(
            subjects.linkage_prune(spark, odd_study), "SNP", "kept", "tag_snp"
        )
        == expected
    )


def test_duplicate_subjects_match_brute_force(spark, odd_study):
    actual = collect_sorted(
        subjects.duplicate_subjects(spark, odd_study).drop("concordance")
    )
    assert (
        actual
        == sorted(brute_force.duplicate_pairs(wide(odd_study, "hard_call")))
        != []
    )


def assert_components(actual: pd.DataFrame, folder: str):
    n_snps, expected = brute_force.principal_components(wide(folder, "dosage"))
    actual = actual.set_index("PTID").sort_index()
    assert actual.n_snps.to_dict() == n_snps.to_dict()
    scores = actual[["pc1", "pc2"]].to_numpy()
    assert (
        np.abs(scores * np.sign((scores * expected).sum(axis=0)) - expected)
        < 1e-3 * expected.std(axis=0)
    ).all()


def test_pca_matches_dense_decomposition(spark, simulated_study):
    assert_components(
        subjects.ancestry_components(spark, simulated_study).toPandas(), simulated_study
    )


def test_pca_with_minimal_direction_budget(sample):
    assert_components(
        ancestry.compute_principal_components(
            sample.matrix, direction_entries=0
        ).toPandas(),
        sample.folder,
    )


def test_pca_on_wide_matrix_with_small_eigengap(spark):
    rng = np.random.default_rng(3)
    frequencies = rng.uniform(0.2, 0.8, 3000) + rng.uniform(-0.1, 0.1, (2, 3000))
    dosages = (
        pd.DataFrame(rng.binomial(2, frequencies.repeat(200, axis=0)))
        .add_prefix("rs")
        .rename("P{:03}".format)
    )
    _, expected = brute_force.principal_components(dosages)
    actual = np.array(
        [
            row[2:]
            for row in collect_sorted(
                ancestry.compute_principal_components(
                    make_genotype_matrix(spark, f=dosages)
                )
            )
        ]
    )
    assert (
        np.abs(actual * np.sign((actual * expected).sum(axis=0)) - expected)
        < 1e-3 * expected.std(axis=0)
    ).all()


def test_pca_components_beyond_matrix_rank_are_zero(spark):
    dosages = pd.DataFrame({"rs1": [0, 2], "rs2": [1, 1]}, ["A", "B"])
    assert collect_sorted(
        ancestry.compute_principal_components(make_genotype_matrix(spark, f=dosages))
    ) == [("A", 1, -1, 0), ("B", 1, 1, 0)]


def test_cluster_inertia_matches_best_kmeans_restart(spark, sample):
    actual = (
        subjects.ancestry_clusters(spark, sample.folder).toPandas().sort_values("PTID")
    )
    _, points = brute_force.principal_components(wide(sample.folder, "dosage"))

    def compute_sq_distances(labels: np.ndarray) -> np.ndarray:
        return np.array(
            [
                ((points - points[labels == label].mean(axis=0)) ** 2).sum(axis=1)
                for label in set(labels)
            ]
        )

    best_inertia = np.inf
    rng = np.random.default_rng(0)
    for labels in rng.integers(3, size=(20, len(points))):
        for _ in range(20):
            labels = compute_sq_distances(labels).argmin(axis=0)
        best_inertia = min(best_inertia, compute_sq_distances(labels).min(axis=0).sum())
    sq_distances = compute_sq_distances(actual.cluster.to_numpy())
    assert (
        sq_distances.argmin(axis=0) == actual.cluster
    ).mean() >= 0.99 and sq_distances.min(axis=0).sum() <= 1.01 * best_inertia
    assert list(actual.cluster.unique()) == [0, 1, 2]
    assert (
        actual.groupby("cluster").PTID.transform("size") == actual.cluster_size
    ).all()


def test_three_distinct_points_produce_three_clusters(spark):
    points = [("a", 1e6, 0.0), ("b", 0.0, 0.0), ("c", 0.0, 0.1), ("d", 0.0, 0.0)]
    result_df = ancestry.cluster_subjects(
        spark.createDataFrame(points, ["PTID", "pc1", "pc2"])
    )
    assert collect_sorted(result_df) == [
        ("a", 0, 1),
        ("b", 1, 2),
        ("c", 2, 1),
        ("d", 1, 2),
    ]


def test_genotypes_improve_held_out_predictions(spark, sample):
    predictions = (
        subjects.score_prediction(spark, sample.folder)
        .toPandas()
        .set_index("PTID")
        .sort_index()
    )
    visits = (
        run_sql(build_query_sql("typed_visits"), sample.folder)
        .to_pandas()
        .dropna(subset="visit_code")
    )
    is_genotyped = visits.PTID.isin(wide(sample.folder, "dosage").index)
    follow_ups = visits[visits.complete & (visits.visit_code != "bl") & is_genotyped]
    means = follow_ups.groupby("PTID")[COGNITIVE_SCORE.columns].mean()
    assert predictions.observed.to_dict() == pytest.approx(means.MMSE.to_dict())
    design, baseline_sse = means.assign(MMSE=1), 0
    for held_out in (predictions.fold == fold for fold in range(5)):
        weights = np.linalg.lstsq(design[~held_out], means.MMSE[~held_out])[0]
        baseline_sse += ((design[held_out] @ weights - means.MMSE[held_out]) ** 2).sum()
    assert (
        (predictions.predicted - predictions.observed) ** 2
    ).sum() < 0.92**2 * baseline_sse


def simulate_polygenic_cohort(
    n_subjects: int, n_snps: int
) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Simulate genotypes and scores, with the SNPs jointly explaining about half of the score variance."""
    rng = np.random.default_rng(5)
    dosages = (
        pd.DataFrame(rng.binomial(2, 0.5, (n_subjects, n_snps)))
        .add_prefix("rs")
        .rename("P{:04}".format)
    )
    observed = (dosages - 1) @ rng.normal(0, (2 / n_snps) ** 0.5, n_snps) + rng.normal(
        size=n_subjects
    )
    targets = pd.DataFrame(
        {"AGE": rng.normal(70, 5, n_subjects), "fold": np.arange(n_subjects) % 5},
        dosages.index,
    )
    return dosages, targets.assign(observed=observed + 0.1 * targets.AGE).reset_index(
        names="PTID"
    )


@pytest.mark.parametrize("n_files", [1, 2])
def test_imputation_finds_correlated_snps_regardless_of_column_order(spark, n_files):
    # Synthetic genotypes: each SNP has one near-duplicate, and each file has a different column order.
    rng = np.random.default_rng(8)
    calls = rng.binomial(2, 0.4, (500, 350))
    noisy_calls = np.where(
        rng.random(calls.shape) < 0.02, rng.binomial(2, 0.4, calls.shape), calls
    )
    dosages = (
        pd.DataFrame(np.dstack([calls, noisy_calls]).reshape(500, -1))
        .add_prefix("rs")
        .rename("P{:03}".format)
    )
    files = {
        f"plate{i}": dosages.iloc[i::n_files, rng.permutation(700)]
        for i in range(n_files)
    }
    actual = imputation.impute(
        make_genotype_matrix(spark, **files), imputation.same_last_character
    ).toPandas()
    baseline_mse = ((actual.SNP.map(dosages.mean()) - actual.hidden_dosage) ** 2).mean()
    assert ((actual.imputed - actual.hidden_dosage) ** 2).mean() < 0.1 * baseline_mse


@pytest.mark.parametrize("subjects_per_file", [100_000, 12])
def test_imputation_outperforms_mean_baseline_on_masked_dosages(
    spark, sample, subjects_per_file
):
    lines = run_sql(
        "SELECT * FROM geno_lines ORDER BY line_no", sample.folder
    ).to_pandas()
    files = {
        f"{name}.{start}": [header, *body[start : start + subjects_per_file]]
        for name, (header, *body) in lines.groupby("file_name").line_text
        for start in range(0, len(body), subjects_per_file)
    }
    matrix = GenotypeMatrix.from_files(GenotypeFiles(make_lines_df(spark, **files)))
    actual = imputation.impute(matrix, imputation.same_last_character).toPandas()
    dosages = run_sql(build_query_sql("subject_dosages"), sample.folder).to_pandas()
    is_masked = dosages.PTID.str[-1] == dosages.SNP.str[-1]
    means = dosages[~is_masked].groupby("SNP").dosage.mean().dropna()
    expected = dosages[
        (is_masked | dosages.dosage.isna()) & dosages.SNP.isin(means.index)
    ][["PTID", "SNP", "dosage"]]
    assert sorted(actual.iloc[:, :3].fillna(-1).to_numpy().tolist()) == sorted(
        expected.fillna(-1).to_numpy().tolist()
    )
    assert actual.imputed.between(0, 2).all()
    model_mse = ((actual.imputed - actual.hidden_dosage) ** 2).mean()
    baseline_mse = ((actual.SNP.map(means) - actual.hidden_dosage) ** 2).mean()
    assert model_mse < 0.6 * baseline_mse


def test_masked_dosages_do_not_leak_into_imputation(spark):
    rng = np.random.default_rng(4)
    dosages = (
        pd.DataFrame(rng.integers(3, size=(60, 300)).repeat(3, axis=1))
        .add_prefix("rs")
        .rename("P{}".format)
    )
    is_masked = imputation.same_last_character(dosages.index, dosages.columns)
    original, perturbed = (
        imputation.impute(
            make_genotype_matrix(spark, f=calls), imputation.same_last_character
        ).toPandas()
        for calls in (dosages, dosages.mask(is_masked, 2 - dosages))
    )
    assert original.drop(columns="hidden_dosage").equals(
        perturbed.drop(columns="hidden_dosage")
    )
    assert (
        len(original) == is_masked.sum()
        and (original.imputed - original.hidden_dosage).abs().mean() < 0.1
    )
