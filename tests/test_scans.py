"""Compare association scans and their reports with dense-matrix reference fits on observation-level data."""

from statistics import NormalDist
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from locusloom.models import logistic, mixed_model, newton, permutation, random_slope
from locusloom.models.moments import compute_subject_moments
from locusloom.operators import cohort
from locusloom.operators.cohort import COGNITIVE_SCORE, Trait
from locusloom.queries import scans
from locusloom.queries.definitions import build_query_sql
from locusloom.queries.study import Study
from tests import brute_force
from tests.brute_force import DenseMixedModel
from tests.helpers import run_sql

COVARIATES = list(COGNITIVE_SCORE.covariates)
MAIN_EFFECT_TERMS = [*COVARIATES, "dosage"]
LONGITUDINAL_TERMS = [*COVARIATES, "years", "dosage", "dosage_years"]


@pytest.fixture(scope="module")
def known(simulated_study):
    """Build pandas reference tables for the simulated study without using Spark."""

    def load_table(name: str) -> pd.DataFrame:
        return run_sql(build_query_sql(name), simulated_study).to_pandas()

    visits = load_table("typed_visits").dropna(subset="PTID")
    exam_dates = pd.to_datetime(visits.exam_day)
    visits["years"] = (
        exam_dates - exam_dates.groupby(visits.PTID).transform("min")
    ).dt.days / 365.25
    complete_visits = visits[visits.complete]
    dosages = load_table("subject_dosages")
    cells = load_table("numeric_cells")
    clean = complete_visits.merge(dosages.dropna()).assign(
        dosage_years=lambda df: df.dosage * df.years
    )
    raw = complete_visits.merge(cells.dropna().rename(columns={"value": "dosage"}))
    return SimpleNamespace(
        table=load_table,
        visits=visits,
        dosages=dosages,
        snps=set(cells.SNP),
        clean=clean,
        raw=raw,
        base=complete_visits.merge(load_table("subject_lines")[["PTID"]]),
        scan=brute_force.scan(raw, MAIN_EFFECT_TERMS),
        places=load_table("current_places").set_index("ID"),
        genes=load_table("map_snps_to_genes")[["ID", "GID"]].rename(
            columns={"ID": "SNP"}
        ),
    )


@pytest.fixture
def run(spark, simulated_study):
    def run_query(query) -> pd.DataFrame:
        result = query(spark, simulated_study).toPandas()
        return result.set_index(result.columns[0])

    return run_query


def assert_close(actual: pd.DataFrame, expected: pd.DataFrame):
    assert len(actual) and sorted(actual.index) == sorted(expected.index)
    for column in actual.columns:
        tolerance = (
            {"rel": 5e-3, "abs": 0}
            if "p_" in column or column.endswith("_p")
            else {"rel": 5e-4, "abs": 1e-5}
        )
        assert list(actual[column]) == pytest.approx(
            list(expected[column][actual.index]), **tolerance
        ), column


def test_scan_includes_all_numeric_cells(run, known):
    assert_close(
        run(lambda spark, study_dir: Study(spark, study_dir).coefficients), known.scan
    )


def test_fit_status_is_reported_for_every_snp(run, known):
    actual = run(scans.snp_fit_status)
    models = {
        snp: DenseMixedModel(known.raw[known.raw.SNP == snp], MAIN_EFFECT_TERMS)
        for snp in known.snps
    }
    expected = {
        snp: (sum(model.sizes), len(model.sizes), model.status())
        for snp, model in models.items()
    }
    assert {row[0]: row[1:] for row in actual.itertuples()} == expected
    assert set(actual.status) == {"ok", "no_data", "too_few", "rank_deficient"}


def test_mixed_model_variance_edge_cases(spark):
    rng = np.random.default_rng(1)
    df = pd.DataFrame(
        {"subject": np.repeat(np.arange(12), 2), "swing": np.tile([-1.0, 1.0], 12)}
    )
    df = df.assign(AGE=1e6 + rng.normal(size=12)[df.subject], dosage=df.subject % 3.0)
    subject_effect = rng.normal(size=12)[df.subject]
    scores = {
        "no_subject_variance": df.swing + 0.1 * subject_effect,
        "tiny_residuals": subject_effect + 0.01 * df.swing,
        "no_residuals": subject_effect,
        "perfect": 2 * df.dosage,
    }
    subject_ids = df.subject.astype(str)
    cases = {
        name: df.assign(MMSE=score, SNP=name, PTID=name + subject_ids)
        for name, score in scores.items()
    }
    visits = spark.createDataFrame(pd.concat(cases.values()))
    moments = compute_subject_moments(visits, Trait("MMSE", ("AGE",)))
    fits = mixed_model.fit_snp_models(
        moments, visits.select("SNP", "PTID", "dosage").distinct()
    )
    actual = fits.toPandas().set_index("SNP").loc[list(scores)]
    assert list(actual.status) == ["ok", "ok", "no_fit", "no_fit"]
    assert actual.subject_variance.iloc[0] == 0
    # The first case reduces to OLS on all 24 rows, the second to OLS on the 12 subject means (balanced design).
    assert list(actual.df[:2]) == pytest.approx([24 - 3, 12 - 3])
    subject_means = (
        cases["tiny_residuals"]
        .assign(AGE=df.AGE - 1e6)
        .groupby("PTID")
        .mean(numeric_only=True)
    )
    beta, std_err, _ = DenseMixedModel(
        subject_means.reset_index(), ["AGE", "dosage"]
    ).effects(0)
    assert list(actual.loc["tiny_residuals", ["Estimate", "std"]]) == pytest.approx(
        [beta[-1], std_err[-1]]
    )


def test_outlier_in_ungenotyped_subject_does_not_affect_fits(run, known):
    def scan_with_age_outlier(spark, study_dir):
        study = Study(spark, study_dir)
        visits = study.visits.withColumn("AGE", expr("if(PTID = 'untyped', 7e30, AGE)"))
        moments = compute_subject_moments(visits, COGNITIVE_SCORE)
        return mixed_model.coefficient_table(
            mixed_model.scan_files(moments, study.files)
        )

    assert_close(run(scan_with_age_outlier), known.scan)


def test_base_model_and_subject_random_effects(run, known):
    terms = (
        DenseMixedModel(known.base, COVARIATES)
        .tests()
        .set_axis(["(Intercept)", *COVARIATES])
    )
    counts = {
        "n_observations": len(known.base),
        "n_subjects": known.base.PTID.nunique(),
    }
    assert_close(run(scans.base_mixed_model), terms.assign(**counts))
    residuals = (
        known.base.MMSE
        - terms.Estimate.iloc[0]
        - known.base[COVARIATES] @ terms.Estimate[COVARIATES]
    )
    subjects = residuals.groupby(known.base.PTID).agg(
        n_observations="size", mean_residual="mean"
    )
    signal = subjects.n_observations * terms.subject_variance.iloc[0]
    random_intercepts = (
        subjects.mean_residual * signal / (signal + terms.residual_variance.iloc[0])
    )
    assert_close(
        run(scans.subject_random_effects),
        subjects.assign(random_intercept=random_intercepts),
    )


def wald_tests(fits: dict[str, tuple[float, float]]) -> pd.DataFrame:
    df = pd.DataFrame(fits, ["Estimate", "std"]).T
    z = df.Estimate / df["std"]
    return df.assign(
        t_value=z, z_value=z, p_value=[2 * NormalDist().cdf(-abs(value)) for value in z]
    )


def test_fixed_variance_scan(run, known):
    ratio = DenseMixedModel(known.base, COVARIATES).best_ratio()
    fits = {
        snp: DenseMixedModel(
            known.raw[known.raw.SNP == snp], MAIN_EFFECT_TERMS
        ).effects(ratio)
        for snp in known.scan.index
    }
    assert_close(
        run(scans.fixed_variance_scan),
        wald_tests({snp: (b[-1], se[-1]) for snp, (b, se, _) in fits.items()}),
    )


def test_filtered_scan(run, known):
    dosages = known.dosages.groupby("PTID").filter(
        lambda group: 10 * group.dosage.count() >= 9 * len(group)
    )
    dosages = dosages.groupby("SNP").filter(
        lambda group: 20 * group.dosage.count() >= 19 * len(group)
        and 0.02 <= group.hard_call.mean() <= 1.98
    )
    filtered = known.clean.merge(dosages[["PTID", "SNP"]])
    assert filtered.PTID.nunique() < known.clean.PTID.nunique()
    expected = brute_force.scan(filtered, MAIN_EFFECT_TERMS).assign(
        n_subjects=filtered.groupby("SNP").PTID.nunique()
    )
    assert_close(run(scans.filtered_association_scan), expected)


def test_panel_scan_uses_current_calls(run, known):
    df = known.visits[known.visits.complete].merge(known.table("current_calls"))
    expected = brute_force.scan(df, MAIN_EFFECT_TERMS).assign(
        n_subjects=df.groupby("SNP").PTID.nunique()
    )
    assert_close(run(scans.panel_association_scan), expected)


def test_conditional_scan_skips_snp_collinear_with_lead(run, known):
    lead_dosages = (
        known.dosages[known.dosages.SNP == "rs1001"]
        .set_index("PTID")
        .dosage.dropna()
        .rename("lead")
    )
    expected = brute_force.scan(
        known.clean.join(lead_dosages, "PTID", "inner"), [*COVARIATES, "lead", "dosage"]
    )
    assert "rs_copy" not in expected.index
    assert_close(run(scans.conditional_scan), expected)


def test_ancestry_adjusted_scan(run, known):
    matrix = known.dosages.pivot(index="PTID", columns="SNP", values="dosage")
    pc_scores = pd.DataFrame(
        brute_force.principal_components(matrix)[1], matrix.index, ["pc1", "pc2"]
    )
    expected = brute_force.scan(
        known.clean.join(pc_scores, "PTID"), [*COVARIATES, "pc1", "pc2", "dosage"]
    )
    assert_close(run(scans.ancestry_adjusted_scan), expected)


def test_time_interaction_scan(run, known):
    assert_close(
        run(scans.time_interaction_scan),
        brute_force.scan(known.clean.dropna(subset="years"), LONGITUDINAL_TERMS),
    )


def test_gene_burden_scan(run, known):
    burdens = known.clean[known.clean.SNP == "rs_separating"].assign(
        GID="RARE", dosage=lambda df: 2 - df.hard_call
    )
    assert_close(
        run(scans.gene_burden_scan),
        brute_force.scan(burdens, MAIN_EFFECT_TERMS, "GID").assign(n_snps=1),
    )


def test_random_slope_scan_single_task_and_distributed(run, known):
    fits = {}
    for snp, group in known.clean.dropna(subset="years").groupby("SNP"):
        model = DenseMixedModel(group, LONGITUDINAL_TERMS, ["years"])
        if (
            group.groupby("PTID").years.nunique() >= 3
        ).sum() >= 20 and model.status() == "ok":
            beta, std_err, _ = model.effects(model.best_covariance())
            fits[snp] = beta[-1], std_err[-1]

    def run_distributed_scan(spark, study_dir):
        study = Study(spark, study_dir)
        visits = cohort.add_years_since_baseline(study.visits)
        return random_slope.random_slope_scan(
            visits, COGNITIVE_SCORE, "years", study.matrix, rows_per_piece=30
        )

    for query in scans.random_slope_scan, run_distributed_scan:
        assert_close(run(query), wald_tests(fits))


def test_logistic_scan_single_task_and_distributed(run, known):
    visits = known.visits.assign(is_case=known.visits.diagnosis == " Dementia", one=1)
    subjects = visits.groupby("PTID").agg(
        {"is_case": "max", "one": "min", "AGE": "min", "PTEDUCAT": "min"}
    )
    by_snp = known.dosages.dropna().join(subjects, "PTID", "inner").groupby("SNP")
    fits = {
        snp: brute_force.fit_logistic(
            group[["one", "AGE", "PTEDUCAT", "dosage"]].to_numpy(),
            group.is_case.to_numpy(),
        )
        for snp, group in by_snp
        if 10 <= group.is_case.sum() <= len(group) - 10
    }
    assert fits["rs_separating"] is None and fits["rs_constant"] is None
    counts = {
        "n_cases": by_snp.is_case.sum(),
        "n_controls": by_snp.size() - by_snp.is_case.sum(),
    }
    expected = wald_tests({snp: fit for snp, fit in fits.items() if fit}).assign(
        **counts
    )

    def run_distributed_scan(spark, study_dir):
        study = Study(spark, study_dir)
        covariates = ["AGE", "PTEDUCAT"]
        case_status = cohort.derive_case_status(study.visits, "dementia", covariates)
        return logistic.logistic_scan(
            case_status, covariates, study.matrix, rows_per_piece=88
        )

    for query in scans.diagnosis_logistic_scan, run_distributed_scan:
        assert_close(run(query), expected)


def test_adjusted_p_values(run, known):
    p = known.scan.p_value
    scaled_p = len(p) * p / p.rank(method="max")
    expected = known.scan.assign(
        p_bonferroni=(len(p) * p).clip(upper=1),
        q_value=[scaled_p[p >= x].min() for x in p],
    )
    assert_close(run(scans.adjusted_p_values), expected)


def test_genomic_inflation(run, known):
    p = known.scan.p_value
    contigs = known.places.CH.reindex(p.index, fill_value="none")
    groups = {("all", "none"): p} | {
        ("contig", contig): p_values for contig, p_values in p.groupby(contigs)
    }
    expected = {
        key: (
            len(p_values),
            p_values.median(),
            NormalDist().inv_cdf(p_values.median() / 2) ** 2 / 0.4549364,
        )
        for key, p_values in groups.items()
    }
    actual = (
        run(scans.genomic_inflation).fillna({"CH": "none"}).set_index("CH", append=True)
    )
    assert_close(actual, pd.DataFrame(expected, actual.columns).T)


def test_top_hits_with_genes(run, known):
    actual = run(scans.top_hits_with_genes).sort_values("hit_rank")
    assert (
        list(actual.hit_rank) == list(range(1, len(known.scan) + 1))
        and actual.p_value.is_monotonic_increasing
    )
    assert_close(actual[["Estimate", "p_value"]], known.scan)
    assert actual.POS.dropna().to_dict() == known.places.POS.to_dict()
    assert all(
        list(genes) == sorted(known.genes.GID[known.genes.SNP == snp])
        for snp, genes in actual.genes.items()
    )


def test_gene_level_association(run, known):
    by_gene = (
        known.genes.join(known.scan.p_value, "SNP", "inner").groupby("GID").p_value
    )
    expected = by_gene.agg(
        n_snps="size",
        min_p="min",
        gene_p=lambda p: (len(p) * p / p.rank(method="first")).min(),
    )
    assert_close(run(scans.gene_level_association), expected)


def test_ld_clumping(run, known):
    hits = known.scan[known.scan.p_value <= 0.01].sort_values("p_value")
    lead_snps = pd.Series(
        brute_force.greedy_cover(
            hits.index, known.table("linkage_pairs")[["snp_a", "snp_b"]].to_numpy()
        )
    )
    actual = run(scans.clump_scan_hits)
    assert (
        actual.lead_snp.to_dict() == lead_snps.to_dict()
        and lead_snps.nunique() < len(lead_snps)
    )
    assert (
        actual.clump_size.to_dict() == lead_snps.map(lead_snps.value_counts()).to_dict()
    )


def test_credible_sets(run, known):
    pairs = known.table("linkage_pairs")[["snp_a", "snp_b"]].to_numpy()
    hits = known.scan[known.scan.p_value <= 0.01].sort_values("p_value")
    shrinkage = 0.25 / (0.25 + known.scan["std"] ** 2)
    expected = {}
    bayes_factors = (1 - shrinkage) ** 0.5 * np.exp(
        shrinkage * known.scan.t_value**2 / 2
    )
    for lead in set(brute_force.greedy_cover(hits.index, pairs).values()):
        locus_factors = bayes_factors[
            bayes_factors.index.isin(
                [lead, *pairs[(pairs == lead).any(axis=1)].ravel()]
            )
        ]
        for snp, factor in locus_factors.items():
            in_set = (
                locus_factors[locus_factors > factor * 1.000001].sum()
                < 0.95 * locus_factors.sum()
            )
            expected[lead, snp] = (
                pytest.approx(factor / locus_factors.sum(), abs=1e-3),
                in_set,
            )
    assert {
        row[:2]: row[2:] for row in run(scans.credible_sets).itertuples()
    } == expected
    assert {in_set for _, in_set in expected.values()} == {True, False}


def test_permutation_min_p_matches_full_scan_of_permuted_data(
    spark, simulated_study, known
):
    study = Study(spark, simulated_study)
    n_permutations = 40
    dosages = known.dosages[known.dosages.PTID.isin(known.base.PTID)][
        ["PTID", "SNP", "dosage"]
    ]
    codes, subjects = pd.factorize(dosages.PTID, sort=True)
    permuted_ids = (
        subjects[permutation.permute_subjects(len(subjects), i)]
        for i in range(n_permutations)
    )
    permuted_dosages = pd.concat(
        dosages.assign(PTID=ids[codes], shuffle=i) for i, ids in enumerate(permuted_ids)
    )
    ratio = DenseMixedModel(
        known.base.drop_duplicates("row_id"), COVARIATES
    ).best_ratio()
    cells = spark.createDataFrame(pa.table(permuted_dosages.dropna()))
    permuted_fits = mixed_model.fit_snp_models(
        study.moments, cells, ["SNP", "shuffle"], ratio=float(ratio)
    ).toPandas()
    expected = permuted_fits.groupby("shuffle").p_value.agg(min_p="min", n_snps="count")
    min_p_df = permutation.compute_permutation_min_p(
        study.matrix, study.moments, COGNITIVE_SCORE, n_permutations
    )
    assert_close(min_p_df.toPandas().set_index("permutation"), expected)
    (actual,) = permutation.compute_fwer_threshold(min_p_df, n_permutations).collect()
    assert actual.p_threshold == pytest.approx(sorted(expected.min_p)[1], rel=5e-3)


def test_non_converged_fits_are_reported_with_null_estimates(run, monkeypatch):
    monkeypatch.setattr(newton, "MAX_STEPS", 1)
    actual = run(scans.diagnosis_logistic_scan)
    assert "rs1001" in actual.index and actual.Estimate.isna().all()
