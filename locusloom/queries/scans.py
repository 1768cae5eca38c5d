"""Association scans of the study's cognitive score and diagnosis, and reports on their results."""

from pyspark.sql import DataFrame, SparkSession

from locusloom.functions.sql import exprs, literal
from locusloom.models import ancestry, logistic, mixed_model, permutation, random_slope
from locusloom.models.mixed_model import coefficient_table, fit_snp_models
from locusloom.models.moments import compute_subject_moments
from locusloom.operators import cohort, genotypes, linkage, scan_results
from locusloom.operators.cohort import COGNITIVE_SCORE
from locusloom.operators.genotypes import subject_dosages
from locusloom.queries.study import Study
from locusloom.runtime import checkpoint, materialize_with_metrics, salted_join


def base_mixed_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the mixed model without a SNP term and return its coefficients and variance components."""
    study = Study(spark, data_dir)
    return mixed_model.fit_base_model(study.moments, study.copies, COGNITIVE_SCORE)


def subject_random_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each subject's random effect: their score offset from the base model's prediction."""
    study = Study(spark, data_dir)
    return mixed_model.estimate_subject_effects(
        study.moments, study.copies, COGNITIVE_SCORE
    ).drop("weight")


def snp_fit_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data available for each scanned SNP and the failure reason if it has no result."""
    study = Study(spark, data_dir)
    return mixed_model.fit_status(study.fits, study.files.snps())


def filtered_association_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scan on cleaned dosages, excluding subjects and SNPs with low call rates, and very rare SNPs."""
    study = Study(spark, data_dir)
    subjects = genotypes.filter_subjects_by_call_rate(study.files)
    moments = compute_subject_moments(
        salted_join(study.visits, subjects, ["PTID"]), COGNITIVE_SCORE
    )
    qc_subjects = materialize_with_metrics(
        subjects.frame.join(moments.as_lookup(), "PTID", "left")
    )
    dosages = subject_dosages(study.files, qc_subjects, in_lots=True)
    passes_qc = genotypes.snp_qc_predicate()
    fits = mixed_model.fit_screened_snps(
        moments,
        dosages,
        genotypes.CALL_COUNT_AGGREGATES,
        passes_qc,
        study.files.n_tasks,
    )
    return coefficient_table(fits, "n_subjects")


def panel_association_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scan on the lab panel, whose calls arrive in long format and are corrected over time."""
    study = Study(spark, data_dir)
    return coefficient_table(
        fit_snp_models(study.moments, study.panel_dosages), "n_subjects"
    )


def conditional_scan(
    spark: SparkSession, data_dir: str, lead: str = "rs1001"
) -> DataFrame:
    """Run the scan with a known lead SNP as a covariate, to find signals independent of it."""
    study = Study(spark, data_dir)
    lead_dosages = study.dosages.where(f"SNP = {literal(lead)}").selectExpr(
        "PTID", "dosage AS lead_dosage"
    )
    moments = compute_subject_moments(
        salted_join(study.visits, lead_dosages, ["PTID"]),
        COGNITIVE_SCORE.adjusted_for("lead_dosage"),
    )
    other_dosages = subject_dosages(study.files, moments, in_lots=True).where(
        f"SNP != {literal(lead)}"
    )
    return coefficient_table(
        fit_snp_models(moments, other_dosages, n_tasks=study.files.n_tasks)
    )


def ancestry_adjusted_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scan with two ancestry components as covariates, to control for population stratification."""
    study = Study(spark, data_dir)
    visits = salted_join(
        study.visits, ancestry.compute_principal_components(study.matrix), ["PTID"]
    )
    moments = compute_subject_moments(
        visits, COGNITIVE_SCORE.adjusted_for("pc1", "pc2")
    )
    dosages = subject_dosages(study.files, moments, in_lots=True)
    return coefficient_table(
        fit_snp_models(moments, dosages, n_tasks=study.files.n_tasks)
    )


def fixed_variance_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a cheaper scan that reuses the base model's variance ratio for every SNP.

    The result is empty if the base model cannot be fitted.
    """
    study = Study(spark, data_dir)
    base_model = mixed_model.BaseModel.fit(study.moments, study.copies, COGNITIVE_SCORE)
    fits = mixed_model.scan_files(
        study.moments, study.files, ratio=base_model.ratio if base_model else None
    )
    return coefficient_table(fits if base_model else fits.limit(0)).drop(
        "df", "p_value"
    )


def time_interaction_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each SNP's effect on the annual rate of score change, with a random intercept per subject."""
    study = Study(spark, data_dir)
    moments = compute_subject_moments(
        cohort.add_years_since_baseline(study.visits),
        COGNITIVE_SCORE.adjusted_for("years"),
    )
    dosages = subject_dosages(study.files, moments, in_lots=True)
    return coefficient_table(
        fit_snp_models(moments, dosages, interaction=True, n_tasks=study.files.n_tasks)
    )


def random_slope_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each SNP's effect on the rate of change, with a correlated random intercept and slope per subject."""
    study = Study(spark, data_dir)
    return random_slope.random_slope_scan(
        cohort.add_years_since_baseline(study.visits),
        COGNITIVE_SCORE,
        "years",
        study.matrix,
    )


def gene_burden_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one mixed model per gene on each subject's count of rare alleles in or near that gene."""
    study = Study(spark, data_dir)
    rare_snps = genotypes.rare_snps(genotypes.snp_quality(study.dosages))
    gene_snps = materialize_with_metrics(
        study.gene_entries.selectExpr("GID", "ID AS SNP").join(rare_snps, "SNP")
    )
    fits = fit_snp_models(
        study.moments, genotypes.gene_burdens(study.dosages, gene_snps), ["GID"]
    )
    return (
        gene_snps.frame.groupBy("GID")
        .agg(*exprs("count(*) AS n_snps"))
        .join(coefficient_table(fits), "GID")
    )


def diagnosis_logistic_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one logistic model per SNP for a dementia diagnosis at any visit, adjusted for age and education."""
    study = Study(spark, data_dir)
    covariates = ["AGE", "PTEDUCAT"]
    return logistic.logistic_scan(
        cohort.derive_case_status(study.visits, "dementia", covariates),
        covariates,
        study.matrix,
    )


def adjusted_p_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust the scan's p-values for multiple testing across SNPs."""
    return scan_results.adjust_p_values(Study(spark, data_dir).coefficients)


def genomic_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure genomic inflation of the scan's test statistics, overall and per contig."""
    study = Study(spark, data_dir)
    return scan_results.genomic_inflation(study.coefficients, study.places)


def top_hits_with_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 strongest associations with their positions and nearby genes."""
    study = Study(spark, data_dir)
    hits = scan_results.top_hits(study.coefficients)
    return scan_results.with_positions_and_genes(hits, study.places, study.gene_entries)


def gene_level_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the scan's results to one p-value per gene."""
    study = Study(spark, data_dir)
    return scan_results.combine_gene_p_values(study.coefficients, study.gene_entries)


def clump_scan_hits(
    spark: SparkSession, data_dir: str, max_p: float = 0.01
) -> DataFrame:
    """Clump the scan's hits into independent signals, assigning nearby SNPs in LD to the most significant SNP."""
    study = Study(spark, data_dir)
    hits = checkpoint(study.coefficients.where(f"p_value <= {max_p}D"))
    ld_pairs = linkage.linkage_pairs(
        study.matrix, study.places.join(hits, "SNP", "left_semi")
    )
    return linkage.clump(hits, ld_pairs)


def credible_sets(spark: SparkSession, data_dir: str, max_p: float = 0.01) -> DataFrame:
    """For each independent signal, find the smallest SNP set containing the causal variant with 95% probability."""
    study = Study(spark, data_dir)
    coefficients = checkpoint(study.coefficients)
    ld_pairs = checkpoint(
        linkage.linkage_pairs(
            study.matrix, study.places.join(coefficients, "SNP", "left_semi")
        )
    )
    lead_snps = (
        linkage.clump(coefficients.where(f"p_value <= {max_p}D"), ld_pairs)
        .select("lead_snp")
        .distinct()
    )
    return linkage.credible_sets(lead_snps, ld_pairs, coefficients)


def permutation_threshold(
    spark: SparkSession, data_dir: str, n_permutations: int = 200
) -> DataFrame:
    """Estimate the p-value threshold for a 5% family-wise error rate by permuting subjects."""
    study = Study(spark, data_dir)
    min_p_values = permutation.compute_permutation_min_p(
        study.matrix, study.moments, COGNITIVE_SCORE, n_permutations
    )
    return permutation.compute_fwer_threshold(min_p_values, n_permutations)
