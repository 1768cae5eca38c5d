"""Queries over the study's subjects: their visits, genotypes, relatedness and ancestry."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from locusloom.models import ancestry, heritability, imputation, prediction
from locusloom.operators import (
    cohort,
    findings,
    genotypes,
    linkage,
    relatedness,
    validation,
)
from locusloom.operators.cohort import COGNITIVE_SCORE
from locusloom.plans import association
from locusloom.queries.study import PANEL_SNPS, Study
from locusloom.runtime import scratch_path


def phenotype_cell_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report values that fail the numeric cast and the range of the remaining values, per site and model input."""
    columns = [name.lower() for name in COGNITIVE_SCORE.columns]
    return validation.audit_cells(
        Study(spark, data_dir).table("pheno_visits"), "site", columns
    )


def base_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the visits of genotyped subjects with observation IDs, and return their keys and model inputs."""
    study = Study(spark, data_dir)
    base_df = association.store_base_data(
        study.phenotypes, study.files, scratch_path(spark, "base_data")
    )
    return base_df.select(
        "ID", "row_id", "file_name", "line_no", "PTID", *COGNITIVE_SCORE.columns
    )


def genotype_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the base data and long-format genotype shards, and return a per-SNP summary of the shards."""
    study = Study(spark, data_dir)
    output_dir = scratch_path(spark, "shards")
    base_df = association.store_base_data(
        study.phenotypes, study.files, f"{output_dir}/base"
    )
    return association.shard_contents(
        association.store_genotype_shards(base_df, study.files, f"{output_dir}/shards"),
        base_df,
    )


def cohort_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the scan includes, duplicates or excludes each subject."""
    study = Study(spark, data_dir)
    return cohort.build_attrition_report(study.visits, study.files)


def subject_score_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subject's first score, last score and annual rate of change."""
    return cohort.compute_score_trends(Study(spark, data_dir).visits)


def spread_genotypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the panel calls to one row per subject and one column per panel SNP."""
    return genotypes.pivot_panel(
        Study(spark, data_dir).table("panel_calls"), PANEL_SNPS
    )


def model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model input table by joining typed visits to each subject's panel dosages."""
    joined_df = cohort.join_phenotypes_genotypes(
        Study(spark, data_dir).phenotypes, spread_genotypes(spark, data_dir)
    )
    return joined_df.select("row_id", "PTID", *COGNITIVE_SCORE.columns, *PANEL_SNPS)


def score_by_genotype(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean score by panel SNP, dosage and visit."""
    study = Study(spark, data_dir)
    return cohort.mean_score_by_genotype(
        study.visits, study.panel_dosages.where(f"SNP IN {PANEL_SNPS}")
    )


def panel_call_discordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failed calls and discordance between a subject's replicate calls, per panel SNP."""
    return genotypes.repeat_discordance(Study(spark, data_dir).table("panel_calls"))


def genotype_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ragged lines, missing or duplicate subjects, and non-numeric values per genotype file."""
    return validation.genotype_file_report(Study(spark, data_dir).files)


def melt_genotypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide genotype files into long-format rows of subject, SNP and raw value."""
    return Study(spark, data_dir).files.cells()


def subject_dosages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned dosage per subject and SNP across all genotype files."""
    return Study(spark, data_dir).dosages


def snp_quality_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute call rate, genotype counts and allele frequency per SNP."""
    return genotypes.snp_quality(Study(spark, data_dir).dosages)


def subject_quality_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute call rate and heterozygosity per subject, to detect failed or contaminated samples."""
    return genotypes.subject_quality(Study(spark, data_dir).dosages)


def genotype_equilibrium_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Hardy-Weinberg exact test per SNP, to detect faulty probes."""
    return genotypes.hardy_weinberg_test(snp_quality_stats(spark, data_dir))


def genotype_batch_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each shared SNP's allele frequency in each genotype file with the other files, to detect allele flips."""
    return genotypes.batch_effects(Study(spark, data_dir).files)


def linkage_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find genotyped SNP pairs in linkage disequilibrium (LD): within 250 kb and with r^2 above 0.2."""
    study = Study(spark, data_dir)
    return linkage.linkage_pairs(study.matrix, study.places)


def linkage_prune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prune genotyped SNPs until no nearby pair has r^2 above 0.5, assigning a proxy to each pruned SNP."""
    study = Study(spark, data_dir)
    high_ld_pairs = linkage.linkage_pairs(
        study.matrix, study.places, min_r2=Fraction(1, 2)
    )
    return linkage.prune(study.places, high_ld_pairs)


def kinship_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of closely related subjects within each genotype file."""
    return relatedness.kinship_pairs(Study(spark, data_dir).matrix)


def family_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group related subjects into families and select one representative per family for an unrelated cohort."""
    study = Study(spark, data_dir)
    return relatedness.family_groups(
        study.matrix, relatedness.kinship_pairs(study.matrix)
    )


def duplicate_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subjects enrolled under two IDs anywhere in the cohort by matching near-identical genotypes."""
    return relatedness.duplicate_subjects(Study(spark, data_dir).matrix)


def ancestry_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each subject onto the top two principal components of the genotypes."""
    return ancestry.compute_principal_components(Study(spark, data_dir).matrix)


def ancestry_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign subjects to three ancestry groups by unsupervised clustering."""
    return ancestry.cluster_subjects(ancestry_components(spark, data_dir))


def score_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cross-validated predictions of each subject's follow-up score from covariates and genotypes."""
    study = Study(spark, data_dir)
    targets = prediction.follow_up_means(study.visits, COGNITIVE_SCORE)
    return prediction.cross_validated_scores(
        targets, COGNITIVE_SCORE.covariates, study.matrix
    )


def snp_heritability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the proportion of follow-up score variance jointly explained by all genotyped SNPs."""
    study = Study(spark, data_dir)
    targets = prediction.follow_up_means(study.visits, COGNITIVE_SCORE)
    return heritability.snp_heritability(
        targets, COGNITIVE_SCORE.covariates, study.matrix
    )


def impute_dosages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing dosages from correlated SNPs, along with a 10% holdout set to measure accuracy.

    A dosage is held out if its subject ID and SNP ID end in the same character.
    """
    return imputation.impute(
        Study(spark, data_dir).matrix, holdout=imputation.same_last_character
    )


def hit_meta_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pool the effect sizes reported by external studies, per trait and SNP."""
    return findings.meta_analysis(Study(spark, data_dir).table("hit_list"))


def polygenic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a polygenic score per subject and trait from the pooled effect sizes of external studies."""
    return findings.polygenic_scores(
        Study(spark, data_dir).dosages, hit_meta_analysis(spark, data_dir)
    )
