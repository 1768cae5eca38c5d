"""End-to-end study pipeline, from raw files to a report of every SNP's test result and genes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from locusloom.operators.cohort import COGNITIVE_SCORE
from locusloom.operators.intervals import DEFAULT_FLANK
from locusloom.plans import annotate, annotation_db, association


def annotated_scan_report(
    spark: SparkSession,
    pheno_path: str,
    geno_path: str,
    snp_bank_path: str,
    gff_path: str,
    database_path: str,
    report_path: str,
    flank: int = DEFAULT_FLANK,
    snp_partitions: int | None = None,
    outcome: str = COGNITIVE_SCORE.outcome,
    covariates: Sequence[str] = COGNITIVE_SCORE.covariates,
) -> DataFrame:
    """Build the annotation database and map, run the scan, and write each coefficient with its genes to one CSV file.

    Genotype cells may be quoted. Writes ``gene_bank``, ``gene_table``, ``snp_table``, ``map``, ``base`` and
    ``coefficients`` under ``database_path``; a rerun overwrites them and the report. Returns the written rows.
    """
    gene_map = annotation_db.map_snps_to_genes(
        spark,
        *(f"{database_path}/{name}" for name in ("gene_table", "snp_table", "map")),
        flank,
        build=True,
        gff_path=gff_path,
        snp_bank_path=snp_bank_path,
        gene_bank_path=f"{database_path}/gene_bank",
        snp_partitions=snp_partitions,
    )
    paths = (
        pheno_path,
        geno_path,
        f"{database_path}/base",
        f"{database_path}/coefficients",
    )
    coefficients = association.association_scan(
        spark, *paths, outcome=outcome, covariates=covariates, quoted=True
    )
    return annotate.annotate_list(coefficients, gene_map, "SNP", "ID", report_path)
