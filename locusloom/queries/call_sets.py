"""Analyses of the study's VCF call sets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from locusloom.functions.sql import identifier
from locusloom.operators import calls, genotypes, snps
from locusloom.plans import quarantine, variants
from locusloom.queries.study import Study
from locusloom.runtime import broadcast_if_small, scratch_path
from locusloom.sources import vcf


def vcf_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed site columns of every record, including those without an ID."""
    return Study(spark, data_dir).records.select(
        "file_name", "line_no", *vcf.SITE_COLUMNS
    )


def vcf_info_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's INFO field into the typed columns declared in the file headers."""
    study = Study(spark, data_dir)
    fields = vcf.declared_fields(study.vcf_lines)
    columns = map(identifier, vcf.info_columns(fields))
    return vcf.with_info(study.records, fields).select("file_name", "line_no", *columns)


def vcf_genotype_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one genotype call per record and sample, with the sample name from the file header."""
    study = Study(spark, data_dir)
    return vcf.genotype_calls(vcf.with_sample_names(study.records, study.vcf_lines))


def vcf_header_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the INFO and FORMAT fields of all files into one schema, reporting conflicts between files."""
    return vcf.header_schema(Study(spark, data_dir).vcf_lines)


def vcf_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the invalid VCF lines and list each with its problem."""
    vcf_path = Study(spark, data_dir).path("vcf_lines")
    return quarantine.quarantine_vcf(
        spark, vcf_path, scratch_path(spark, "vcf_quarantine")
    ).drop("line_text")


def vcf_to_dosages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each call set as a wide dosage file, and return the dosages in long format."""
    return variants.vcf_to_dosages(
        spark, Study(spark, data_dir).path("vcf_lines"), scratch_path(spark, "dosages")
    )


def split_multiallelic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one variant per alternate allele in minimal representation, with that allele's frequency."""
    return calls.split_multiallelic(Study(spark, data_dir).records)


def recover_variant_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up SNP bank IDs for the records that ingestion would drop for having no ID."""
    study = Study(spark, data_dir)
    return snps.recover_ids(study.records, study.bank)


def variant_call_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute call rate, allele counts and mean depth per record."""
    return calls.variant_call_stats(Study(spark, data_dir).records)


def sample_call_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute call rate, heterozygosity, private variants and depth per sequenced sample."""
    study = Study(spark, data_dir)
    return calls.sample_call_stats(study.records, vcf.column_headers(study.vcf_lines))


def approx_call_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of site quality, depth and genotype quality per contig, for choosing filter thresholds."""
    return calls.call_quantiles(Study(spark, data_dir).records)


def call_array_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sequenced sample's concordance with the same subject's array genotypes, to detect sample swaps."""
    study = Study(spark, data_dir)
    matched_records = study.records.join(
        broadcast_if_small(study.files.snps()), expr("get(names, 0) = SNP"), "left_semi"
    )
    vcf_dosages = calls.explode_dosages(
        calls.extract_record_dosages(matched_records, study.vcf_lines)
    )
    return genotypes.call_concordance(vcf_dosages, study.dosages)
