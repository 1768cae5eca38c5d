"""Jobs that load VCF call sets."""

from pyspark.sql import DataFrame, SparkSession

from locusloom.operators import call_sets, calls
from locusloom.operators.snps import explode_variant_ids
from locusloom.runtime import checkpoint
from locusloom.sources import vcf
from locusloom.sources.genotype_files import write_genotype_files
from locusloom.sources.lines import read_lines, read_named_lines, write_lines
from locusloom.sources.tables import preview, write_table


def ingest_variants(
    spark: SparkSession,
    vcf_path: str,
    save_path: str,
    format: str = "parquet",
    show: bool = True,
    all_format_fields: bool = False,
) -> DataFrame:
    """Load VCF files into a table with one row per variant ID, typed INFO columns and genotypes.

    Genotypes include GT, DP, GQ and AD; ``all_format_fields`` adds every key declared in a header, such as
    imputed dosages. The table is fully overwritten, so a rerun leaves no stale rows. Returns the stored table.
    """
    records = vcf.read_vcf(spark, vcf_path, all_format_fields=all_format_fields)
    stored = write_table(explode_variant_ids(records), save_path, format)
    if show:
        preview(stored)
    return stored


def vcf_to_dosages(spark: SparkSession, vcf_path: str, save_path: str) -> DataFrame:
    """Convert each VCF file into a wide dosage CSV file that the association scan can read.

    Returns the dosages in long format.
    """
    lines = read_lines(spark, vcf_path)
    dosages = checkpoint(calls.extract_record_dosages(vcf.parse_records(lines), lines))
    write_genotype_files(dosages, save_path)
    return calls.explode_dosages(dosages)


def merge_call_sets(
    spark: SparkSession, vcf_path: str, variant_path: str, genotype_path: str
) -> DataFrame:
    """Merge VCF files into one stored call set, deduplicating variants and each variant's samples.

    A sample's genotype stays missing if no file calls it at that variant. Returns the variants with cohort-wide counts.
    """
    lines = read_named_lines(spark, vcf_path)
    genotypes = write_table(call_sets.merge_genotypes(lines), genotype_path)
    return write_table(call_sets.merge_variants(lines, genotypes), variant_path)


def filter_call_sets(
    spark: SparkSession,
    vcf_path: str,
    save_path: str,
    min_depth: int = 10,
    min_quality: int = 20,
) -> DataFrame:
    """Mask low-quality calls, drop failed and low-call-rate sites, and write a filtered, sorted copy of each VCF file.

    Returns the written lines.
    """
    lines = call_sets.filter_vcf_lines(
        read_named_lines(spark, vcf_path), min_depth, min_quality
    )
    write_lines(lines, save_path)
    return lines
