"""Jobs that quarantine invalid input lines, with their text and the failure reason."""

from pyspark.sql import DataFrame, SparkSession

from locusloom.operators import validation
from locusloom.sources.lines import read_lines
from locusloom.sources.tables import write_table


def quarantine_vcf(spark: SparkSession, vcf_path: str, save_path: str) -> DataFrame:
    """Write the invalid lines of VCF files as (file_name, line_no, problem, line_text)."""
    lines = read_lines(spark, vcf_path)
    return write_table(
        validation.with_line_text(validation.find_vcf_problems(lines), lines), save_path
    )


def quarantine_gff(spark: SparkSession, gff_path: str, save_path: str) -> DataFrame:
    """Write the invalid lines of GFF3 files as (file_name, line_no, problem, line_text)."""
    lines = read_lines(spark, gff_path)
    return write_table(
        validation.with_line_text(validation.find_gff_problems(lines), lines), save_path
    )
