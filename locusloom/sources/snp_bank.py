"""Read the SNP bank, a catalogue of known variants stored as sites-only VCF files or a table of VCF fields."""

from pyspark.sql import DataFrame, SparkSession

from locusloom.functions import text, variants
from locusloom.sources import vcf
from locusloom.sources.lines import read_lines
from locusloom.sources.tables import is_parquet

BANK_SCHEMA = (
    "chrom string, pos bigint, snp_ids string, ref_allele string, alt_alleles string, "
    "qual string, filters string, info string, released_at timestamp"
)


def parse_bank_records(bank: DataFrame) -> DataFrame:
    """Convert SNP bank rows to VCF-style records, keeping ``released_at``."""
    raw_end = variants.info_value(variants.wrap_in_semicolons("info"), "END")
    return bank.selectExpr("*", f"{raw_end} AS written_end").selectExpr(
        "chrom AS contigName",
        "pos - 1 AS start",
        f"{variants.variant_end('pos', 'ref_allele', 'written_end')} AS `end`",
        f"{text.split_field('snp_ids', ';')} AS names",
        "ref_allele AS referenceAllele",
        f"{text.split_field('alt_alleles', ',')} AS alternateAlleles",
        "released_at",
    )


def read_snp_bank(spark: SparkSession, path: str) -> DataFrame:
    """Read SNP bank records from a Parquet table or VCF files."""
    if is_parquet(spark, path):
        return parse_bank_records(spark.read.schema(BANK_SCHEMA).parquet(path))
    return vcf.parse_records(read_lines(spark, path, numbered=False))
