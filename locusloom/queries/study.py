"""Access to a study directory's seven Parquet tables and the derived views shared across queries."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from locusloom.models import mixed_model
from locusloom.models.moments import compute_subject_moments
from locusloom.operators import cohort, features, gene_mapping, genotypes, snps
from locusloom.operators.blocks import GenotypeMatrix
from locusloom.operators.cohort import COGNITIVE_SCORE
from locusloom.runtime import Measured, checkpoint
from locusloom.sources import gff, vcf
from locusloom.sources.genotype_files import GenotypeFiles
from locusloom.sources.lines import LINES_SCHEMA
from locusloom.sources.snp_bank import BANK_SCHEMA, parse_bank_records

SCHEMAS = {
    "snp_bank": BANK_SCHEMA,
    "vcf_lines": LINES_SCHEMA,
    "gff_lines": LINES_SCHEMA,
    "geno_lines": LINES_SCHEMA,
    "pheno_visits": (
        "row_id bigint, ptid string, visit_code string, exam_date string, site string, diagnosis string, "
        "age string, pteducat string, mmse_bl string, mmse string, remarks string, entered_at timestamp"
    ),
    "panel_calls": "call_id bigint, ptid string, snp string, dosage int, called_at timestamp",
    "hit_list": "snp string, study string, trait string, beta string, se string, pval string, note string",
}

# SNP IDs on the lab's genotyping panel.
PANEL_SNPS = tuple(f"rs{number}" for number in range(901, 913))


def normalize_visit_columns(pheno_visits: DataFrame) -> DataFrame:
    """Rename the subject ID and model input columns to the casing the models expect."""
    return pheno_visits.withColumnsRenamed(
        {name.lower(): name for name in ("PTID", *COGNITIVE_SCORE.columns)}
    )


def typed_visits(pheno_visits: DataFrame) -> DataFrame:
    """Apply ``normalize_visit_columns`` and cast the model inputs to numeric."""
    return cohort.cast_numeric(
        normalize_visit_columns(pheno_visits), COGNITIVE_SCORE.columns
    )


@dataclass
class Study:
    """Reader for the tables in ``SCHEMAS``, each at ``<folder>/<name>.parquet``. Derived views are built lazily."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    @cached_property
    def vcf_lines(self) -> DataFrame:
        return self.table("vcf_lines")

    @cached_property
    def records(self) -> DataFrame:
        return vcf.parse_records(self.vcf_lines)

    @cached_property
    def bank(self) -> DataFrame:
        return parse_bank_records(self.table("snp_bank"))

    @cached_property
    def snp_table(self) -> DataFrame:
        """The SNP table, including the ``released_at`` column."""
        return snps.snp_table(self.bank, "released_at")

    @cached_property
    def features(self) -> DataFrame:
        return gff.parse_features(
            self.table("gff_lines"), keep=["file_name", "line_no"]
        )

    @cached_property
    def gene_table(self) -> DataFrame:
        return features.gene_table(self.features)

    @cached_property
    def visits(self) -> DataFrame:
        """All visits, with model inputs cast to numeric."""
        return typed_visits(self.table("pheno_visits"))

    @cached_property
    def phenotypes(self) -> DataFrame:
        """Visits that have a raw outcome value, with model inputs cast to numeric."""
        return cohort.prepare_phenotypes(
            normalize_visit_columns(self.table("pheno_visits"))
        )

    @cached_property
    def panel_dosages(self) -> DataFrame:
        """The current lab panel calls as (PTID, SNP, dosage)."""
        return genotypes.current_calls(self.table("panel_calls")).selectExpr(
            "ptid AS PTID", "snp AS SNP", "dosage"
        )

    @cached_property
    def files(self) -> GenotypeFiles:
        return GenotypeFiles(self.table("geno_lines"))

    @cached_property
    def dosages(self) -> DataFrame:
        return genotypes.subject_dosages(self.files)

    @cached_property
    def matrix(self) -> GenotypeMatrix:
        return GenotypeMatrix.from_files(self.files)

    @cached_property
    def genotyped_snp_table(self) -> DataFrame:
        """The SNP table filtered to the SNPs in the genotype files."""
        return snps.filter_by_ids(self.snp_table, self.files.snps(named_only=True))

    @cached_property
    def places(self) -> DataFrame:
        """Current positions (SNP, CH, POS) of the genotyped SNPs found in the SNP bank."""
        return checkpoint(
            snps.current_places(self.genotyped_snp_table).selectExpr(
                "ID AS SNP", "CH", "POS"
            )
        )

    @cached_property
    def gene_entries(self) -> DataFrame:
        """SNP-gene map entries (ID, GID, diameter) for the genotyped SNPs."""
        return gene_mapping.build_snp_gene_entries(
            self.genotyped_snp_table, self.gene_table
        )

    @cached_property
    def moments(self) -> Measured:
        return compute_subject_moments(self.visits, COGNITIVE_SCORE)

    @cached_property
    def copies(self) -> DataFrame:
        """Genotype line counts per subject (PTID, copies). Each visit counts as one observation per line."""
        return self.files.subject_lines.groupBy("PTID").count().toDF("PTID", "copies")

    @cached_property
    def fits(self) -> DataFrame:
        """Model fits from the default association scan, including failed fits."""
        return mixed_model.scan_files(self.moments, self.files)

    @cached_property
    def coefficients(self) -> DataFrame:
        return mixed_model.coefficient_table(self.fits)
