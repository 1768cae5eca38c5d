"""Reshaping, deduplication and quality control of array and panel genotypes."""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locusloom.functions import text
from locusloom.functions.batches import map_batches
from locusloom.functions.distributions import hardy_weinberg_p_value
from locusloom.functions.sql import compare_ratio, exprs, identifier, evaluate_once
from locusloom.runtime import (
    Measured,
    checkpoint,
    broadcast_if_small,
    materialize_with_metrics,
    salted_join,
    with_group_aggregates,
)
from locusloom.sources.genotype_files import BATCH_COLUMNS, GenotypeFiles

# Per-SNP quality control aggregates over the output of ``subject_dosages``.
CALL_COUNT_AGGREGATES = {
    "n_subjects": "count(*)",
    "n_called": "count(hard_call)",
    **{f"n_{call}": f"count_if(hard_call = {call})" for call in range(3)},
}

# Minor and total allele counts, derived from the aggregates above.
MINOR_ALLELE_COUNT_SQL = "n_1 + 2 * least(n_0, n_2)"
TOTAL_ALLELE_COUNT_SQL = "2 * n_called"


def melt_columns(
    wide: DataFrame, ids: Sequence[str], snp_columns: Sequence[str] | None = None
) -> DataFrame:
    """Unpivot a DataFrame with one column per SNP into (ids..., SNP, number), keeping nulls.

    By default SNP columns are those whose name contains ``rs``. For files, use ``GenotypeFiles``.
    """
    if snp_columns is None:
        snp_columns = [
            name for name in wide.columns if "rs" in name and name not in ids
        ]
    return wide.unpivot(
        list(map(identifier, ids)), list(map(identifier, snp_columns)), "SNP", "number"
    )


def pivot_columns(
    long_df: DataFrame,
    key: str,
    snps: Sequence[str] | None = None,
    value: str = "number",
) -> DataFrame:
    """Pivot (key, SNP, value) to one row per key and one column per SNP. Passing ``snps`` avoids an extra scan."""
    return long_df.groupBy(key).pivot("SNP", snps and list(snps)).agg(F.max(value))


def current_calls(calls: DataFrame) -> DataFrame:
    """Return the latest successful panel call per subject and SNP, breaking ties by the highest ``call_id``."""
    return (
        calls.where("ptid IS NOT NULL AND dosage IS NOT NULL")
        .groupBy("ptid", "snp")
        .agg(*exprs("max(struct(called_at, call_id, dosage)) AS latest"))
        .select("ptid", "snp", "latest.*")
    )


def repeat_discordance(calls: DataFrame) -> DataFrame:
    """Compute failed call counts and the discordance between successful replicate calls for each panel SNP.

    Duplicate records count once, and calls with a null subject are never treated as replicates. Replicate
    discordance estimates the assay's error rate.
    """
    replicate_flags = (
        "ptid IS NOT NULL AND count(dosage) > 1 AS retyped",
        "min(dosage) < max(dosage) AS disagree",
    )
    return (
        calls.select("snp", "ptid", "call_id", "dosage")
        .distinct()
        .groupBy("snp", "ptid")
        .agg(*exprs("count(*) AS n", "count(dosage) AS n_called", *replicate_flags))
        .groupBy("snp")
        .agg(
            *exprs(
                "sum(n) AS n_calls",
                "sum(n - n_called) AS n_failed",
                "count_if(retyped) AS n_retyped",
                "count_if(retyped AND disagree) AS n_discordant",
            )
        )
        .selectExpr("*", "try_divide(n_discordant, n_retyped) AS discordance")
    )


def pivot_panel(calls: DataFrame, snps: Sequence[str]) -> DataFrame:
    """Pivot panel calls to one row per subject, with the latest non-null dosage for each of ``snps``."""
    dosages = (
        calls.where("ptid IS NOT NULL")
        .groupBy(*exprs("ptid AS PTID", "snp AS SNP"))
        .agg(
            *exprs(
                "max_by(dosage, struct(dosage IS NOT NULL, called_at, call_id)) AS number"
            )
        )
    )
    return pivot_columns(dosages, "PTID", snps)


def _with_valid_dosage(cells: DataFrame) -> DataFrame:
    parsed = cells.selectExpr("*", evaluate_once(text.dosage_number("number"), "value"))
    return parsed.selectExpr(
        "*", "CASE WHEN value >= 0 AND value <= 2 THEN value END AS dosage"
    )


def merge_cells(cells: DataFrame, *group_keys: str) -> DataFrame:
    """Deduplicate cells by (group_keys..., PTID, SNP).

    Each output row has ``n_cells``, ``dosage``, ``conflict`` and the minimum ``column_no``.
    """
    return (
        _with_valid_dosage(cells)
        .groupBy(*group_keys, "PTID", "SNP")
        .agg(
            *exprs(
                "count(*) AS n_cells",
                "CASE WHEN min(dosage) = max(dosage) THEN min(dosage) END AS dosage",
                "coalesce(min(dosage) < max(dosage), false) AS conflict",
                "min(column_no) AS column_no",
            )
        )
    )


def subject_dosages(
    files: GenotypeFiles, subjects: Measured | None = None, in_lots: bool = False
) -> DataFrame:
    """Return ``n_cells``, ``dosage``, ``hard_call`` and ``conflict`` for each subject and SNP across all files.

    A cell is valid if it is a number from 0 to 2. The dosage is null if no cell is valid or if valid
    cells differ, which is flagged as a conflict. The hard call is the dosage rounded half up.

    If ``subjects`` is given, the result is filtered to those subjects and includes that table's columns, which
    avoids a join over all cells. With ``in_lots`` these rows also keep ``BATCH_COLUMNS``, so a model can be
    fitted locally to its data.
    """
    unique_cells, replicate_cells = files.cells_by_repetition(subjects)
    extra_columns = (
        [*subjects.frame.drop("PTID").columns, *(BATCH_COLUMNS if in_lots else ())]
        if subjects
        else []
    )
    merged = merge_cells(replicate_cells, *extra_columns).drop("column_no")
    hard_call_sql = "int(dosage >= 0.5D) + int(dosage >= 1.5D) AS hard_call"
    return (
        _with_valid_dosage(unique_cells)
        .selectExpr(
            "PTID",
            "SNP",
            "1L AS n_cells",
            "dosage",
            "false AS conflict",
            *extra_columns,
        )
        .unionByName(merged)
        .selectExpr(
            "PTID",
            "SNP",
            "n_cells",
            "dosage",
            hard_call_sql,
            "conflict",
            *extra_columns,
        )
    )


def snp_quality(dosages: DataFrame) -> DataFrame:
    """Compute the call rate, genotype counts and allele frequency of each SNP."""
    genotype_columns = [f"n_{call}" for call in range(3)]
    return (
        dosages.groupBy("SNP")
        .agg(
            *exprs(
                *(
                    f"{count_sql} AS {name}"
                    for name, count_sql in CALL_COUNT_AGGREGATES.items()
                )
            )
        )
        .selectExpr(
            "SNP",
            "n_subjects",
            "n_called",
            "n_called / n_subjects AS call_rate",
            *genotype_columns,
            f"try_divide(n_1 + 2 * n_2, {TOTAL_ALLELE_COUNT_SQL}) AS frequency",
            f"try_divide({MINOR_ALLELE_COUNT_SQL}, {TOTAL_ALLELE_COUNT_SQL}) AS minor_frequency",
        )
    )


def subject_quality(dosages: DataFrame) -> DataFrame:
    """Compute each subject's call rate and compare their heterozygosity with that expected from allele frequencies."""
    expected_heterozygosity = snp_quality(dosages).selectExpr(
        "SNP", "2 * frequency * (1 - frequency) AS chance"
    )
    return (
        salted_join(dosages, expected_heterozygosity, ["SNP"], spread_by="PTID")
        .groupBy("PTID")
        .agg(
            *exprs(
                "count(*) AS n_snps",
                "count(hard_call) AS n_called",
                "count_if(conflict) AS n_conflicts",
                "count_if(hard_call = 1) AS n_heterozygous",
                "count(hard_call) / count(*) AS call_rate",
                "sum(if(hard_call IS NULL, 0, chance)) AS expected_heterozygous",
            )
        )
        .selectExpr(
            "*",
            "try_divide(n_heterozygous, expected_heterozygous) AS heterozygosity_ratio",
        )
    )


def filter_subjects_by_call_rate(
    files: GenotypeFiles, min_call_rate: Fraction = Fraction(90, 100)
) -> Measured:
    """Return the ``PTID`` of each subject whose fraction of non-null dosages is at least ``min_call_rate``."""
    return materialize_with_metrics(
        subject_dosages(files)
        .groupBy("PTID")
        .agg(*exprs("count(dosage) AS n_called", "count(*) AS n_snps"))
        .where(compare_ratio("n_called", "n_snps", ">=", min_call_rate))
        .select("PTID")
    )


def snp_qc_predicate(
    min_call_rate: Fraction = Fraction(95, 100), min_maf: Fraction = Fraction(1, 100)
) -> str:
    """Build a SQL predicate over ``CALL_COUNT_AGGREGATES`` that checks call rate and minor allele frequency."""
    call_rate_predicate = compare_ratio("n_called", "n_subjects", ">=", min_call_rate)
    return f"{call_rate_predicate} AND {compare_ratio(MINOR_ALLELE_COUNT_SQL, TOTAL_ALLELE_COUNT_SQL, '>=', min_maf)}"


def batch_effects(files: GenotypeFiles) -> DataFrame:
    """Compare each SNP's allele frequency in each file with its frequency in all other files that contain it.

    A large ``z_value`` suggests a failed probe or a file with flipped allele coding. Merging such a file would
    add a spurious signal to the scan. Subjects count once per file, and rows without a subject are excluded.
    """
    unique_cells, replicate_cells = files.cells_by_repetition()
    columns = "SNP", "file_name", "dosage"
    file_counts = checkpoint(
        _with_valid_dosage(unique_cells)
        .select(*columns)
        .union(merge_cells(replicate_cells, "file_name").select(*columns))
        .where("dosage IS NOT NULL")
        .groupBy("SNP", "file_name")
        .agg(*exprs("count(*) AS n_called", "sum(dosage) AS alleles"))
    )
    pooled_aggregates = (
        "sum(n_called) AS n_all",
        "sum(alleles) AS all_alleles",
        "sum(alleles) / sum(2 * n_called) AS pooled",
    )
    std_error_sql = (
        "sqrt(pooled * (1 - pooled) / 2 * (1 / n_called + 1 / (n_all - n_called)))"
    )
    file_frequency_sql = "alleles / (2 * n_called)"
    other_frequency_sql = "(all_alleles - alleles) / (2 * (n_all - n_called))"
    return (
        with_group_aggregates(file_counts, ["SNP"], *pooled_aggregates)
        .where("n_called < n_all")
        .selectExpr(
            "SNP",
            "file_name",
            "n_called",
            f"{file_frequency_sql} AS frequency",
            f"{other_frequency_sql} AS other_frequency",
            f"try_divide({file_frequency_sql} - {other_frequency_sql}, {std_error_sql}) AS z_value",
        )
    )


def hardy_weinberg_test(quality: DataFrame) -> DataFrame:
    """Compute the exact Hardy-Weinberg p-value for each called SNP in the output of ``snp_quality``."""

    def compute_p_values(batch: pa.RecordBatch):
        columns = dict(zip(batch.column_names, batch.columns))
        unique_counts, inverse_indices = np.unique(
            np.column_stack(batch.columns[1:]), axis=0, return_inverse=True
        )
        yield columns | {
            "p_value": np.array(
                [hardy_weinberg_p_value(*counts) for counts in unique_counts.tolist()]
            )[inverse_indices]
        }

    genotype_counts = quality.where("n_called > 0").select("SNP", "n_0", "n_1", "n_2")
    return map_batches(
        genotype_counts,
        compute_p_values,
        "SNP string, n_0 bigint, n_1 bigint, n_2 bigint, p_value double",
    )


def call_concordance(
    vcf_calls: DataFrame,
    dosages: DataFrame,
    min_compared: int = 20,
    threshold: Fraction = Fraction(8, 10),
) -> DataFrame:
    """Compare each VCF sample's (file_name, PTID, SNP, number) with the subject's array calls.

    ``suspect`` flags a possible sample swap: at least ``min_compared`` calls with concordance below ``threshold``.
    """
    calls = vcf_calls.where("number IS NOT NULL").select(
        "file_name", "PTID", "SNP", "number"
    )
    return (
        dosages.where("hard_call IS NOT NULL")
        .join(broadcast_if_small(calls), ["PTID", "SNP"])
        .groupBy("file_name", "PTID")
        .agg(
            *exprs("count(*) AS n_compared", "count_if(number = hard_call) AS n_equal")
        )
        .selectExpr(
            "*",
            "n_equal / n_compared AS concordance",
            f"n_compared >= {min_compared} AND {compare_ratio('n_equal', 'n_compared', '<', threshold)} AS suspect",
        )
    )


def rare_snps(
    quality: DataFrame, maf_threshold: Fraction = Fraction(1, 20)
) -> DataFrame:
    """Return polymorphic SNPs with a minor allele frequency below ``maf_threshold``.

    ``flipped`` marks SNPs whose dosage counts the major allele.
    """
    rare = quality.where(
        f"{MINOR_ALLELE_COUNT_SQL} > 0 AND {compare_ratio(MINOR_ALLELE_COUNT_SQL, TOTAL_ALLELE_COUNT_SQL, '<', maf_threshold)}"
    )
    return rare.selectExpr("SNP", "n_2 > n_0 AS flipped")


def gene_burdens(dosages: DataFrame, gene_snps: Measured) -> DataFrame:
    """Count rare alleles per gene and subject as (GID, PTID, dosage). ``gene_snps`` has (GID, SNP, flipped)."""
    return (
        salted_join(
            dosages.where("hard_call IS NOT NULL"), gene_snps, ["SNP"], spread_by="PTID"
        )
        .groupBy("GID", "PTID")
        .agg(*exprs("double(sum(if(flipped, 2 - hard_call, hard_call))) AS dosage"))
    )
