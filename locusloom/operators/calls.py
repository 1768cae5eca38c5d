"""Operators on sequencing genotype calls, as parsed by ``sources.vcf.parse_records``."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from locusloom.functions import variants
from locusloom.functions.sql import exprs
from locusloom.functions.variants import is_called, is_carrier, is_heterozygous
from locusloom.runtime import salted_join
from locusloom.sources import vcf

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def split_multiallelic(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Split records into one variant per alternate allele, in minimal representation and with its allele frequency.

    Nucleotide alleles are upper-cased and trimmed of their common suffix, then their common prefix. Symbolic
    alleles such as ``*`` or ``<DEL>`` are unchanged. ``extra_columns`` are passed through from the records.
    """
    is_nucleotide = (
        r"concat(referenceAllele, '>', allele) RLIKE r'^[ACGTNacgtn]+>[ACGTNacgtn]+\z'"
    )
    return (
        vcf.with_info(records, [vcf.Field("AF", "double", True)])
        .selectExpr("*", "posexplode(alternateAlleles) AS (i, allele)")
        .selectExpr("*", f"{is_nucleotide} AS plain")
        .selectExpr(
            "*",
            "if(plain, translate(referenceAllele, 'acgtn', 'ACGTN'), referenceAllele) AS ref",
            "if(plain, translate(allele, 'acgtn', 'ACGTN'), allele) AS alt",
        )
        .selectExpr(
            "*",
            f"if(plain, {variants.trimmable_prefix_length('reverse(ref)', 'reverse(alt)')}, 0) AS n_last",
        )
        .selectExpr(
            "*",
            "left(ref, length(ref) - n_last) AS ref_head",
            "left(alt, length(alt) - n_last) AS alt_head",
        )
        .selectExpr(
            "*",
            f"if(plain, {variants.trimmable_prefix_length('ref_head', 'alt_head')}, 0) AS n_first",
        )
        .selectExpr(
            "file_name",
            "line_no",
            "i + 1 AS allele_no",
            "contigName",
            "start + n_first AS start",
            "substring(ref_head, n_first + 1) AS referenceAllele",
            "substring(alt_head, n_first + 1) AS alternateAllele",
            "get(INFO_AF, i) AS frequency",
            *extra_columns,
        )
    )


def variant_call_stats(records: DataFrame) -> DataFrame:
    """Compute call rate, allele counts and mean depth for each record that has samples."""
    is_called_expr = is_called("calls")
    count_exprs = {
        "n_samples": "count(*)",
        "n_called": f"count_if({is_called_expr})",
        "n_heterozygous": f"count_if({is_heterozygous('calls')})",
        "n_alleles": f"sum(if({is_called_expr}, size(calls), 0))",
        "n_alternate": f"sum(if({is_called_expr}, size(array_remove(calls, 0)), 0))",
    }
    return (
        vcf.genotype_calls(records)
        .groupBy("file_name", "line_no")
        .agg(
            *exprs(
                *(f"{expr} AS {name}" for name, expr in count_exprs.items()),
                "avg(depth) AS mean_depth",
            )
        )
        .selectExpr(
            "file_name",
            "line_no",
            *count_exprs,
            "n_called / n_samples AS call_rate",
            "try_divide(n_alternate, n_alleles) AS alternate_frequency",
            "mean_depth",
        )
    )


def sample_call_stats(records: DataFrame, column_headers: DataFrame) -> DataFrame:
    """Compute call rate, heterozygosity, private variant count and depth per named sample across all files.

    Carriers are counted within each record's row, and sample names are joined after aggregating by
    file and column, so individual calls are never shuffled.
    """
    count_exprs = {
        "n_genotypes": "count(*)",
        "n_called": f"count_if({is_called('call.calls')})",
        "n_heterozygous": f"count_if({is_heterozygous('call.calls')})",
        "n_private": f"count_if(n_carriers = 1 AND {is_carrier('call.calls')})",
    }
    column_stats = (
        vcf.with_genotypes(records, only=["calls", "depth"])
        .selectExpr(
            "*",
            f"size(filter(genotypes, call -> {is_carrier('call.calls')})) AS n_carriers",
        )
        .selectExpr(
            "file_name", "n_carriers", "posexplode_outer(genotypes) AS (i, call)"
        )
        .groupBy("file_name", "i")
        .agg(
            *exprs(*(f"{expr} AS {name}" for name, expr in count_exprs.items())),
            *exprs("sum(call.depth) AS total_depth", "count(call.depth) AS n_depths"),
        )
    )
    sample_names = column_headers.selectExpr(
        "file_name", "posexplode(sample_names) AS (i, sampleId)"
    )
    return (
        column_stats.join(sample_names.hint("merge"), ["file_name", "i"])
        .groupBy("sampleId")
        .agg(
            *exprs(
                "count(DISTINCT file_name) AS n_files",
                *(f"sum({name}) AS {name}" for name in count_exprs),
                "sum(n_called) / sum(n_genotypes) AS call_rate",
                "try_divide(sum(total_depth), sum(n_depths)) AS mean_depth",
            )
        )
    )


def call_quantiles(
    records: DataFrame, quantiles: Mapping[str, float] = QUANTILES, accuracy: int = 2000
) -> DataFrame:
    """Estimate quantiles of site quality, read depth and genotype quality per contig.

    The relative rank error of each estimate is at most 1 / ``accuracy``.
    """
    probabilities = ", ".join(f"{probability}D" for probability in quantiles.values())

    def aggregate_quantiles(df: DataFrame, *measures: str) -> DataFrame:
        quantile_exprs = (
            f"struct('{name}' AS measure, count({name}) AS n_values, "
            f"approx_percentile(double({name}), array({probabilities}), {accuracy}) AS estimates)"
            for name in measures
        )
        return df.groupBy("contigName").agg(
            *exprs(f"array({', '.join(quantile_exprs)}) AS measures")
        )

    calls = vcf.genotype_calls(records, keep=["contigName"])
    return (
        aggregate_quantiles(records, "qual")
        .union(aggregate_quantiles(calls, "depth", "conditionalQuality"))
        .selectExpr("contigName", "inline(measures)")
        .where("n_values > 0")
        .selectExpr(
            "*", *(f"estimates[{i}] AS {name}" for i, name in enumerate(quantiles))
        )
        .drop("estimates")
    )


def extract_record_dosages(records: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one row per file and biallelic ``SNP``, with each named sample's alternate allele count in ``numbers``.

    Sample names come from the headers in ``lines``. ``SNP`` is the record's first ID; duplicates within a file
    are resolved by keeping the first line. Genotypes with a missing or unknown allele have a null dosage.
    """
    biallelic = records.where(
        "size(alternateAlleles) = 1 AND size(names) > 0"
    ).selectExpr("*", "get(names, 0) AS SNP")
    duplicate_snps = (
        biallelic.groupBy("file_name", "SNP")
        .agg(*exprs("min(line_no) AS first_line", "count(*) AS n_lines"))
        .where("n_lines > 1")
    )
    deduplicated = salted_join(
        biallelic, duplicate_snps, ["file_name", "SNP"], "left", spread_by="line_no"
    ).where("line_no = coalesce(first_line, line_no) AND size(samples) > 0")
    records_with_names = vcf.with_sample_names(deduplicated, lines).where(
        "size(sample_names) > 0"
    )
    is_valid_call = f"{is_called('call.calls')} AND array_max(call.calls) <= 1"
    dosage_expr = (
        f"CASE WHEN {is_valid_call} THEN size(array_remove(call.calls, 0)) END"
    )
    return vcf.with_genotypes(records_with_names, only=["calls"]).selectExpr(
        "file_name",
        "line_no",
        "SNP",
        "sample_names",
        f"transform(slice(genotypes, 1, size(sample_names)), call -> {dosage_expr}) AS numbers",
    )


def explode_dosages(dosages: DataFrame) -> DataFrame:
    """Explode the output of ``extract_record_dosages`` to one row per file, SNP and sample."""
    return dosages.selectExpr("*", "posexplode(numbers) AS (i, number)").selectExpr(
        "file_name", "SNP", "i + 1 AS sample_no", "sample_names[i] AS PTID", "number"
    )
