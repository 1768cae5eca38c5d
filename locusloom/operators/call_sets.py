"""Merge and filter VCF call sets represented as DataFrames of lines."""

from fractions import Fraction

from pyspark.sql import DataFrame

from locusloom.functions import variants
from locusloom.functions.sql import compare_ratio, exprs, evaluate_once
from locusloom.operators.calls import split_multiallelic
from locusloom.operators.ordering import with_group_row_number
from locusloom.runtime import salted_join
from locusloom.sources import vcf

VARIANT_KEYS = ["contigName", "start", "end", "referenceAllele", "alternateAllele"]


def _normalize_alleles(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per record and alternate allele, with ``VARIANT_KEYS`` normalised to match across files."""
    return split_multiallelic(records, "`end`", *extra_columns).selectExpr(
        f"{variants.strip_chr_prefix('contigName')} AS contigName",
        "start",
        "if(startswith(alternateAllele, '<'), `end`, start + length(referenceAllele)) AS `end`",
        *(
            "referenceAllele",
            "alternateAllele",
            "file_name",
            "line_no",
            "allele_no",
            *extra_columns,
        ),
    )


def merge_genotypes(lines: DataFrame) -> DataFrame:
    """Deduplicate fully called genotypes by variant and named sample.

    Keeps the highest-quality call, breaking ties by first occurrence.
    """
    records = vcf.with_sample_names(vcf.parse_records(lines), lines)
    alleles = _normalize_alleles(records, "format", "samples", "sample_names")
    sort_fields = "-nvl(conditionalQuality, -1) AS doubt, file_name, line_no, allele_no, sample_no"
    count_fields = "size(calls) AS n_alleles, size(calls) - size(array_remove(calls, allele_no)) AS n_alternate"
    return (
        vcf.genotype_calls(
            alleles,
            [
                f"`{name}`"
                for name in (*VARIANT_KEYS, "file_name", "line_no", "allele_no")
            ],
        )
        .where(f"sampleId IS NOT NULL AND {variants.is_called('calls')}")
        .groupBy(*VARIANT_KEYS, "sampleId")
        .agg(
            *exprs(
                f"min(struct({sort_fields}, conditionalQuality, {count_fields})) AS best"
            )
        )
        .select(*VARIANT_KEYS, "sampleId", "best.*")
        .drop("doubt")
    )


def merge_variants(lines: DataFrame, genotypes: DataFrame) -> DataFrame:
    """Return each variant with its source file count and call statistics from the ``merge_genotypes`` output."""
    count_exprs = {
        "n_called": "count(*)",
        "n_alleles": "sum(n_alleles)",
        "n_alternate": "sum(n_alternate)",
        "n_carriers": "count_if(n_alternate > 0)",
    }
    call_counts = genotypes.groupBy(VARIANT_KEYS).agg(
        *exprs(*(f"{expr} AS {name}" for name, expr in count_exprs.items()))
    )
    return (
        _normalize_alleles(vcf.parse_records(lines))
        .groupBy(VARIANT_KEYS)
        .agg(*exprs("count(DISTINCT file_name) AS n_files"))
        .join(call_counts, VARIANT_KEYS, "left")
        .fillna(0, list(count_exprs))
        .selectExpr("*", "try_divide(n_alternate, n_alleles) AS frequency")
    )


def filter_vcf_lines(
    lines: DataFrame,
    min_depth: int = 10,
    min_quality: int = 20,
    min_call_rate: Fraction = Fraction(9, 10),
) -> DataFrame:
    """Return each file's header lines followed by its filtered, deduplicated records in genomic order.

    Calls below ``min_depth`` or ``min_quality`` are set to missing. A record is kept if it passed its filters,
    matches the header's field count, and still meets ``min_call_rate`` after masking.
    """
    records = vcf.parse_records(lines, "line_text").where(
        "size(filters) = 0 OR filters = array('PASS')"
    )
    headers = vcf.column_headers(lines).drop("sample_names")
    field_count = r"length(line_text) - length(replace(line_text, '\t', '')) + 1"
    well_formed = salted_join(
        records, headers, ["file_name"], spread_by="line_no"
    ).where(f"n_fields = {field_count}")
    fails_qc = (
        f"nvl(g.depth < {min_depth} OR g.conditionalQuality < {min_quality}, false)"
    )
    n_passing_calls = (
        f"size(filter(calls, g -> NOT {fails_qc} AND {variants.is_called('g.calls')}))"
    )
    masked_sample = """array_join(transform(split(sample, ':'), (piece, i) ->
        if(i + 1 = array_position(format, 'GT'), regexp_replace(piece, '(?<![^/|])[^/|]*', '.'), piece)), ':')"""
    samples_expr = f"zip_with(samples, calls, (sample, g) -> if({fails_qc}, {masked_sample}, sample))"
    line_expr = rf"concat_ws('\t', substring_index(line_text, '\t', 9), {samples_expr}) AS line_text"
    passing_records = (
        vcf.with_genotypes(well_formed, only=["calls", "depth", "conditionalQuality"])
        .selectExpr(
            *well_formed.drop("end").columns, evaluate_once("genotypes", "calls")
        )
        .where(compare_ratio(n_passing_calls, "size(samples)", ">=", min_call_rate))
        .selectExpr("file_name", "contigName", "start", line_expr)
        .distinct()
    )
    output_lines = lines.where("startswith(line_text, '#')").unionByName(
        passing_records, allowMissingColumns=True
    )
    numbered = with_group_row_number(
        output_lines, ["file_name"], ["contigName", "start", "line_no", "line_text"]
    )
    return numbered.selectExpr("file_name", "place AS line_no", "line_text")
