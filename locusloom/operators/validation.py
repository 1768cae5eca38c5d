"""Data quality checks that report raw input the readers would silently skip or mismatch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from locusloom.functions import text, variants
from locusloom.functions.sql import exprs, identifier
from locusloom.operators.features import select_genes
from locusloom.operators.ordering import with_preceding_max
from locusloom.runtime import checkpoint, broadcast_if_small, salted_join
from locusloom.sources import gff, vcf
from locusloom.sources.genotype_files import GenotypeFiles
from locusloom.sources.lines import with_tab_fields

_LINE_KEY = ["file_name", "line_no"]

# Compare lines by digest to avoid shuffling their text.
_DIGEST_SQL = "unhex(sha2(line_text, 256)) AS digest"


def _with_duplicate_flag(lines: DataFrame) -> DataFrame:
    """Add a ``repeated`` flag that is true if an earlier line in the file has the same ``digest``."""
    duplicates = (
        lines.groupBy("file_name", "digest")
        .agg(*exprs("min(line_no) AS first_line", "count(*) AS n_copies"))
        .where("n_copies > 1")
    )
    joined = salted_join(
        lines, duplicates, ["file_name", "digest"], "left", spread_by="line_no"
    )
    return joined.selectExpr("*", "line_no > first_line AS repeated")


def find_vcf_problems(lines: DataFrame) -> DataFrame:
    """Return the invalid lines of VCF files, each with the first ``problem`` that applies."""
    parse_error_sql = r"""CASE WHEN line_text = '' THEN 'blank'
                          WHEN size(field) < 8 THEN 'too_few_fields'
                          WHEN field[1] NOT RLIKE r'^[0-9]{1,18}\z' THEN 'bad_position'
                          WHEN field[0] = '' OR field[3] = '' THEN 'missing_field' END"""
    consistency_error_sql = """CASE WHEN n_fields IS NULL THEN 'no_header'
                        WHEN n_written != n_fields THEN 'field_count'
                        WHEN repeated THEN 'repeated'
                        WHEN pos < furthest THEN 'out_of_order' END"""
    parsed = checkpoint(
        with_tab_fields(lines.where("NOT startswith(line_text, '#')")).selectExpr(
            *_LINE_KEY,
            f"{parse_error_sql} AS problem",
            "size(field) AS n_written",
            "field[0] AS contig",
            "try_cast(get(field, 1) AS bigint) AS pos",
            _DIGEST_SQL,
        )
    )
    records = parsed.where("problem IS NULL")
    with_max_pos = with_preceding_max(
        records, ["file_name", "contig"], "line_no", "pos", "furthest"
    )
    flagged = _with_duplicate_flag(records).join(
        with_max_pos.where("pos < furthest").select(*_LINE_KEY, "furthest"),
        _LINE_KEY,
        "left",
    )
    return (
        salted_join(
            flagged,
            vcf.column_headers(lines).drop("sample_names"),
            ["file_name"],
            "left",
            spread_by="line_no",
        )
        .selectExpr(*_LINE_KEY, f"{consistency_error_sql} AS problem")
        .union(parsed.select(*_LINE_KEY, "problem"))
        .where("problem IS NOT NULL")
    )


def find_gff_problems(lines: DataFrame) -> DataFrame:
    """Return one row per GFF3 line and ``problem``: malformed, reversed, repeated, orphan or outside_parent."""
    fasta_starts = (
        lines.where("line_text = '##FASTA'")
        .groupBy("file_name")
        .agg(*exprs("min(line_no) AS fasta_line"))
    )
    unparseable = lines.where(
        f"line_text != '' AND NOT startswith(line_text, '#') AND NOT {gff.IS_FEATURE_SQL}"
    )
    malformed = salted_join(
        unparseable.select(_LINE_KEY), fasta_starts, ["file_name"], "left"
    ).where("fasta_line IS NULL OR line_no < fasta_line")
    features = checkpoint(
        gff.parse_features(
            lines.selectExpr("*", _DIGEST_SQL), keep=[*_LINE_KEY, "digest"]
        ).select(*_LINE_KEY, "digest", "seqId", "start", "end", "ID", "Parent")
    )
    return (
        malformed.selectExpr(*_LINE_KEY, "'malformed' AS problem")
        .union(features.where("start >= `end`").selectExpr(*_LINE_KEY, "'reversed'"))
        .union(
            _with_duplicate_flag(features)
            .where("repeated")
            .selectExpr(*_LINE_KEY, "'repeated'")
        )
        .union(_find_parent_problems(features))
    )


def _find_parent_problems(features: DataFrame) -> DataFrame:
    """Find child features whose parent ID is unknown, or that no feature with that ID contains.

    Many features can share an ID, so a running maximum replaces pairwise comparison: a child is
    contained if the maximum end among parents starting at or before it is at least its own end.
    """
    position_keys = ["ID", "contig", "start"]
    children = features.selectExpr(
        *_LINE_KEY, "explode(Parent) AS ID", "seqId AS contig", "start", "`end`"
    )
    parents = features.where("ID IS NOT NULL").selectExpr(
        "ID", "seqId AS contig", "start", "`end` AS own_end"
    )
    starts = (
        parents.unionByName(children.select(position_keys), allowMissingColumns=True)
        .groupBy(position_keys)
        .agg(*exprs("max(own_end) AS own_end"))
    )
    problem_sql = """CASE WHEN known IS NULL THEN 'orphan'
                      WHEN NOT coalesce(greatest(own_end, earlier_end) >= `end`, false) THEN 'outside_parent' END"""
    joined = salted_join(
        children, parents.selectExpr("ID", "true AS known").distinct(), ["ID"], "left"
    )
    return (
        salted_join(
            joined,
            with_preceding_max(
                starts, ["ID", "contig"], "start", "own_end", "earlier_end"
            ),
            position_keys,
            "left",
        )
        .selectExpr(*_LINE_KEY, f"{problem_sql} AS problem")
        .where("problem IS NOT NULL")
        .distinct()
    )


def with_line_text(problems: DataFrame, lines: DataFrame) -> DataFrame:
    """Add the text of each invalid line."""
    return lines.join(broadcast_if_small(problems), _LINE_KEY).select(
        *_LINE_KEY, "problem", "line_text"
    )


def genotype_file_report(files: GenotypeFiles) -> DataFrame:
    """Report each genotype file's size, ragged lines, missing or duplicate subjects, and null or non-numeric cells."""
    line_counts = (
        files.subject_lines.groupBy("file_name", "PTID")
        .agg(
            *exprs(
                "count(*) AS n",
                "count_if(size(split(line_text, ',')) != n_columns) AS n_ragged",
            )
        )
        .groupBy("file_name")
        .agg(
            *exprs(
                "sum(n) AS n_lines",
                "sum(n_ragged) AS n_ragged",
                "sum(if(PTID IS NULL, n, 0)) AS n_without_subject",
                "count_if(PTID IS NOT NULL AND n > 1) AS n_repeated_subjects",
            )
        )
    )
    cell_counts = (
        files.cells()
        .groupBy("file_name")
        .agg(
            *exprs(
                "count_if(number IS NULL) AS n_null_cells",
                f"count(number) - count({text.dosage_number('number')}) AS n_text_cells",
            )
        )
    )
    return (
        files.headers.frame.selectExpr(
            "file_name", "bigint(n_columns)", "bigint(n_snp_columns)"
        )
        .join(line_counts, "file_name", "left")
        .join(cell_counts, "file_name", "left")
        .fillna(0)
    )


def audit_cells(cells: DataFrame, group_col: str, columns: Sequence[str]) -> DataFrame:
    """Profile each text column by ``group_col``: null, numeric and unparseable counts, plus min, max and mean."""
    return (
        cells.unpivot(
            identifier(group_col),
            [identifier(name) for name in columns],
            "column_name",
            "cell",
        )
        .selectExpr("*", f"{text.number('cell')} AS value")
        .groupBy(identifier(group_col), "column_name")
        .agg(
            *exprs(
                "count_if(cell IS NULL) AS n_null",
                "count(value) AS n_numbers",
                "count(cell) - count(value) AS n_unreadable",
                "min(value) AS min_value",
                "max(value) AS max_value",
                "avg(value) AS mean_value",
            )
        )
    )


def audit_contigs(
    bank: DataFrame, records: DataFrame, gene_table: DataFrame
) -> DataFrame:
    """Count bank rows, call records and genes per contig, and suggest a ``chr``-prefix alias if only it has genes."""
    alias_sql = f"if(startswith(contig, 'chr'), {variants.strip_chr_prefix('contig')}, concat('chr', contig))"
    gene_contigs_sql = "collect_set(if(n_genes > 0, contig, NULL)) OVER (PARTITION BY regexp_replace(contig, '^(chr)+', ''))"
    count_cols = ("n_bank_rows", "n_call_records", "n_genes")
    return (
        bank.selectExpr("contigName AS contig", "0 AS kind")
        .union(records.selectExpr("contigName", "1"))
        .union(select_genes(gene_table).selectExpr("CH", "2"))
        .where("contig IS NOT NULL")
        .groupBy("contig")
        .agg(
            *exprs(
                *(
                    f"count_if(kind = {kind}) AS {name}"
                    for kind, name in enumerate(count_cols)
                )
            )
        )
        .selectExpr("*", f"{alias_sql} AS other", f"{gene_contigs_sql} AS spellings")
        .selectExpr(
            "contig",
            *count_cols,
            "if(n_genes = 0 AND array_contains(spellings, other), other, NULL) AS suggested",
        )
    )
