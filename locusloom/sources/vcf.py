"""Parse VCF text into typed DataFrames. Parsing uses column expressions, so Spark prunes unused fields."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from locusloom.functions import text, variants
from locusloom.functions.sql import make_unique_names, exprs, identifier, literal
from locusloom.runtime import salted_join
from locusloom.sources.lines import read_lines, with_tab_fields

SITE_COLUMNS = (
    "contigName",
    "start",
    "end",
    "names",
    "referenceAllele",
    "alternateAlleles",
    "qual",
    "filters",
)

# A record line has at least eight fields, with a CHROM, a numeric POS and a REF.
IS_RECORD_SQL = (
    r"line_text RLIKE r'^[^#\t][^\t]*\t[0-9]{1,18}\t[^\t]*\t[^\t]+(\t[^\t]*){3}\t'"
)

# Each declared field becomes a column. Exceeding this limit indicates corrupt headers.
MAX_FIELDS = 10_000

_QUOTED_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"?'
_PARSERS_BY_TYPE = {
    "bigint": text.whole_number,
    "double": text.number,
    "string": text.present,
}


class Field(NamedTuple):
    """An INFO or FORMAT field, with a type compatible with every file that declares it."""

    field_id: str
    value_type: str
    is_array: bool

    def read(self, value: str) -> str:
        """Build SQL that parses a raw value into this field's type."""
        parser = _PARSERS_BY_TYPE.get(self.value_type, text.present)
        if self.is_array:
            return f"transform(split({text.present(value)}, ','), item -> {parser('item')})"
        return parser(value)


def _parse_declarations(lines: DataFrame) -> DataFrame:
    """Return one row per file and distinct ``##INFO`` or ``##FORMAT`` definition, with its first line number."""
    body = rf"""regexp_extract(line_text, r'<((?:[^>"]++|{_QUOTED_STRING_PATTERN})*+)', 1)"""
    settings = (
        rf"""regexp_extract_all({body}, r'(?:[^,"]++|{_QUOTED_STRING_PATTERN})++', 0)"""
    )

    def extract_setting_sql(key: str) -> str:
        return f"substring(get(filter(settings, item -> startswith(item, '{key}=')), 0), {len(key) + 2})"

    return (
        lines.where(
            "startswith(line_text, '##INFO=<') OR startswith(line_text, '##FORMAT=<')"
        )
        .selectExpr("*", f"{settings} AS settings")
        .selectExpr(
            "file_name",
            "line_no",
            "substring(substring_index(line_text, '=', 1), 3) AS section",
            f"{extract_setting_sql('ID')} AS field_id",
            f"{extract_setting_sql('Number')} AS arity",
            f"{extract_setting_sql('Type')} AS kind",
        )
        .dropna()
        .groupBy("file_name", "section", "field_id", "arity", "kind")
        .agg(*exprs("min(line_no) AS line_no"))
    )


_MERGED_TYPE_SQL = (
    """CASE WHEN every(kind = 'Flag') THEN 'boolean'
            WHEN every(kind = 'Integer') THEN 'bigint'
            WHEN every(kind IN ('Integer', 'Float')) THEN 'double'
            ELSE 'string' END AS value_type""",
    "any(kind != 'Flag') AND any(arity != '1') AS is_array",
)


def header_schema(lines: DataFrame) -> DataFrame:
    """Merge all files' declarations into one row per section and field, widening to a common type."""
    counts = (
        "count(DISTINCT file_name) AS n_files",
        "count(DISTINCT arity, kind) AS n_definitions",
    )
    return (
        _parse_declarations(lines)
        .groupBy("section", "field_id")
        .agg(*exprs(*counts, *_MERGED_TYPE_SQL))
    )


def declared_fields(lines: DataFrame, section: str = "INFO") -> list[Field]:
    """Return the merged fields of a header section, ordered as in the file that declares the most fields."""
    rows = (
        _parse_declarations(
            lines.where(f"startswith(line_text, {literal(f'##{section}=<')})")
        )
        .selectExpr("*", "count(*) OVER (PARTITION BY file_name) AS n_declared")
        .groupBy("field_id")
        .agg(
            *exprs(
                *_MERGED_TYPE_SQL,
                "min(struct(-n_declared, file_name, line_no)) AS place",
            )
        )
        .orderBy("place")
        .drop("place")
        .take(MAX_FIELDS + 1)
    )
    if len(rows) > MAX_FIELDS:
        raise ValueError(
            f"The headers declare more than {MAX_FIELDS} {section} fields."
        )
    return [Field(*row) for row in rows]


def column_headers(lines: DataFrame) -> DataFrame:
    """Parse ``n_fields`` and ``sample_names`` from each file's first ``#CHROM`` line."""
    return (
        lines.where("startswith(line_text, '#CHROM')")
        .groupBy("file_name")
        .agg(*exprs(r"split(min_by(line_text, line_no), '\t') AS names"))
        .selectExpr(
            "file_name",
            "size(names) AS n_fields",
            "slice(names, 10, size(names)) AS sample_names",
        )
    )


def parse_records(lines: DataFrame, *keep: str) -> DataFrame:
    """Parse each record into its source location, ``SITE_COLUMNS``, and raw ``info``, ``format`` and ``samples``.

    Intervals are 0-based and half-open. Non-record lines are skipped. ``keep`` lists extra columns to pass through.
    """
    return (
        with_tab_fields(lines.where(IS_RECORD_SQL), limit=10)
        .selectExpr(
            "*",
            "try_cast(field[1] AS bigint) AS pos",
            f"{variants.wrap_in_semicolons('field[7]')} AS info",
        )
        .selectExpr("*", f"{variants.info_value('info', 'END')} AS written_end")
        .selectExpr(
            "file_name",
            "line_no",
            "field[0] AS contigName",
            "pos - 1 AS start",
            f"{variants.variant_end('pos', 'field[3]', 'written_end')} AS `end`",
            f"{text.split_field('field[2]', ';')} AS names",
            "field[3] AS referenceAllele",
            f"{text.split_field('field[4]', ',')} AS alternateAlleles",
            f"{text.number('field[5]')} AS qual",
            f"{text.split_field('field[6]', ';')} AS filters",
            "info",
            "split(get(field, 8), ':') AS format",
            r"coalesce(split(get(field, 9), '\t'), array()) AS samples",
            *keep,
        )
    )


def info_columns(fields: Sequence[Field]) -> list[str]:
    """Return the column name for each INFO field."""
    return make_unique_names(f"INFO_{field.field_id}" for field in fields)


def with_info(records: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Add one typed ``INFO_<key>`` column per field. A flag is true or null, never false."""
    value_exprs = [
        (
            variants.info_flag("info", field.field_id)
            if field.value_type == "boolean"
            else field.read(variants.info_value("info", field.field_id))
        )
        for field in fields
    ]
    return records.selectExpr("*", *value_exprs).toDF(
        *records.columns, *info_columns(fields)
    )


def with_sample_names(records: DataFrame, lines: DataFrame) -> DataFrame:
    """Add the ``sample_names`` of each record's file."""
    return salted_join(
        records,
        column_headers(lines).drop("n_fields"),
        ["file_name"],
        "left",
        spread_by="line_no",
    )


def _with_format_indices(
    records: DataFrame, extra_format: Sequence[Field] = ()
) -> DataFrame:
    """Add ``place``, the index of each requested key in the record's FORMAT, computed once for all samples."""
    keys = ["GT", "DP", "GQ", "AD", *(field.field_id for field in extra_format)]
    indices = ", ".join(
        f"int(array_position(format, {literal(key)})) - 1" for key in keys
    )
    return records.selectExpr("*", f"array({indices}) AS place")


def _call_value_exprs(extra_format: Sequence[Field] = ()) -> dict[str, str]:
    """Build SQL for each genotype call field from ``place`` (FORMAT indices) and ``pieces`` (the split sample)."""
    genotype, depth, quality, allele_depths, *extra_values = (
        f"get(pieces, place[{i}])" for i in range(4 + len(extra_format))
    )
    value_exprs = {
        "calls": variants.parse_allele_calls(genotype),
        "phased": f"coalesce(contains({genotype}, '|'), false)",
        "depth": text.parse_unsigned_int(depth),
        "conditionalQuality": text.parse_unsigned_int(quality),
        "alleleDepths": rf"""CASE WHEN {allele_depths} RLIKE r'^[0-9]{{1,9}}(?:,[0-9]{{1,9}})*+\z'
                                  THEN try_cast(split({allele_depths}, ',') AS array<int>) END""",
    }
    names = make_unique_names(
        (field.field_id for field in extra_format), taken=["sampleId", *value_exprs]
    )
    return value_exprs | {
        name: field.read(value)
        for name, field, value in zip(names, extra_format, extra_values)
    }


def with_genotypes(
    records: DataFrame, extra_format: Sequence[Field] = (), only: Sequence[str] = ()
) -> DataFrame:
    """Add ``genotypes``, an array with one struct per sample in input order.

    ``extra_format`` adds FORMAT fields beyond GT, DP, GQ and AD; ``only`` limits the struct to the listed fields.
    If the records have a ``sample_names`` column, each struct also gets a ``sampleId``.
    """
    value_exprs = _call_value_exprs(extra_format)
    if "sample_names" in records.columns:
        value_exprs = {"sampleId": "get(sample_names, i)"} | value_exprs
    struct_fields = ", ".join(
        f"{literal(name)}, {value_exprs[name]}" for name in only or value_exprs
    )
    split_samples = "transform(samples, sample -> split(sample, ':'))"
    genotypes = f"transform({split_samples}, (pieces, i) -> named_struct({struct_fields})) AS genotypes"
    return (
        _with_format_indices(records, extra_format)
        .selectExpr("*", genotypes)
        .drop("place")
    )


def genotype_calls(
    records: DataFrame, keep: Sequence[str] = ("file_name", "line_no")
) -> DataFrame:
    """Explode each record into one row per sample, with ``sampleId`` if the records have ``sample_names``."""
    sample_id_exprs = (
        ["get(sample_names, i) AS sampleId"]
        if "sample_names" in records.columns
        else []
    )
    value_exprs = [f"{value} AS {name}" for name, value in _call_value_exprs().items()]
    return (
        _with_format_indices(records)
        .selectExpr("*", "posexplode_outer(samples) AS (i, sample)")
        .where("i >= 0")
        .selectExpr("*", "split(sample, ':') AS pieces")
        .selectExpr(*keep, "i + 1 AS sample_no", *sample_id_exprs, *value_exprs)
    )


def parse_variants(
    records: DataFrame, info_fields: Sequence[Field], extra_format: Sequence[Field] = ()
) -> DataFrame:
    """Return fully typed records: source location, site columns, one column per INFO field, and ``genotypes``."""
    typed_df = with_genotypes(with_info(records, info_fields), extra_format)
    info_identifiers = map(identifier, info_columns(info_fields))
    return typed_df.select(
        "file_name", "line_no", *SITE_COLUMNS, *info_identifiers, "genotypes"
    )


def read_vcf(
    spark: SparkSession,
    path: str,
    flatten_info: bool = True,
    include_sample_ids: bool = False,
    all_format_fields: bool = False,
) -> DataFrame:
    """Read VCF files as one row per record, with a schema derived from all their headers.

    With ``flatten_info=False`` the INFO columns are omitted, which saves a pass over the headers.
    """
    lines = read_lines(spark, path, numbered=include_sample_ids)
    records = parse_records(lines)
    if include_sample_ids:
        records = with_sample_names(records, lines)
    info_fields = declared_fields(lines) if flatten_info else []
    format_fields = declared_fields(lines, "FORMAT") if all_format_fields else []
    extra_format = [
        field
        for field in format_fields
        if field.field_id not in ("GT", "DP", "GQ", "AD")
    ]
    return parse_variants(records, info_fields, extra_format).drop(
        "file_name", "line_no"
    )
