"""Read GFF3 annotations into a DataFrame with one row per feature and one column per attribute."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from locusloom.functions import text
from locusloom.functions.sql import make_unique_names, literal, evaluate_once
from locusloom.sources.lines import read_lines, with_tab_fields

# Attributes that identify and link features; they are always included as columns.
CORE_ATTRIBUTES = ("ID", "Name", "Parent")
LIST_ATTRIBUTES = ("Parent", "Alias")

# A feature line has exactly nine fields, with numeric coordinates.
IS_FEATURE_SQL = (
    r"line_text RLIKE r'^(?!#)([^\t]*\t){3}([0-9]{1,18}\t){2}([^\t]*\t){3}[^\t]*\z'"
)

# Each attribute key becomes a column. Exceeding this limit indicates corrupt input.
MAX_ATTRIBUTES = 10_000

_FIXED_COLUMNS = {
    "seqId": text.present("field[0]"),
    "source": text.present("field[1]"),
    "type": text.present("field[2]"),
    "start": "try_cast(field[3] AS bigint) - 1",
    "end": "try_cast(field[4] AS bigint)",
    "score": text.number("field[5]"),
    "strand": text.present("field[6]"),
    "phase": f"try_cast({text.whole_number('field[7]')} AS int)",
}


def attribute_keys(lines: DataFrame) -> list[str]:
    """Return the sorted, distinct attribute keys across all features."""
    rows = (
        lines.where(IS_FEATURE_SQL)
        .selectExpr(
            r"explode(split(substring_index(line_text, '\t', -1), ';')) AS entry"
        )
        .where("instr(entry, '=') > 1")
        .selectExpr("substring_index(entry, '=', 1) AS key")
        .distinct()
        .orderBy("key")
        .take(MAX_ATTRIBUTES + 1)
    )
    if len(rows) > MAX_ATTRIBUTES:
        raise ValueError(
            f"The annotation has more than {MAX_ATTRIBUTES} attribute keys."
        )
    return [row.key for row in rows]


def _raw_value_sql(key: str) -> str:
    search_args = f"attributes, {literal(f';{key}=')}"
    value = f"substring_index(substring(attributes, instr({search_args}) + {len(key) + 2}), ';', 1)"
    return f"CASE WHEN contains({search_args}) THEN {value} END"


def _decoded_value_sql(key: str, value: str) -> str:
    if key in LIST_ATTRIBUTES:
        return f"transform(split({value}, ','), item -> {text.percent_decode('item')})"
    return text.percent_decode(value)


def parse_features(
    lines: DataFrame,
    attributes: Sequence[str] = CORE_ATTRIBUTES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse each feature line into a row with the ``keep`` columns, the eight fixed fields and the given attributes.

    Intervals are 0-based and half-open. For duplicate keys, the first value is used. An attribute whose
    name collides with an earlier column (case-insensitively) gets a trailing underscore.
    """
    raw_values = evaluate_once(
        f"array({', '.join(map(_raw_value_sql, attributes))})", "written"
    )
    decoded_values = [
        _decoded_value_sql(key, f"written[{i}]") for i, key in enumerate(attributes)
    ]
    leading_columns = [*keep, *_FIXED_COLUMNS]
    return (
        with_tab_fields(lines.where(IS_FEATURE_SQL))
        .selectExpr(*keep, "field", "concat(';', field[8]) AS attributes")
        .selectExpr(*keep, "field", raw_values)
        .selectExpr(*keep, *_FIXED_COLUMNS.values(), *decoded_values)
        .toDF(*leading_columns, *make_unique_names(attributes, taken=leading_columns))
    )


def read_gff(
    spark: SparkSession, path: str, extra_attributes: Sequence[str] = ()
) -> DataFrame:
    """Read GFF3 files with a column for every attribute key found in the data or listed in ``extra_attributes``."""
    lines = read_lines(spark, path, numbered=False)
    return parse_features(
        lines,
        list(
            dict.fromkeys([*CORE_ATTRIBUTES, *extra_attributes, *attribute_keys(lines)])
        ),
    )
