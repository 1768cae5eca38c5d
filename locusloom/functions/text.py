"""Strict parsers for text fields. Malformed values become null instead of failing the job."""

DECIMAL_PATTERN = r" *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *"


def number(text: str) -> str:
    """Parse a finite decimal as a double, ignoring surrounding spaces.

    A plain cast would also accept ``NaN``, ``Inf`` and ``1d``.
    """
    value = f"try_cast({text} AS double)"
    return rf"CASE WHEN {text} RLIKE r'^{DECIMAL_PATTERN}\z' AND abs({value}) < double('inf') THEN {value} END"


def dosage_number(text: str) -> str:
    """Parse a dosage like ``number``, with a fast path for 0, 1 and 2, which cover nearly all genotype values."""
    return f"CASE {text} WHEN '0' THEN 0D WHEN '1' THEN 1D WHEN '2' THEN 2D ELSE {number(text)} END"


def whole_number(text: str) -> str:
    """Parse an optional minus sign and up to 18 digits as a bigint."""
    return rf"CASE WHEN {text} RLIKE r'^-?[0-9]{{1,18}}\z' THEN try_cast({text} AS bigint) END"


def parse_unsigned_int(text: str) -> str:
    """Parse up to nine digits as an int. The cast validates the inner characters much faster than a regex."""
    ends_are_digits = " AND ".join(
        f"ascii({end}) >= 48 AND ascii({end}) <= 57"
        for end in (text, f"substring({text}, -1)")
    )
    return f"CASE WHEN octet_length({text}) <= 9 AND {ends_are_digits} THEN try_cast({text} AS int) END"


def parse_iso_date(text: str) -> str:
    """Parse a valid date in strict ``yyyy-MM-dd`` format."""
    return rf"CASE WHEN {text} RLIKE r'^(?!0000)\d{{4}}-\d\d-\d\d\z' THEN try_cast({text} AS date) END"


def present(text: str) -> str:
    """Convert the VCF and GFF missing-value markers (empty string and ``.``) to null."""
    return f"CASE WHEN {text} NOT IN ('', '.') THEN {text} END"


def split_field(text: str, separator: str) -> str:
    """Split a delimited field into an array. A missing field gives an empty array."""
    return f"CASE WHEN {text} NOT IN ('', '.') THEN split({text}, '{separator}') ELSE array() END"


def percent_decode(text: str) -> str:
    """Decode ``%XX`` escapes as UTF-8, leaving ``+`` and any other ``%`` unchanged."""
    escaped = (
        f"replace(regexp_replace({text}, '%(?![0-9A-Fa-f]{{2}})', '%25'), '+', '%2B')"
    )
    return f"CASE WHEN contains({text}, '%') THEN url_decode({escaped}) ELSE {text} END"
