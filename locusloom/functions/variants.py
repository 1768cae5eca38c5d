"""SQL expressions for variant fields: INFO entries, alleles and genotype calls."""

from locusloom.functions.sql import literal
from locusloom.functions.text import whole_number

_COMMON_CALLS = [
    (0, "/", 0),
    (0, "/", 1),
    (1, "/", 1),
    (0, "|", 0),
    (0, "|", 1),
    (1, "|", 0),
    (1, "|", 1),
]

# Matches an entire allele in a GT value, possibly empty, that does not consist of 1 to 9 digits.
_MISSING_ALLELE_PATTERN = r"(?<![^/|])(?![0-9]{1,9}(?![^/|]))[^/|]*"


def wrap_in_semicolons(info: str) -> str:
    """Wrap an INFO field in semicolons, as ``info_value`` and ``info_flag`` expect."""
    return f"concat(';', {info}, ';')"


def info_value(info: str, key: str) -> str:
    """Extract the value of the first INFO entry with ``key``, or null if it is absent or a bare flag."""
    key_args, flag_args = (
        f"{info}, {literal(f';{key}{delimiter}')}" for delimiter in "=;"
    )
    value = f"substring_index(substring({info}, instr({key_args}) + {len(key) + 2}), ';', 1)"
    return f"CASE WHEN contains({key_args}) AND NOT (contains({flag_args}) AND instr({flag_args}) < instr({key_args})) THEN {value} END"


def info_flag(info: str, key: str) -> str:
    """Return true if the INFO field contains ``key``, otherwise null."""
    has_key = f"contains({info}, {literal(f';{key};')}) OR contains({info}, {literal(f';{key}=')})"
    return f"CASE WHEN {has_key} THEN true END"


def variant_end(position: str, allele: str, raw_end: str) -> str:
    """Return the half-open end of a variant at a 1-based position: END if valid, otherwise the allele's end."""
    end = whole_number(raw_end)
    return f"CASE WHEN {end} >= {position} THEN {end} ELSE {position} - 1 + length({allele}) END"


def strip_chr_prefix(contig: str) -> str:
    """Remove the ``chr`` prefix from a contig name."""
    return f"CASE WHEN startswith({contig}, 'chr') THEN substring({contig}, 4) ELSE {contig} END"


def trimmable_prefix_length(left: str, right: str) -> str:
    """Return the common prefix length of two alleles, capped so that trimming leaves each at least one base."""
    max_trim = f"least(length({left}), length({right})) - 1"
    base_matches = f"zip_with(split({left}, ''), split({right}, ''), (a, b) -> a <=> b)"
    prefix_length = f"array_position(array_append({base_matches}, false), false) - 1"
    return f"CASE WHEN {max_trim} < 1 THEN 0 ELSE int(least({max_trim}, {prefix_length})) END"


def parse_allele_calls(genotype: str) -> str:
    """Parse a GT value into allele indices, using -1 for missing alleles."""
    common_cases = " ".join(
        f"WHEN '{a}{sep}{b}' THEN array({a}, {b})" for a, sep, b in _COMMON_CALLS
    )
    normalized = (
        f"regexp_replace(coalesce({genotype}, ''), r'{_MISSING_ALLELE_PATTERN}', '-1')"
    )
    return f"CASE {genotype} {common_cases} ELSE cast(split({normalized}, '[/|]') AS array<int>) END"


def is_called(calls: str) -> str:
    """Check whether the genotype has no missing alleles."""
    return f"(array_min({calls}) >= 0)"


def is_heterozygous(calls: str) -> str:
    """Check whether the genotype is called and its alleles differ."""
    return f"({is_called(calls)} AND array_min({calls}) < array_max({calls}))"


def is_carrier(calls: str) -> str:
    """Check whether the genotype is called and has an alternate allele."""
    return f"({is_called(calls)} AND array_max({calls}) > 0)"
