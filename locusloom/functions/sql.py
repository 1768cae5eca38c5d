"""Quoting and naming helpers for dynamically built SQL expressions."""

from collections.abc import Iterable
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql.functions import expr


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL strings to Columns, for DataFrame methods that don't accept SQL strings."""
    return [expr(expression) for expression in expressions]


def evaluate_once(expression: str, name: str) -> str:
    """Build a select expression that is evaluated only once per row.

    Spark inlines a plain projection at every reference in downstream filters. For an expensive
    parse, this repeats the work and can push the generated code past the JVM's compilation limits.
    A single-row generator is never inlined.
    """
    return f"explode(array({expression})) AS {name}"


def identifier(name: str) -> str:
    """Quote a column name so that dots, spaces and keywords are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Quote a SQL string literal. ``$`` is escaped to prevent Spark's ``${...}`` variable substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def make_unique_names(
    names: Iterable[str], taken: Iterable[str] = (), suffix: str = "_"
) -> list[str]:
    """Append ``suffix`` to each name until it no longer collides with ``taken`` or earlier names, ignoring case."""
    used = {name.lower() for name in taken}
    result = []
    for name in names:
        while name.lower() in used:
            name += suffix
        used.add(name.lower())
        result.append(name)
    return result


def floor_div(value: str, divisor: int) -> str:
    """Build an exact integer floor division; ``div`` truncates towards zero and ``/`` loses precision."""
    return f"((({value}) - pmod({value}, {divisor})) div {divisor})"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return (
        f"date_from_unix_date(int({floor_div(f'unix_seconds({timestamp})', 86_400)}))"
    )


def compare_ratio(
    numerator: str, denominator: str, operator: str, threshold: Fraction
) -> str:
    """Compare a ratio with ``threshold`` by integer cross-multiplication, so rounding cannot affect ties."""
    return f"({numerator}) * {threshold.denominator} {operator} ({denominator}) * {threshold.numerator}"
