"""Helpers for building small test inputs and comparing results."""

import contextlib
import io
import math
import os
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa

from locusloom.sources.lines import LINES_SCHEMA


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_sql(query: str, directory: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(directory).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def make_lines_df(spark, **files: list[str]):
    """Build a DataFrame of numbered lines from one list of lines per file."""
    rows = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    return spark.createDataFrame(rows, LINES_SCHEMA)


def to_tab_delimited(text: str) -> list[str]:
    """Convert space-aligned text to tab-delimited lines, preserving the spaces within ``##`` header lines."""
    lines = (line.strip() for line in text.strip().splitlines())
    return [
        line if line.startswith("##") else "\t".join(line.split()) for line in lines
    ]


def collect_sorted(df, *columns: str) -> list[tuple]:
    """Collect the rows of a DataFrame as a sorted list of tuples."""
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=_sort_key)


def _sort_key(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return (1, [_sort_key(item) for item in value])
    if isinstance(value, datetime):
        value = value.timestamp()
    return (0, 0) if value is None else (1, value)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-9)
    return left == right


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names and rows match, ignoring row order and allowing for floating-point error."""
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    actual_rows, expected_rows = (
        sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def get_physical_plan(df) -> str:
    """Return the physical plan as text. After an action, this is the final adaptive (AQE) plan."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()
