"""Helpers for preserving input rows through an operator despite column name collisions or duplicate IDs."""

from pyspark.sql import DataFrame

from locusloom.functions.sql import identifier
from locusloom.operators.ordering import with_row_number


def wrap_row(df: DataFrame) -> DataFrame:
    """Nest all columns in a ``row`` struct to avoid name collisions with intermediate columns."""
    return df.selectExpr("struct(*) AS row")


def unwrap_row(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Flatten the ``row`` struct and add ``extra_columns``, which replace any fields of the same name."""
    columns = {
        name.lower(): f"row.{identifier(name)}"
        for name in df.schema["row"].dataType.names
    }
    return df.select(
        *(columns | {name.lower(): name for name in extra_columns}).values()
    )


def add_unique_key(df: DataFrame, id_column: str) -> DataFrame:
    """Wrap each row in a ``row`` struct and add a unique long ``key`` that follows integer ID order, nulls last.

    Unique, non-null IDs are used directly as keys, which costs one scan of that column. Otherwise the table is
    sorted and numbered, with ties broken by a hash of the row's content so that the result is deterministic.
    """
    wrapped = wrap_row(df)
    quoted_id = identifier(id_column)
    if df.selectExpr(f"count(*) = count(DISTINCT {quoted_id})").first()[0]:
        return wrapped.selectExpr(f"bigint(row.{quoted_id}) AS key", "row")
    # Identical rows can be in any order; the source partition ID lets the sort split large groups to reduce skew.
    sort_keys = [f"row.{quoted_id} IS NULL", f"row.{quoted_id}", "content", "origin"]
    with_tiebreakers = wrapped.selectExpr(
        "row", "xxhash64(to_json(row)) AS content", "spark_partition_id() AS origin"
    )
    return with_row_number(with_tiebreakers, sort_keys, "key").select("key", "row")
