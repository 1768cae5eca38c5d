"""Lookup job that enriches a user's CSV list from a stored table."""

from pyspark.sql import DataFrame, SparkSession

from locusloom.functions.sql import identifier
from locusloom.operators.lookup import drop_array_columns, lookup_join
from locusloom.sources.csv_files import read_csv, write_csv, write_single_csv
from locusloom.sources.tables import read_table


def annotate_list(
    df: DataFrame,
    table: DataFrame,
    by_x: str,
    by_y: str,
    save_path: str,
    single_file: bool = True,
) -> DataFrame:
    """Enrich and write ``df`` like ``annotate_csv``, from DataFrame inputs. As in CSV, an empty join key is null."""
    annotated = lookup_join(
        df.replace("", None, identifier(by_x)), drop_array_columns(table), by_x, by_y
    )
    return (
        write_single_csv(annotated, save_path)
        if single_file
        else write_csv(annotated, save_path)
    )


def annotate_csv(
    spark: SparkSession,
    csv_path: str,
    table_path: str,
    by_x: str,
    by_y: str,
    save_path: str,
    format: str = "parquet",
    single_file: bool = True,
    multiline: bool | None = None,
) -> DataFrame:
    """Add a stored table's non-array columns to every row of a CSV list and write one CSV file.

    The join keys are ``by_x`` in the list and ``by_y`` in the table. Disable ``single_file`` if the result
    is too large for one file. Setting ``multiline`` (whether any cell contains a line break) saves a pass
    over the list. Returns the written rows.
    """
    table = read_table(spark, table_path, format)
    return annotate_list(
        read_csv(spark, csv_path, multiline=multiline),
        table,
        by_x,
        by_y,
        save_path,
        single_file,
    )
