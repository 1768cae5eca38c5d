"""Deterministic shuffling of a corpus into shards with balanced row counts, using only built-in Spark functions."""

from pyspark.sql import DataFrame

from locusloom.functions.sql import exprs
from locusloom.llm.feistel import permute_index
from locusloom.llm.rows import add_unique_key, unwrap_row
from locusloom.operators.ordering import with_row_number
from locusloom.runtime import broadcast_if_small


def shard_and_slot_sql(
    index_expr: str, n_rows: int, n_shards: int, seed: int = 0
) -> str:
    """Build a SQL select expression that maps a zero-based row index to its ``shard`` and ``slot``."""
    position = permute_index(index_expr, f"{n_rows}L", f"{seed}L")
    return f"inline(transform(array({position}), p -> struct(int(p % {n_shards}) AS shard, p div {n_shards} AS slot)))"


def assign_shards(docs: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` in it. Shard sizes differ by at most one row; slots are contiguous.

    Rows are numbered in ``doc_id`` order, and a Feistel permutation maps each row number to a position, so the
    result depends on the IDs and the seed but not on file layout or partitioning. Only the IDs are sorted.

    Every row gets its own slot, even if its ID is null or duplicated; text is not used to balance shards. Empty
    input yields empty output. Existing ``shard`` and ``slot`` columns are replaced; all others are preserved.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1.")
    keyed = add_unique_key(docs, "doc_id")
    row_numbers = with_row_number(keyed.select("key"), ["key"], "number")
    assignments = row_numbers.selectExpr(
        "key", shard_and_slot_sql("number - 1", row_numbers.count(), n_shards, seed)
    )
    return unwrap_row(
        keyed.join(broadcast_if_small(assignments), "key"), "shard", "slot"
    )


def write_shards(
    sharded: DataFrame, path: str, rows_per_file: int = 50_000
) -> DataFrame:
    """Write the output of ``assign_shards`` to a new directory and read it back.

    Each ``shard=N`` partition holds sorted Parquet files of consecutive slots, so multiple tasks can write a large
    shard in parallel.
    """
    (
        sharded.repartition(*exprs("shard", f"slot div {rows_per_file}"))
        .sortWithinPartitions("shard", "slot")
        .write.option("maxRecordsPerFile", rows_per_file)
        .parquet(path, partitionBy="shard")
    )
    return sharded.sparkSession.read.schema(sharded.schema).parquet(path)
