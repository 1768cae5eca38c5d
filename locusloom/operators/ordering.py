"""Row numbering and cumulative aggregates that never move a whole table or group into a single partition."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame

from locusloom.functions.sql import exprs
from locusloom.runtime import checkpoint, with_group_aggregates

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def _sorted_ranges(
    df: DataFrame, order: Sequence[str], n_tasks: int | None = None
) -> DataFrame:
    keys = exprs(*order)
    sorted_df = (
        df.repartitionByRange(n_tasks, *keys).sortWithinPartitions(*keys)
        if n_tasks
        else df.orderBy(*keys)
    )
    return checkpoint(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _serial",
        )
    )


def _partition_lookup_sql(values: Mapping[int, int]) -> str:
    """Build a SQL expression that looks up a row's partition ID (``_range``) in ``values``."""
    literals = ", ".join(
        f"{values.get(index, 0)}L" for index in range(max(values, default=0) + 1)
    )
    return f"array({literals})[_range]"


def with_row_number(
    df: DataFrame, order: Sequence[str], name: str, n_tasks: int | None = None
) -> DataFrame:
    """Sort by the SQL expressions ``order`` and add a 1-based row number. The result stays in that order.

    Each range partition numbers its own rows; only one count per partition is collected. Uses ``n_tasks``
    partitions if given, otherwise at most the session's shuffle partition count.
    """
    sorted_df = _sorted_ranges(df, order, n_tasks)
    stats = sorted(
        sorted_df.groupBy("_range").agg(*exprs("count(*)", "max(_serial)")).collect()
    )
    totals = accumulate(n_rows for _, n_rows, _ in stats)
    offset_sql = _partition_lookup_sql(
        {index: total - max_id for (index, _, max_id), total in zip(stats, totals)}
    )
    return sorted_df.selectExpr(f"_serial + {offset_sql} AS {name}", "*").drop(
        "_range", "_serial"
    )


def with_preceding_sum(
    df: DataFrame, order: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add the cumulative sum of the integer ``value`` in ``order``, excluding the current row.

    Each range partition sums its own rows; only one sum per partition is collected.
    """
    sorted_df = _sorted_ranges(df, order)
    partition_sums = dict(
        sorted(sorted_df.groupBy("_range").agg(*exprs(f"sum({value})")).collect())
    )
    offset_sql = _partition_lookup_sql(
        dict(zip(partition_sums, accumulate(partition_sums.values(), initial=0)))
    )
    local_sum_sql = f"coalesce(sum({value}) OVER (PARTITION BY _range ORDER BY _serial {_PRECEDING_ROWS_FRAME}), 0)"
    return sorted_df.selectExpr("*", f"{offset_sql} + {local_sum_sql} AS {name}").drop(
        "_range", "_serial"
    )


def with_group_row_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], n_tasks: int | None = None
) -> DataFrame:
    """Add the 1-based row number within each group (``place``) and the ``group_size``. Null keys compare equal."""
    numbered = with_row_number(df, [*keys, *order], "_row", n_tasks)
    keyed = numbered.selectExpr("*", f"struct({', '.join(keys)}) AS _group")
    grouped = with_group_aggregates(
        keyed, ["_group"], "min(_row) AS _first", "count(*) AS group_size"
    )
    return grouped.selectExpr("*", "_row - _first + 1 AS place").drop(
        "_row", "_group", "_first"
    )


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    value: str,
    name: str,
    bucket_bits: int = 18,
    n_tasks: int | None = None,
) -> DataFrame:
    """Add the maximum ``value`` over the group's rows with a smaller ``position``, or null for the first row.

    ``position`` must be an integer that is unique within a group. The window is partitioned into buckets of
    2^``bucket_bits`` positions, each seeded with one extra row holding the maximum of all earlier buckets.
    If ``n_tasks`` is given, the buckets are repartitioned into that many partitions.
    """
    keys_sql = ", ".join(keys)
    bucketed = df.selectExpr(
        "*",
        f"{position} AS _position",
        f"shiftright({position}, {bucket_bits}) AS _bucket",
        f"{value} AS _value",
    )
    seed_rows = (
        bucketed.groupBy(*keys, "_bucket")
        .agg(*exprs("max(_value) AS _value"))
        .selectExpr(
            *keys,
            "_bucket",
            f"max(_value) OVER (PARTITION BY {keys_sql} ORDER BY _bucket {_PRECEDING_ROWS_FRAME}) AS _value",
        )
    )
    window = f"PARTITION BY {keys_sql}, _bucket ORDER BY _position NULLS FIRST {_PRECEDING_ROWS_FRAME}"
    seeded = bucketed.unionByName(seed_rows, allowMissingColumns=True)
    partitioned = seeded.repartition(n_tasks, *keys, "_bucket") if n_tasks else seeded
    return (
        partitioned.selectExpr("*", f"max(_value) OVER ({window}) AS {name}")
        .where("_position IS NOT NULL")
        .drop("_position", "_bucket", "_value")
    )
