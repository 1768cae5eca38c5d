"""Shared scratch storage, reliable checkpoints that survive executor loss, and size-aware join strategies."""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Any
from urllib.parse import urlparse

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DecimalType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from locusloom.functions.sql import exprs, identifier

BROADCAST_BYTES = 64 << 20

# Per-row memory overhead of a broadcast hash table, excluding the values.
ROW_OVERHEAD_BYTES = 48

# A join key with more than this much data is salted across multiple tasks.
BYTES_PER_SALT = 128 << 20

# Spark sizes tasks by compressed bytes, which underestimates the work for narrow rows that fan out in a join.
ROWS_PER_TASK = 200_000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if current_dir and (
        not configured_dir
        or urlparse(configured_dir).path.rstrip("/") + "/" in current_dir
    ):
        return current_dir
    if not configured_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        configured_dir = tempfile.mkdtemp(prefix="locusloom-")
        atexit.register(shutil.rmtree, configured_dir, ignore_errors=True)
    sc.setCheckpointDir(configured_dir)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared directory and clean up its upstream shuffle files.

    Prefer this to ``checkpoint`` for wide or large tables, since downstream reads benefit from column pruning.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "table")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.option("parquet.block.size", 32 << 20).parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class Measured:
    """A materialized DataFrame with its measured size and any other metrics observed during the write."""

    frame: DataFrame
    n_rows: int
    n_bytes: int
    figures: dict[str, Any]

    @property
    def can_broadcast(self) -> bool:
        broadcast_disabled = self.frame.sparkSession.conf.get(
            "spark.sql.autoBroadcastJoinThreshold"
        ).startswith("-")
        return (
            self.n_bytes + ROW_OVERHEAD_BYTES * self.n_rows <= BROADCAST_BYTES
            and not broadcast_disabled
        )

    @property
    def n_tasks(self) -> int:
        """The task count needed to use every core and limit each task to about ``ROWS_PER_TASK`` rows."""
        return max(
            self.frame.sparkSession.sparkContext.defaultParallelism,
            1 + self.n_rows // ROWS_PER_TASK,
        )

    def select(self, *columns: str) -> "Measured":
        """Select and rename columns. The measured size remains an upper bound."""
        return replace(self, frame=self.frame.selectExpr(*columns))

    def where(self, condition: str) -> "Measured":
        """Filter the rows. The measured size remains an upper bound."""
        return replace(self, frame=self.frame.where(condition))

    def as_lookup(self) -> DataFrame:
        """Return the DataFrame with a join hint: broadcast if small enough, otherwise sort-merge."""
        return self.frame.hint("broadcast" if self.can_broadcast else "merge")


def materialize_with_metrics(
    df: DataFrame, *aggregates: str, keep: Callable[[DataFrame], DataFrame] = checkpoint
) -> Measured:
    """Checkpoint or ``stage`` ``df``, collecting its size and the named SQL ``aggregates`` in the same pass."""
    observation = Observation()
    metric_exprs = exprs(
        "count(*) AS n_rows",
        f"coalesce(sum({_row_size_sql(df)}), 0) AS n_bytes",
        *aggregates,
    )
    materialized_df = keep(df.observe(observation, *metric_exprs))
    metrics = dict(observation.get)
    return Measured(
        materialized_df, metrics.pop("n_rows"), metrics.pop("n_bytes"), metrics
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join and hint the join strategy based on its measured size.

    Spark's size estimates are unreliable after ``split`` and ``explode``. Use ``salted_join`` if the
    other side may have a skewed join key.
    """
    return materialize_with_metrics(df).as_lookup()


def size_aware_join(
    rows: DataFrame, lookup: Measured, key: str, n_tasks: int
) -> DataFrame:
    """Inner join on a nearly unique ``key``: broadcast a small ``lookup``, or sort-merge in ``n_tasks`` partitions.

    By default, Spark sorts both sides using the session's shuffle partition count, regardless of their size.
    """
    if lookup.can_broadcast:
        return rows.join(lookup.as_lookup(), key)
    return rows.repartition(n_tasks, key).join(
        lookup.frame.repartition(n_tasks, key).hint("merge"), key
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame | Measured,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: str = "*",
    condition: str = "true",
) -> DataFrame:
    """Perform an inner or left join that tolerates arbitrary key skew in ``rows``.

    ``lookup`` is broadcast if its measured size is small enough. Otherwise, the size of ``rows`` is measured
    per key, each hot key is split into as many salt buckets as it needs by hashing the ``spread_by`` columns,
    and only the ``lookup`` rows for hot keys are replicated to every bucket.
    """
    lookup = (
        lookup if isinstance(lookup, Measured) else materialize_with_metrics(lookup)
    )
    right_df, keys = lookup.as_lookup(), list(keys)
    if not (lookup.can_broadcast or rows.isStreaming):
        salt_counts = rows.groupBy(keys).agg(
            *exprs(f"ceil(sum({_row_size_sql(rows)}) / {BYTES_PER_SALT}) AS _salts")
        )
        hot_keys = broadcast_if_small(salt_counts.where("_salts > 1"))
        # Null keys never match, so those rows can go to any partition.
        has_null_key = " OR ".join(f"{identifier(key)} IS NULL" for key in keys)
        row_hash = f"xxhash64({spread_by})"
        row_salt = expr(
            f"if({has_null_key}, {row_hash}, pmod({row_hash}, coalesce(_salts, 1))) AS _salt"
        )
        exploded_salts = expr("explode(sequence(0, coalesce(_salts, 1) - 1)) AS _salt")
        rows = rows.join(hot_keys, keys, "left").select(
            *map(identifier, rows.columns), row_salt
        )
        right_df = (
            lookup.frame.join(hot_keys, keys, "left")
            .select("*", exploded_salts)
            .drop("_salts")
            .hint("merge")
        )
        keys.append("_salt")
    key_aliases = {key: f"_side_{key}" for key in keys}
    key_conditions = (
        f"{identifier(key)} = {identifier(alias)}" for key, alias in key_aliases.items()
    )
    join_condition = expr(" AND ".join([*key_conditions, f"({condition})"]))
    return rows.join(
        right_df.withColumnsRenamed(key_aliases), join_condition, how
    ).drop("_salt", *key_aliases.values())


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], *aggregates: str
) -> DataFrame:
    """Add named per-group SQL aggregates to each row. Unlike a window, this never forces a group into one task."""
    return salted_join(rows, rows.groupBy(*keys).agg(*exprs(*aggregates)), keys)


def _row_size_sql(df: DataFrame) -> str:
    return " + ".join(
        _value_size_sql(identifier(field.name), field.dataType) for field in df.schema
    )


def _value_size_sql(value: str, data_type: DataType) -> str:
    """Build a SQL expression for an upper bound on a value's size within a row, in bytes."""
    if isinstance(data_type, StringType | BinaryType):
        return f"16L + coalesce(octet_length({value}), 0)"
    if isinstance(data_type, ArrayType):
        element_size = _value_size_sql("item", data_type.elementType)
        if isinstance(data_type.elementType, NumericType):
            return f"24L + {element_size} * coalesce(array_size({value}), 0)"
        return f"24L + coalesce(aggregate({value}, 0L, (total, item) -> total + {element_size}), 0)"
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return _value_size_sql(f"map_entries({value})", ArrayType(entry_type))
    if isinstance(data_type, StructType):
        field_sizes = (
            _value_size_sql(f"{value}.{identifier(field.name)}", field.dataType)
            for field in data_type
        )
        return " + ".join(["16L", *field_sizes])
    return "24L" if isinstance(data_type, DecimalType) else "9L"
