"""Helpers for converting between Arrow batches and NumPy arrays inside Spark tasks."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Columns = Mapping[str, object]

# Above this many group IDs, groups share tasks because scheduling overhead would outweigh the extra parallelism.
MAX_TASKS = 100_000


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from a mapping of column names to arrays or lists, converting NaN to null."""
    arrays = [
        pa.array(columns[field.name], field.type, from_pandas=True) for field in schema
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    struct = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct)
    return df.mapInArrow(
        lambda batches: (
            to_record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        struct,
    )


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each batch with ``mapInArrow``. It may yield any number of column mappings per batch."""
    return _map_partitions(
        df, lambda batches: chain.from_iterable(map(func, batches)), schema
    )


def map_small_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, np.ndarray], Iterable[Columns]],
    schema: str,
    n_tasks: int | None = None,
) -> DataFrame:
    """Apply ``func`` to many complete groups at once, passing their rows sorted by key and the group sizes.

    This avoids one Python call per group. Keys must be non-null, and the caller must bound the group sizes.
    """
    return map_local_groups(
        df.repartition(n_tasks, *keys) if n_tasks else df.repartition(*keys),
        keys,
        func,
        schema,
    )


def map_local_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, np.ndarray], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Like ``map_small_groups``, but group rows within each partition without a shuffle."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending_batches = []
        for batch in filter(len, batches):
            rows = pa.Table.from_batches([*pending_batches, batch])
            key_changes = (
                pc.not_equal(rows[key][1:], rows[key][:-1]).to_numpy() for key in keys
            )
            group_starts = np.flatnonzero(
                np.concatenate([[True], reduce(np.logical_or, key_changes)])
            )
            pending_batches = rows[group_starts[-1] :].to_batches()
            if len(group_starts) > 1:
                yield from func(rows[: group_starts[-1]], np.diff(group_starts))
        if pending_batches:
            rows = pa.Table.from_batches(pending_batches)
            yield from func(rows, np.array([len(rows)]))

    return _map_partitions(df.sortWithinPartitions(*keys), process_partition, schema)


def get_task_count(df: DataFrame) -> int:
    """Return an explicit partition count for small but compute-heavy rows, which Spark would coalesce by size."""
    spark = df.sparkSession
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        2 * spark.sparkContext.defaultParallelism,
    )


def map_groups(
    df: DataFrame,
    keys: list[str],
    func: Callable[[pa.Table], Iterable[Columns]],
    schema: str,
    n_groups: int | None = None,
    min_tasks: int = 1,
) -> DataFrame:
    """Apply ``func`` to each group with ``applyInArrow``. The caller must bound the group sizes.

    As in ``map_batches``, ``func`` may yield any number of column mappings.

    If the only key is an int below ``n_groups``, each group gets its own task, which hash partitioning cannot
    guarantee. Otherwise groups are hash partitioned across ``max(get_task_count(df), min_tasks)`` tasks.
    """
    struct = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct)

    def process_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(pa.Table.from_batches(batches)):
            yield to_record_batch(columns, arrow_schema)

    n_tasks = max(get_task_count(df), min_tasks)
    partitioned = (
        df.repartitionById(min(n_groups, MAX_TASKS), *keys)
        if n_groups
        else df.repartition(n_tasks, *keys)
    )
    return partitioned.groupBy(*keys).applyInArrow(process_group, struct)


def serialize_table(table: pa.Table) -> bytes:
    """Serialize an Arrow table to zstd-compressed Parquet bytes."""
    sink = pa.BufferOutputStream()
    pq.write_table(
        table, sink, compression="zstd", write_statistics=False, store_schema=False
    )
    return sink.getvalue().to_pybytes()


def unpack_table(packed: pa.BinaryScalar) -> pa.Table:
    """Deserialize a table written by ``serialize_table``."""
    return pq.ParquetFile(pa.BufferReader(packed.as_buffer())).read(use_threads=False)


def as_matrix(column: pa.ListArray) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix with one row per array."""
    return (
        column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).copy()
    )


def as_arrays(matrix: np.ndarray) -> pa.ListArray:
    """Convert matrix rows to a column of arrays. Inverse of ``as_matrix``."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def iter_padded_groups(
    rows: np.ndarray, lengths: np.ndarray, budget: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Batch groups of consecutive ``rows`` by similar length for vectorized processing.

    Yields each batch's group indices and its rows as a zero-padded
    (group, row, column) array of about ``budget`` rows.
    """
    starts = np.cumsum(lengths) - lengths
    pending = np.argsort(-lengths, kind="stable")
    while len(pending):
        offsets = np.arange(lengths[pending[0]])
        group_indices, pending = np.split(pending, [max(1, budget // len(offsets))])
        valid_mask = offsets < lengths[group_indices, None]
        padded = rows[np.where(valid_mask, starts[group_indices, None] + offsets, 0)]
        padded[~valid_mask] = 0
        yield group_indices, padded


def triangles_to_symmetric(triangles: np.ndarray) -> np.ndarray:
    """Build symmetric matrices from upper triangles stored in row-major order along the last axis."""
    size = math.isqrt(2 * triangles.shape[-1])
    indices = np.zeros((size, size), int)
    indices[np.triu_indices(size)] = np.arange(triangles.shape[-1])
    return triangles.take(np.maximum(indices, indices.T), axis=-1)
