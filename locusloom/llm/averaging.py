"""Data-parallel model training with parameter averaging (McDonald, Hall and Mann 2010)."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from locusloom.functions.batches import Columns, map_groups
from locusloom.llm.ragged import Ragged
from locusloom.runtime import stage

# Weight vectors are split into PARTS chunks that are summed in parallel, with at most FAN_IN inputs per reduction.
PARTS = 32
FAN_IN = 64


def train_and_average(
    df: DataFrame,
    n_shards: int,
    train_func: Callable[[pa.Table], np.ndarray],
    fan_in: int = FAN_IN,
) -> np.ndarray | None:
    """Run ``train_func`` on each shard and return the mean of the flat weight vectors, or None if ``df`` is empty.

    The ``order`` hash column determines each row's shard and sort position, so the result is independent of
    partitioning and retries. The caller must choose ``n_shards`` so that each shard fits in memory. Each shard is
    one task, so a larger corpus means more tasks rather than longer ones, and recovering from executor loss is cheap.
    """
    schema = "shard long, part long, n_shards long, total binary"

    def train_shard(shard: pa.Table) -> Iterator[Columns]:
        parts = np.array_split(
            train_func(shard.sort_by("order")).astype(np.float32, copy=False), PARTS
        )
        shard_id = shard["shard"][0].as_py()
        totals = [part.tobytes() for part in parts]
        yield {
            "shard": [shard_id] * PARTS,
            "part": range(PARTS),
            "n_shards": [1] * PARTS,
            "total": totals,
        }

    def sum_weights(group: pa.Table) -> Iterator[Columns]:
        total = (
            Ragged.from_bytes(group.sort_by("shard")["total"], np.float32)
            .values.reshape(len(group), -1)
            .sum(0)
        )
        parent = group["parent"][0]
        part = group["part"][0]
        count = group["n_shards"].to_numpy().sum()
        yield {
            "shard": [parent],
            "part": [part],
            "n_shards": [count],
            "total": [total.tobytes()],
        }

    sharded = df.selectExpr("*", f"int(pmod(order, {n_shards})) AS shard")
    sums = map_groups(sharded, ["shard"], train_shard, schema, n_groups=n_shards)
    while n_shards > 1:
        sums = map_groups(
            sums.selectExpr("*", f"shard div {fan_in} AS parent"),
            ["parent", "part"],
            sum_weights,
            schema,
        )
        n_shards = math.ceil(n_shards / fan_in)
    parts = sorted(stage(sums).select("part", "n_shards", "total").collect())
    return (
        np.concatenate(
            [np.frombuffer(total, np.float32) / count for _, count, total in parts]
        )
        if parts
        else None
    )
