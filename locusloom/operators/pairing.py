"""Pairwise processing of large rows, such as matrix blocks, without materializing a copy of them per pair."""

import math
from collections.abc import Callable, Iterable
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame

from locusloom import runtime
from locusloom.functions.batches import Columns, map_batches
from locusloom.functions.sql import exprs
from locusloom.runtime import (
    Measured,
    checkpoint,
    broadcast_if_small,
    materialize_with_metrics,
)


def map_pairs(
    pairs: DataFrame,
    items: Measured,
    batch_fn: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``batch_fn`` to (a, b, item_a, item_b) batches for the unordered ``pairs`` (a, b) of ``items`` (key, item).

    Uses an iterative broadcast join: each pass broadcasts a bounded chunk of the items and reads the other side
    in place, so each item is stored on disk once, however many pairs it is in. Rows with the same ``a`` are contiguous.
    """
    n_passes = max(1, math.ceil(2 * items.n_bytes / runtime.BROADCAST_BYTES))
    left, right = (items.frame.toDF(side, f"item_{side}") for side in "ab")
    pass_id_sql = f"pmod(xxhash64(b), {n_passes})"
    # Swap a and b in half of the pairs to reduce task skew.
    balanced = pairs.selectExpr(
        "inline(array(if(hash(a, b) % 2 = 0, struct(a, b), struct(b AS a, a AS b))))"
    )
    grouped_pairs = materialize_with_metrics(
        balanced.groupBy(*exprs("a", f"{pass_id_sql} AS turn")).agg(
            *exprs("collect_list(b) AS partners")
        ),
        "collect_set(turn) AS turns",
    )

    def run_pass(pass_id: int) -> DataFrame:
        pass_pairs = grouped_pairs.where(f"turn = {pass_id}")
        stream_side = left.join(
            (
                pass_pairs.as_lookup()
                if pass_pairs.can_broadcast
                else broadcast_if_small(pass_pairs.frame)
            ),
            "a",
        )
        broadcast_side = right.where(f"{pass_id_sql} = {pass_id}").hint("broadcast")
        joined = stream_side.selectExpr("a", "item_a", "explode(partners) AS b").join(
            broadcast_side, "b"
        )
        return checkpoint(
            map_batches(joined.select("a", "b", "item_a", "item_b"), batch_fn, schema)
        )

    return reduce(
        DataFrame.union, map(run_pass, sorted(grouped_pairs.figures["turns"] or [0]))
    )
