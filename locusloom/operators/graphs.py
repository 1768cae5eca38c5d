"""Iterative graph algorithms over edge tables. Each iteration is checkpointed."""

import itertools
import math
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame

from locusloom.functions.sql import exprs
from locusloom.runtime import checkpoint, materialize_with_metrics, salted_join

# Maximum number of edges a single task processes in memory.
EDGES_PER_TASK = 200_000

Node = str | int


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parents: dict[Node, Node] = {}

    def find_root(node: Node) -> Node:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parents[node]
        return node

    for a, b in _rows(batches):
        min_root, max_root = sorted((find_root(a), find_root(b)))
        parents[max_root] = min_root
    if parents:
        yield pa.record_batch(
            {"node": list(parents), "component": [find_root(node) for node in parents]}
        )


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return (node, component) for each non-isolated node in the (a, b) edges.

    Nodes are strings or longs, and each component is labelled with one of its nodes.
    Each iteration contracts every node into its minimum-hash neighbour. With a new hash seed per iteration,
    any graph shrinks by a constant factor, so even long chains take logarithmically many iterations
    (Bögeholz, Brand and Todor 2020). High-degree nodes are cheap because the neighbour is selected by a
    simple aggregation. Once at most ``edges_per_task`` edges remain, union-find resolves them in a single task.
    """
    remaining_edges = materialize_with_metrics(edges.select("a", "b").where("a != b"))
    contractions = []
    while remaining_edges.n_rows > edges_per_task:
        leader_sql = f"least(struct(xxhash64({len(contractions)}, a), a), struct(xxhash64({len(contractions)}, b), b AS a))"
        contraction = materialize_with_metrics(
            remaining_edges.frame.selectExpr(
                "explode(array(a, b)) AS node", f"{leader_sql} AS leader"
            )
            .groupBy("node")
            .agg(*exprs("min(leader).a AS component"))
        )
        contractions.append(contraction)
        partly_relabelled = salted_join(
            remaining_edges.frame,
            contraction.select("node AS a", "component AS new_a"),
            ["a"],
        )
        remaining_edges = materialize_with_metrics(
            salted_join(
                partly_relabelled,
                contraction.select("node AS b", "component AS new_b"),
                ["b"],
            )
            .where("new_a != new_b")
            .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
            .distinct()
        )
    node_type = dict(edges.dtypes)["a"]
    labels = materialize_with_metrics(
        remaining_edges.frame.coalesce(1).mapInArrow(
            _union_find, f"node {node_type}, component {node_type}"
        )
    )
    for contraction in reversed(contractions):
        final_labels = labels.select("node AS component", "component AS final")
        relabelled = salted_join(contraction.frame, final_labels, ["component"], "left")
        labels = materialize_with_metrics(
            relabelled.selectExpr("node", "coalesce(final, component) AS component")
        )
    return labels.frame


def _find_dropped_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scan a sorted partition of edges and yield the nodes that are certain to be dropped."""
    keep_by_node: dict[str, bool] = {}
    for node, edges in itertools.groupby(_rows(batches), key=lambda edge: edge[0]):
        predecessor_states = {
            is_source or keep_by_node.get(predecessor)
            for _, predecessor, is_source in edges
        }
        if True in predecessor_states or None not in predecessor_states:
            keep_by_node[node] = True not in predecessor_states
    yield pa.record_batch(
        {
            "node": pa.array(
                [node for node, is_kept in keep_by_node.items() if not is_kept],
                pa.string(),
            )
        }
    )


def greedy_cover(edges: DataFrame, edges_per_task: int = EDGES_PER_TASK) -> DataFrame:
    """Visit nodes in rank order, dropping each one that is adjacent to an earlier kept node.

    ``edges`` has ``a``, ``b`` and their sortable ``rank_a`` and ``rank_b``; ties are broken by node name.
    Returns each dropped ``node`` with its ``cover``, the earliest kept neighbour.

    Edges are range-partitioned by rank and the partitions are scanned in parallel. A node that depends on an
    unresolved node in another partition is deferred to the next iteration, so the iteration count grows with
    the number of partitions a dependency chain crosses, not with its length.
    """
    endpoints_sql = (
        "struct(rank_a AS rank, a AS node), struct(rank_b AS rank, b AS node)"
    )
    directed_edges = materialize_with_metrics(
        edges.selectExpr(
            f"least({endpoints_sql}) AS head", f"greatest({endpoints_sql}) AS tail"
        ).selectExpr("*", "head.node AS earlier", "tail.node AS later")
    )
    pending_edges = directed_edges
    dropped_frames = [directed_edges.frame.selectExpr("later AS node").limit(0)]
    while pending_edges.n_rows:
        pending_nodes = pending_edges.frame.selectExpr(
            "later AS earlier", "true AS waits"
        ).distinct()
        n_partitions = math.ceil(pending_edges.n_rows / edges_per_task)
        dropped_nodes = checkpoint(
            pending_edges.frame.join(pending_nodes, "earlier", "left")
            .repartitionByRange(n_partitions, "tail")
            .sortWithinPartitions("tail")
            .selectExpr("later", "earlier", "waits IS NULL AS is_free")
            .mapInArrow(_find_dropped_nodes, "node string")
        )
        dropped_frames.append(dropped_nodes)
        if n_partitions == 1:
            break
        pending_edges = materialize_with_metrics(
            pending_edges.frame.join(
                dropped_nodes.toDF("earlier"), "earlier", "left_anti"
            ).join(dropped_nodes.toDF("later"), "later", "left_anti")
        )
    return (
        directed_edges.frame.join(
            reduce(DataFrame.union, dropped_frames).toDF("earlier"),
            "earlier",
            "left_anti",
        )
        .groupBy(*exprs("later AS node"))
        .agg(*exprs("min(head).node AS cover"))
    )


def shortest_path_lengths(targets: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the shortest path length from each node to each reachable target as (node, target, depth).

    ``targets`` has a ``node`` column and ``edges`` has (node, parent). Path doubling reaches a depth of d in
    log d iterations. The search stops when an iteration finds no new pairs, so it also terminates on cycles.
    """
    distances = materialize_with_metrics(
        targets.selectExpr("node", "node AS target", "0 AS depth")
    )
    shortcuts = materialize_with_metrics(edges)
    shortcut_length = 1
    while shortcuts.n_rows:
        extended_paths = salted_join(
            shortcuts.frame,
            distances.select("node AS parent", "target", "depth"),
            ["parent"],
        )
        paths = distances.frame.union(
            extended_paths.selectExpr("node", "target", f"depth + {shortcut_length}")
        )
        previous_count = distances.n_rows
        distances = materialize_with_metrics(
            paths.groupBy("node", "target").agg(*exprs("min(depth) AS depth"))
        )
        if distances.n_rows == previous_count:
            break
        doubled = salted_join(
            shortcuts.frame,
            shortcuts.select("node AS parent", "parent AS ancestor"),
            ["parent"],
        )
        shortcuts = materialize_with_metrics(
            doubled.selectExpr("node", "ancestor AS parent").distinct()
        )
        shortcut_length = 2 * shortcut_length
    return distances.frame
