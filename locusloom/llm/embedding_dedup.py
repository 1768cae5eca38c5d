"""Exact near-duplicate detection for embeddings, using dual-tree traversal of a distributed cover tree.

Spark builds the upper levels one at a time: it splits each large node around centres chosen by farthest-first
traversal, computes the children's covering radii, and keeps only the child pairs that those bounds cannot resolve.
Once the nodes are small, each is serialized to one row as a cover tree whose radii halve at each level, and the
traversal of each remaining pair continues within a task.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from locusloom.functions.batches import Columns, map_batches, map_groups
from locusloom.functions.sql import exprs, evaluate_once
from locusloom.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    CoverTree,
    farthest_first_traversal,
    cosine_to_distance,
    find_similar_pairs,
)
from locusloom.llm.links import (
    LINKS_SCHEMA,
    group_by_fingerprint,
    add_component_labels,
    summarize_links,
)
from locusloom.llm.ragged import Ragged, lengths_to_offsets
from locusloom.llm.rows import add_unique_key
from locusloom.operators.pairing import map_pairs
from locusloom.runtime import (
    Measured,
    checkpoint,
    materialize_with_metrics,
    salted_join,
    stage,
)

FAN_OUT = 64

# Approximate sample size for choosing a node's centres. Affects the shape of the tree but not the result.
CENTRE_CANDIDATES = 512


def find_embedding_duplicates(
    embeddings: DataFrame, min_cosine: float = 0.9, cell_size: int = 4096
) -> DataFrame:
    """Link all vectors (vec_id, embedding) whose double-precision cosine similarity is at least ``min_cosine``.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of other rows directly linked to it),
    ``component_id`` (the minimum ID in its connected component) and ``kept`` (true for one row with that ID). The
    result is exact; ``cell_size`` only controls task size. Pruning depends on the data: no exact method can prune
    much when vectors are uniformly distributed in a high-dimensional space.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links. Vectors of
    different dimensions are never linked. Rows with null or duplicate IDs are processed normally. Other columns
    are ignored, and empty input produces empty output.
    """
    keyed_df = add_unique_key(embeddings, "vec_id").selectExpr(
        "key", "bigint(row.vec_id) AS id", "row.embedding AS embedding"
    )
    # Store vectors at their input precision, and convert them to double-precision unit vectors only on use.
    vector_type = (
        "array<float>"
        if dict(keyed_df.dtypes)["embedding"] == "array<float>"
        else "array<double>"
    )
    typed_df = keyed_df.selectExpr(
        "key", "id", f"cast(embedding AS {vector_type}) AS embedding"
    )
    encoded_df = map_batches(
        typed_df,
        _add_unit_vector_bytes,
        f"key long, id long, vector {vector_type}, bytes binary",
    )
    rows = stage(
        encoded_df.selectExpr("key", "id", "vector", "unhex(md5(bytes)) AS fingerprint")
    )
    groups = stage(group_by_fingerprint(rows))
    duplicate_groups = groups.where("copies > 1").selectExpr(
        "fingerprint", "key AS least_key", "copies"
    )
    members = salted_join(
        rows.where("fingerprint IS NOT NULL"),
        duplicate_groups,
        ["fingerprint"],
        "left",
        spread_by="key",
    )
    distinct_vectors = members.where("nvl(least_key, key) = key").selectExpr(
        "key", "nvl(copies, 1) AS copies", "vector"
    )
    links = _find_links(distinct_vectors, min_cosine, cell_size)
    labelled_df = add_component_labels(rows.drop("vector"), groups, links)
    return labelled_df.selectExpr("id AS vec_id", "n_links", "component_id", "kept")


def _normalize(vectors: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return the L2-normalized vectors in double precision, and a mask of the valid ones."""
    values = vectors.values.astype(float)
    with np.errstate(invalid="ignore", divide="ignore"):
        # Scale by the largest absolute value first so that squaring does not overflow or underflow.
        scaled = values / vectors.spread(vectors.totals(np.abs(values), np.maximum))
        norms = np.sqrt(vectors.totals(scaled**2))
        return vectors.holding(scaled / vectors.spread(norms)), norms > 0


def _add_unit_vector_bytes(batch: pa.RecordBatch) -> Iterator[Columns]:
    embeddings = batch["embedding"]
    vectors = Ragged(
        embeddings.flatten().to_numpy(False),
        lengths_to_offsets(embeddings.value_lengths().fill_null(0).to_numpy()),
    )
    unit_vectors, is_valid = _normalize(vectors)
    yield {
        "key": batch["key"],
        "id": batch["id"],
        "vector": pa.ListArray.from_arrays(vectors.offsets, vectors.values),
        "bytes": pc.if_else(is_valid, unit_vectors.to_bytes(), None),
    }


def _stored(table: pa.Table) -> np.ndarray:
    return pc.list_flatten(table["vector"]).to_numpy().reshape(len(table), -1)


def _to_unit_vectors(matrix: np.ndarray) -> np.ndarray:
    unit_vectors, _ = _normalize(
        Ragged(matrix.ravel(), matrix.shape[1] * np.arange(len(matrix) + 1))
    )
    return unit_vectors.values.reshape(matrix.shape)


def _read_unit_matrix(table: pa.Table) -> np.ndarray:
    return _to_unit_vectors(_stored(table))


def _find_links(
    distinct_vectors: DataFrame, min_cosine: float, cell_size: int
) -> DataFrame:
    """Return all links as ``LINKS_SCHEMA`` rows. A node's ID is its centre's key; each vector length has one root."""
    with_lengths = distinct_vectors.selectExpr(
        "key", "copies", "vector", "size(vector) AS length"
    )
    roots = materialize_with_metrics(
        with_lengths.groupBy("length").agg(
            *exprs("min(key) AS node", "count(*) AS size")
        )
    )
    points = salted_join(
        with_lengths, roots.select("length", "node"), ["length"], spread_by="key"
    )
    nodes = roots.select("node", "size", "2D AS radius", "false AS is_stuck")
    pairs = roots.frame.selectExpr("node AS a", "node AS b")
    link_dfs = []
    while True:
        points = stage(
            _split_nodes(
                points.select("node", "key", "copies", "vector"), nodes, cell_size
            )
        )
        children = materialize_with_metrics(_summarize_child_nodes(points, nodes))
        candidates = materialize_with_metrics(
            _find_candidate_pairs(pairs, children, cosine_to_distance(min_cosine)),
            "count_if(is_whole) AS n_whole",
        )
        if candidates.figures["n_whole"]:
            link_dfs.append(
                _link_fully_connected_nodes(candidates.frame.where("is_whole"), points)
            )
        pairs = candidates.frame.where("NOT is_whole").select("a", "b")
        unresolved = children.frame.join(
            pairs.selectExpr("explode(array(a, b)) AS node").distinct(), "node"
        )
        nodes = materialize_with_metrics(
            unresolved.select("node", "size", "radius", "is_stuck"),
            "nvl(max(size), 0) AS largest",
        )
        if nodes.figures["largest"] <= cell_size:
            cell_points = salted_join(
                points, nodes.select("node"), ["node"], spread_by="key"
            )
            return checkpoint(
                reduce(
                    DataFrame.union,
                    link_dfs,
                    _compare_cells(pairs, cell_points, min_cosine),
                )
            )


def _split_nodes(points: DataFrame, nodes: Measured, cell_size: int) -> DataFrame:
    """Split ``nodes`` into children by assigning each point to the nearest of its node's centres.

    A small node keeps its current centre and gets a single child. A node is flagged ``is_stuck`` when the previous
    split halved neither its size nor its radius. Its points are hash-partitioned evenly instead, which bounds the
    tree depth for any input.
    """

    def choose_centres(sample: pa.Table) -> Iterator[Columns]:
        sample, size = sample.sort_by("luck"), sample["size"][0].as_py()
        n_centres = (
            1 if size <= cell_size else min(FAN_OUT, math.ceil(2 * size / cell_size))
        )
        centres = sample.take(
            farthest_first_traversal(_read_unit_matrix(sample), n_centres)
        ).combine_chunks()
        yield {
            name: centres[name].chunk(0)
            for name in ("node", "key", "vector", "n_salts")
        }

    def assign_to_centres(group: pa.Table) -> Iterator[Columns]:
        centres = group.filter(pc.is_null(group["copies"]))
        group_points = group.filter(pc.is_valid(group["copies"]))
        if len(group_points):
            centres = centres.sort_by("key")
            keys = group_points["key"].to_numpy()
            centre_keys = centres["key"].to_numpy()
            centroid = _read_unit_matrix(centres).mean(0)
            vectors = _read_unit_matrix(group_points) - centroid
            centre_vectors = _read_unit_matrix(centres) - centroid
            nearest = (
                2 * vectors @ centre_vectors.T - (centre_vectors**2).sum(1)
            ).argmax(1)
            assignments = np.where(
                group_points["is_stuck"].to_numpy(),
                group_points["luck"].to_numpy() % len(centre_keys),
                nearest,
            )
            assignments = np.where(
                np.isin(keys, centre_keys),
                np.searchsorted(centre_keys, keys),
                assignments,
            )
            centres_by_key = dict(zip(centre_keys, _read_unit_matrix(centres)))
            yield {
                "centre": [centres_by_key.get(key) for key in keys],
                "parent": group_points["node"].to_numpy(),
                "node": centre_keys[assignments],
                "key": keys,
                "copies": group_points["copies"].to_numpy(),
                "vector": group_points["vector"].combine_chunks(),
                "distance": np.linalg.norm(
                    vectors - centre_vectors[assignments], axis=1
                ),
            }

    members = salted_join(points, nodes, ["node"], spread_by="key").selectExpr(
        "*",
        "if(key = node, -1, pmod(xxhash64(key, size), size)) AS luck",
        f"ceil(size / {cell_size}) AS n_salts",
    )
    base_schema = f"node long, key long, vector {dict(points.dtypes)['vector']}"
    candidates = members.where(f"luck < {CENTRE_CANDIDATES}")
    centres = map_groups(
        candidates, ["node"], choose_centres, f"{base_schema}, n_salts long"
    )
    salted_df = members.selectExpr("*", "pmod(hash(key), n_salts) AS salt").unionByName(
        centres.selectExpr("*", "explode(sequence(0, n_salts - 1)) AS salt"),
        allowMissingColumns=True,
    )
    output_schema = f"{base_schema}, parent long, copies long, distance double, centre array<double>"
    return map_groups(salted_df, ["node", "salt"], assign_to_centres, output_schema)


def _summarize_child_nodes(points: DataFrame, parents: Measured) -> DataFrame:
    children = points.groupBy("parent", "node").agg(
        *exprs(
            "count(*) AS size",
            "sum(copies) AS n_rows",
            f"max(distance) + {DISTANCE_TOLERANCE} AS radius",
        )
    )
    centres = points.where("key = node").select("node", "centre")
    parent_stats = parents.select(
        "node AS parent", "size AS parent_size", "radius AS parent_radius"
    ).as_lookup()
    return (
        children.join(centres, "node")
        .join(parent_stats, "parent")
        .selectExpr(
            *children.columns,
            "centre",
            "2 * size > parent_size AND 2 * radius > parent_radius AS is_stuck",
        )
    )


def _find_candidate_pairs(
    pairs: DataFrame, children: Measured, max_distance: float
) -> DataFrame:
    """Expand ``pairs`` into the child pairs that may contain a link; ``is_whole`` marks fully connected pairs."""
    pairs = pairs.toDF("parent_a", "parent_b")
    for side in "ab":
        aliased_cols = (
            f"{name} AS {name}_{side}"
            for name in ("parent", "centre", "radius", "n_rows")
        )
        pairs = pairs.join(
            children.select(f"node AS {side}", *aliased_cols).as_lookup(),
            f"parent_{side}",
        )
    squared_diffs = "zip_with(centre_a, centre_b, (x, y) -> (x - y) * (x - y))"
    return (
        pairs.where("parent_a != parent_b OR a <= b")
        .selectExpr(
            "*",
            evaluate_once(
                f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square))",
                "distance",
            ),
        )
        .where(f"distance - radius_a - radius_b <= {max_distance}D")
        .selectExpr(
            "a",
            "b",
            "n_rows_a",
            "n_rows_b",
            f"distance + radius_a + radius_b <= {max_distance}D AS is_whole",
        )
    )


def _link_fully_connected_nodes(pairs: DataFrame, points: DataFrame) -> DataFrame:
    """Compute links for fully connected pairs from row counts alone, so near-duplicate clusters take linear time."""
    symmetric_pairs = pairs.selectExpr(
        "a AS node", "n_rows_b AS n_rows", "a = b AS is_own"
    ).union(pairs.where("a != b").selectExpr("b", "n_rows_a", "false"))
    link_counts = symmetric_pairs.groupBy("node").agg(
        *exprs("sum(n_rows) AS gain", "any(is_own) AS counts_itself")
    )
    return (
        salted_join(points.select("node", "key", "copies"), link_counts, ["node"])
        .selectExpr(
            "key", "gain - if(counts_itself, copies, 0) AS n_links", "node AS root"
        )
        .union(pairs.selectExpr("a", "0L", "b"))
    )


def _compare_cells(pairs: DataFrame, points: DataFrame, min_cosine: float) -> DataFrame:
    """Build each cell's cover tree once, then run a dual-tree traversal on each pair of cells."""
    dtype = (
        np.float32 if dict(points.dtypes)["vector"] == "array<float>" else np.float64
    )

    def build_cell_tree(cell: pa.Table) -> Iterator[Columns]:
        tree, order = CoverTree.build(_read_unit_matrix(cell))
        arrays = [
            _stored(cell)[order],
            tree.radii,
            cell["key"].to_numpy()[order],
            cell["copies"].to_numpy()[order],
        ]
        yield {
            "node": [cell["node"][0]],
            "cell": [[array.tobytes() for array in arrays]],
        }

    def deserialize_cell(cell: pa.ListScalar) -> tuple[CoverTree, Columns]:
        vectors, radii, keys, copies = (part.as_buffer() for part in cell)
        groups = {
            "key": np.frombuffer(keys, np.int64),
            "copies": np.frombuffer(copies, np.int64),
        }
        size = len(groups["key"])
        unit_vectors = _to_unit_vectors(np.frombuffer(vectors, dtype).reshape(size, -1))
        return CoverTree(unit_vectors, np.frombuffer(radii).reshape(-1, size)), groups

    def compare_cell_pairs(batch: pa.RecordBatch) -> Iterator[Columns]:
        for a, b, cell_a, cell_b in zip(*batch.columns):
            left = deserialize_cell(cell_a)
            right = left if a == b else deserialize_cell(cell_b)
            yield summarize_links(
                find_similar_pairs(left[0], right[0], min_cosine), left[1], right[1]
            )

    cells = materialize_with_metrics(
        map_groups(points, ["node"], build_cell_tree, "node long, cell array<binary>")
    )
    return map_pairs(pairs, cells, compare_cell_pairs, LINKS_SCHEMA)
