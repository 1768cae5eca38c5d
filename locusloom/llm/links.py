"""Aggregate per-task links into one labelled row per input row, without materializing all pairs in a group.

Rows with the same ``fingerprint`` are exact duplicates. They form a group, which is searched only once.
"""

import numpy as np
from pyspark.sql import DataFrame

from locusloom.functions.batches import Columns
from locusloom.functions.sql import exprs
from locusloom.operators.graphs import connected_components
from locusloom.runtime import checkpoint, salted_join, with_group_aggregates

# Task output per fingerprint group: the number of linked rows, and the key of a group in the same component.
LINKS_SCHEMA = "key long, n_links long, root long"


def group_by_fingerprint(rows: DataFrame, *shared_cols: str) -> DataFrame:
    """Return each fingerprint's minimum ``key`` and ``id``, row count (``copies``), and the columns its rows share."""
    return (
        rows.where("fingerprint IS NOT NULL")
        .groupBy("fingerprint")
        .agg(
            *exprs(
                "min(key) AS key",
                "min(id) AS id",
                "count(*) AS copies",
                *(f"first({c}) AS {c}" for c in shared_cols),
            )
        )
    )


def summarize_links(adjacency: np.ndarray, left: Columns, right: Columns) -> Columns:
    """Reduce a boolean adjacency matrix between groups to at most one ``LINKS_SCHEMA`` row per group on each side.

    Both sides must have ``key`` and ``copies``. Pass the same object as both sides for a self-comparison.
    """
    if left is right:
        adjacency = np.triu(adjacency, 1)
    rows = np.flatnonzero(adjacency.any(1))
    columns = np.flatnonzero(adjacency.any(0))
    adjacency = adjacency[rows][:, columns]
    row_roots = np.full(len(rows), -1)
    column_roots = np.full(len(columns), -1)
    for root in range(len(rows)):
        row_frontier = [root] if row_roots[root] < 0 else []
        while len(row_frontier):
            row_roots[row_frontier] = root
            column_frontier = np.flatnonzero(
                adjacency[row_frontier].any(0) & (column_roots < 0)
            )
            column_roots[column_frontier] = root
            row_frontier = np.flatnonzero(
                adjacency[:, column_frontier].any(1) & (row_roots < 0)
            )
    keys = np.concatenate([left["key"][rows], right["key"][columns]])
    degrees = np.einsum("ij,j", adjacency, right["copies"][columns]), np.einsum(
        "ij,i", adjacency, left["copies"][rows]
    )
    return {
        "key": keys,
        "n_links": np.concatenate(degrees),
        "root": keys[np.concatenate([row_roots, column_roots])],
    }


def find_link_components(links: DataFrame) -> DataFrame:
    """Return the connected ``component`` for the ``key`` of each linked group."""
    return connected_components(
        links.selectExpr("key AS a", "root AS b")
    ).withColumnRenamed("node", "key")


def add_component_labels(
    rows: DataFrame, groups: DataFrame, links: DataFrame
) -> DataFrame:
    """Add ``n_links``, ``component_id`` (the component's minimum ID) and ``kept`` (true for one row per component).

    Rows with a null fingerprint have no links.
    """
    degrees = (
        links.groupBy("key")
        .agg(*exprs("sum(n_links) AS n_links"))
        .join(find_link_components(links), "key")
    )
    linked_groups = checkpoint(
        groups.join(degrees, "key", "left")
        .where("copies > 1 OR n_links IS NOT NULL")
        .selectExpr(
            "fingerprint",
            "key",
            "id",
            "copies - 1 + nvl(n_links, 0) AS degree",
            "nvl(component, key) AS component",
        )
    )
    labels = with_group_aggregates(
        linked_groups, ["component"], "min(id) AS least_id", "min(key) AS least_key"
    )
    labelled_df = salted_join(
        rows,
        labels.drop("key", "id", "component"),
        ["fingerprint"],
        "left",
        spread_by="key",
    )
    return labelled_df.selectExpr(
        *rows.columns,
        "nvl(degree, 0) AS n_links",
        "nvl(least_id, id) AS component_id",
        "nvl(least_key, key) = key AS kept",
    )
