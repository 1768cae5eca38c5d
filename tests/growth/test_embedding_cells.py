"""Test that embedding cells are joined without materializing a copy of their vectors for each cell pair."""

import numpy as np

from locusloom import runtime
from locusloom.llm.embedding_dedup import find_embedding_duplicates
from locusloom.sources import folders
from tests.helpers import get_physical_plan, collect_sorted


def test_cells_over_broadcast_limit_are_not_shuffled_per_pair(spark, monkeypatch):
    vectors = np.random.default_rng(3).normal(size=(600, 6))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    embeddings = spark.createDataFrame(
        list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>"
    )
    df_class, plans = type(embeddings), []
    original_map_in_arrow = df_class.mapInArrow

    def spy_map_in_arrow(df, *args):
        if [dtype for _, dtype in df.dtypes].count("array<binary>") == 2:
            plans.append(get_physical_plan(df))
        return original_map_in_arrow(df, *args)

    monkeypatch.setattr(df_class, "mapInArrow", spy_map_in_arrow)
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", 60_000)
    actual = collect_sorted(
        find_embedding_duplicates(embeddings, 0.9, cell_size=150), "vec_id", "n_links"
    )
    assert actual == list(enumerate((vectors @ vectors.T >= 0.9).sum(axis=1) - 1))
    assert len(plans) > 1 and not any("SortMergeJoin" in plan for plan in plans)


def test_single_precision_vectors_are_not_stored_as_doubles(spark):
    vectors = np.random.default_rng(4).normal(size=(1000, 256)).astype(np.float32)
    vectors[1], vectors[2] = 2 * vectors[0], vectors[0] + vectors[2] / 10
    embeddings = spark.createDataFrame(
        list(enumerate(vectors.tolist())), "vec_id long, embedding array<float>"
    )
    table_glob = f"{runtime.get_shared_dir(spark)}/table-*"
    bytes_before = folders.total_bytes(spark, table_glob)
    result = find_embedding_duplicates(embeddings)
    assert folders.total_bytes(spark, table_glob) - bytes_before < 3 * vectors.nbytes
    assert collect_sorted(
        result.where("n_links > 0"), "vec_id", "n_links", "component_id"
    ) == [(i, 2, 0) for i in range(3)]
