from collections import Counter

import numpy as np
import pyarrow.parquet as pq

from locusloom.llm.feistel import permute_index
from locusloom.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    sort_rows,
    edge_case_documents,
    with_conflicting_columns,
)


def test_permute_index_is_bijective_for_each_size(spark):
    indices = spark.range(1, 150).selectExpr(
        "id AS size", "explode(sequence(0, id - 1)) AS i"
    )
    actual = indices.selectExpr("size", permute_index("i", "size", "7")).collect()
    assert sorted(actual) == [(size, i) for size in range(1, 150) for i in range(size)]


def test_permutation_is_uncorrelated_with_input_order_and_across_seeds(spark):
    indices = np.array(
        spark.range(5000)
        .selectExpr("id", *(permute_index("id", "5000", seed) for seed in "12"))
        .collect()
    )
    correlations = np.corrcoef([*indices[1:].T, indices[:-1, 1]])
    assert np.abs(correlations - np.eye(4)).max() < 0.05


def test_shard_assignment_is_independent_of_partitioning(spark):
    docs = spark.range(100).selectExpr("7 * id AS doc_id")
    assert sorted(assign_shards(docs, 8).collect()) == sorted(
        assign_shards(docs.repartition(3), 8).collect()
    )


def test_writes_all_edge_case_rows_in_slot_order(spark, tmp_path):
    rows = edge_case_documents() + [(doc_id, "same", "a") for doc_id in range(40)]
    sharded = assign_shards(
        with_conflicting_columns(spark.createDataFrame(rows, DOCUMENTS_SCHEMA)), 5
    )
    stored = write_shards(sharded, str(tmp_path / "shards"), rows_per_file=4).collect()
    assert sort_rows(row[:3] for row in stored) == sort_rows(rows)
    assert sorted(row.slot * 5 + row.shard for row in stored) == list(range(len(rows)))
    assert Counter(row["a.b c"] for row in stored) == {"mine": len(rows)}
    for path in tmp_path.glob("shards/*/*.parquet"):
        slots = pq.ParquetFile(path).read()["slot"].to_pylist()
        assert (
            slots[0] % 4 == 0
            and slots == list(range(slots[0], slots[0] + 4))[: len(slots)]
        )


def test_empty_input_returns_no_shards(spark, tmp_path):
    assert (
        write_shards(
            assign_shards(spark.createDataFrame([], DOCUMENTS_SCHEMA), 3),
            str(tmp_path / "none"),
        ).collect()
        == []
    )
