"""Scalability tests for query plans, broadcast joins and data skew handling."""

import re
from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import input_file_name, spark_partition_id

from locusloom import runtime
from locusloom.functions.batches import map_groups
from locusloom.models import imputation, mixed_model
from locusloom.operators import findings, gene_mapping, genotypes, intervals
from locusloom.operators.blocks import GenotypeMatrix
from locusloom.queries import call_sets
from locusloom.queries.study import Study
from locusloom.sources.genotype_files import GenotypeFiles
from locusloom.sources.snp_bank import BANK_SCHEMA
from locusloom.streaming.arrivals import run_available_now, read_parquet_stream
from locusloom.streaming.variants import map_snps_to_genes, read_gene_map
from tests.helpers import make_lines_df, get_physical_plan, collect_sorted


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in runtime.scratch_path(
        spark, "table"
    )


def test_broadcasts_only_below_size_threshold(spark, monkeypatch):
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", 100_000)

    def get_join_plan(n_items: int) -> str:
        lookup_df = spark.range(10).selectExpr(
            "id", f"split(repeat(concat(id, ','), {n_items}), ',') AS items"
        )
        return get_physical_plan(
            spark.range(100).join(runtime.broadcast_if_small(lookup_df), "id")
        )

    assert "BroadcastHashJoin" in get_join_plan(
        10
    ) and "Broadcast" not in get_join_plan(10_000)


def largest_share(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def spy_on_salted_joins(monkeypatch, module) -> list:
    """Patch the module's ``salted_join`` and return a list that records the result of each call."""
    joins = []
    monkeypatch.setattr(
        module,
        "salted_join",
        lambda *a, **kw: joins.append(runtime.salted_join(*a, **kw)) or joins[-1],
    )
    return joins


def test_containment_join_balances_skewed_bin_without_broadcast(
    spark, settings, as_if_large
):
    settings(
        {"spark.sql.shuffle.partitions": "32", "spark.sql.adaptive.enabled": "false"}
    )
    variants = spark.range(60_000).selectExpr(
        "'1' AS CH", "if(id % 3 = 0, id, id * 1000) AS POS"
    )
    loci = spark.range(600).selectExpr(
        "'1' AS CH", "id * 100000 AS start", "id * 100000 + 100000 AS end"
    )
    pairs = intervals.containment_join(
        variants.selectExpr("*", "POS + 1 AS Finish"), loci, flank=0
    )
    assert pairs.count() == 60_000 and largest_share(pairs) < 0.06


def test_salted_join_balances_hot_and_null_keys_and_matches_plain_join(
    spark, settings, as_if_large
):
    settings(
        {"spark.sql.shuffle.partitions": "32", "spark.sql.adaptive.enabled": "false"}
    )
    left = spark.range(30_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key", "id"
    )
    right = spark.range(2000).selectExpr("id div 2 AS key", "id AS value")
    joined = runtime.salted_join(left, right, ["key"], "left")
    assert (
        collect_sorted(joined) == collect_sorted(left.join(right, "key", "left"))
        and largest_share(joined) < 0.07
    )


def test_map_groups_runs_one_task_per_group_index(spark):
    def summarize_group(group):
        yield {
            "key": [group["key"][0].as_py()],
            "size": [len(group)],
            "task": [TaskContext.get().partitionId()],
        }

    df = spark.range(60).selectExpr("int(id % 6) AS key")
    summaries = map_groups(
        df, ["key"], summarize_group, "key int, size int, task int", n_groups=6
    )
    assert collect_sorted(summaries) == [(key, 10, key) for key in range(6)]


def test_block_size_is_bounded_with_heavily_duplicated_subject(spark):
    lines = make_lines_df(
        spark,
        plate=["PTID,rs1", *["CONTROL,1"] * 300, *(f"P{i},0" for i in range(300))],
    )
    matrix = GenotypeMatrix.from_files(GenotypeFiles(lines), subjects_per_block=30)
    for df in matrix.in_blocks().rows, matrix.unmerged().in_blocks().rows:
        assert max(size for _, size in df.groupBy("block").count().collect()) < 60


def test_gene_mapping_uses_equi_join_and_column_pruning(spark, odd_study):
    study = Study(spark, odd_study)
    plan = get_physical_plan(
        gene_mapping.map_snps_to_genes(study.snp_table, study.gene_table)
    )
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert (
        "ReadSchema: struct<chrom:string,pos:bigint,snp_ids:string,ref_allele:string,info:string>"
        in plan
    )


def test_readers_avoid_python_udfs_and_split_each_line_once(spark, odd_study):
    plan = get_physical_plan(
        call_sets.vcf_genotype_calls(spark, odd_study).where("depth > 10")
    )
    assert (
        "Python" not in plan
        and "Arrow" not in plan
        and plan.count("split(line_text") == 1
    )


def test_no_shuffle_between_unpivot_and_partial_aggregation_with_large_moments(
    spark, simulated_study
):
    study = Study(spark, simulated_study)
    fits = mixed_model.scan_files(replace(study.moments, n_bytes=1 << 40), study.files)
    nodes = re.findall(r"[-*] (\w+)", get_physical_plan(fits).split("\n\n")[0])
    unpivot_nodes = nodes[nodes.index("Union") : nodes.index("BroadcastHashJoin")]
    assert "Generate" in unpivot_nodes and not {"Exchange", "SortMergeJoin"} & set(
        unpivot_nodes
    )
    assert (
        "SortMergeJoin" in nodes
        and "HashAggregate" in nodes[nodes.index("Union") - 2 :][:2]
    )


@pytest.mark.parametrize(
    "analysis", ["subject_quality", "gene_burdens", "polygenic_scores"]
)
def test_analysis_balances_skewed_snp_key(
    spark, settings, as_if_large, monkeypatch, analysis
):
    settings(
        {"spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.enabled": "false"}
    )
    module = findings if analysis == "polygenic_scores" else genotypes
    joins = spy_on_salted_joins(monkeypatch, module)
    call_exprs = (
        "if(id % 3 = 0, 0, id % 500) AS SNP",
        "1D AS dosage",
        "1 AS hard_call",
        "false AS conflict",
    )
    snps = spark.range(500).selectExpr(
        "id AS SNP", "'G' AS GID", "true AS flipped", "'t' AS trait", "1D pooled_beta"
    )
    extra_args = {
        "subject_quality": [],
        "gene_burdens": [runtime.materialize_with_metrics(snps)],
        "polygenic_scores": [snps],
    }[analysis]
    getattr(module, analysis)(
        spark.range(9000).selectExpr("id AS PTID", *call_exprs), *extra_args
    )
    assert largest_share(joins[0]) < 0.15


def test_imputation_balances_snp_key_shared_by_all_files(
    spark, settings, as_if_large, monkeypatch
):
    files = {
        f"plate{i}": [f"PTID,rs0,rs{2 * i + 1},rs{2 * i + 2}", f"P{i},{i % 3},1,2"]
        for i in range(900)
    }
    matrix = GenotypeMatrix.from_files(GenotypeFiles(make_lines_df(spark, **files)))
    settings(
        {"spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.enabled": "false"}
    )
    joins = spy_on_salted_joins(monkeypatch, imputation)
    imputation.impute(matrix)
    assert max(map(largest_share, joins)) < 0.15


def test_streaming_gene_mapping_balances_skewed_bin(
    spark, settings, as_if_large, tmp_path
):
    settings(
        {"spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.enabled": "false"}
    )
    input_dir, output_dir, checkpoint_dir = (
        str(tmp_path / name) for name in ("inbox", "map", "progress")
    )
    spark.range(9000).selectExpr(
        "'1' AS chrom",
        "1 + if(id % 3 = 0, id, id * 1000) AS pos",
        "concat('rs', id) AS snp_ids",
        "'A' AS ref_allele",
    ).write.parquet(input_dir)
    label_exprs = (
        f"'gene' AS {name}"
        for name in ("ID", "LID", "Name", "Parent", "source", "strand", "type")
    )
    genes = spark.range(90).selectExpr(
        "'1' AS seqId",
        "id * 100000 AS start",
        "id * 100000 + 100000 AS end",
        *label_exprs,
    )
    run_available_now(
        map_snps_to_genes(
            read_parquet_stream(spark, input_dir, BANK_SCHEMA),
            genes,
            output_dir,
            flank=0,
        ),
        checkpoint_dir,
    )
    # Each join task writes one file, so per-file row counts give the partition sizes.
    partition_sizes = [
        size
        for _, size in read_gene_map(spark, output_dir)
        .groupBy(input_file_name())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 9000 and max(partition_sizes) < 0.15 * 9000
