"""Test that joins and sorts around a scan derive their partition counts from data size, not session configuration."""

import re

import pytest

from locusloom import runtime
from locusloom.models import mixed_model
from locusloom.operators import ordering, scan_results, snps
from locusloom.operators.blocks import GenotypeMatrix
from locusloom.operators.cohort import COGNITIVE_SCORE
from locusloom.queries.study import Study
from locusloom.runtime import materialize_with_metrics
from locusloom.sources import genotype_files
from locusloom.sources.genotype_files import GenotypeFiles
from tests.growth.test_lots import spy_on
from tests.growth.test_patches import make_plate_lines
from tests.helpers import (
    assert_same_table,
    make_lines_df,
    get_physical_plan,
    collect_sorted,
)


def shuffle_partition_counts(df, key: str) -> set[int]:
    """Return the partition counts of the plan's shuffles that hash-partition on ``key`` alone."""
    return set(
        map(
            int,
            re.findall(rf"hashpartitioning\({key}#\d+, (\d+)\)", get_physical_plan(df)),
        )
    )


@pytest.fixture
def coefficients(spark, monkeypatch):
    """Return 1,000 SNPs with evenly spaced p-values, and size tasks so that they need eleven."""
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 100)
    return spark.range(1, 1001).selectExpr(
        "concat('rs', id) AS SNP", "id / 1000 AS p_value"
    )


def test_subject_join_partitions_scale_with_input_size(spark, settings, monkeypatch):
    monkeypatch.setattr(genotype_files, "_COLUMNS_PER_TASK", 1)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    files = GenotypeFiles(make_lines_df(spark, a=make_plate_lines("a", 27, 9)))
    unique_cells, _ = files.cells_by_repetition(
        materialize_with_metrics(files.subjects())
    )
    assert (
        7 in shuffle_partition_counts(unique_cells, "PTID")
        and unique_cells.count() == 270
    )


def test_p_value_adjustment_partitions_scale_with_snp_count(coefficients, monkeypatch):
    ranges = spy_on(monkeypatch, ordering, "_sorted_ranges")
    adjusted = scan_results.adjust_p_values(
        coefficients.selectExpr("SNP", "p_value * p_value AS p_value")
    )
    assert ranges[0].rdd.getNumPartitions() == adjusted.rdd.getNumPartitions() == 11
    assert dict(collect_sorted(adjusted, "SNP", "q_value")) == pytest.approx(
        dict(collect_sorted(coefficients))
    )


def test_block_partitions_scale_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(genotype_files, "_COLUMNS_PER_TASK", 1)
    blocks = GenotypeMatrix.from_files(
        GenotypeFiles(make_lines_df(spark, a=make_plate_lines("a", 12, 5)))
    ).in_blocks()
    subject_counts = blocks.map(lambda block: [{"n": [len(block.subjects)]}], "n int")
    snp_counts = blocks.map_with_details(
        blocks.snps(), lambda _, details: [{"n": [len(details["SNP"])]}], "n int"
    )
    assert (
        subject_counts.rdd.getNumPartitions() == snp_counts.rdd.getNumPartitions() == 13
    )
    assert collect_sorted(subject_counts) == [(6,)] and collect_sorted(snp_counts) == [
        (12,)
    ]


def test_base_model_partitions_scale_with_cohort_size(
    spark, simulated_study, settings, monkeypatch
):
    study = Study(spark, simulated_study)
    expected = mixed_model.fit_base_model(
        study.moments, study.copies, COGNITIVE_SCORE
    ).toArrow()
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", study.moments.n_rows // 8)
    fitted = mixed_model.fit_base_model(study.moments, study.copies, COGNITIVE_SCORE)
    assert 9 in shuffle_partition_counts(fitted, "PTID")
    assert_same_table(fitted.toArrow(), expected)


def test_aggregates_genes_only_for_hits(spark, coefficients):
    hits = coefficients.where("p_value <= 0.002")
    snp_ids = spark.range(2, 1001)
    positions = snp_ids.selectExpr("concat('rs', id) AS SNP", "'1' AS CH", "id AS POS")
    gene_map = snp_ids.selectExpr(
        "concat('rs', id) AS ID", "if(id = 2, 'G', raise_error('not a hit')) AS GID"
    )
    result = scan_results.with_positions_and_genes(hits, positions, gene_map)
    assert collect_sorted(result) == [
        ("rs1", 0.001, None, None, []),
        ("rs2", 0.002, "1", 2, ["G"]),
    ]


def test_gene_snp_ranking_partitions_scale_with_snp_count(coefficients, monkeypatch):
    ranges = spy_on(monkeypatch, ordering, "_sorted_ranges")
    gene_map = coefficients.selectExpr(
        "SNP AS ID", "if(p_value <= 0.5, 'A', 'B') AS GID"
    )
    genes = scan_results.combine_gene_p_values(coefficients, gene_map)
    assert ranges[0].rdd.getNumPartitions() == 11
    assert collect_sorted(genes) == [
        ("A", 500, 0.001, pytest.approx(0.5)),
        ("B", 500, 0.501, 1.0),
    ]


def test_median_partitions_scale_with_snp_count(coefficients, monkeypatch):
    ranges = spy_on(monkeypatch, ordering, "_sorted_ranges")
    positions = coefficients.where("p_value <= 0.003").selectExpr("SNP", "'1' AS CH")
    medians = collect_sorted(
        scan_results.genomic_inflation(coefficients, positions), "n_snps", "median_p"
    )
    assert ranges[0].rdd.getNumPartitions() == 22
    assert dict(medians) == pytest.approx({3: 0.002, 997: 0.502, 1000: 0.5005})


def test_snp_bank_is_prefiltered_before_shuffle_for_large_id_list(spark, monkeypatch):
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", 10_000)
    monkeypatch.setattr(snps, "_SIEVE_WORD", "pmod(hash(ID), 32)", raising=False)
    table = spark.range(20_000).selectExpr(
        "nullif(concat('rs', id % 10000), 'rs1') AS ID", "id AS POS"
    )
    ids = spark.range(0, 10_010, 10).selectExpr("nullif(concat('rs', id), 'rs10000')")
    result = snps.filter_by_ids(table, ids)
    plan_nodes = re.findall(
        r"SortMergeJoin|BroadcastHashJoin|\bExchange", get_physical_plan(result)
    )
    assert plan_nodes[:3] == ["SortMergeJoin", "Exchange", "BroadcastHashJoin"]
    assert collect_sorted(result) == collect_sorted(table.where("POS % 10 = 0"))


def test_fit_status_partitions_scale_with_snp_count(coefficients, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    fits = coefficients.selectExpr(
        "SNP", "9L AS n_observations", "6L AS n_subjects", "'ok' AS status"
    )
    result = mixed_model.fit_status(
        fits.where("SNP != 'rs7'"), coefficients.select("SNP")
    )
    assert result.rdd.getNumPartitions() == 11
    assert result.count() == 1000 and collect_sorted(
        result.where("status != 'ok'")
    ) == [("rs7", 0, 0, "no_data")]
