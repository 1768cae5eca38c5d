"""Test that scans fit SNPs within their partition and shuffle partial sums only for SNPs spanning several patches."""

import re

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from locusloom.models import mixed_model
from locusloom.operators import blocks, genotypes, linkage
from locusloom.operators.genotypes import subject_dosages
from locusloom.queries import scans
from locusloom.queries.study import Study
from locusloom.runtime import materialize_with_metrics
from locusloom.sources import genotype_files
from locusloom.sources.genotype_files import GenotypeFiles
from tests.growth.test_patches import make_plate_lines, count_snps_per_task
from tests.helpers import (
    assert_same_table,
    make_lines_df,
    get_physical_plan,
    collect_sorted,
)


def spy_on(monkeypatch, module, name: str) -> list:
    """Patch a module function and return a list that records the result of each call."""
    results, original = [], getattr(module, name)
    monkeypatch.setattr(
        module,
        name,
        lambda *args, **kwargs: results.append(original(*args, **kwargs))
        or results[-1],
    )
    return results


@pytest.mark.parametrize(
    "query",
    [
        scans.ancestry_adjusted_scan,
        scans.time_interaction_scan,
        scans.conditional_scan,
        scans.filtered_association_scan,
    ],
)
def test_fitting_starts_before_single_shuffle_of_partial_sums(
    spark, simulated_study, settings, query
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan_nodes = re.findall(
        r"[-*] (\w+)", get_physical_plan(query(spark, simulated_study)).split("\n\n")[0]
    )
    downstream_nodes = [
        node
        for node in plan_nodes[: plan_nodes.index("Union")]
        if node in ("Exchange", "MapInArrow")
    ]
    assert downstream_nodes == ["MapInArrow", "Exchange", "MapInArrow"]


@pytest.fixture
def fitting_tasks(monkeypatch):
    """Size tasks so the simulated study needs nine, and return a getter for the latest fit's partition count."""
    monkeypatch.setattr(genotype_files, "_COLUMNS_PER_TASK", 4)
    fits = spy_on(monkeypatch, mixed_model, "fit_snp_models")
    return lambda: fits[-1].rdd.getNumPartitions()


@pytest.mark.parametrize(
    "query",
    [
        scans.adjusted_p_values,
        scans.clump_scan_hits,
        scans.credible_sets,
        scans.fixed_variance_scan,
        scans.top_hits_with_genes,
        scans.gene_level_association,
        scans.genomic_inflation,
        scans.snp_fit_status,
    ],
)
def test_report_fit_partitions_scale_with_input_size(
    spark, simulated_study, fitting_tasks, query
):
    query(spark, simulated_study)
    assert fitting_tasks() == 9


def test_shuffles_partial_sums_only_for_shared_snps(
    spark, simulated_study, monkeypatch
):
    moments = Study(spark, simulated_study).moments
    lines = [
        f"{ptid},{i % 3},{i % 2}"
        for i, (ptid,) in enumerate(collect_sorted(moments.frame, "PTID")[:20])
    ]
    files = GenotypeFiles(
        make_lines_df(
            spark,
            a=["PTID,rs0,rs1", *lines[:12], lines[0]],
            b=["PTID,rs0,rs2", *lines[8:]],
        )
    )
    local_results = spy_on(monkeypatch, mixed_model, "map_local_groups")
    fits = mixed_model.fit_snp_models(
        moments, subject_dosages(files, moments, in_lots=True), n_tasks=files.n_tasks
    )
    assert collect_sorted(fits, "SNP", "n_subjects") == [
        ("rs0", 20),
        ("rs1", 12),
        ("rs2", 12),
    ]
    assert set(
        collect_sorted(local_results[0].where("stratum IS NOT NULL"), "SNP")
    ) == {("rs0",)}


@pytest.mark.parametrize(
    ("patch_lines", "options"),
    [
        (16, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
        (
            1024,
            {
                "spark.sql.unionOutputPartitioning": "false",
                "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
            },
        ),
    ],
)
def test_fits_are_independent_of_partitioning(
    spark, simulated_study, settings, monkeypatch, patch_lines, options
):
    monkeypatch.setattr(genotype_files, "PATCH_COLUMNS", 5)
    monkeypatch.setattr(genotype_files, "PATCH_LINES", patch_lines)
    study = Study(spark, simulated_study)

    def fit(dosages, n_tasks=None):
        fits = mixed_model.fit_snp_models(
            study.moments, dosages, interaction=True, n_tasks=n_tasks
        )
        test_columns = (
            expr(f"if(status = 'ok', {name}, NULL) AS {name}")
            for name in mixed_model.TEST_COLUMNS
        )
        return fits.select(
            "SNP", "n_observations", "n_subjects", "status", *test_columns
        ).toArrow()

    expected = fit(study.dosages)
    settings(options)
    assert_same_table(
        fit(
            subject_dosages(study.files, study.moments, in_lots=True),
            study.files.n_tasks,
        ),
        expected,
    )


def test_colocated_patches_keep_their_own_headers(spark, settings, monkeypatch):
    monkeypatch.setattr(genotype_files, "_LOT_OF_PATCH", "run AS lot")
    files = GenotypeFiles(
        make_lines_df(
            spark, a=make_plate_lines("a", 2, 2), b=make_plate_lines("b", 3, 2)
        )
    )
    expected = collect_sorted(subject_dosages(files))
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert (
        collect_sorted(
            subject_dosages(files, materialize_with_metrics(files.subjects()))
        )
        == expected
        and len(expected) == 15
    )


def test_matrix_merges_wide_file_cells_in_parallel(spark, monkeypatch):
    monkeypatch.setattr(genotype_files, "_BYTES_PER_TASK", 10_000)
    merged = spy_on(monkeypatch, blocks, "merge_cells")
    blocks.GenotypeMatrix.from_files(
        GenotypeFiles(
            make_lines_df(
                spark,
                wide=make_plate_lines("a", 10_000, 1),
                b=make_plate_lines("b", 3, 1),
            )
        )
    )
    snp_counts = count_snps_per_task(merged[0])
    assert sum(snp_counts) == 10_003 and max(snp_counts) < 1500


def test_call_rate_filter_merges_wide_file_cells_in_parallel(spark, monkeypatch):
    monkeypatch.setattr(genotype_files, "_BYTES_PER_TASK", 10_000)
    merged = spy_on(monkeypatch, genotypes, "merge_cells")
    files = GenotypeFiles(
        make_lines_df(
            spark, wide=make_plate_lines("a", 10_000, 1), b=make_plate_lines("b", 3, 1)
        )
    )
    assert genotypes.filter_subjects_by_call_rate(files).n_rows == 3
    snp_counts = count_snps_per_task(merged[0])
    assert sum(snp_counts) == 10_003 and max(snp_counts) < 1500


def test_linkage_aggregates_wide_block_pairs_in_parallel(spark, monkeypatch):
    monkeypatch.setattr(linkage, "_COLUMNS_AT_ONCE", 4)
    sums = spy_on(monkeypatch, linkage, "map_batches")
    matrix = blocks.GenotypeMatrix.from_files(
        GenotypeFiles(make_lines_df(spark, wide=make_plate_lines("a", 200, 29)))
    )
    positions = spark.range(200).selectExpr(
        "concat('rsa_', id) AS SNP", "'1' AS CH", "id AS POS"
    )
    assert linkage.linkage_pairs(matrix, positions, window=3).count() == 199 + 198 + 197
    partition_sizes = [
        size for _, size in sums[0].groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 2
