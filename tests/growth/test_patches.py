"""Test that each scan task processes few SNPs and that neighbouring cells of a SNP stay in one partition."""

import pytest
from pyspark.sql.functions import spark_partition_id

from locusloom.operators.genotypes import subject_dosages
from locusloom.runtime import materialize_with_metrics
from locusloom.sources import genotype_files
from locusloom.sources.genotype_files import GenotypeFiles
from tests.helpers import make_lines_df, collect_sorted


def make_plate_lines(name: str, n_snps: int, n_subjects: int) -> list[str]:
    header = ",".join(["PTID", *(f"rs{name}_{i}" for i in range(n_snps))])
    subjects = ["CONTROL", *(f"P{name}_{j}" for j in range(n_subjects))]
    return [
        header,
        *(
            ",".join([ptid, *(str((i + j) % 3) for i in range(n_snps))])
            for j, ptid in enumerate(subjects)
        ),
    ]


def count_snps_per_task(cells) -> list[int]:
    snp_partitions = cells.select("SNP", spark_partition_id().alias("task")).distinct()
    return [count for _, count in snp_partitions.groupBy("task").count().collect()]


def test_shuffle_join_on_subjects_keeps_snp_cells_colocated(spark, settings):
    files = GenotypeFiles(
        make_lines_df(
            spark, **{f"f{i}": make_plate_lines(str(i), 5, 30) for i in range(10)}
        )
    )
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    unique_cells, _ = files.cells_by_repetition(
        materialize_with_metrics(files.subjects())
    )
    assert sum(count_snps_per_task(unique_cells)) == 50


def test_wide_file_and_repeated_control_are_split_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(genotype_files, "_BYTES_PER_TASK", 20_000)
    files = GenotypeFiles(
        make_lines_df(
            spark,
            wide=make_plate_lines("a", 30_000, 2),
            small=make_plate_lines("b", 3, 2),
        )
    )
    for cells in files.cells_by_repetition(materialize_with_metrics(files.subjects())):
        snp_counts = count_snps_per_task(cells)
        assert sum(snp_counts) == 30_003 and max(snp_counts) < 8000


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_patches_preserve_cells_of_ragged_rows(spark, settings, monkeypatch, threshold):
    monkeypatch.setattr(genotype_files, "PATCH_COLUMNS", 2)
    monkeypatch.setattr(genotype_files, "PATCH_LINES", 2)
    lines = [
        'rs1,PTID,age,"rs,2",rs3,,rs4',
        "0,A,7,1,2,x,1",
        "1,B",
        ",C,,,2,,0,1,1,2",
        '2,D,1,"1,5"',
        "2,D,1,0,1",
    ]
    files = GenotypeFiles(make_lines_df(spark, plate=lines), quoted=True)
    expected = collect_sorted(subject_dosages(files))
    settings({"spark.sql.autoBroadcastJoinThreshold": threshold})
    assert (
        collect_sorted(
            subject_dosages(files, materialize_with_metrics(files.subjects()))
        )
        == expected
        and len(expected) == 16
    )
