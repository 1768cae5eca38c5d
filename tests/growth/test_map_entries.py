"""Test that the partition count of a SNP-gene map refresh scales with the number of SNPs."""

from locusloom import runtime
from locusloom.operators import snps
from locusloom.plans import annotation_db
from locusloom.queries.study import Study
from tests.helpers import collect_sorted


def test_refresh_partitions_scale_with_snp_count(
    spark, odd_study, monkeypatch, tmp_path
):
    study = Study(spark, odd_study)
    positions = snps.current_places(study.snp_table)
    expected = collect_sorted(
        annotation_db.refresh_snp_gene_map(
            positions, study.gene_table, f"{tmp_path}/few"
        )
    )
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", positions.count() // 12)
    changes = annotation_db.refresh_snp_gene_map(
        positions, study.gene_table, f"{tmp_path}/many"
    )
    assert (
        changes.rdd.getNumPartitions() > 12
        and collect_sorted(changes) == expected != []
    )
