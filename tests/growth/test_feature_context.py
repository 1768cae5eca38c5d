"""Test that SNPs are joined to arrays of features, which avoids sorting or shuffling SNP-feature pairs."""

from locusloom.operators import gene_mapping, intervals
from locusloom.queries.study import Study
from tests.helpers import get_physical_plan, collect_sorted


def test_aggregates_snps_only_when_features_exceed_bundle_size(
    spark, odd_study, monkeypatch
):
    study = Study(spark, odd_study)
    default_df = gene_mapping.feature_context(study.snp_table, study.gene_table)
    assert "Aggregate" not in get_physical_plan(default_df)
    monkeypatch.setattr(intervals, "BUNDLE_SIZE", 2)
    split_df = gene_mapping.feature_context(study.snp_table, study.gene_table)
    assert (
        "Aggregate" in get_physical_plan(split_df)
        and collect_sorted(split_df) == collect_sorted(default_df) != []
    )
