"""Check that approximate queries stay within their documented error bounds."""

import numpy as np
import pandas as pd

from locusloom.operators.calls import QUANTILES
from locusloom.queries import call_sets, genome
from locusloom.queries.definitions import build_query_sql
from tests.helpers import data_dir, run_sql


def test_approx_distinct_snps_within_three_percent(spark):
    folder = data_dir("sf0.1")
    releases = run_sql(build_query_sql("snp_releases"), folder).to_pandas()
    releases["year"] = releases.released_at.dt.tz_convert("UTC").dt.year
    releases_by_contig = dict(list(releases.groupby("CH")))
    actual = genome.approx_distinct_snps(spark, folder).collect()
    assert sorted(row[:2] for row in actual) == sorted(
        set(zip(releases.CH, releases.year))
    )
    for contig, year, yearly_count, cumulative_count in actual:
        group = releases_by_contig[contig]
        for estimate, ids in (yearly_count, group.ID[group.year == year]), (
            cumulative_count,
            group.ID[group.year <= year],
        ):
            assert abs(estimate - ids.nunique()) <= 0.03 * ids.nunique()


def test_approx_quantiles_within_rank_error_bound(spark):
    folder = data_dir("sf0.01")
    records, calls = (
        run_sql(build_query_sql(name), folder).to_pandas()
        for name in ("vcf_records", "vcf_genotype_calls")
    )
    metrics = pd.concat(
        [
            records.melt("contigName", ["qual"]),
            calls.merge(records).melt("contigName", ["depth", "conditionalQuality"]),
        ]
    )
    groups = {
        key: rows.value.to_numpy(float)
        for key, rows in metrics.dropna().groupby(["contigName", "variable"])
    }
    actual = call_sets.approx_call_quantiles(spark, folder).collect()
    assert sorted(row[:3] for row in actual) == [
        (*key, len(group)) for key, group in groups.items()
    ]
    for row in actual:
        group = groups[row[:2]]
        for name, probability in QUANTILES.items():
            assert row[name] in group
            assert np.sum(group < row[name]) <= (probability + 0.002) * len(group) + 1
            assert np.sum(group <= row[name]) >= (probability - 0.002) * len(group) - 1
