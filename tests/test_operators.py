"""Compare generic operators with pure-Python references, using low thresholds to force every distributed code path."""

import random
from itertools import accumulate

import numpy as np
import pytest

from locusloom.operators import (
    cohort,
    gene_mapping,
    genotypes,
    graphs,
    intervals,
    ordering,
)
from locusloom.operators.blocks import GenotypeMatrix
from locusloom.operators.lookup import drop_array_columns, lookup_join
from locusloom.queries.study import Study
from tests import brute_force
from tests.helpers import collect_sorted


def random_spans(seed: int, n: int) -> list[tuple]:
    """Generate (name, contig, start, end) intervals near 0, including empty, reversed and very long ones."""
    rng = random.Random(seed)
    starts = (rng.randrange(-300, 3000) for _ in range(n))
    lengths = [-40, 0, 1, 1, 2, 10, 10, 90, 90, 600, 10**15]
    return [
        (f"n{i}", rng.choice(["1", "2", None]), x, x + rng.choice(lengths))
        for i, x in enumerate(starts)
    ]


@pytest.fixture(scope="module")
def spans(spark):
    variants = random_spans(1, 300)
    loci = random_spans(2, 120)
    pairs = [(v, g) for v in variants for g in loci if v[1] and v[1] == g[1]]
    return (
        spark.createDataFrame(variants, "ID string, CH string, POS long, Finish long"),
        spark.createDataFrame(loci, "GID string, CH string, start long, end long"),
        pairs,
    )


@pytest.mark.parametrize("flank, bin_size", [(0, 1), (25, 7), (500, 1_000_000)])
def test_containment_join_does_not_depend_on_bin_size(spans, flank, bin_size):
    variants_df, loci_df, pairs = spans
    expected = sorted(
        (v[0], g[0]) for v, g in pairs if g[2] - flank <= v[2] <= v[3] <= g[3] + flank
    )
    result_df = intervals.containment_join(
        variants_df.where("POS <= Finish"), loci_df, flank, bin_size
    )
    assert collect_sorted(result_df, "ID", "GID") == expected


def test_overlap_join_returns_each_pair_once(spans):
    variants_df, loci_df, pairs = spans
    expected = sorted(
        (v[0], g[0]) for v, g in pairs if min(v[3], g[3]) > max(v[2], g[2])
    )
    assert (
        collect_sorted(
            intervals.overlap_join(variants_df, loci_df, bin_size=16), "ID", "GID"
        )
        == expected
    )


@pytest.mark.parametrize("bin_size", [3, 200])
def test_nearest_gene_matches_brute_force(spans, bin_size):
    variants_df, loci_df, pairs = spans
    expected = {}
    for distance, gene, snp in sorted(
        (max(0, g[2] - v[2], v[3] - g[3]), g, v) for v, g in pairs
    ):
        if gene[3] < 10**6 and snp[2] <= snp[3]:
            expected.setdefault(snp[0], (snp[0], gene[0], distance))
    genes_df = loci_df.where("end < 1000000").selectExpr(
        "GID AS ID", "CH AS seqId", "start", "end", "'gene' AS type"
    )
    result_df = gene_mapping.nearest_gene(
        variants_df.where("POS <= Finish").toDF("ID", "CH", "POS", "END"),
        genes_df,
        bin_size,
    )
    assert collect_sorted(result_df.dropna(), "ID", "GID", "diameter") == sorted(
        expected.values()
    )


def test_row_numbers_do_not_depend_on_partitioning(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(500).selectExpr("id * 37 % 101 AS value", "id AS ID")
    expected = [
        (row_number, *row)
        for row_number, row in enumerate(
            sorted((i * 37 % 101, i) for i in range(500)), 1
        )
    ]
    for n_partitions in 1, 7:
        numbered_df = cohort.add_observation_id(df.repartition(n_partitions))
        assert (
            numbered_df.columns == ["ID", "value", "ID_"]
            and list(map(tuple, numbered_df.collect())) == expected
        )


def test_running_max_propagates_across_buckets(spark):
    values = random.Random(3).choices(range(1000), k=200)
    df = spark.createDataFrame(
        [(None, 3 * i - 90, v) for i, v in enumerate(values)],
        "key string, at long, value long",
    )
    result_df = ordering.with_preceding_max(
        df, ["key"], "at", "value", "earlier", bucket_bits=3
    )
    assert [row[1] for row in collect_sorted(result_df, "at", "earlier")] == [
        None,
        *accumulate(values[:-1], max),
    ]


@pytest.mark.parametrize("edges_per_task", [20, 10_000])
def test_connected_components_on_chain_star_and_cycle(spark, edges_per_task):
    edges = [(f"chain{i}", f"chain{i + 1}") for i in range(200)] + [
        ("star", f"star{i}") for i in range(150)
    ]
    edges += [
        ("ring1", "ring2"),
        ("ring2", "ring3"),
        ("ring3", "ring1"),
        ("ring2", "ring1"),
        ("alone", "alone"),
    ]
    labels_df = graphs.connected_components(
        spark.createDataFrame(edges, "a string, b string"), edges_per_task
    )
    assert all(node[:4] == label[:4] for node, label in labels_df.collect())
    assert collect_sorted(labels_df.groupBy("component").count(), "count") == [
        (3,),
        (151,),
        (201,),
    ]


@pytest.mark.parametrize("edges_per_task", [60, 10_000])
def test_greedy_cover_matches_sequential_reference(spark, edges_per_task):
    rng = random.Random(5)
    node_pairs = {(i + 1, i) for i in range(120)} | {
        tuple(sorted(rng.sample(range(60, 200), 2))) for _ in range(110)
    }
    edges = [(f"n{a:03}", f"n{b:03}", a // 2, b // 2) for a, b in node_pairs]
    expected = brute_force.greedy_cover(
        [f"n{i:03}" for i in range(200)], (edge[:2] for edge in edges)
    )
    result_df = graphs.greedy_cover(
        spark.createDataFrame(edges, ["a", "b", "rank_a", "rank_b"]), edges_per_task
    )
    assert collect_sorted(result_df) == [
        (node, cover) for node, cover in expected.items() if node != cover
    ]


def test_shortest_path_lengths_on_long_cycle(spark):
    edges_df = spark.createDataFrame(
        [(str(i), str((i - 1) % 40)) for i in range(40)], "node string, parent string"
    )
    result_df = graphs.shortest_path_lengths(
        spark.createDataFrame([("0",), ("25",)], "node string"), edges_df
    )
    assert collect_sorted(result_df) == sorted(
        (str(i), str(target), (i - target) % 40)
        for i in range(40)
        for target in (0, 25)
    )


def test_lookup_join_compares_keys_numerically_and_renames_conflicting_columns(spark):
    keys = ["7.0", " 7", "7.5", "x", None, "9007199254740993"]
    input_df = spark.createDataFrame(
        [(key, "mine") for key in keys], "key string, note string"
    )
    lookup_df = spark.createDataFrame(
        [(7, "seven", [1]), (2**53, "near", [])],
        "key long, NOTE string, tags array<int>",
    )
    result_df = lookup_join(input_df, drop_array_columns(lookup_df), "key", "key")
    assert result_df.columns == ["key", "note", "key_y", "NOTE_y"]
    assert dict(collect_sorted(result_df, "key", "NOTE_y")) == dict.fromkeys(keys) | {
        "7.0": "seven",
        " 7": "seven",
    }


def test_melt_and_pivot_round_trip(spark):
    wide_df = spark.createDataFrame(
        [(1, 20, "0", None), (2, 25, "NA", "2")],
        "ID int, MMSE int, rs1 string, years string",
    )
    phenotypes_df, dosages_df = cohort.split_observations(
        wide_df, ["MMSE"], ["rs1", "years"]
    )
    long_df = genotypes.melt_columns(dosages_df, ["ID"])
    assert long_df.count() == 4
    result_df = cohort.join_phenotypes_genotypes(
        phenotypes_df, genotypes.pivot_columns(long_df, "ID"), "ID"
    )
    assert collect_sorted(result_df) == collect_sorted(wide_df)


def test_matrix_blocks_match_subject_dosages(spark, odd_study):
    def melt_block(block):
        values = block.dense(np.arange(len(block.snps)), absent=-1.0)
        rows, columns = np.nonzero(values != -1)
        yield {
            "PTID": block.subjects[rows],
            "SNP": block.snps[columns],
            "dosage": values[rows, columns],
        }

    study = Study(spark, odd_study)
    blocks = GenotypeMatrix.from_files(study.files, subjects_per_block=7).in_blocks()
    result_df = blocks.map(melt_block, "PTID string, SNP string, dosage double")
    assert collect_sorted(result_df) == collect_sorted(
        study.dosages, "PTID", "SNP", "dosage"
    )
