"""Test analyses on small synthetic inputs with hand-computed expected results."""

import pytest

from locusloom.operators import (
    calls,
    features,
    findings,
    gene_mapping,
    genotypes,
    scan_results,
    snps,
    validation,
)
from locusloom.runtime import materialize_with_metrics
from locusloom.sources import gff, vcf
from locusloom.sources.genotype_files import GenotypeFiles
from locusloom.sources.snp_bank import BANK_SCHEMA, parse_bank_records
from tests.helpers import make_lines_df, collect_sorted, to_tab_delimited


def test_batch_effects_deduplicates_repeated_control(spark):
    lines = make_lines_df(
        spark,
        one=["PTID,rs1", "A,0", *["CONTROL,2"] * 60, "B,0", "B,1"],
        two=["PTID,rs1", "C,1", "D,1"],
    )
    actual = genotypes.batch_effects(GenotypeFiles(lines))
    assert collect_sorted(actual) == [
        ("rs1", "one", 2, 0.5, 0.5, 0),
        ("rs1", "two", 2, 0.5, 0.5, 0),
    ]


def test_null_subject_calls_are_counted_but_not_as_repeats(spark):
    rows = [(1, "A", 0), (1, "A", 0), (2, "A", 1), (3, "B", 2), (4, "B", 2)]
    rows += [(5, None, 0), (6, None, 1), (7, None, None)]
    panel = spark.createDataFrame(
        rows, "call_id long, ptid string, dosage int"
    ).selectExpr("*", "'rs1' AS snp")
    assert collect_sorted(genotypes.repeat_discordance(panel)) == [
        ("rs1", 7, 1, 2, 1, 0.5)
    ]


def test_meta_analysis_and_polygenic_scores(spark):
    rows = [
        ("s1", "1", "1"),
        ("s1", "9", "3"),
        ("s2", "6", "0.5"),
        ("s3", "NA", "1"),
        ("s4", "1", "0"),
    ]
    hits = spark.createDataFrame(rows, ["study", "beta", "se"]).selectExpr(
        "*", "'rs1' AS snp", "'memory' AS trait"
    )
    pooled_effects = findings.meta_analysis(hits)
    # The inverse-variance weights are 1 and 4, so the pooled effect is 25 / 5 and Cochran's Q is 1 * 16 + 4 * 1.
    assert collect_sorted(pooled_effects)[0][2:] == pytest.approx(
        (2, 5, 5**-0.5, 5**1.5, 20)
    )
    dosages = genotypes.subject_dosages(
        GenotypeFiles(
            make_lines_df(spark, f=["PTID,rs1,rs2", "A,2,1", "B,1,1", "C,NA,1"])
        )
    )
    scores = findings.polygenic_scores(dosages, pooled_effects)
    assert collect_sorted(scores.drop("trait")) == [
        ("A", 1, 0, 10),
        ("B", 1, 0, 5),
        ("C", 1, 1, 7.5),
    ]


def test_gene_burden_sums_rare_alleles_across_snps(spark):
    files = GenotypeFiles(
        make_lines_df(spark, f=["PTID,rs1,rs2,rs3", "A,1,0,2", "B,NA,2,1"])
    )
    rows = [
        ("G1", "rs1", False),
        ("G1", "rs2", True),
        ("G2", "rs2", True),
        ("G2", "rs3", False),
    ]
    gene_snps = materialize_with_metrics(
        spark.createDataFrame(rows, ["GID", "SNP", "flipped"])
    )
    burdens = genotypes.gene_burdens(genotypes.subject_dosages(files), gene_snps)
    assert collect_sorted(burdens) == [
        ("G1", "A", 3),
        ("G1", "B", 0),
        ("G2", "A", 4),
        ("G2", "B", 1),
    ]


def test_top_hits_returns_100_most_significant(spark):
    scan_df = spark.range(1, 251).selectExpr(
        "string(id) AS SNP", "1D AS Estimate", "1D AS t_value", "1 / id AS p_value"
    )
    expected = [(rank, str(251 - rank)) for rank in range(1, 101)]
    assert collect_sorted(scan_results.top_hits(scan_df), "hit_rank", "SNP") == expected


def test_multiallelic_variants_are_split_and_trimmed(spark):
    records = vcf.parse_records(
        make_lines_df(
            spark, f=to_tab_delimited("1 10 . gcat GTAT,GT,<DEL> . . AF=0.1,0.2")
        )
    )
    expected = [
        (1, "1", 10, "C", "T", 0.1),
        (2, "1", 9, "GCA", "G", 0.2),
        (3, "1", 9, "gcat", "<DEL>", None),
    ]
    assert (
        collect_sorted(calls.split_multiallelic(records).drop("file_name", "line_no"))
        == expected
    )


def test_recover_ids_matches_on_position_and_shared_allele(spark):
    rows = [
        ("1", 10, "rs2;rs1", "a", "C,G"),
        ("chr1", 10, "rs1", "A", "G"),
        ("1", 10, "rs3", "A", "T"),
    ]
    rows += [("1", 20, ".", "A", "G"), ("1", 30, "rs4", "C", "G")]
    snp_bank = parse_bank_records(
        spark.createDataFrame(
            [(*row, None, None, None, None) for row in rows], BANK_SCHEMA
        )
    )
    vcf_text = """
        chr1 10 .   A g . . .
        1    20 .   A G . . .
        1    30 .   A G . . .
        1    10 rs9 A G . . .
    """
    actual = snps.recover_ids(
        vcf.parse_records(make_lines_df(spark, f=to_tab_delimited(vcf_text))), snp_bank
    )
    assert collect_sorted(actual, "line_no", "ids", "novel") == [
        (1, ["rs1", "rs2"], False),
        (2, [], False),
        (3, [], True),
    ]


def test_gff_validation_reports_each_problem(spark):
    # These records are synthetic and contain deliberate errors.
    gff_text = """
        1 lab gene 100 200 . + . ID=gene:A
        1 lab mRNA 100 200 . + . ID=transcript:T;Parent=gene:A
        1 lab exon 150 201 . + . Parent=transcript:T
        1 lab exon 150 201 . + . Parent=transcript:T
        1 lab exon 180 170 . + . Parent=transcript:U
        1 lab exon
        ##FASTA
        ACGT
    """
    actual = collect_sorted(
        validation.find_gff_problems(
            make_lines_df(spark, f=to_tab_delimited(gff_text))
        ),
        "line_no",
        "problem",
    )
    assert actual[:3] == [(3, "outside_parent"), (4, "outside_parent"), (4, "repeated")]
    assert actual[3:] == [(5, "orphan"), (5, "reversed"), (6, "malformed")]


@pytest.fixture
def small_genome(spark):
    """Return a small SNP table and gene table.

    The SNPs lie in a UTR, an exon and an intron of gene A, 501 and 48,001 bases
    downstream of it, and on another contig.
    """
    gff_text = """
        1 lab gene           1001   2000   . + . ID=gene:A
        1 lab mRNA           1001   2000   . + . ID=transcript:T;Parent=gene:A
        1 lab mRNA           1001   1300   . + . ID=transcript:U;Parent=gene:A
        1 lab exon           1001   1200   . + . Parent=transcript:T
        1 lab five_prime_UTR 1001   1100   . + . Parent=transcript:T
        1 lab gene           300001 301000 . + . ID=gene:B
    """
    positions = [
        ("1", 1000),
        ("1", 1100),
        ("1", 1999),
        ("1", 2500),
        ("1", 50_000),
        ("2", 1500),
    ]
    rows = [
        (f"rs{i}", contig, start, start + 1)
        for i, (contig, start) in enumerate(positions)
    ]
    gene_table = features.gene_table(
        gff.parse_features(make_lines_df(spark, f=to_tab_delimited(gff_text)))
    )
    return spark.createDataFrame(rows, ["ID", "CH", "POS", "TAIL"]), gene_table


def test_snp_is_assigned_most_specific_feature_context(small_genome):
    actual = collect_sorted(
        gene_mapping.feature_context(*small_genome), "ID", "context", "n_transcripts"
    )
    expected = [
        ("UTR", 2),
        ("exon", 2),
        ("gene", 1),
        ("near_gene", 0),
        ("intergenic", 0),
        ("intergenic", 0),
    ]
    assert [row[1:] for row in actual] == expected


def test_wider_flanks_map_more_snps_and_genes(small_genome):
    sweep_df = gene_mapping.flank_sweep(*small_genome, flanks=(500, 501, 500_000))
    actual = collect_sorted(
        sweep_df,
        "CH",
        "flank",
        "n_pairs",
        "n_mapped_snps",
        "n_unmapped_snps",
        "n_genes_hit",
    )
    assert actual[:3] == [
        ("1", 500, 3, 3, 2, 1),
        ("1", 501, 4, 4, 1, 1),
        ("1", 500_000, 10, 5, 0, 2),
    ]
    assert actual[3:] == [("2", flank, 0, 0, 1, 0) for flank in (500, 501, 500_000)]


def test_variant_is_private_when_called_in_only_one_sample(spark):
    vcf_text = """
        #CHROM POS ID REF ALT QUAL FILTER INFO FORMAT A      B
        1      10  .  A   G   .    .      .    GT:DP  0/1:10 0/0:.
        1      20  .  A   G   .    .      .    GT:DP  1|1:20 ./1:7
        1      30  .  A   G,T .    .      .    GT     1/2    0/1
    """
    lines = make_lines_df(spark, f=to_tab_delimited(vcf_text))
    actual = calls.sample_call_stats(
        vcf.parse_records(lines), vcf.column_headers(lines)
    )
    assert collect_sorted(actual) == [
        ("A", 1, 3, 3, 2, 2, 1, 15),
        ("B", 1, 3, 2, 1, 0, 2 / 3, 7),
    ]
