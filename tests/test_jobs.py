"""End-to-end tests for the batch jobs, from input files to output files."""

import csv

import pytest

from locusloom import cli
from locusloom.operators import features, gene_mapping, snps
from locusloom.plans import annotate, annotation_db, quarantine, variants
from locusloom.queries.study import Study
from locusloom.sources import gff
from locusloom.sources.genotype_files import GenotypeFiles
from tests import examples
from tests.examples import write_lines
from tests.helpers import make_lines_df, collect_sorted, to_tab_delimited


def assert_coefficients(df, design: str):
    expected = {
        snp: pytest.approx(values, rel=2e-4, abs=1e-4)
        for snp, values in examples.COEFFICIENTS[design].items()
    }
    assert [(row[0], row[1:]) for row in collect_sorted(df)] == list(expected.items())


def test_ingest_variants_and_annotate_csv(spark, tmp_path, capsys):
    vcf_path = write_lines(tmp_path / "calls.vcf", examples.VCF)
    table_path = str(tmp_path / "variants")
    for _ in range(2):
        assert variants.ingest_variants(spark, vcf_path, table_path).count() == 11
    assert "INFO_AF: array" in capsys.readouterr().out
    hits_path = write_lines(
        tmp_path / "hits.csv",
        ["snp,note", "rs3,hit", "rs3,repeated key", "rs999,miss", ",null key"],
    )
    annotate.annotate_csv(
        spark, hits_path, table_path, "snp", "names", str(tmp_path / "out")
    )
    (output_file,) = (tmp_path / "out").glob("*.csv")
    rows = list(csv.DictReader(output_file.read_text().splitlines()))
    expected_starts = {
        "hit": "109999",
        "repeated key": "109999",
        "miss": "",
        "null key": "",
    }
    assert (
        len(rows) == 4
        and {row["note"]: row["start"] for row in rows} == expected_starts
    )
    assert not {"alternateAlleles", "filters", "INFO_AF", "genotypes"} & set(rows[0])


def test_snp_gene_mapping_builds_and_reuses_tables(spark, tmp_path):
    paths = [str(tmp_path / name) for name in ("genes", "snps", "map")]
    with pytest.raises(ValueError, match="gff_path"):
        annotation_db.map_snps_to_genes(spark, *paths, build=True)
    mapping_df = annotation_db.map_snps_to_genes(
        spark,
        *paths,
        build=True,
        gff_path=write_lines(tmp_path / "genes.gff3", examples.GFF),
        snp_bank_path=write_lines(
            tmp_path / "bank.vcf", ["\t".join(x.split("\t")[:8]) for x in examples.VCF]
        ),
        gene_bank_path=str(tmp_path / "bank"),
    )
    assert (
        collect_sorted(mapping_df, "ID", "GID", "diameter") == examples.SNP_GENE_PAIRS
    )
    options = [
        f"--{name}-path={path}"
        for name, path in zip(("gene-table", "snp-table", "save"), paths)
    ]
    cli.main(["map-snps-to-genes", *options, "--flank", "2"])
    pairs_within_flank = [pair for pair in examples.SNP_GENE_PAIRS if pair[2] <= 2]
    assert (
        collect_sorted(spark.read.parquet(paths[2]), "ID", "GID", "diameter")
        == pairs_within_flank
    )


def test_cli_rejects_missing_required_options(capsys):
    with pytest.raises(SystemExit):
        cli.main(["ingest-variants", "--vcf-path", "calls.vcf"])
    assert "--save-path" in capsys.readouterr().err


def test_upsert_handles_out_of_order_and_replayed_batches(spark, odd_study, tmp_path):
    study = Study(spark, odd_study)
    for year_filter in ">= 2022", "< 2022", "< 2022":
        stored_df = annotation_db.upsert_snp_positions(
            study.bank.where(f"year(released_at) {year_filter}"), str(tmp_path)
        )
    assert collect_sorted(stored_df) == collect_sorted(
        snps.current_places(study.snp_table)
    )


def test_refresh_snp_gene_map_is_idempotent(spark, tmp_path):
    genes_df = features.gene_table(
        gff.parse_features(make_lines_df(spark, genes=examples.GFF))
    )
    table = annotation_db.entry_table(spark, str(tmp_path))
    table.write(
        spark.createDataFrame(
            [(name, "G1", 0) for name in ("moves", "shifts", "stays")], table.schema
        )
    )
    updated_positions = [("moves", "3", 1500, 1501), ("shifts", "1", 99990, 99991)]
    positions_df = spark.createDataFrame(updated_positions, ["ID", "CH", "POS", "TAIL"])
    changes_df = annotation_db.refresh_snp_gene_map(positions_df, genes_df, table.path)
    assert collect_sorted(changes_df, "change_kind") == [
        ("delete",),
        ("insert",),
        ("update",),
    ]
    assert annotation_db.refresh_snp_gene_map(
        positions_df, genes_df, table.path
    ).isEmpty()
    expected = [("moves", "G4", 0), ("shifts", "G1", 10), ("stays", "G1", 0)]
    assert (
        collect_sorted(table.read())
        == collect_sorted(gene_mapping.apply_entry_changes(table.read(), changes_df))
        == expected
    )


def test_quarantine_preserves_malformed_line_text(spark, tmp_path):
    # The last line is intentionally malformed.
    path = write_lines(tmp_path / "calls.vcf", [*examples.VCF, "1\tcut short"])
    quarantined_df = quarantine.quarantine_vcf(spark, path, str(tmp_path / "faulty"))
    assert collect_sorted(quarantined_df, "line_no", "problem", "line_text") == [
        (19, "too_few_fields", "1\tcut short")
    ]


def test_converted_call_sets_read_back_as_genotype_files(spark, tmp_path):
    long_df = variants.vcf_to_dosages(
        spark, write_lines(tmp_path / "calls.vcf", examples.VCF), str(tmp_path / "wide")
    )
    cells = collect_sorted(
        GenotypeFiles.read(spark, str(tmp_path / "wide")).cells(),
        "PTID",
        "SNP",
        "number",
    )
    assert cells == collect_sorted(
        long_df.selectExpr("PTID", "SNP", "coalesce(string(number), 'NA')")
    )
    assert len(cells) == 18 and {
        ("S1", "rs2", "2"),
        ("S2", "rs2", "NA"),
        ("S1", "rs11", "1"),
    } < set(cells)


def test_annotated_scan_report_from_quoted_csv(spark, tmp_path):
    header, *body = examples.GENOTYPES
    quoted_lines = ['"a ""note""","' + header.replace(",", '","') + '"']
    quoted_lines += ['"x, y","' + line.replace(",", '",', 1) for line in body]
    paths = {
        "pheno": write_lines(tmp_path / "pheno.csv", examples.phenotypes("balanced")),
        "geno": write_lines(tmp_path / "geno.csv", quoted_lines),
        "snp-bank": write_lines(tmp_path / "bank.vcf", examples.VCF),
        "gff": write_lines(tmp_path / "genes.gff3", examples.GFF),
        "database": tmp_path / "database",
        "report": tmp_path / "report",
    }
    options = [f"--{name}-path={path}" for name, path in paths.items()]
    cli.main(["annotated-scan-report", *options, "--snp-partitions=3"])
    (output_file,) = (tmp_path / "report").glob("*.csv")
    actual = {
        (row["SNP"], row["GID"]): float(row["Estimate"])
        for row in csv.DictReader(output_file.open())
    }
    assert actual == {
        (snp, gene): pytest.approx(values[0], abs=1e-4)
        for snp, values in examples.COEFFICIENTS["balanced"].items()
        for gene in [pair[1] for pair in examples.SNP_GENE_PAIRS if pair[0] == snp]
        or [""]
    }
    assert len(list((tmp_path / "database" / "snp_table").glob("*.parquet"))) == 3
    with pytest.warns(UserWarning, match="quoted"):
        assert GenotypeFiles.read(spark, paths["geno"]).subjects().isEmpty()


def test_ingest_with_all_format_fields(spark, tmp_path):
    lines = to_tab_delimited("""
        ##FORMAT=<ID=DS,Number=1,Type=Float>
        ##FORMAT=<ID=PL,Number=G,Type=Integer>
        1 5 rs1 A G . . . GT:DS:PL 0/1:0.9:.,0,7 ./.
    """)
    options = (
        f"--vcf-path={write_lines(tmp_path / 'a.vcf', lines)}",
        f"--save-path={tmp_path}/table",
    )
    cli.main(["ingest-variants", *options, "--all-format-fields", "--no-show"])
    stored_df = spark.read.parquet(f"{tmp_path}/table")
    assert collect_sorted(stored_df, "genotypes.DS", "genotypes.PL") == [
        ([0.9, None], [[None, 0, 7], None])
    ]


def test_merge_call_sets_keeps_best_call_per_sample(spark, tmp_path):
    columns = "#CHROM POS ID REF ALT QUAL FILTER INFO FORMAT"
    write_lines(
        tmp_path / "in" / "a.vcf",
        to_tab_delimited(
            f"{columns} S1 S2 \n chr1 5 . AT GT,A . . . GT:GQ 1/2:30 ./1:99"
        ),
    )
    write_lines(
        tmp_path / "in" / "b.vcf",
        to_tab_delimited(f"{columns} S3 S1 \n 1 5 . A G . . . GT:GQ 0 1/1:40"),
    )
    merged_df = variants.merge_call_sets(
        spark, *(f"{tmp_path}/{name}" for name in ("in", "variants", "genotypes"))
    )
    assert collect_sorted(merged_df) == [
        ("1", 4, 5, "A", "G", 2, 2, 3, 2, 1, 2 / 3),
        ("1", 4, 6, "AT", "A", 1, 1, 2, 1, 1, 0.5),
    ]
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/genotypes"), "sampleId") == [
        ("S1",),
        ("S1",),
        ("S3",),
    ]


def test_filter_call_sets_writes_filtered_files_and_is_idempotent(spark, tmp_path):
    passing_calls = " ".join(["0/1:10"] * 8)
    header = f"#CHROM POS ID REF ALT QUAL FILTER INFO FORMAT {' '.join('ABCDEFGHIJ')}"
    lines = to_tab_delimited(f"""{header}
        2  7 . A G . PASS . GT:DP {passing_calls} 1/1 0|1:9
        2  7 . A G . PASS . GT:DP {passing_calls} 1/1 1|1:9
        10 9 . A G . .    . GT:DP {passing_calls} 1/1 0/0
        2  1 . A G . q10  . GT:DP {passing_calls} 1/1 0/0
        2  2 . A G . PASS . GT:DP {passing_calls} ./1 0/0:3
        2  3 . A G . PASS . GT:DP {passing_calls}""")
    expected = [lines[0], lines[3], lines[1].replace("0|1", ".|.")]
    input_path = write_lines(tmp_path / "my calls.vcf", lines)
    for folder in tmp_path / "once", tmp_path / "twice":
        result_df = variants.filter_call_sets(spark, input_path, str(folder))
        assert collect_sorted(result_df, "line_no", "line_text") == list(
            enumerate(expected, 1)
        )
        (output_file,), input_path = folder.glob("*/*.txt"), str(folder)
        assert output_file.read_text().splitlines() == expected
    assert (tmp_path / "once" / output_file.parent.name).exists()
