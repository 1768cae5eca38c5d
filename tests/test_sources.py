import csv
import gzip

import pytest

from locusloom.operators import features, snps
from locusloom.sources import gff, vcf
from locusloom.sources.genotype_files import GenotypeFiles, write_genotype_files
from locusloom.sources.lines import read_lines, with_tab_fields
from locusloom.sources.tables import VersionedTable, read_table, write_table
from tests import examples
from tests.examples import write_lines
from tests.helpers import make_lines_df, collect_sorted, to_tab_delimited


def test_lines_are_numbered_across_splits_and_compressed_files(
    spark, settings, tmp_path
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    lines = [str(line_no) if line_no % 7 else "" for line_no in range(1, 1200)]
    write_lines(tmp_path / "with space.txt", lines)
    (tmp_path / "packed.txt.gz").write_bytes(
        gzip.compress(b"1\r\n2\r\n") + gzip.compress(b"3\n")
    )
    expected = sorted([*enumerate(lines, 1), (1, "1"), (2, "2"), (3, "3")])
    assert (
        collect_sorted(read_lines(spark, str(tmp_path)), "line_no", "line_text")
        == expected
    )


def test_read_lines_rejects_bgz_extension(spark, tmp_path):
    (tmp_path / "calls.vcf.bgz").write_bytes(gzip.compress(b"1\n"))
    with pytest.raises(ValueError, match="rename"):
        read_lines(spark, str(tmp_path))


def test_parses_vcf_records_and_builds_snp_table(spark, tmp_path):
    records = vcf.read_vcf(spark, write_lines(tmp_path / "my calls.vcf", examples.VCF))
    assert records.columns == [
        *vcf.SITE_COLUMNS,
        "INFO_DP",
        "INFO_AF",
        "INFO_DB",
        "INFO_END",
        "genotypes",
    ]
    first, second = records.where("contigName = '1'").orderBy("start").take(2)
    assert first[:12] == (
        "1",
        89999,
        90000,
        ["rs1"],
        "A",
        ["G"],
        50,
        ["PASS"],
        10,
        [0.25],
        True,
        None,
    )
    assert (second.qual, second.filters, second.INFO_DB) == (None, [], None)
    assert [(call.calls, call.phased) for call in second.genotypes] == [
        ([1, 1], True),
        ([-1, -1], False),
    ]
    snp_rows = collect_sorted(snps.snp_table(records))
    assert len(snp_rows) == 11
    assert {("rs5", "1", 119998, 120002), ("rs9", "2", 1499999, 1500500)} < set(
        snp_rows
    )


def test_read_vcf_includes_sample_ids_and_extra_format_fields(spark, tmp_path):
    lines = to_tab_delimited("""
        ##FORMAT=<ID=PL,Number=G,Type=Integer>
        ##INFO=<ID=a.b,Number=1,Type=Integer>
        ##INFO=<ID=A.B,Number=1,Type=String>
        #CHROM POS ID REF ALT QUAL FILTER INFO        FORMAT X
        1      5   .  A   G   .    .      a.b=1;A.B=x GT:PL  0/1:9,0,. 1/1
    """)
    path = write_lines(tmp_path / "calls.vcf", lines)
    record = vcf.read_vcf(
        spark, path, include_sample_ids=True, all_format_fields=True
    ).first()
    assert [(call.sampleId, call.PL) for call in record.genotypes] == [
        ("X", [9, 0, None]),
        (None, None),
    ]
    assert (record["INFO_a.b"], record["INFO_A.B_"]) == (1, "x")


def test_gene_table_feature_types_and_ids(spark, tmp_path):
    df = features.gene_table(
        gff.read_gff(spark, write_lines(tmp_path / "genes.gff3", examples.GFF))
    )
    expected = {
        "gene": ["G1", "G2", "G2B", "G3", "G4"],
        "transcript": ["T1"],
        "exon": ["T1", "T2"],
        "UTR": ["T1", "T1"],
        "region": ["R1"],
        "gene-G5": ["NOCOLON"],
    }
    assert collect_sorted(df, "type", "ID") == sorted(
        (type_, id_) for type_, ids in expected.items() for id_ in ids
    )
    assert (
        collect_sorted(df.where("ID LIKE 'G2%'"), "LID") == [("1_995000_1005000",)] * 2
    )


def test_read_gff_creates_column_per_attribute(spark, tmp_path):
    lines = to_tab_delimited(
        "1 s gene 1 9 . + . name=small;Name=a%3Bb+c%;start=7;odd`key.x=1;Name=again;flag"
    )
    feature = (
        gff.read_gff(spark, write_lines(tmp_path / "genes.gff3", lines))
        .first()
        .asDict()
    )
    attributes = {
        "ID": None,
        "Name": "a;b+c%",
        "Parent": None,
        "name_": "small",
        "odd`key.x": "1",
        "start_": "7",
    }
    assert dict(list(feature.items())[8:]) == attributes


def test_reads_genotype_files_exceeding_csv_max_columns(spark):
    n_snps = 30_000
    lines = [
        ",".join(["PTID", *(f"rs{i}" for i in range(n_snps))]),
        ",".join(["A", *map(str, range(n_snps))]),
    ]
    cells = GenotypeFiles(make_lines_df(spark, wide=lines)).cells()
    assert cells.where("PTID = 'A' AND SNP = concat('rs', number)").count() == n_snps


def test_snp_and_subject_columns_are_configurable(spark):
    files = GenotypeFiles(
        make_lines_df(spark, f=["years,1:5,who", "9,2,A"]),
        subject="who",
        snp_columns=["1:5"],
    )
    assert collect_sorted(files.cells(), "PTID", "SNP", "number") == [("A", "1:5", "2")]


def test_write_genotype_files_preserves_column_order_across_chunks(spark, tmp_path):
    rows = [
        ("f", line, f"rs{line}", ["A", 'B,"b"'], [line % 3, None][: 1 + line % 2])
        for line in range(12, 0, -1)
    ]
    schema = "file_name string, line_no long, SNP string, sample_names array<string>, numbers array<int>"
    write_genotype_files(spark.createDataFrame(rows, schema), str(tmp_path), stretch=5)
    (output_file,) = tmp_path.glob("*/*.csv")
    assert list(csv.reader(output_file.read_text().splitlines())) == [
        ["PTID", *(f"rs{line}" for line in range(1, 13))],
        ["A", *"120120120120"],
        ['B,"b"', *["NA"] * 12],
    ]


def test_delta_table_is_not_read_as_parquet(spark, tmp_path):
    write_table(spark.range(9), str(tmp_path), partitions=3)
    assert (
        len(list(tmp_path.glob("*.parquet"))) == 3
        and read_table(spark, str(tmp_path)).count() == 9
    )
    (tmp_path / "_delta_log").mkdir()
    with pytest.raises(ValueError, match="Delta"):
        read_table(spark, str(tmp_path))


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id long")
    assert table.read().count() == 0
    table.write(spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        table.write(spark.range(9).where("id < 8 OR raise_error('stopped') IS NULL"))
    assert table.read().count() == 2
    table.write(spark.range(3))
    assert (table.versions(), table.read().count(), table.read(before=1).count()) == (
        [0, 1],
        3,
        2,
    )


def test_compressed_files_are_repartitioned_by_size(spark, tmp_path, monkeypatch):
    compressed = gzip.compress("\n".join(examples.VCF).encode())
    for i in range(24):
        (tmp_path / f"{i}.vcf.gz").write_bytes(compressed)
    monkeypatch.setattr(
        "locusloom.sources.lines._PACKED_BYTES_PER_TASK", len(compressed) // 2
    )
    assert (
        with_tab_fields(
            read_lines(spark, str(tmp_path), numbered=False)
        ).rdd.getNumPartitions()
        == 48
    )


def test_parses_quoted_genotype_cells(spark):
    files = GenotypeFiles(
        make_lines_df(spark, f=['"rs1,a",PTID,"rs2",rs3', '"1,5","P ""1"", x","",2']),
        quoted=True,
    )
    expected = [
        ('P "1", x', snp, cell)
        for snp, cell in (("rs1,a", "1,5"), ("rs2", None), ("rs3", "2"))
    ]
    assert collect_sorted(files.cells(), "PTID", "SNP", "number") == expected
