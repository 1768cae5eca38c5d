"""Test that genotype lines with simple quoting are unquoted in a single pass."""

from locusloom.sources import genotype_files
from tests.helpers import make_lines_df, collect_sorted


def test_simple_lines_skip_per_cell_unquoting(spark, monkeypatch):
    monkeypatch.setattr(genotype_files, "_INNER_COMMA", "string(raise_error(cell))")
    lines = genotype_files._unquote_cells(
        make_lines_df(spark, plate=['"PTID","rs1","rs2"', '"A","","2"', "B,0,1"])
    )
    assert collect_sorted(lines, "line_no", "line_text") == [
        (1, "PTID,rs1,rs2"),
        (2, "A,,2"),
        (3, "B,0,1"),
    ]


def test_embedded_commas_and_quotes_do_not_split_cells(spark):
    lines = genotype_files._unquote_cells(
        make_lines_df(spark, plate=['"a,b","c"', '"a"",""b"', '"a",b', 'a"b,c'])
    )
    assert [text for _, _, text in collect_sorted(lines)] == [
        "a\x1fb,c",
        'a"\x1f"b',
        "a,b",
        'a"b,c',
    ]
