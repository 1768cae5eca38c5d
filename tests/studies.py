"""Builders for test study datasets. All subjects, records and corrupt lines in this file are synthetic."""

from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from locusloom.queries.study import SCHEMAS
from tests.helpers import data_dir, to_tab_delimited


def utc_datetime(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def number_lines(files: dict[str, list[str]]) -> list[tuple]:
    return [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]


def write_study(
    folder: Path, rows_by_table: dict[str, list[tuple]], on_top_of_sample: bool = False
) -> str:
    """Write all seven study tables as Parquet, with the given rows in random order."""
    for name in SCHEMAS:
        sample = pq.read_table(f"{data_dir('sf0.001')}/{name}.parquet")
        table = pa.Table.from_pylist(
            [
                dict(zip(sample.column_names, row))
                for row in rows_by_table.get(name, [])
            ],
            sample.schema,
        )
        table = pa.concat_tables([sample, table]) if on_top_of_sample else table
        pq.write_table(
            table.take(np.random.default_rng(0).permutation(len(table))),
            folder / f"{name}.parquet",
        )
    return str(folder)


EDGE_CASE_VCF = (
    to_tab_delimited(r"""
    ##INFO=<Description="a, ID=FAKE,Number=3 \" >",Type=Integer,Number=1,ID=DP>
    ##INFO=<ID=LACKS_TYPE,Number=1>
    ##FORMAT=<ID=XX,Number=0,Type=Flag>
    ##FORMAT=<ID=XX,Number=1,Type=Integer>
    #CHROM POS ID REF ALT QUAL FILTER INFO FORMAT A B A
    #CHROM POS ID REF ALT QUAL FILTER INFO FORMAT late
    Z 500 rs7;rs7 ACGT ACT,acgT,*,<DEL>,A 1e2 a;b END=600;END=700;AF=.,1e-3,x, GT:AD:DP 0|1:1,2:7 1/2/3:1,.:x ./1
    Z 500 rs7;rs7 ACGT ACT,acgT,*,<DEL>,A 1e2 a;b END=600;END=700;AF=.,1e-3,x, GT:AD:DP 0|1:1,2:7 1/2/3:1,.:x ./1
    Z    400 rs8     a      g                  NaN   .    END;END=900;DB=0;DP=1.0      DP:GT:GT 3:1:0 4 5:/ 6:1/1
    Z    450 rs8     A      G                  1e999 PASS CIEND=-5,+5;TAGS=a,,.;MQ=-.5 GT       1/1 0/2
    chrZ 500 .       acgt   a,C                .     .    END=499;SVTYPE=a=b           GQ       1234567890 007 .
    Z    0   .       TTAGGC TTCGGC,TTAGGCGGC   -0    .    .                            GT
    Z    700 .       A      .                  .     .    DP=-3
    Z    800 .       C      T                  .     .    .
    Z    -4  rs9     A      G                  .     .    .
    Z    12  rs9
""")
    + [
        "",
        "\t5\trs9\tA\tG\t.\t.\t.",
        "Z\t5\trs9\t\tG\t.\t.\t.",
        "Z\t900\t\tA\t\t 3 \t\t\tGT\t\t0\t",
    ]
)

EDGE_CASE_GFF = to_tab_delimited("""
    Z src gene 301    900    1e1 -  7 ID=gene:ZA;Name=a%2Cb+c%C3%A9 5%;Name=second;Alias=x%2Cy,z
    Z src gene 301    900    1e1 -  7 ID=gene:ZA;Name=a%2Cb+c%C3%A95%;Name=second;Alias=x%2Cy,z;bare;start=1;name=n
    Z src gene 301    900    NA  .  x ID=gene:ZB:extra;Parent=gene:ZA,gene:none
    Z src gene 301    900    NA  .  x ID=gene:ZB:extra;Parent=gene:ZA,gene:none
    Z src gene 90000  80000  .   +  . ID=gene:REVERSED
    Z src gene 20901  21000  .   +  . ID=gene:TOUCHING
    Z src gene 400001 400100 .   +  . ID=gene:RIGHT
    Z src gene 199900 200001 .   +  . ID=gene:TIED
    W src gene 1 900000000   .   +  . ID=gene:HUGE
    . src gene 1      10     .   +  . ID=gene:NOWHERE
    Z src gene 5000   5100   .   +  . ID=gene
    Z .   gene 6000   6100   .   +  . ID=gene:NOSOURCE
    Z src mRNA 301    500    .   +  . ID=t1;Parent=gene:ZA,gene:ZB:extra
    Z src mRNA 450    900    .   +  . ID=t1;Parent=gene:ZA
    Z src exon 301    400    .   +  . Parent=t1
    Z src exon 301    350    .   +  . Parent=t1
    Z src exon 380    600    .   +  . Parent=t1
    W src exon 380    600    .   +  . Parent=t1
    . src exon 2      5      .   +  . Parent=gene:NOWHERE
    Z src part 310    320    .   +  . ID=p1;Parent=t1
    Z src part 310    320    .   +  . ID=p2;Parent=p1,p5
    Z src part 310    320    .   +  . ID=p3;Parent=p2
    Z src part 310    320    .   +  . ID=p4;Parent=p3
    Z src part 310    320    .   +  . ID=p5;Parent=p4
    Z src part 310    320    .   +  . ID=loop;Parent=loop
    Z src part 310    320    .   +  . .
    Z src gene x      320    .   +  . ID=gene:BAD
    ##FASTA
    >Z
    Z src biological_region 15000 15100 . . . Name=late
""")

EDGE_CASE_BANK = [
    (
        "Z",
        500,
        "rs7;rs7",
        "ACGT",
        "a,A",
        ".",
        ".",
        "CIEND=9;END=650",
        utc_datetime(2020, 1, 1),
    ),
    ("chrZ", 500, "rs7;rs70", "acgt", "C", None, None, None, utc_datetime(2020, 1, 1)),
    ("Z", 800, None, "C", "t", None, None, "END", utc_datetime(2020, 12, 31, 23, 59)),
    (
        "Z",
        320,
        "rs70;;.;rs6",
        "",
        "A,",
        None,
        None,
        "END=1e3",
        utc_datetime(2024, 12, 31, 23, 59),
    ),
    ("Z", 15050, "rs6", "A", None, None, None, "END=15049", utc_datetime(2025, 1, 1)),
    (
        "Z",
        85000,
        "rs5",
        "A",
        "<DEL>",
        None,
        None,
        "END=85100",
        utc_datetime(2025, 6, 1),
    ),
    ("Z", 300001, "rs4", "AC", "GT", None, None, ".", utc_datetime(2018, 1, 1)),
    (
        "Z",
        100,
        "rs3",
        "A",
        "<DUP>",
        None,
        None,
        "END=1900000000",
        utc_datetime(2018, 1, 1),
    ),
    ("Z", 0, "rs2", "A", ".", None, None, "", utc_datetime(2018, 1, 1)),
    (
        "W",
        500_000_000,
        "rs1",
        "N",
        "A",
        None,
        None,
        "END=500000070",
        utc_datetime(2018, 1, 1),
    ),
    ("W", 2_000_000_000, "rs1", "A", "A", None, None, None, utc_datetime(2018, 1, 1)),
]

EDGE_CASE_GENOTYPES = {
    "twice.csv": [
        "rs1,PTID,rs1,PTID,rs2,RS3",
        "1,A,1.0,x, 2 ,9",
        "0,B,2,x,1.5,9,beyond",
        "2,C",
        "1",
        "",
        "1,,1,x,1,1",
    ],
    "again.csv": [
        "PTID,rs2,years,rs4",
        "A,2.0,12,.5",
        "a,-0,NaN,1e0",
        "C,3,,0.49999999999999",
        "D,A/G,1d,+1.",
    ],
    "anonymous.csv": ["rs1,rs99", "1,2"],
    "no_snps.csv": ["PTID,SEX", "E,1", "D,2"],
    "header_only.csv": ["PTID,rs98"],
}

EDGE_CASE_VISITS = [
    (
        9001,
        "A",
        "bl",
        "2020-02-29",
        None,
        "Dementia ",
        " 70 ",
        "1e1",
        "28",
        "27",
        ' a, "b" \\ ',
        utc_datetime(2021, 1, 3, 23),
    ),
    (
        9002,
        "A",
        "bl",
        "2020-02-29",
        None,
        None,
        "70",
        "10",
        "28",
        "25",
        "two\nlines",
        utc_datetime(2021, 1, 3, 23),
    ),
    (
        9003,
        "A",
        None,
        "2021-02-29",
        "",
        None,
        "Inf",
        "73,4",
        "",
        "NA",
        "",
        utc_datetime(2021, 1, 4),
    ),
    (
        9004,
        "A",
        "m06",
        "2020-8-01",
        "x",
        None,
        "70",
        "10",
        "28",
        "",
        "#",
        utc_datetime(2021, 1, 4),
    ),
    (
        9005,
        " A",
        "m12",
        "2021-03-01",
        "x",
        None,
        "70",
        "10",
        "28",
        "-1",
        None,
        utc_datetime(2021, 1, 4),
    ),
    (
        9006,
        None,
        "m12",
        "2021-03-01 ",
        "x",
        None,
        "70",
        "10",
        "28",
        "20\n",
        None,
        utc_datetime(2021, 1, 4),
    ),
    (
        9007,
        "E",
        "m12",
        "2021-03-01",
        "x",
        None,
        "70",
        "10",
        "28",
        "20",
        None,
        utc_datetime(2021, 1, 4),
    ),
]

EDGE_CASE_CALLS = [
    (9001, "A", "rs901", 1, utc_datetime(2021, 1, 1)),
    (9001, "A", "rs901", 1, utc_datetime(2021, 1, 1)),
    (9002, "A", "rs901", 0, utc_datetime(2021, 1, 1)),
    (9003, "A", "rs901", None, utc_datetime(2022, 1, 1)),
    (9004, "A", "rs901", 2, utc_datetime(2020, 1, 1)),
    (9005, "B", "rs1", 2, utc_datetime(2020, 1, 1)),
    (9006, "E", "rs902", None, utc_datetime(2020, 1, 1)),
]

EDGE_CASE_HITS = [
    ("rs2", "s1", "t", "0.5", "0.1", None, ' padded, "quoted" \\'),
    ("rs2", "s1", "t", "0.4", "0.1", None, ""),
    ("rs2", "s2", "t", " -1e-1", "2e-1", None, "two\nlines"),
    ("rs7", "s2", "t", "1", "0", None, '"'),
    ("", "s2", "t", "NA", "1", None, None),
    ("#rs7", None, "t", "1", "1", None, None),
    (None,) * 7,
]


def write_edge_case_study(folder: Path) -> str:
    """Write the smallest sample study with edge-case rows added to every table."""
    rows_by_table = {
        "vcf_lines": number_lines(
            {"odd.vcf": EDGE_CASE_VCF, "headless.vcf": EDGE_CASE_VCF[6:9]}
        ),
        "gff_lines": number_lines({"odd.gff3": EDGE_CASE_GFF}),
        "geno_lines": [*number_lines(EDGE_CASE_GENOTYPES), ("headless.csv", 2, "A,1")],
        "snp_bank": EDGE_CASE_BANK,
        "pheno_visits": EDGE_CASE_VISITS,
        "panel_calls": EDGE_CASE_CALLS,
        "hit_list": EDGE_CASE_HITS,
    }
    return write_study(folder, rows_by_table, on_top_of_sample=True)


def write_simulated_study(folder: Path, n_subjects: int = 90) -> str:
    """Write a cohort small enough for brute-force checks; rs1001 lowers the score and is in LD with nearby SNPs."""
    rng = np.random.default_rng(7)
    subjects = [f"P{i:03}" for i in range(n_subjects)]
    calls = rng.binomial(2, rng.uniform(0.15, 0.85, (3, 12))[np.arange(n_subjects) % 3])
    for column in 1, 2, 3, 7:
        calls[:, column] = np.where(
            rng.random(n_subjects) < 0.85, calls[:, column - 1], calls[:, column]
        )
    is_case = rng.random(n_subjects) < 0.25 + 0.15 * calls[:, 0]
    columns = {
        f"rs{1001 + j}": np.where(rng.random(n_subjects) < 0.02, "NA", calls[:, j])
        for j in range(12)
    }
    columns |= {
        "rs_fraction": rng.uniform(0, 2, n_subjects).round(2),
        "rs_constant": np.full(n_subjects, 0.37),
        "rs_copy": columns["rs1001"],
        "rs_separating": np.where(is_case & (np.arange(n_subjects) < 20), 1, 2),
    }

    def build_csv_lines(
        subject_indices: range, **extra_columns: np.ndarray
    ) -> list[str]:
        table = {"PTID": subjects, **columns, **extra_columns}
        return [
            ",".join(table),
            *(
                ",".join(str(values[i]) for values in table.values())
                for i in subject_indices
            ),
        ]

    files = {
        "one.csv": build_csv_lines(range(50), rs_text=np.full(n_subjects, "A/G")),
        "two.csv": build_csv_lines(
            range(46, n_subjects),
            rs1005=calls[:, 5],
            years=rng.integers(3, 12, n_subjects),
        ),
        "few.csv": ["rs_few,PTID", "0,P001", "1,P002", "2,P003", "1,", "1,stranger"],
    }
    visits = []
    for i, subject in enumerate(subjects):
        age = round(rng.normal(74, 6), 1)
        education = rng.integers(8, 20)
        baseline = rng.integers(22, 31)
        intercept, slope = rng.normal(0, [1.5, 0.6])
        for visit in range(rng.integers(1, 8)):
            visit_date = date(2018, 1, 1) + timedelta(
                int(200 * visit + rng.integers(40))
            )
            score = (
                baseline
                - 1.5 * calls[i, 0]
                + intercept
                + (slope - 0.3 * calls[i, 6]) * visit / 2
                + rng.normal()
            )
            measures = (
                age + (i % 9 == visit),
                education,
                baseline,
                "NA" if rng.random() < 0.05 else round(score),
            )
            exam_date = visit_date.strftime(
                "%d/%m/%Y" if rng.random() < 0.03 else "%Y-%m-%d"
            )
            diagnosis = " Dementia" if is_case[i] and not visit else "normal"
            visits.append(
                (
                    subject,
                    f"m{visit}" if visit else "bl",
                    exam_date,
                    "clinic",
                    diagnosis,
                    *map(str, measures),
                )
            )
    visits += [*visits[:3], (None, *visits[0][1:]), ("untyped", *visits[0][1:])]
    gene_lines = to_tab_delimited("""
        1 src gene 1     25000 . + . ID=gene:NEAR
        1 src gene 15000 90000 . - . ID=gene:WIDE
        2 src gene 1     25000 . + . ID=gene:RARE
    """)
    positions = [("1", 10_000 * (j + 1), f"rs{1001 + j}") for j in range(11)] + [
        ("2", 50, "rs_separating")
    ]
    rows_by_table = {
        "geno_lines": number_lines(files),
        "pheno_visits": [
            (row_id, *visit, None, utc_datetime(2022, 1, 1))
            for row_id, visit in enumerate(visits)
        ],
        "gff_lines": number_lines({"genes.gff3": gene_lines}),
        "panel_calls": [
            (
                n_subjects * j + i,
                subject,
                f"rs{901 + j % 2}",
                int(calls[i, j]),
                utc_datetime(2021 - j, 1, 1),
            )
            for i, subject in enumerate(subjects)
            for j in range(i % 5)
        ],
        "snp_bank": [
            (*position, "A", "G", None, None, None, utc_datetime(2020, 1, 1))
            for position in positions
        ],
    }
    return write_study(folder, rows_by_table)
