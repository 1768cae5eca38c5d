"""Small synthetic datasets with known expected results."""

from pathlib import Path

from tests.helpers import to_tab_delimited

VCF = to_tab_delimited("""
    ##fileformat=VCFv4.2
    ##INFO=<ID=DP,Number=1,Type=Integer,Description="Depth">
    ##INFO=<ID=AF,Number=A,Type=Float,Description="Frequency, per allele">
    ##INFO=<ID=DB,Number=0,Type=Flag,Description="Known">
    ##INFO=<ID=END,Number=1,Type=Integer,Description="End">
    ##FORMAT=<ID=GT,Number=1,Type=String,Description="Genotype">
    #CHROM POS     ID      REF  ALT   QUAL FILTER  INFO             FORMAT S1  S2
    1      90000   rs1     A    G     50   PASS    DP=10;AF=0.25;DB GT     0/1 0/0
    1      90001   rs2     C    T     .    .       DP=12            GT     1|1 ./.
    1      110000  rs3;rs4 G    A,T   30   q10;s50 AF=0.25,0.5      GT     1/2 0/2
    1      115000  .       T    C     20   PASS    .                GT     0/0 0/1
    1      119999  rs5     ACGT A     40   PASS    DP=7             GT     0/1 0/1
    1      130000  rs6     A    C     40   PASS    DP=8             GT     0/1 0/0
    1      130000  rs7     AC   A     40   PASS    DP=9             GT     0/0 0/1
    1      1002000 rs8     G    C     60   PASS    DB               GT     0|1 1|0
    2      1500000 rs9     T    <DEL> 10   PASS    END=1500500      GT     0/1 0/0
    3      1       rs10    A    T     10   PASS    .                GT     0/1 0/0
    X      110000  rs11    C    G     10   PASS    .                GT     1   0/1
""")

GFF = to_tab_delimited("""
    ##gff-version 3
    1 GRCh38  chromosome        1      5000000 . . . ID=chromosome:1
    1 ensembl gene              100001 120000  . + . ID=gene:G1;Name=ALPHA
    1 ensembl mRNA              100001 120000  . + . ID=transcript:T1;Parent=gene:G1
    1 ensembl exon              100001 100500  . + . Parent=transcript:T1,transcript:T2;Name=E1
    1 ensembl five_prime_UTR    100001 100100  . + . Parent=transcript:T1
    1 ensembl three_prime_UTR   119901 120000  . + . Parent=transcript:T1
    1 .       biological_region 200001 200100  . . . logic_name=cpg
    1 scan    biological_region 300001 300100  . . . Name=R1
    1 ensembl gene              995001 1005000 . + . ID=gene:G2;Name=BETA
    1 havana  ncRNA_gene        995001 1005000 . - . ID=gene:G2B
    2 ensembl gene              500001 3500000 . - . ID=gene:G3;Name=LONG
    3 ensembl gene              1001   2000    . + . ID=gene:G4;Name=EDGE
    X other   gene              100001 120000  . + . ID=gene-G5;Name=NOCOLON
""")

# Expected (ID, GID, diameter) rows of the SNP-gene map for the two files above.
SNP_GENE_PAIRS = [
    ("rs10", "G4", 1000),
    ("rs2", "G1", 10000),
    ("rs3", "G1", 0),
    ("rs4", "G1", 0),
    ("rs5", "G1", 2),
    ("rs6", "G1", 10000),
    ("rs8", "G2", 0),
    ("rs8", "G2B", 0),
    ("rs9", "G3", 0),
]

# Subject ID; age, education and baseline score; scores at three visits; dosages of rs1 to rs4.
_SUBJECTS = [
    ("P01", "71,16,29", (29, 28, 28), "0,1,1,NA"),
    ("P02", "78,12,26", (25, 23, 22), "1,0,1,NA"),
    ("P03", "66,18,30", (30, 29, 30), "0,2,1,NA"),
    ("P04", "83,10,24", (21, 20, 18), "2,1,1,NA"),
    ("P05", "74,14,28", (25, 26, 24), "1,NA,1,NA"),
    ("P06", "69,20,27", (28, 29, 27), "0,0,1,NA"),
    ("P07", "80,16,25", (26, 24, 25), "1,2,1,NA"),
    ("P08", "76,8,28", (24, 22, 23), "2,1,1,NA"),
    ("P09", "72,13,23", (20, 21, 19), "0,1,1,NA"),
    ("P10", "85,17,29", (28, 28, 26), "1,0,1,NA"),
]

GENOTYPES = [
    "PTID,rs1,rs2,rs3,rs4",
    *(f"{subject},{dosages}" for subject, _, _, dosages in _SUBJECTS),
]

# (Estimate, std, df, t_value, p_value) from a dense-matrix REML fit.
COEFFICIENTS = {
    "balanced": {
        "rs1": (0.29234, 0.85918, 5.0, 0.34025, 0.74750),
        "rs2": (0.26406, 0.37124, 4.0, 0.71130, 0.51618),
    },
    "unbalanced": {
        "rs1": (0.50446, 0.99429, 4.907, 0.50735, 0.63388),
        "rs2": (0.19594, 0.45834, 4.166, 0.42749, 0.69020),
    },
}


def phenotypes(design: str) -> list[str]:
    missing = (
        {("P02", 3): "", ("P07", 3): "", ("P04", 2): "NA", ("P04", 3): "NA"}
        if design == "unbalanced"
        else {}
    )
    return ["PTID,Visit No,AGE,PTEDUCAT,MMSE.bl,MMSE"] + [
        f"{subject},{visit},{covariates},{missing.get((subject, visit), score)}"
        for subject, covariates, scores, _ in _SUBJECTS
        for visit, score in enumerate(scores, 1)
    ]


def write_lines(path: Path, lines: list[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(path)
