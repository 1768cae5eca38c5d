"""Test that per-SNP sums use time and memory proportional to the number of populated cells."""

import numpy as np

from locusloom.operators.blocks import GenotypeMatrix
from locusloom.sources.genotype_files import GenotypeFiles
from tests.helpers import make_lines_df, collect_sorted


def test_snp_is_densified_only_for_subjects_in_its_file(spark):
    files = {
        f"plate{i}": [f"PTID,rs{i}", *(f"P{i}_{j},1" for j in range(3))]
        for i in range(20)
    }
    matrix = GenotypeMatrix.from_files(GenotypeFiles(make_lines_df(spark, **files)))
    sums = matrix.snp_sums(
        lambda block, columns: [np.full(len(columns), len(block.subjects))], "n_dense"
    )
    assert collect_sorted(sums, "n_dense") == [(3,)] * 20
