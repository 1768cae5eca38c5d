"""Post-processing of a scan's coefficient table: p-value adjustment, inflation, top hits and gene-level results."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from locusloom.functions.batches import map_batches
from locusloom.functions.distributions import chi_square_isf
from locusloom.functions.sql import exprs
from locusloom.operators.ordering import (
    with_preceding_max,
    with_group_row_number,
    with_row_number,
)
from locusloom.runtime import materialize_with_metrics

# Smaller p-values are close to double-precision underflow and are treated as equal.
MIN_P_VALUE = 1e-300

# Sort keys that put the strongest association first.
SIGNIFICANCE_ORDER = (
    f"if(p_value < {MIN_P_VALUE}D, 0D, p_value)",
    "-abs(t_value)",
    "SNP",
)

# The median of a chi-square variable with one degree of freedom.
_NULL_CHI2_MEDIAN = 0.4549364


def adjust_p_values(coefficients: DataFrame) -> DataFrame:
    """Add Bonferroni p-values and Benjamini-Hochberg q-values, using a distributed sort and running minimum."""
    tests = materialize_with_metrics(coefficients.select("SNP", "p_value"))
    ranked = with_row_number(
        tests.frame, ["-p_value", "SNP"], "from_top", tests.n_tasks
    ).selectExpr(
        "*",
        f"{tests.n_rows}L AS n_tests",
        f"p_value * ({tests.n_rows} / ({tests.n_rows + 1} - from_top)) AS own",
    )
    cumulative = with_preceding_max(
        ranked, ["n_tests"], "from_top", "-own", "negated_least", n_tasks=tests.n_tasks
    )
    return cumulative.selectExpr(
        "SNP",
        "p_value",
        "least(1D, n_tests * p_value) AS p_bonferroni",
        "least(own, -negated_least) AS q_value",
    )


def genomic_inflation(coefficients: DataFrame, positions: DataFrame) -> DataFrame:
    """Compute the exact median p-value and genomic inflation factor, overall and per contig in ``positions``."""

    def compute_inflation(batch: pa.RecordBatch):
        medians = batch["median_p"].to_numpy()
        inflation = chi_square_isf(np.maximum(medians, MIN_P_VALUE)) / _NULL_CHI2_MEDIAN
        yield batch.to_pydict() | {
            "inflation": np.where(medians < MIN_P_VALUE, np.nan, inflation)
        }

    tests = materialize_with_metrics(
        coefficients.join(positions, "SNP", "left").select("SNP", "p_value", "CH")
    )
    scoped = tests.frame.selectExpr(
        "SNP", "p_value", "stack(2, 'contig', CH, 'all', NULL) AS (scope, CH)"
    )
    medians = (
        with_group_row_number(
            scoped, ["scope", "CH"], ["p_value", "SNP"], 2 * tests.n_tasks
        )
        .where("2 * place BETWEEN group_size AND group_size + 2")
        .groupBy("scope", "CH")
        .agg(*exprs("max(group_size) AS n_snps", "avg(p_value) AS median_p"))
    )
    return map_batches(
        medians,
        compute_inflation,
        "scope string, CH string, n_snps bigint, median_p double, inflation double",
    )


def top_hits(coefficients: DataFrame, n: int = 100) -> DataFrame:
    """Return the ``n`` strongest associations as (SNP, hit_rank, Estimate, p_value)."""
    return (
        coefficients.orderBy(*exprs(*SIGNIFICANCE_ORDER))
        .limit(n)
        .agg(
            *exprs(
                f"sort_array(collect_list(struct({', '.join(SIGNIFICANCE_ORDER)}, Estimate, p_value))) AS hits"
            )
        )
        .selectExpr("posexplode(hits) AS (i, hit)")
        .selectExpr("hit.SNP", "i + 1 AS hit_rank", "hit.Estimate", "hit.p_value")
    )


def with_positions_and_genes(
    hits: DataFrame, positions: DataFrame, entries: DataFrame
) -> DataFrame:
    """Add each SNP's ``CH``, ``POS`` and the sorted ``genes`` it maps to in the (ID, GID) entries.

    Positions and entries are filtered to the hits first, so that only their rows are aggregated and sorted.
    """
    materialized_hits = materialize_with_metrics(hits)
    hit_ids = materialized_hits.select("SNP").as_lookup()
    hit_entries = entries.selectExpr("ID AS SNP", "GID").join(
        hit_ids, "SNP", "left_semi"
    )
    genes = hit_entries.groupBy("SNP").agg(
        *exprs("sort_array(collect_set(GID)) AS found")
    )
    return (
        materialized_hits.frame.join(
            positions.join(hit_ids, "SNP", "left_semi"), "SNP", "left"
        )
        .join(genes, "SNP", "left")
        .selectExpr("*", "coalesce(found, array()) AS genes")
        .drop("found")
    )


def combine_gene_p_values(coefficients: DataFrame, entries: DataFrame) -> DataFrame:
    """Combine the p-values of each gene's SNPs using Simes' method, given distinct (ID, GID) entries."""
    tests = materialize_with_metrics(
        entries.selectExpr("ID AS SNP", "GID").join(
            coefficients.select("SNP", "p_value"), "SNP"
        )
    )
    return (
        with_group_row_number(tests.frame, ["GID"], ["p_value", "SNP"], tests.n_tasks)
        .groupBy("GID")
        .agg(
            *exprs(
                "count(*) AS n_snps",
                "min(p_value) AS min_p",
                "min(p_value * (group_size / place)) AS gene_p",
            )
        )
    )
