"""Aggregate visits into one row of moments per subject: the sufficient statistics for a mixed model.

Scans join these rows, not the visits, to the genotypes. The join is therefore only as large as the
genotypes, and subjects with many visits do not cause skew.
"""

from collections.abc import Sequence
from dataclasses import replace
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from locusloom.functions.sql import exprs, identifier
from locusloom.operators.cohort import Trait
from locusloom.runtime import Measured, materialize_with_metrics


def upper_triangle_indices(size: int) -> list[tuple[int, int]]:
    """Return the index pairs i ≤ j in row-major order."""
    return list(combinations_with_replacement(range(size), 2))


def measure_and_centre(subjects: DataFrame, columns: Sequence[str]) -> Measured:
    """Materialize a table with metrics and centre ``columns`` to avoid precision loss in sums of their products.

    Columns are centred on the approximate median, which is robust to outliers. Each median is stored in the
    result's ``figures`` under the column's name.
    """
    median_exprs = (
        f"coalesce(approx_percentile({name}, 0.5, 100), 0D) AS {name}"
        for name in map(identifier, columns)
    )
    table = materialize_with_metrics(subjects, *median_exprs)
    centred_columns = {
        name: expr(f"{identifier(name)} - ({table.figures[name]!r}D)")
        for name in columns
    }
    return replace(table, frame=table.frame.withColumns(centred_columns))


def compute_subject_moments(
    visits: DataFrame, trait: Trait, *extra_aggs: str
) -> Measured:
    """Aggregate each subject's complete visits into ``n_visits``, centred ``mean_i`` and ``within_i_j`` columns.

    Variables are numbered with the covariates first and the outcome last. ``within_i_j`` sums the
    products of their deviations from the subject's own means. ``extra_aggs`` are additional named SQL aggregates.
    """
    variables = [
        f"double({identifier(name)})" for name in (*trait.covariates, trait.outcome)
    ]

    # Keep variables that are constant within a subject exact, so rounding error is not mistaken for variation.
    def mean_sql(a: str) -> str:
        return f"if(min({a}) < max({a}), sum({a}) / count(*), min({a}))"

    def within_product_sql(a: str, b: str) -> str:
        both_vary = f"min({a}) < max({a}) AND min({b}) < max({b})"
        return f"if({both_vary}, sum({a} * {b}) - sum({a}) * sum({b}) / count(*), 0D)"

    means = [
        f"{mean_sql(variable)} AS mean_{i}" for i, variable in enumerate(variables)
    ]
    products = [
        f"{within_product_sql(variables[i], variables[j])} AS within_{i}_{j}"
        for i, j in upper_triangle_indices(len(variables))
    ]
    subjects = (
        visits.where(f"PTID IS NOT NULL AND {trait.is_complete}")
        .groupBy("PTID")
        .agg(*exprs("count(*) AS n_visits", *means, *products, *extra_aggs))
    )
    return measure_and_centre(subjects, [f"mean_{i}" for i in range(len(variables))])


def get_centring_offsets(moments: Measured) -> list[float]:
    """Return the offsets that ``compute_subject_moments`` subtracted from the means, in variable order."""
    return [moments.figures[f"mean_{i}"] for i in range(len(moments.figures))]
