"""Linear mixed models with a random intercept per subject: one base model, or one per SNP.

A fit depends on the data only through sums over each stratum: the subjects with the same number of
observations. Spark computes those sums with map-side aggregation, so a SNP genotyped in every subject is
not a hot key, and the solver receives one small row per SNP and stratum.

For a SNP with few subjects those rows are larger than the input cells. When cells are batched by ``lot``, a SNP
contained in a single batch is therefore fitted locally, and only the sums of the other SNPs are shuffled, once.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from locusloom.functions import text
from locusloom.functions.batches import (
    Columns,
    as_arrays,
    as_matrix,
    map_local_groups,
    map_small_groups,
    iter_padded_groups,
    triangles_to_symmetric,
)
from locusloom.functions.distributions import student_t_p_value
from locusloom.functions.sql import exprs, evaluate_once
from locusloom.models import variance_ratio
from locusloom.models.moments import get_centring_offsets, upper_triangle_indices
from locusloom.operators.cohort import Trait
from locusloom.runtime import Measured, materialize_with_metrics, size_aware_join
from locusloom.sources.genotype_files import BATCH_COLUMNS, GenotypeFiles

TEST_COLUMNS = ("Estimate", "std", "df", "t_value", "p_value")

_SINGLE_CELL_EXPRS = ("1L AS copies", "0D AS spread")
_FIT_TYPES = {
    **dict.fromkeys((*TEST_COLUMNS, "subject_variance", "residual_variance"), "double"),
    "n_observations": "bigint",
    "n_subjects": "bigint",
    "status": "string",
}
_FIT_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in _FIT_TYPES.items())

# Fits a batch of models, given their strata and the number of strata per model.
_Solver = Callable[[pa.Table, np.ndarray], Iterator[Columns]]


class _Term(NamedTuple):
    """A column of the model: a visit variable (or 1 for None), times the dosage if ``dosed``."""

    variable: int | None
    dosed: bool = False

    @property
    def mean(self) -> str:
        """SQL for the term's mean over one subject's observations."""
        if self.variable is None:
            return "dosage" if self.dosed else "1D"
        return (
            f"(dosage * mean_{self.variable})"
            if self.dosed
            else f"mean_{self.variable}"
        )


def _within_subject_product_sql(a: _Term, b: _Term) -> str | None:
    """Return SQL for the centred within-subject cross-product of two terms, or None if it is always 0.

    Each visit is observed once with each of the subject's cells, which have the mean ``dosage`` and the
    sum of squared deviations ``spread``.
    """
    parts = []
    if a.variable is not None and b.variable is not None:
        dosage_factor = (
            "copies",
            "copies * dosage",
            "(copies * dosage * dosage + spread)",
        )[a.dosed + b.dosed]
        parts.append(
            "{} * within_{}_{}".format(dosage_factor, *sorted((a.variable, b.variable)))
        )
    if a.dosed and b.dosed:
        parts.append(
            f"n_visits * spread * {_Term(a.variable).mean} * {_Term(b.variable).mean}"
        )
    return " + ".join(parts) or None


def _base_terms(moments: Measured) -> list[_Term]:
    """Return the intercept, covariate and outcome terms."""
    return [_Term(None), *map(_Term, range(len(get_centring_offsets(moments))))]


def _snp_terms(moments: Measured, interaction: bool = False) -> list[_Term]:
    """Return the base terms plus the dosage and, if ``interaction`` is set, its product with the last covariate."""
    *adjustment_terms, outcome = _base_terms(moments)
    dosage_terms = [_Term(None, dosed=True)]
    if interaction:
        dosage_terms.append(_Term(adjustment_terms[-1].variable, dosed=True))
    return [*adjustment_terms, *dosage_terms, outcome]


def _aggregate_strata(
    subjects: DataFrame, keys: Sequence[str], terms: list[_Term], *extra_aggs: str
) -> DataFrame:
    """Aggregate subjects into one ``stratum`` array per key and observation count.

    It holds that count, the upper triangles of B (between subjects) and W (within), then any SQL ``extra_aggs``.
    """
    pairs = [(terms[i], terms[j]) for i, j in upper_triangle_indices(len(terms))]
    between = [f"sum({a.mean} * {b.mean})" for a, b in pairs]
    within = [
        f"sum({product})" if (product := _within_subject_product_sql(a, b)) else "0D"
        for a, b in pairs
    ]
    return (
        subjects.selectExpr("*", "n_visits * copies AS size")
        .groupBy(*keys, "size")
        .agg(
            *exprs(
                f"array(double(size), {', '.join([*between, *within, *extra_aggs])}) AS stratum"
            )
        )
    )


def _read_strata(
    rows: pa.Table, sizes: np.ndarray
) -> Iterator[tuple[np.ndarray, variance_ratio.Strata]]:
    for model_ids, sums in iter_padded_groups(
        as_matrix(rows["stratum"].combine_chunks()), sizes, budget=8192
    ):
        between, within = np.split(sums[:, :, 1:], 2, axis=-1)
        yield model_ids, variance_ratio.Strata(
            sums[:, :, 0],
            triangles_to_symmetric(between),
            triangles_to_symmetric(within.sum(axis=1)),
        )


def _with_p_value(tests: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    return tests | {"p_value": student_t_p_value(tests["t_value"], tests["df"])}


def _test_last_term(
    rows: pa.Table, sizes: np.ndarray, keys: Sequence[str], ratio: float | None
) -> Iterator[Columns]:
    key_columns = rows.select(keys).take(np.cumsum(sizes) - 1)
    for model_ids, strata in _read_strata(rows, sizes):
        with np.errstate(all="ignore"):
            fits = variance_ratio.fit(strata, ratio)
        last_term_stats = {
            name: values[:, -1] if values.ndim > 1 else values
            for name, values in fits.items()
        }
        yield _with_p_value(last_term_stats) | {
            key: key_columns[key].to_numpy()[model_ids] for key in keys
        }


def _count_and_test(
    rows: pa.Table,
    sizes: np.ndarray,
    keys: Sequence[str],
    ratio: float | None,
    counted: Sequence[str],
) -> Iterator[Columns]:
    """Run ``_test_last_term`` and total the trailing ``counted`` entries per model. Size-0 strata are only counted."""
    strata, counts = np.split(
        as_matrix(rows["stratum"].combine_chunks()), [-len(counted)], axis=1
    )
    strata[strata[:, 0] == 0] = 0
    totals = (
        np.add.reduceat(counts, np.cumsum(sizes) - sizes)
        .astype(np.int64)
        .repeat(sizes, axis=0)
    )
    key_columns = {key: rows[key] for key in keys} | dict(zip(counted, totals.T))
    return _test_last_term(
        pa.table(key_columns | {"stratum": as_arrays(strata)}),
        sizes,
        list(key_columns),
        ratio,
    )


def _fit_or_merge_strata(
    rows: pa.Table,
    sizes: np.ndarray,
    keys: Sequence[str],
    solve: _Solver,
    results: Sequence[str],
) -> Iterator[Columns]:
    """Fit models with all their data in this task (``whole``); pre-aggregate the rest by model and stratum size."""
    row_is_local = rows["whole"].to_numpy()
    model_is_local = row_is_local[np.cumsum(sizes) - 1]
    if model_is_local.any():
        for fits in solve(rows.filter(row_is_local), sizes[model_is_local]):
            yield fits | {"stratum": pa.nulls(len(fits["status"]))}
    if not model_is_local.all():
        partial_rows = rows.filter(~row_is_local)
        strata = as_matrix(partial_rows["stratum"].combine_chunks())
        model_ids = np.repeat(np.arange(len(sizes)), sizes)[~row_is_local]
        order = np.lexsort((strata[:, 0], model_ids))
        strata = strata[order]
        starts = np.flatnonzero(
            np.r_[True, (np.diff(model_ids) != 0) | (np.diff(strata[:, 0]) != 0)]
        )
        merged_strata = np.column_stack(
            [strata[starts, 0], np.add.reduceat(strata[:, 1:], starts)]
        )
        key_columns = {
            key: partial_rows[key].take(starts).combine_chunks() for key in keys
        }
        yield dict.fromkeys(results, pa.nulls(len(starts))) | key_columns | {
            "stratum": as_arrays(merged_strata)
        }


def _fit_remaining_models(
    rows: pa.Table, sizes: np.ndarray, solve: _Solver
) -> Iterator[Columns]:
    """Pass completed fits through and fit the remaining models from their strata."""
    is_fitted = rows["status"].is_valid().to_numpy()
    if is_fitted.any():
        yield {
            name: rows[name].filter(is_fitted).combine_chunks()
            for name in rows.column_names
        }
    if not is_fitted.all():
        yield from solve(
            rows.filter(~is_fitted), sizes[~is_fitted[np.cumsum(sizes) - 1]]
        )


def _fit_cells(
    cells: DataFrame,
    keys: Sequence[str],
    terms: list[_Term],
    ratio: float | None,
    n_tasks: int | None,
    **counts: str,
) -> DataFrame:
    """Fit one model per key, with named SQL ``counts``. With ``n_tasks``, fit within ``lot`` partitions if possible."""
    schema = ", ".join(
        [
            cells.select(*keys).schema.toDDL(),
            _FIT_SCHEMA,
            *(f"{name} bigint" for name in counts),
        ]
    )
    test_fn = (
        partial(_count_and_test, counted=list(counts)) if counts else _test_last_term
    )
    solve = partial(test_fn, keys=keys, ratio=ratio)
    result_columns = [*_FIT_TYPES, *counts]
    if not n_tasks:
        return map_small_groups(
            _aggregate_strata(cells, keys, terms, *counts.values()), keys, solve, schema
        )
    sums = _aggregate_strata(
        cells, [*BATCH_COLUMNS, *keys], terms, *counts.values()
    ).repartition(n_tasks, "lot")
    fit_or_merge = partial(
        _fit_or_merge_strata, keys=keys, solve=solve, results=result_columns
    )
    local_results = map_local_groups(
        sums, keys, fit_or_merge, f"{schema}, stratum array<double>"
    )
    totals = ", ".join(
        f"sum(stratum[{i + 1}])"
        for i in range(2 * len(upper_triangle_indices(len(terms))) + len(counts))
    )
    merged = (
        local_results.repartition(n_tasks, *keys)
        .selectExpr("*", "stratum[0] AS size")
        .groupBy(*keys, *result_columns, "size")
        .agg(*exprs(f"if(status IS NULL, array(size, {totals}), NULL) AS stratum"))
    )
    return map_small_groups(
        merged, keys, partial(_fit_remaining_models, solve=solve), schema, n_tasks
    )


def aggregate_cell_dosages(
    cells: DataFrame, keys: Sequence[str] = ("SNP",), unique: bool = False
) -> DataFrame:
    """Aggregate raw (PTID, keys..., number) cells into model input, using every numeric cell, including duplicates.

    Returns (PTID, keys..., dosage, copies, spread). ``unique`` cells skip the shuffle and keep their columns.
    """
    dosages = cells.selectExpr(
        "*", evaluate_once(text.dosage_number("number"), "dosage")
    )
    if unique:
        return dosages.selectExpr("*", *_SINGLE_CELL_EXPRS)
    return dosages.groupBy("PTID", *keys).agg(
        *exprs(
            "avg(dosage) AS dosage",
            "count(dosage) AS copies",
            "var_pop(dosage) * count(dosage) AS spread",
        )
    )


def scan_cells(
    moments: Measured,
    unique: DataFrame,
    duplicates: DataFrame,
    keys: Sequence[str] = ("SNP",),
    ratio: float | None = None,
    n_tasks: int | None = None,
) -> DataFrame:
    """Run ``fit_snp_models`` on raw cells joined with their moments. ``unique`` cells skip per-subject aggregation."""
    merged = aggregate_cell_dosages(
        duplicates,
        [
            *keys,
            *(BATCH_COLUMNS if n_tasks else ()),
            *moments.frame.drop("PTID").columns,
        ],
    )
    dosages = (
        aggregate_cell_dosages(unique, unique=True).select(merged.columns).union(merged)
    )
    return fit_snp_models(moments, dosages, keys, ratio=ratio, n_tasks=n_tasks)


def scan_files(
    moments: Measured, files: GenotypeFiles, ratio: float | None = None
) -> DataFrame:
    """Run ``scan_cells`` on all cells in the genotype files."""
    return scan_cells(
        moments, *files.cells_by_repetition(moments), ratio=ratio, n_tasks=files.n_tasks
    )


def fit_snp_models(
    moments: Measured,
    dosages: DataFrame,
    keys: Sequence[str] = ("SNP",),
    interaction: bool = False,
    ratio: float | None = None,
    n_tasks: int | None = None,
) -> DataFrame:
    """Fit one model per key of (keys..., PTID, dosage), and test the dosage as an additional fixed effect.

    With ``interaction``, the dosage times the last covariate is added and tested instead. If a
    ``ratio`` of subject to residual variance is given, it is used rather than estimated per model. Every key
    with data gets a row, whose ``status`` is ``ok``, ``too_few``, ``rank_deficient`` or ``no_fit``.

    The join with ``moments`` is skipped if the dosages already have those columns. For dosages with the
    ``BATCH_COLUMNS`` of genotype files, pass the files' ``n_tasks``.
    """
    if "copies" not in dosages.columns:
        dosages = dosages.withColumn(
            "dosage", dosages["dosage"].cast("double")
        ).selectExpr("*", *_SINGLE_CELL_EXPRS)
    if "n_visits" not in dosages.columns:
        dosages = dosages.join(moments.as_lookup(), "PTID")
    return _fit_cells(
        dosages.where("dosage IS NOT NULL"),
        keys,
        _snp_terms(moments, interaction),
        ratio,
        n_tasks,
    )


def fit_screened_snps(
    moments: Measured,
    dosages: DataFrame,
    counts: Mapping[str, str],
    condition: str,
    n_tasks: int | None = None,
) -> DataFrame:
    """Return the ``fit_snp_models`` results for SNPs whose named SQL ``counts`` meet ``condition``, in a single pass.

    The (SNP, dosage) rows must include subject moments. Rows with null moments or dosage contribute only to the counts.
    """
    cells = dosages.fillna({"n_visits": 0}).selectExpr(
        "*", "nvl2(dosage, 1L, 0L) AS copies", "0D AS spread"
    )
    prefixed_counts = {
        f"counted_{name}": count_sql for name, count_sql in counts.items()
    }
    fits = _fit_cells(
        cells, ["SNP"], _snp_terms(moments), None, n_tasks, **prefixed_counts
    )
    fit_struct = f"struct(SNP, {', '.join(_FIT_TYPES)}) AS fit"
    screened = fits.selectExpr(
        fit_struct, *(f"counted_{name} AS {name}" for name in counts)
    ).where(condition)
    return screened.select("fit.*").where("n_subjects > 0")


def coefficient_table(fits: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the key, ``TEST_COLUMNS`` and any ``extra_columns`` of the successful fits."""
    return fits.where("status = 'ok'").select(
        fits.columns[0], *TEST_COLUMNS, *extra_columns
    )


def fit_status(fits: DataFrame, snps: DataFrame) -> DataFrame:
    """Return the sample sizes and fit status of every SNP in ``snps``, using ``no_data`` for those without a fit."""
    snp_table = materialize_with_metrics(snps)
    partitioned_snps = snp_table.frame.repartition(snp_table.n_tasks, "SNP")
    joined = partitioned_snps.join(
        fits.select("SNP", "n_observations", "n_subjects", "status"), "SNP", "left"
    )
    return joined.fillna({"n_observations": 0, "n_subjects": 0, "status": "no_data"})


def fit_base_model(moments: Measured, copies: DataFrame, trait: Trait) -> DataFrame:
    """Fit the model without any SNP. Returns one row per term on the original scale, or no rows if the fit fails.

    ``copies`` is (PTID, copies): the subjects to include and the frequency weight of their visits.
    """
    terms = _base_terms(moments)
    centres = np.array(get_centring_offsets(moments))
    term_names = ["(Intercept)", *trait.covariates]

    def fit_coefficients(rows: pa.Table, sizes: np.ndarray) -> Iterator[Columns]:
        for _, strata in _read_strata(rows, sizes):
            with np.errstate(all="ignore"):
                fits = variance_ratio.fit(strata, centres=centres)
            term_stats = {
                name: np.resize(values, len(term_names))
                for name, values in fits.items()
            }
            yield _with_p_value(term_stats) | {"term": term_names}

    subjects = size_aware_join(copies, moments, "PTID", moments.n_tasks)
    sums = _aggregate_strata(subjects, [], terms).selectExpr("*", "'base' AS model")
    fitted = map_small_groups(
        sums, ["model"], fit_coefficients, f"term string, {_FIT_SCHEMA}"
    )
    return fitted.where("status = 'ok'").drop("status")


class BaseModel(NamedTuple):
    """The coefficients and variance ratio of a fitted base model, used by downstream jobs."""

    estimates: list[float]
    ratio: float

    @classmethod
    def fit(
        cls, moments: Measured, copies: DataFrame, trait: Trait
    ) -> "BaseModel | None":
        terms = fit_base_model(moments, copies, trait).collect()
        if not terms:
            return None
        return cls(
            [term.Estimate for term in terms],
            terms[0].subject_variance / terms[0].residual_variance,
        )


def estimate_subject_effects(
    moments: Measured, copies: DataFrame, trait: Trait
) -> DataFrame:
    """Estimate each subject's deviation from the base model's fixed effects. Returns no rows if that fit fails.

    ``random_intercept`` is the ``mean_residual`` shrunk towards 0 (its best linear unbiased predictor),
    and ``weight`` is that mean's precision in units of the residual variance.
    """
    model = BaseModel.fit(moments, copies, trait)
    (intercept, *slopes), ratio = model or BaseModel([0.0] * len(trait.columns), 0.0)
    *covariates, outcome = (
        f"(mean_{i} + {centre!r}D)"
        for i, centre in enumerate(get_centring_offsets(moments))
    )
    prediction_sql = " + ".join(
        [
            f"{intercept!r}D",
            *(f"{slope!r}D * {name}" for slope, name in zip(slopes, covariates)),
        ]
    )
    effects = (
        moments.frame.join(copies, "PTID")
        .selectExpr(
            "PTID",
            "n_visits * copies AS n_observations",
            f"{outcome} - ({prediction_sql}) AS mean_residual",
        )
        .selectExpr(
            "*", f"n_observations / (1 + n_observations * {ratio!r}D) AS weight"
        )
        .selectExpr("*", f"mean_residual * weight * {ratio!r}D AS random_intercept")
    )
    return effects if model else effects.limit(0)
