"""Clean clinic visits, join them to genotypes and summarise the cohort. Subjects are keyed by ``PTID``."""

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, expr, trim

from locusloom.functions import text
from locusloom.functions.sql import make_unique_names, exprs, identifier
from locusloom.operators.ordering import with_row_number
from locusloom.runtime import salted_join
from locusloom.sources.genotype_files import GenotypeFiles

DAYS_PER_YEAR = 365.25


@dataclass(frozen=True)
class Trait:
    """Column names for a repeated-measures outcome and its covariates."""

    outcome: str = "MMSE"
    covariates: tuple[str, ...] = ("MMSE_bl", "PTEDUCAT", "AGE")

    @property
    def columns(self) -> list[str]:
        return [self.outcome, *self.covariates]

    @property
    def is_complete(self) -> str:
        """SQL predicate that is true when all trait columns are non-null."""
        return " AND ".join(f"{identifier(name)} IS NOT NULL" for name in self.columns)

    def adjusted_for(self, *covariates: str) -> "Trait":
        return replace(self, covariates=(*self.covariates, *covariates))


COGNITIVE_SCORE = Trait()


def sanitize_column_names(df: DataFrame) -> DataFrame:
    """Replace dots and spaces in column names with underscores."""
    return df.toDF(*make_unique_names(re.sub("[. ]", "_", name) for name in df.columns))


def drop_missing_outcome(
    visits: DataFrame, outcome: str = COGNITIVE_SCORE.outcome
) -> DataFrame:
    """Drop visits with a null or empty outcome. Strings such as ``NA`` are not treated as missing at this stage."""
    return visits.where(f"string({identifier(outcome)}) != ''")


def cast_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast string columns to numeric. Values that are not finite decimals become null."""
    return df.withColumns(
        {name: expr(text.number(identifier(name))) for name in columns}
    )


def prepare_phenotypes(raw_df: DataFrame, trait: Trait = COGNITIVE_SCORE) -> DataFrame:
    """Sanitise phenotype column names, drop visits without an outcome and cast the model inputs to numeric."""
    return cast_numeric(
        drop_missing_outcome(sanitize_column_names(raw_df), trait.outcome),
        trait.columns,
    )


def join_phenotypes_genotypes(
    visits: DataFrame, genotypes: DataFrame, join_key: str = "PTID"
) -> DataFrame:
    """Inner join visits to genotypes on ``join_key``, dropping unmatched rows from both sides."""
    return salted_join(visits, genotypes, [join_key])


def add_observation_id(
    df: DataFrame, order_by: Sequence[str] | None = None
) -> DataFrame:
    """Add a sequential ``ID`` column (1..N) and return the rows in that order.

    Rows are sorted by ``order_by``, or by all columns by default, so the IDs are deterministic.
    An existing ``ID`` column is renamed to ``ID_``.
    """
    column_mapping = dict(zip(df.columns, make_unique_names(df.columns, taken=["ID"])))
    sort_columns = [identifier(column_mapping[name]) for name in order_by or df.columns]
    return with_row_number(df.toDF(*column_mapping.values()), sort_columns, "ID")


def build_base_observations(phenotypes: DataFrame, files: GenotypeFiles) -> DataFrame:
    """Build one observation, with an ``ID``, for each pair of a subject's visits and genotype lines.

    Observations from the same genotype line get consecutive IDs. ``repeats_a_snp`` flags lines with duplicate
    SNP columns, so downstream steps can tell which cells need merging without rescanning the files.
    """
    line_columns = "file_name", "line_no", "repeats_a_snp"
    joined = join_phenotypes_genotypes(
        phenotypes, files.subject_lines.select("PTID", *line_columns)
    )
    return add_observation_id(
        joined.select(*line_columns, *map(identifier, phenotypes.columns))
    )


def split_observations(
    observations: DataFrame,
    phenotype_columns: Sequence[str],
    genotype_columns: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Split observations into phenotype and genotype DataFrames, both keyed by ``ID``."""
    return (
        observations.select("ID", *map(identifier, phenotype_columns)),
        observations.select("ID", *map(identifier, genotype_columns)),
    )


def build_attrition_report(
    visits: DataFrame, files: GenotypeFiles, trait: Trait = COGNITIVE_SCORE
) -> DataFrame:
    """Report each subject's status: ``included``, ``repeated``, or the reason for exclusion from a scan."""
    count_columns = ("n_visits", "n_complete", "n_genotype_lines")
    status_expr = """CASE WHEN n_visits = 0 THEN 'no_visits'
                     WHEN n_genotype_lines = 0 THEN 'no_genotypes'
                     WHEN n_complete = 0 THEN 'no_complete_visit'
                     WHEN n_genotype_lines > 1 THEN 'repeated'
                     ELSE 'included' END"""
    return (
        visits.selectExpr("PTID", "1", f"int({trait.is_complete})", "0")
        .toDF("PTID", *count_columns)
        .union(files.subject_lines.selectExpr("PTID", "0", "0", "1"))
        .where("PTID IS NOT NULL")
        .groupBy("PTID")
        .agg(*exprs(*(f"sum({name}) AS {name}" for name in count_columns)))
        .selectExpr("*", f"{status_expr} AS status")
    )


def add_years_since_baseline(visits: DataFrame) -> DataFrame:
    """Add ``years`` since each subject's first ``exam_date``, dropping visits without a valid date."""
    dated_visits = visits.selectExpr(
        "*", f"{text.parse_iso_date('exam_date')} AS day"
    ).where("day IS NOT NULL")
    baseline_dates = dated_visits.groupBy("PTID").agg(*exprs("min(day) AS first_day"))
    years_expr = f"datediff(day, first_day) / {DAYS_PER_YEAR}D AS years"
    return (
        salted_join(dated_visits, baseline_dates, ["PTID"])
        .selectExpr("*", years_expr)
        .drop("day", "first_day")
    )


def compute_score_trends(
    visits: DataFrame, outcome: str = COGNITIVE_SCORE.outcome
) -> DataFrame:
    """Compute each subject's first score, last score and yearly change, using the latest entry per exam date."""
    return (
        visits.selectExpr(
            "*",
            f"{text.parse_iso_date('exam_date')} AS day",
            f"{identifier(outcome)} AS _score",
        )
        .dropna(subset=["PTID", "day", "_score"])
        .groupBy("PTID", "day")
        .agg(*exprs("max_by(_score, struct(entered_at, row_id)) AS score"))
        .groupBy("PTID")
        .agg(
            *exprs(
                "count(*) AS n_visits",
                "min(day) AS first_date",
                "max(day) AS last_date",
                "min_by(score, day) AS first_score",
                "max_by(score, day) AS last_score",
                f"regr_slope(score, unix_date(day)) * {DAYS_PER_YEAR}D AS yearly_change",
            )
        )
    )


def mean_score_by_genotype(
    visits: DataFrame, dosages: DataFrame, outcome: str = COGNITIVE_SCORE.outcome
) -> DataFrame:
    """Compute the mean score by SNP, dosage and visit code. ``dosages`` has columns (PTID, SNP, dosage)."""
    score_column = identifier(outcome)
    return (
        join_phenotypes_genotypes(visits.where(f"{score_column} IS NOT NULL"), dosages)
        .groupBy("SNP", "dosage", "visit_code")
        .agg(
            *exprs(
                "count(*) AS n_visits",
                "count(DISTINCT PTID) AS n_subjects",
                f"avg({score_column}) AS mean_score",
                f"stddev_samp({score_column}) AS sd_score",
            )
        )
    )


def derive_case_status(
    visits: DataFrame, diagnosis: str, covariates: Sequence[str]
) -> DataFrame:
    """Return each subject's minimum covariate values and ``is_case``, true if any visit matches ``diagnosis``.

    Subjects with no recorded diagnosis, or no value for one of the covariates, are dropped.
    """
    return (
        visits.groupBy("PTID")
        .agg(
            bool_or(trim("diagnosis").rlike(rf"(?i)^\Q{diagnosis}\E\z")).alias(
                "is_case"
            ),
            *exprs(
                *(
                    f"min({identifier(name)}) AS {identifier(name)}"
                    for name in covariates
                )
            ),
        )
        .dropna()
    )
