"""Meta-analysis of external study results and polygenic scoring with the pooled effects."""

from pyspark.sql import DataFrame

from locusloom.functions.sql import exprs
from locusloom.operators.cohort import cast_numeric
from locusloom.runtime import checkpoint, salted_join, with_group_aggregates


def meta_analysis(hits: DataFrame) -> DataFrame:
    """Compute inverse-variance weighted pooled effects per trait and SNP, with Cochran's Q for heterogeneity.

    Each study contributes only its estimate with the smallest standard error. Weights and effects are computed
    relative to the most precise study, which keeps the sums numerically stable for very small standard errors.
    """
    studies = checkpoint(
        cast_numeric(hits, ["beta", "se"])
        .dropna(subset=["snp", "study", "trait", "beta"])
        .where("se > 0")
        .groupBy("trait", "snp", "study")
        .agg(*exprs("min(struct(se, beta)) AS own"))
    )
    mean_offset = "sum(weight * gap) / sum(weight)"
    weighted_sum_squares = (
        f"greatest(0D, sum(weight * gap * gap) - sum(weight * gap) * {mean_offset})"
    )
    return (
        with_group_aggregates(studies, ["trait", "snp"], "min(own) AS anchor")
        .selectExpr(
            "trait",
            "snp",
            "anchor.*",
            "pow(anchor.se / own.se, 2) AS weight",
            "own.beta - anchor.beta AS gap",
        )
        .groupBy("trait", "snp")
        .agg(
            *exprs(
                "count(*) AS n_studies",
                f"min(beta) + {mean_offset} AS pooled_beta",
                "min(se) / sqrt(sum(weight)) AS pooled_se",
                f"(min(beta) + {mean_offset}) / min(se) * sqrt(sum(weight)) AS z_value",
                f"{weighted_sum_squares} / min(se) / min(se) AS heterogeneity_q",
            )
        )
    )


def polygenic_scores(dosages: DataFrame, pooled_effects: DataFrame) -> DataFrame:
    """Sum dosages weighted by pooled effect per subject and trait, imputing missing dosages with the SNP mean."""
    mean_dosages = (
        dosages.groupBy("SNP").agg(*exprs("avg(dosage) AS mean_dosage")).dropna()
    )
    weights = pooled_effects.selectExpr("snp AS SNP", "trait", "pooled_beta").join(
        mean_dosages, "SNP"
    )
    return (
        salted_join(dosages, weights, ["SNP"], spread_by="PTID")
        .groupBy("PTID", "trait")
        .agg(
            *exprs(
                "count(*) AS n_snps",
                "count_if(dosage IS NULL) AS n_filled",
                "sum(pooled_beta * coalesce(dosage, mean_dosage)) AS score",
            )
        )
    )
