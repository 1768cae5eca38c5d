"""Streaming aggregations over laboratory genotype calls and clinic visits.

Batch N reads only stored versions below N and writes version N. Writes are therefore idempotent:
a batch replayed after a restart recomputes the same version without double counting.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from locusloom.functions.sql import exprs, identifier, utc_date
from locusloom.operators.cohort import COGNITIVE_SCORE, Trait
from locusloom.runtime import broadcast_if_small
from locusloom.sources.tables import VersionedTable

# SQL templates for a call's contribution to each stored count; the placeholder is the dosage column.
_COUNT_EXPRS = {
    "n_subjects": "int({} IS NOT NULL)",
    "n_0": "int({} <=> 0)",
    "n_1": "int({} <=> 1)",
    "n_2": "int({} <=> 2)",
    "dosage_sum": "coalesce({}, 0)",
}
_CALL_COLUMNS = ("ptid", "snp", "called_at", "call_id", "dosage")
_CHANGES_SCHEMA = "ptid string, snp string, called_at timestamp, call_id bigint, dosage int, replaced int"


def _panel_counts_table(spark: SparkSession, path: str) -> VersionedTable:
    count_fields = ", ".join(f"{name} bigint" for name in _COUNT_EXPRS)
    return VersionedTable(
        spark, f"{path}/counts", f"snp string, {count_fields}, last_called_at timestamp"
    )


def _get_call_updates(stored_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return incoming calls that become the latest per subject and SNP, with the previous dosage as ``replaced``."""
    matched_df = stored_df.join(
        broadcast_if_small(batch_df.select("ptid").distinct()), "ptid", "left_semi"
    )
    latest_expr = "max(struct(called_at, call_id, dosage))"
    return (
        matched_df.selectExpr(*_CALL_COLUMNS, "true AS is_stored")
        .union(batch_df.selectExpr(*_CALL_COLUMNS, "false"))
        .groupBy("ptid", "snp")
        .agg(
            *exprs(
                f"{latest_expr} AS latest",
                f"{latest_expr} FILTER (WHERE is_stored) AS earlier",
            )
        )
        .where("latest IS DISTINCT FROM earlier")
        .selectExpr("ptid", "snp", "latest.*", "earlier.dosage AS replaced")
    )


def track_panel_frequencies(calls: DataFrame, path: str) -> DataStreamWriter:
    """Maintain genotype counts per SNP from each subject's latest call, regardless of arrival order.

    Each batch appends its new latest calls and applies the resulting deltas to the stored counts.
    The stored calls are scanned for the batch's subjects, but never rewritten.
    """

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        calls_table = VersionedTable(
            batch_df.sparkSession, f"{path}/calls", _CHANGES_SCHEMA
        )
        changes_df = calls_table.write(
            _get_call_updates(calls_table.read_all(before=batch_id), batch_df), batch_id
        )
        counts_table = _panel_counts_table(batch_df.sparkSession, path)
        deltas = (
            f"{template.format('dosage')} - {template.format('replaced')}"
            for template in _COUNT_EXPRS.values()
        )
        counts_table.write(
            counts_table.read(before=batch_id)
            .union(changes_df.selectExpr("snp", *deltas, "called_at"))
            .groupBy("snp")
            .agg(
                *exprs(
                    *(f"sum({name}) AS {name}" for name in _COUNT_EXPRS),
                    "max(last_called_at) AS last_called_at",
                )
            ),
            batch_id,
        )

    typed_df = calls.selectExpr(
        "string(ptid)", "string(snp)", "called_at", "bigint(call_id)", "int(dosage)"
    )
    return (
        typed_df.toDF(*_CALL_COLUMNS)
        .dropna(subset=["ptid", "dosage"])
        .writeStream.foreachBatch(update_counts)
    )


def read_panel_frequencies(spark: SparkSession, path: str) -> DataFrame:
    """Return the latest genotype counts and allele frequency for each SNP."""
    frequency_expr = "dosage_sum / (2 * n_subjects) AS frequency"
    counts_df = _panel_counts_table(spark, path).read()
    return counts_df.selectExpr(
        "snp", "n_subjects", "n_0", "n_1", "n_2", frequency_expr, "last_called_at"
    )


def _weekly_visits_table(spark: SparkSession, path: str) -> VersionedTable:
    schema = "site string, week_start date, n_visits bigint, n_complete bigint, mean_score double"
    return VersionedTable(spark, path, schema)


def track_weekly_visits(
    visits: DataFrame, path: str, trait: Trait = COGNITIVE_SCORE
) -> DataStreamWriter:
    """Count total and complete visits per ``site`` and week of ``entered_at``. Weeks start on Monday, UTC."""

    def upsert_totals(batch_df: DataFrame, batch_id: int) -> None:
        weekly_table = _weekly_visits_table(batch_df.sparkSession, path)
        # Weekly counts increase monotonically, so the row with the highest count is the latest.
        latest_exprs = exprs("max(struct(n_visits, n_complete, mean_score)) AS latest")
        merged_df = (
            weekly_table.read(before=batch_id)
            .union(batch_df)
            .groupBy("site", "week_start")
            .agg(*latest_exprs)
        )
        weekly_table.write(merged_df.select("site", "week_start", "latest.*"), batch_id)

    score_expr = f"if(PTID IS NOT NULL AND {trait.is_complete}, {identifier(trait.outcome)}, NULL)"
    totals_df = visits.groupBy(
        *exprs("site", f"trunc({utc_date('entered_at')}, 'week') AS week_start")
    ).agg(
        *exprs(
            "count(*) AS n_visits",
            f"count({score_expr}) AS n_complete",
            f"avg({score_expr}) AS mean_score",
        )
    )
    return totals_df.writeStream.outputMode("update").foreachBatch(upsert_totals)


def read_weekly_visits(spark: SparkSession, path: str) -> DataFrame:
    """Return the latest visit totals for each site and week."""
    return _weekly_visits_table(spark, path).read()
