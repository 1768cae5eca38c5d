"""Check that each streaming job matches the batch result after a restart that replays its last micro-batch."""

import pyarrow.parquet as pq
import pytest

from locusloom.operators import gene_mapping, genotypes, snps
from locusloom.queries.definitions import build_query_sql
from locusloom.queries.study import SCHEMAS, Study, typed_visits
from locusloom.sources import vcf
from locusloom.sources.tables import VersionedTable
from locusloom.streaming import monitoring, variants
from locusloom.streaming.arrivals import run_available_now, read_parquet_stream
from tests.helpers import assert_same_table, collect_sorted, run_sql


@pytest.fixture
def study(spark, odd_study) -> Study:
    return Study(spark, odd_study)


@pytest.fixture
def run_interrupted(study, tmp_path):
    """Stream a randomly ordered table through a job in three micro-batches, simulating a crash after the second."""

    def run(table_name: str, job) -> None:
        table = pq.read_table(study.path(table_name))
        input_dir = tmp_path / "inbox"
        checkpoint_dir = tmp_path / "progress"
        input_dir.mkdir()

        def process_batches(*batch_ids: int) -> None:
            for batch_id in batch_ids:
                pq.write_table(
                    table.take(list(range(batch_id, len(table), 3))),
                    input_dir / f"{batch_id}.parquet",
                )
            run_available_now(
                job(
                    read_parquet_stream(
                        study.spark,
                        str(input_dir),
                        SCHEMAS[table_name],
                        files_per_batch=1,
                    )
                ),
                str(checkpoint_dir),
            )

        process_batches(0, 1)
        # Simulate a crash after the second micro-batch is written but before it is committed to the checkpoint.
        for commit_file in "1", ".1.crc":
            (checkpoint_dir / "commits" / commit_file).unlink()
        process_batches(2)

    return run


def test_variant_ingest(spark, study, run_interrupted, tmp_path):
    fields = vcf.declared_fields(study.vcf_lines)
    output_dir = str(tmp_path / "variants")
    run_interrupted(
        "vcf_lines", lambda lines: variants.ingest_variants(lines, fields, output_dir)
    )
    expected = snps.explode_variant_ids(vcf.parse_variants(study.records, fields))
    assert collect_sorted(spark.read.parquet(output_dir)) == collect_sorted(expected)


def test_gene_mapping_with_salted_bins(
    spark, study, run_interrupted, tmp_path, as_if_large
):
    output_dir = str(tmp_path / "map")
    run_interrupted(
        "snp_bank",
        lambda snp_bank: variants.map_snps_to_genes(
            snp_bank, study.gene_table, output_dir
        ),
    )
    expected = gene_mapping.map_snps_to_genes(study.snp_table, study.gene_table)
    assert collect_sorted(variants.read_gene_map(spark, output_dir)) == collect_sorted(
        expected
    )


def test_hit_annotation(spark, study, run_interrupted, tmp_path):
    positions = snps.current_places(study.snp_table)
    hits = study.table("hit_list")
    expected = hits.join(positions, hits.snp == positions.ID, "left").drop(
        "ID", "released_at"
    )
    output = VersionedTable(spark, str(tmp_path / "annotated"), expected.schema.toDDL())
    run_interrupted(
        "hit_list",
        lambda hit_stream: variants.annotate_hits(hit_stream, positions, output),
    )
    assert collect_sorted(output.read_all()) == collect_sorted(expected)


def test_panel_frequencies(spark, study, run_interrupted, tmp_path):
    output_dir = str(tmp_path / "panel")
    run_interrupted(
        "panel_calls",
        lambda calls: monitoring.track_panel_frequencies(calls, output_dir),
    )
    current_calls = genotypes.current_calls(study.table("panel_calls"))
    expected = genotypes.snp_quality(
        current_calls.selectExpr("snp AS SNP", "dosage AS hard_call")
    ).join(current_calls.groupBy("snp").agg({"called_at": "max"}), "SNP")
    columns = "SNP", "n_subjects", "n_0", "n_1", "n_2", "frequency", "max(called_at)"
    assert collect_sorted(
        monitoring.read_panel_frequencies(spark, output_dir)
    ) == collect_sorted(expected, *columns)


def test_weekly_visits(spark, study, run_interrupted, tmp_path):
    output_dir = str(tmp_path / "weeks")
    run_interrupted(
        "pheno_visits",
        lambda visits: monitoring.track_weekly_visits(typed_visits(visits), output_dir),
    )
    expected = run_sql(build_query_sql("weekly_visits"), study.folder)
    assert_same_table(
        monitoring.read_weekly_visits(spark, output_dir).toArrow(), expected
    )
