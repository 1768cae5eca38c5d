"""Streaming versions of variant ingestion, gene mapping and SNP lookup."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from locusloom.operators import gene_mapping, snps
from locusloom.operators.intervals import DEFAULT_FLANK
from locusloom.operators.lookup import lookup_join
from locusloom.runtime import checkpoint
from locusloom.sources import vcf
from locusloom.sources.snp_bank import parse_bank_records
from locusloom.sources.tables import VersionedTable

_MAP_SCHEMA = (
    "CH string, ID string, POS bigint, Finish bigint, start bigint, `end` bigint, GID string, Name string, "
    "source string, type string, strand string, Parent string, diameter bigint"
)


def _append_to_file_sink(df: DataFrame, path: str) -> DataStreamWriter:
    """Return a Parquet stream writer. The file sink logs each batch's files, so readers see every row exactly once."""
    return df.writeStream.format("parquet").option("path", path)


def ingest_variants(
    lines: DataFrame, info_fields: Sequence[vcf.Field], table_path: str
) -> DataStreamWriter:
    """Append incoming VCF lines to a variant table. ``info_fields`` sets its schema; see ``vcf.declared_fields``."""
    return _append_to_file_sink(
        snps.explode_variant_ids(
            vcf.parse_variants(vcf.parse_records(lines), info_fields)
        ),
        table_path,
    )


def map_snps_to_genes(
    bank: DataFrame, gene_table: DataFrame, map_path: str, flank: int = DEFAULT_FLANK
) -> DataStreamWriter:
    """Map incoming SNP bank records to genes and append the pairs to the table read by ``read_gene_map``.

    Deduplication keeps every SNP row in state with no watermark, since a record may be resent years later. New rows
    are mapped in ``foreachBatch``, where skewed bins can be split, and written with the batch ID as the version.
    """
    genes_df = checkpoint(gene_table.where("type = 'gene'"))

    def write_pairs(batch_df: DataFrame, batch_id: int) -> None:
        pairs_df = gene_mapping.map_snps_to_genes(checkpoint(batch_df), genes_df, flank)
        VersionedTable(batch_df.sparkSession, map_path, _MAP_SCHEMA).write(
            pairs_df, batch_id
        )

    return (
        snps.snp_table(parse_bank_records(bank))
        .distinct()
        .writeStream.foreachBatch(write_pairs)
    )


def read_gene_map(spark: SparkSession, map_path: str) -> DataFrame:
    """Return the SNP-gene pairs from all batches completed by ``map_snps_to_genes``."""
    return VersionedTable(spark, map_path, _MAP_SCHEMA).read_all()


def annotate_hits(
    hits: DataFrame, positions: DataFrame, output: VersionedTable, key: str = "snp"
) -> DataStreamWriter:
    """Enrich each incoming row with its SNP's current (CH, POS, TAIL). Read the result with ``output.read_all()``.

    The lookup runs in ``foreachBatch``, so a large positions table is only scanned, never shuffled. Each
    result is written with the batch ID as the version, so a replay overwrites it.
    """

    def annotate_batch(batch_df: DataFrame, batch_id: int) -> None:
        output.write(
            lookup_join(
                batch_df, positions.select("ID", "CH", "POS", "TAIL"), key, "ID"
            ).drop("ID"),
            batch_id,
        )

    return hits.writeStream.foreachBatch(annotate_batch)
