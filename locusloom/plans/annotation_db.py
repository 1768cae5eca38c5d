"""Jobs that build and incrementally update the annotation database and the SNP-to-gene map."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from locusloom.functions.sql import exprs
from locusloom.operators import features, gene_mapping, snps
from locusloom.operators.intervals import DEFAULT_FLANK
from locusloom.runtime import checkpoint, materialize_with_metrics, stage
from locusloom.sources.gff import read_gff
from locusloom.sources.snp_bank import read_snp_bank
from locusloom.sources.tables import VersionedTable, read_table, write_table


class AnnotationDatabase(NamedTuple):
    """The stored gene bank, gene table and SNP table."""

    gene_bank: DataFrame
    gene_table: DataFrame
    snp_table: DataFrame

    def report(self) -> DataFrame:
        """Return the row count, distinct ID count and coordinate range per table and contig."""
        return (
            self.gene_bank.selectExpr(
                "'gene_bank' AS table_name", "seqId AS contig", "ID", "start", "`end`"
            )
            .union(
                self.gene_table.selectExpr(
                    "'gene_table'", "seqId", "ID", "start", "`end`"
                )
            )
            .union(self.snp_table.selectExpr("'snp_table'", "CH", "ID", "POS", "TAIL"))
            .groupBy("table_name", "contig")
            .agg(
                *exprs("count(*) AS n_rows", "count(DISTINCT ID) AS n_ids"),
                *exprs("min(start) AS first_start", "max(`end`) AS last_end"),
            )
        )


def store_gene_bank(
    spark: SparkSession,
    gff_path: str,
    save_path: str,
    format: str = "parquet",
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Load GFF3 files into a table with one column per attribute key found in them or listed in ``attributes``."""
    return write_table(read_gff(spark, gff_path, attributes), save_path, format)


def build_annotation_db(
    spark: SparkSession,
    gff_path: str,
    snp_bank_path: str,
    gene_bank_path: str,
    gene_table_path: str,
    snp_table_path: str,
    format: str = "parquet",
    snp_partitions: int | None = None,
) -> AnnotationDatabase:
    """Rebuild and overwrite the gene bank, gene table and SNP table from GFF3 files and the SNP bank.

    ``snp_partitions`` repartitions the SNP table evenly into that many files, at the cost of a shuffle.
    """
    gene_bank = store_gene_bank(spark, gff_path, gene_bank_path, format)
    return AnnotationDatabase(
        gene_bank,
        write_table(features.gene_table(gene_bank), gene_table_path, format),
        write_table(
            snps.snp_table(read_snp_bank(spark, snp_bank_path)),
            snp_table_path,
            format,
            snp_partitions,
        ),
    )


def map_snps_to_genes(
    spark: SparkSession,
    gene_table_path: str,
    snp_table_path: str,
    save_path: str,
    flank: int = DEFAULT_FLANK,
    build: bool = False,
    gff_path: str | None = None,
    snp_bank_path: str | None = None,
    gene_bank_path: str | None = None,
    format: str = "parquet",
    snp_partitions: int | None = None,
) -> DataFrame:
    """Map every SNP to each gene that it overlaps or is within ``flank`` bases of, and write the map.

    The job reads the stored gene and SNP tables. If ``build`` is set, it first builds them from
    ``gff_path`` and ``snp_bank_path``.
    """
    if not build:
        gene_table, snp_table = (
            read_table(spark, path, format)
            for path in (gene_table_path, snp_table_path)
        )
    elif gff_path and snp_bank_path and gene_bank_path:
        _, gene_table, snp_table = build_annotation_db(
            spark,
            gff_path,
            snp_bank_path,
            gene_bank_path,
            gene_table_path,
            snp_table_path,
            format,
            snp_partitions,
        )
    else:
        raise ValueError(
            "Building the database needs gff_path, snp_bank_path and gene_bank_path."
        )
    return write_table(
        gene_mapping.map_snps_to_genes(snp_table, gene_table, flank), save_path, format
    )


def position_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the versioned table of each SNP ID's current position."""
    return VersionedTable(
        spark,
        path,
        "ID string, CH string, POS bigint, TAIL bigint, released_at timestamp",
    )


def entry_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the versioned SNP-to-gene map, with the compact schema of ``gene_mapping.build_snp_gene_entries``."""
    return VersionedTable(spark, path, "ID string, GID string, diameter bigint")


def upsert_snp_positions(records: DataFrame, table_path: str) -> DataFrame:
    """Upsert a batch of SNP bank records into the table of current positions, and return that table.

    The latest release of each ID is kept, so the upsert is idempotent and batches may arrive out of order.
    """
    table = position_table(records.sparkSession, table_path)
    updates = snps.snp_table(records, "released_at")
    return table.write(
        snps.merge_positions(table.read(), updates)
        if table.versions()
        else snps.current_places(updates)
    )


def refresh_snp_gene_map(
    positions: DataFrame,
    gene_table: DataFrame,
    map_path: str,
    flank: int = DEFAULT_FLANK,
) -> DataFrame:
    """Remap only the SNPs in ``positions``, merge the changes into the stored map, and return the changes."""
    table = entry_table(positions.sparkSession, map_path)
    stored = table.read()
    positions = materialize_with_metrics(positions, keep=stage)
    changes = checkpoint(
        gene_mapping.diff_entries(
            snps.filter_by_ids(stored, positions.frame.select("ID")),
            gene_mapping.build_snp_gene_entries(
                positions.frame, gene_table, flank, positions.n_tasks
            ),
        )
    )
    table.write(gene_mapping.apply_entry_changes(stored, changes))
    return changes
