"""Queries over the gene annotation, the SNP bank, and the mapping between them."""

from pyspark.sql import DataFrame, SparkSession

from locusloom.functions.sql import literal
from locusloom.operators import features, gene_mapping, snps, validation
from locusloom.plans import annotate, annotation_db, quarantine
from locusloom.queries.study import Study
from locusloom.runtime import checkpoint, materialize_with_metrics, scratch_path, stage
from locusloom.sources.tables import write_table


def gene_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return all features, normalized to a class, a resolved ID and a locus ID."""
    return write_table(
        Study(spark, data_dir).gene_table, scratch_path(spark, "gene_table")
    )


def snp_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one row per SNP bank record and ID, with its genomic interval."""
    return write_table(
        snps.snp_table(Study(spark, data_dir).bank), scratch_path(spark, "snp_table")
    )


def map_snps_to_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the annotation database, then write and return the mapping of SNPs to containing or nearby genes."""
    study = Study(spark, data_dir)
    output_dir = scratch_path(spark, "annotation")
    return annotation_db.map_snps_to_genes(
        spark,
        f"{output_dir}/gene_table",
        f"{output_dir}/snp_table",
        f"{output_dir}/map",
        build=True,
        gff_path=study.path("gff_lines"),
        snp_bank_path=study.path("snp_bank"),
        gene_bank_path=f"{output_dir}/gene_bank",
    )


def annotate_csv_with_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SNP-gene map, then annotate the hit list with nearby genes and write it as a single CSV file."""
    study = Study(spark, data_dir)
    output_dir = scratch_path(spark, "hit_genes")
    snp_gene_map = write_table(
        gene_mapping.map_snps_to_genes(study.snp_table, study.gene_table),
        f"{output_dir}/map",
    )
    return annotate.annotate_list(
        study.table("hit_list"), snp_gene_map, "snp", "ID", f"{output_dir}/annotated"
    )


def snp_gene_map_refresh(
    spark: SparkSession, data_dir: str, since: str = "2025-01-01 00:00:00Z"
) -> DataFrame:
    """Write the SNP-gene map for releases before ``since``, refresh it incrementally, and return changed entries."""
    study = Study(spark, data_dir)
    path = scratch_path(spark, "map")
    genes = checkpoint(study.gene_table.where("type = 'gene'"))
    is_new = f"released_at >= timestamp({literal(since)})"
    prior_positions = materialize_with_metrics(
        snps.current_places(study.snp_table.where(f"NOT {is_new}")), keep=stage
    )
    entries = gene_mapping.build_snp_gene_entries(
        prior_positions.frame, genes, n_tasks=prior_positions.n_tasks
    )
    annotation_db.entry_table(spark, path).write(entries)
    return annotation_db.refresh_snp_gene_map(
        snps.current_places(study.snp_table.where(is_new)), genes, path
    )


def gff_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed or duplicate GFF3 lines and broken parent references, and return each violation."""
    gff_path = Study(spark, data_dir).path("gff_lines")
    return quarantine.quarantine_gff(
        spark, gff_path, scratch_path(spark, "gff_quarantine")
    ).drop("line_text")


def contig_name_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all contig names in use, flagging those whose variants can never match a gene."""
    study = Study(spark, data_dir)
    return validation.audit_contigs(study.bank, study.records, study.gene_table)


def variant_class_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct alleles in the SNP bank by contig and variant class."""
    return snps.count_allele_kinds(Study(spark, data_dir).bank)


def snp_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs that map to multiple positions in the SNP bank."""
    return snps.find_id_conflicts(Study(spark, data_dir).snp_table)


def snp_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group IDs that refer to the same variant, with one canonical ID per group."""
    return snps.alias_groups(Study(spark, data_dir).bank)


def approx_distinct_snps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly and cumulative distinct ID counts per contig."""
    return snps.approx_ids_by_year(Study(spark, data_dir).snp_table)


def genome_bin_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count SNPs and flanked gene loci per megabase."""
    study = Study(spark, data_dir)
    return gene_mapping.bin_density(study.snp_table, study.gene_table)


def nearest_gene(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest gene to each SNP, with no distance limit."""
    study = Study(spark, data_dir)
    return gene_mapping.nearest_gene(study.snp_table, study.gene_table)


def gene_snp_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the SNPs within, upstream of and downstream of each gene."""
    study = Study(spark, data_dir)
    return gene_mapping.gene_snp_counts(study.snp_table, study.gene_table)


def snp_feature_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each SNP as UTR, exonic, genic, regulatory, near a gene or intergenic."""
    study = Study(spark, data_dir)
    return gene_mapping.feature_context(study.snp_table, study.gene_table)


def structural_variant_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find genes overlapped by structural variants, which a containment join misses."""
    study = Study(spark, data_dir)
    return gene_mapping.structural_variant_genes(study.snp_table, study.gene_table)


def flank_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mapped SNPs, genes and pairs at each flank size, to help tune that parameter."""
    study = Study(spark, data_dir)
    return gene_mapping.flank_sweep(study.snp_table, study.gene_table)


def gene_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping flanked genes into disjoint regions."""
    return features.merge_gene_regions(Study(spark, data_dir).gene_table)


def gene_exon_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transcripts, exons and exonic bases per gene."""
    return features.compute_gene_exon_lengths(Study(spark, data_dir).features)


def feature_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each transcript, exon or other feature to its ancestor genes, at any depth."""
    return features.map_features_to_genes(Study(spark, data_dir).features)
