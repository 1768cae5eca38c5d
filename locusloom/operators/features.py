"""Build the normalised gene table from annotation features and traverse their parent-child hierarchy."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode_outer, expr

from locusloom.functions.sql import exprs, literal, evaluate_once
from locusloom.operators import intervals
from locusloom.operators.graphs import shortest_path_lengths
from locusloom.runtime import checkpoint, materialize_with_metrics, salted_join

GENE_TABLE_COLUMNS = (
    "LID",
    "ID",
    "Name",
    "source",
    "type",
    "seqId",
    "start",
    "end",
    "strand",
    "Parent",
)

# Feature class for each GFF type whose features have no ID of their own.
FEATURE_CLASS_BY_TYPE = {
    "exon": "exon",
    "biological_region": "region",
    "three_prime_UTR": "UTR",
    "five_prime_UTR": "UTR",
}

_IS_GENE_ID = "startswith(ID, 'gene:')"


def drop_assembly_rows(features: DataFrame, assembly: str = "GRCh38") -> DataFrame:
    """Drop the rows that describe whole contigs of the assembly, and rows without a source."""
    return features.where(f"source != {literal(assembly)}")


def explode_parents(features: DataFrame) -> DataFrame:
    """Explode to one row per feature and parent. Features without parents are kept with a null ``Parent``."""
    return features.withColumn("Parent", explode_outer("Parent"))


def classify_features(features: DataFrame) -> DataFrame:
    """Map ``type`` through ``FEATURE_CLASS_BY_TYPE``, falling back to the raw ID's prefix, such as ``gene``."""
    when_clauses = " ".join(
        f"WHEN '{gff_type}' THEN '{name}'"
        for gff_type, name in FEATURE_CLASS_BY_TYPE.items()
    )
    classified = features.selectExpr(
        "*",
        evaluate_once(
            f"CASE type {when_clauses} ELSE substring_index(ID, ':', 1) END", "_class"
        ),
    )
    return classified.withColumn("type", col("_class")).drop("_class")


def resolve_feature_ids(features: DataFrame) -> DataFrame:
    """Strip the prefix from ``ID``. Features without a prefixed ID fall back to the parent ID, then ``Name``."""
    return features.withColumn(
        "ID", expr("coalesce(get(split(ID, ':'), 1), get(split(Parent, ':'), 1), Name)")
    )


def add_locus_id(features: DataFrame) -> DataFrame:
    """Add the locus ID ``LID``, built from ``seqId``, ``start`` and ``end``. It is null if any of them is null."""
    return features.selectExpr("*", "seqId || '_' || start || '_' || `end` AS LID")


def gene_table(features: DataFrame, assembly: str = "GRCh38") -> DataFrame:
    """Normalise features of all classes to ``GENE_TABLE_COLUMNS``, with one row per feature and parent."""
    return (
        drop_assembly_rows(features, assembly)
        .transform(classify_features)
        .transform(explode_parents)
        .transform(resolve_feature_ids)
        .transform(add_locus_id)
        .select(*GENE_TABLE_COLUMNS)
    )


def select_genes(table: DataFrame) -> DataFrame:
    """Filter a gene table to genes, keeping duplicates, and rename ``seqId`` to ``CH`` and ``ID`` to ``GID``."""
    return table.where("type = 'gene'").withColumnsRenamed({"seqId": "CH", "ID": "GID"})


def get_gene_loci(table: DataFrame, *attributes: str) -> DataFrame:
    """Return the distinct (attributes..., CH, start, end) rows for the genes in a gene table."""
    return select_genes(table).select(*attributes, "CH", "start", "end").distinct()


def merge_gene_regions(
    table: DataFrame, flank: int = intervals.DEFAULT_FLANK
) -> DataFrame:
    """Pad gene intervals by ``flank`` and merge them into disjoint regions for SNP mapping."""
    padded_intervals = (
        get_gene_loci(table, "GID")
        .where("CH IS NOT NULL AND start < `end`")
        .selectExpr(
            "CH", f"greatest(0, start - {flank}) AS start", f"`end` + {flank} AS `end`"
        )
    )
    return intervals.merge_intervals(padded_intervals).withColumnRenamed(
        "n_loci", "n_genes"
    )


def compute_gene_exon_lengths(features: DataFrame) -> DataFrame:
    """Count transcripts, distinct exons and exonic bases per raw gene ID."""
    parent_links = checkpoint(
        explode_parents(
            features.select("ID", "Parent", "type", "seqId", "start", "end")
        )
    )
    transcripts = materialize_with_metrics(
        parent_links.where("ID IS NOT NULL AND startswith(Parent, 'gene:')")
        .selectExpr("Parent AS gene_id", "ID AS transcript")
        .distinct()
    )
    exon_lines = parent_links.where(
        "type = 'exon' AND seqId IS NOT NULL AND start < `end`"
    ).selectExpr("Parent AS transcript", "seqId AS CH", "start", "`end`")
    exons = (
        salted_join(exon_lines, transcripts, ["transcript"])
        .drop("transcript")
        .distinct()
    )
    transcript_counts = transcripts.frame.groupBy("gene_id").agg(
        *exprs("count(*) AS n_transcripts")
    )
    return (
        parent_links.where(_IS_GENE_ID)
        .selectExpr("ID AS gene_id")
        .distinct()
        .join(transcript_counts, "gene_id", "left")
        .join(
            intervals.count_covered_bases(exons, "gene_id").toDF(
                "gene_id", "n_exons", "exonic_bases"
            ),
            "gene_id",
            "left",
        )
        .fillna(0)
    )


def map_features_to_genes(features: DataFrame) -> DataFrame:
    """Map each feature line to the genes reachable through parent links, with the shortest path length as ``depth``.

    The traversal runs on distinct IDs, which are far fewer than lines. Lines with no reachable gene get nulls.
    """
    lines = checkpoint(features.select("file_name", "line_no", "ID", "Parent"))
    genes = lines.where(_IS_GENE_ID).selectExpr("ID AS node").distinct()
    edges = (
        lines.where("ID IS NOT NULL")
        .selectExpr("ID AS node", "explode(Parent) AS parent")
        .distinct()
    )
    start_nodes = lines.selectExpr(
        "file_name", "line_no", "explode_outer(Parent) AS node", "1 AS step"
    ).union(
        lines.where(_IS_GENE_ID).selectExpr(
            "file_name", "line_no", "ID AS node", "0 AS step"
        )
    )
    return (
        salted_join(start_nodes, shortest_path_lengths(genes, edges), ["node"], "left")
        .repartition("file_name", "line_no")
        .groupBy("file_name", "line_no", "target")
        .agg(*exprs("min(step + depth) AS depth"))
        .selectExpr(
            "*", "count(target) OVER (PARTITION BY file_name, line_no) AS n_genes"
        )
        .where("target IS NOT NULL OR n_genes = 0")
        .selectExpr("file_name", "line_no", "target AS gene_id", "depth")
    )
