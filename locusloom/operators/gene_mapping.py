"""SNP-to-gene mapping operators over a SNP table and a gene table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from locusloom.functions.sql import exprs, floor_div, evaluate_once
from locusloom.operators.features import get_gene_loci, select_genes
from locusloom.operators.intervals import (
    BIN_SIZE,
    DEFAULT_FLANK,
    DISTANCE_SQL,
    bin_intervals,
    containment_join,
    join_collected_items,
    overlap_join,
    with_containing_loci,
)
from locusloom.operators.ordering import with_preceding_max
from locusloom.operators.snps import distinct_snps
from locusloom.runtime import checkpoint, salted_join, stage

_GENE_ATTRIBUTES = ("GID", "Name", "source", "type", "strand", "Parent")
_SNP_COLUMNS = ["ID", "CH", "POS", "Finish"]
_LOCUS_COLUMNS = ["CH", "start", "end"]

# Equivalent of ``DISTANCE_SQL`` for an array element named ``locus``.
_LOCUS_DISTANCE_SQL = "greatest(0, locus.start - POS, Finish - locus.`end`)"

# Genomic contexts of a SNP, from most to least specific.
FEATURE_CONTEXTS = ("UTR", "exon", "gene", "region", "near_gene", "intergenic")


def map_snps_to_genes(
    snp_table: DataFrame,
    gene_table: DataFrame,
    flank: int = DEFAULT_FLANK,
    bin_size: int = BIN_SIZE,
) -> DataFrame:
    """Join each distinct SNP to every gene row whose flanked interval contains it.

    ``diameter`` is the distance the SNP extends beyond the gene, from 0 to ``flank``. Strand is ignored,
    contig names must match exactly, and unmatched SNPs are dropped. ``snp_table`` may be a streaming DataFrame.
    """
    genes = select_genes(gene_table).select(*_LOCUS_COLUMNS, *_GENE_ATTRIBUTES)
    return containment_join(
        distinct_snps(snp_table), genes, flank, bin_size
    ).selectExpr(
        "CH",
        "ID",
        "POS",
        "Finish",
        "start",
        "`end`",
        *_GENE_ATTRIBUTES,
        f"{DISTANCE_SQL} AS diameter",
    )


def build_snp_gene_entries(
    snp_table: DataFrame,
    gene_table: DataFrame,
    flank: int = DEFAULT_FLANK,
    n_tasks: int | None = None,
) -> DataFrame:
    """Return one (ID, GID, diameter) row per SNP ID and non-null gene ID, keeping the minimum diameter.

    When IDs are mostly unique, map-side aggregation only wastes memory; set ``n_tasks`` to repartition first.
    """
    genes = get_gene_loci(gene_table, "GID").where("GID IS NOT NULL")
    pairs = containment_join(
        snp_table.withColumnRenamed("TAIL", "Finish"), genes, flank
    )
    entries = pairs.selectExpr("ID", "GID", f"{DISTANCE_SQL} AS diameter")
    partitioned = entries.repartition(n_tasks, "ID", "GID") if n_tasks else entries
    return partitioned.groupBy("ID", "GID").agg(*exprs("min(diameter) AS diameter"))


def diff_entries(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes between two outputs of ``build_snp_gene_entries``."""
    change_kind_sql = "CASE WHEN old_diameter IS NULL THEN 'insert' WHEN new_diameter IS NULL THEN 'delete' ELSE 'update' END"
    return (
        old.withColumnRenamed("diameter", "old_diameter")
        .join(new.withColumnRenamed("diameter", "new_diameter"), ["ID", "GID"], "full")
        .where("old_diameter IS DISTINCT FROM new_diameter")
        .selectExpr(
            "ID",
            "GID",
            f"{change_kind_sql} AS change_kind",
            "old_diameter",
            "new_diameter",
        )
    )


def apply_entry_changes(entries: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the changes returned by ``diff_entries``. This operation is idempotent."""
    upserts = changes.where("change_kind != 'delete'").selectExpr(
        "ID", "GID", "new_diameter AS diameter"
    )
    return entries.join(changes, ["ID", "GID"], "left_anti").unionByName(upserts)


def _count_snps_by_interval(snp_table: DataFrame) -> DataFrame:
    """Count distinct SNPs per interval as ``n_snps``, so a site with many SNPs is joined only once."""
    return (
        distinct_snps(snp_table)
        .groupBy("CH", "POS", "Finish")
        .agg(*exprs("count(*) AS n_snps"))
    )


def gene_snp_counts(
    snp_table: DataFrame, gene_table: DataFrame, flank: int = DEFAULT_FLANK
) -> DataFrame:
    """Count the SNPs inside, upstream and downstream of every gene, including genes with no SNPs."""
    genes = checkpoint(get_gene_loci(gene_table, "GID", "strand"))
    counts = (
        containment_join(
            _count_snps_by_interval(snp_table),
            genes.select(_LOCUS_COLUMNS).distinct(),
            flank,
        )
        .groupBy(_LOCUS_COLUMNS)
        .agg(
            *exprs(
                "sum(n_snps) FILTER (WHERE POS >= start AND Finish <= `end`) AS n_inside",
                "sum(n_snps) FILTER (WHERE POS < start) AS n_left",
                "sum(n_snps) FILTER (WHERE POS >= start AND Finish > `end`) AS n_right",
            )
        )
    )
    return salted_join(genes, counts, _LOCUS_COLUMNS, "left").selectExpr(
        "GID",
        *_LOCUS_COLUMNS,
        "strand",
        "coalesce(n_inside, 0) AS n_inside",
        "coalesce(if(strand = '-', n_right, n_left), 0) AS n_upstream",
        "coalesce(if(strand = '-', n_left, n_right), 0) AS n_downstream",
    )


def feature_context(
    snp_table: DataFrame, gene_table: DataFrame, flank: int = DEFAULT_FLANK
) -> DataFrame:
    """Label each SNP with its most specific ``FEATURE_CONTEXTS`` value and count the transcripts containing it."""
    features = (
        gene_table.where("type IN ('UTR', 'exon', 'gene', 'region', 'transcript')")
        .selectExpr(
            "seqId AS CH",
            "start",
            "`end`",
            "type",
            "CASE WHEN type = 'transcript' THEN ID END AS transcript",
            f"if(type = 'gene', {flank}, 0) AS flank",
        )
        .distinct()
    )
    contexts_sql = f"array{FEATURE_CONTEXTS}"
    rank_sql = f"int(nullif(array_position({contexts_sql}, if({_LOCUS_DISTANCE_SQL} > 0, 'near_gene', locus.type)), 0))"
    snps_with_loci, is_split = with_containing_loci(
        stage(distinct_snps(snp_table)), features, "flank", BIN_SIZE // 8
    )
    ranked = snps_with_loci.selectExpr(
        *_SNP_COLUMNS,
        f"array_min(transform(loci, locus -> {rank_sql})) AS grade",
        "loci.transcript",
    )
    if is_split:
        with_counts = (
            ranked.selectExpr(
                *_SNP_COLUMNS, "grade", "explode_outer(transcript) AS transcript"
            )
            .groupBy(_SNP_COLUMNS)
            .agg(
                *exprs(
                    "min(grade) AS grade", "count(DISTINCT transcript) AS n_transcripts"
                )
            )
        )
    else:
        with_counts = ranked.selectExpr(
            "*",
            "bigint(size(array_distinct(array_compact(transcript)))) AS n_transcripts",
        )
    return with_counts.selectExpr(
        *_SNP_COLUMNS,
        f"element_at({contexts_sql}, coalesce(grade, -1)) AS context",
        "n_transcripts",
    )


def structural_variant_genes(
    snp_table: DataFrame, gene_table: DataFrame, min_length: int = 50
) -> DataFrame:
    """Return the genes each structural variant overlaps, with the overlap in bases and as a fraction of the gene."""
    structural_variants = checkpoint(
        distinct_snps(snp_table).where(f"Finish - POS >= {min_length}")
    )
    return (
        overlap_join(structural_variants, checkpoint(get_gene_loci(gene_table, "GID")))
        .selectExpr(
            *_SNP_COLUMNS,
            "GID",
            "start",
            "`end`",
            "least(Finish, `end`) - greatest(POS, start) AS overlap_bases",
        )
        .selectExpr("*", "overlap_bases / (`end` - start) AS gene_share")
    )


def nearest_gene(
    snp_table: DataFrame, gene_table: DataFrame, bin_size: int = BIN_SIZE // 4
) -> DataFrame:
    """Find each SNP's nearest gene (minimum diameter) on the same contig, with no distance limit.

    Genes with a null ID are ignored, and ties are broken by the lowest gene ID.

    SNPs are grouped by bin range (first and last bin). Only three kinds of gene can be nearest to a
    SNP in a range: those overlapping the range, the last to end before it, and the first to start
    after it. Each SNP is compared with these candidates only.
    """
    range_keys = ["CH", "lblock", "rblock"]
    snps = stage(
        bin_intervals(distinct_snps(snp_table), "POS", "Finish", bin_size=bin_size)
    )
    bin_ranges = checkpoint(snps.select(range_keys).distinct())
    gene_loci = (
        select_genes(gene_table)
        .dropna(subset=["GID", "CH"])
        .groupBy(_LOCUS_COLUMNS)
        .agg(*exprs("min(GID) AS GID"))
    )
    genes = checkpoint(
        bin_intervals(
            gene_loci,
            "least(start, `end`)",
            "greatest(start, `end`)",
            bin_size=bin_size,
        ).selectExpr(
            "CH",
            "lblock AS first_bin",
            "rblock AS last_bin",
            "struct(start, `end`, GID) AS gene",
        )
    )
    overlapping = overlap_join(
        bin_ranges.selectExpr("*", "lblock AS POS", "rblock + 1 AS Finish"),
        genes.selectExpr("CH", "gene", "first_bin AS start", "last_bin + 1 AS `end`"),
        bin_size=1,
    )
    candidates = stage(
        overlapping.select(*range_keys, "gene").union(
            _nearest_flanking_genes(bin_ranges, genes)
        )
    )
    joined, is_split = join_collected_items(snps, candidates, range_keys, "gene")
    nearest_sql = f"array_min(transform(bundle, locus -> struct({_LOCUS_DISTANCE_SQL} AS diameter, locus.GID AS GID)))"
    nearest = joined.selectExpr(*_SNP_COLUMNS, evaluate_once(nearest_sql, "best"))
    if is_split:
        nearest = nearest.groupBy(_SNP_COLUMNS).agg(*exprs("min(best) AS best"))
    return nearest.select(*_SNP_COLUMNS, "best.GID", "best.diameter")


def _nearest_flanking_genes(bin_ranges: DataFrame, genes: DataFrame) -> DataFrame:
    """Return the nearest non-overlapping gene on each side of every bin range.

    Both are computed as running maxima: of gene ends along the contig (side 1), and of negated gene
    starts along the reversed contig (side -1).
    """
    boundaries = genes.selectExpr(
        "CH",
        "gene",
        "stack(2, 1, last_bin, gene.`end`, -1, -first_bin, -gene.start) AS (side, bin, edge)",
    )
    probes = bin_ranges.selectExpr(
        "*", "stack(2, 1, lblock, -1, -rblock) AS (side, bin)"
    )
    bin_maxima = (
        boundaries.unionByName(probes, allowMissingColumns=True)
        .groupBy("CH", "side", "bin")
        .agg(*exprs("max(edge) AS own_edge"))
    )
    boundary_genes = boundaries.groupBy("CH", "side", "edge").agg(
        *exprs("min_by(gene, gene.GID) AS gene")
    )
    return (
        probes.join(
            with_preceding_max(bin_maxima, ["CH", "side"], "bin", "own_edge", "edge"),
            ["CH", "side", "bin"],
        )
        .join(boundary_genes, ["CH", "side", "edge"])
        .select(*bin_ranges.columns, "gene")
    )


def flank_sweep(
    snp_table: DataFrame,
    gene_table: DataFrame,
    flanks: Sequence[int] = (0, 1_000, 10_000, 100_000, 500_000),
) -> DataFrame:
    """Count SNP-gene pairs, mapped and unmapped SNPs, and matched genes per flank and contig.

    A pair matches whenever the flank is at least its diameter, so one join at the largest flank is sufficient.
    """
    flanks = sorted(set(flanks))
    loci = (
        get_gene_loci(gene_table, "GID")
        .groupBy(_LOCUS_COLUMNS)
        .agg(*exprs("count(*) AS n_genes"))
    )
    pairs = containment_join(
        _count_snps_by_interval(snp_table),
        loci,
        flanks[-1],
        max(BIN_SIZE, flanks[-1] // 4),
        outer=True,
    ).selectExpr("*", f"CASE WHEN n_genes > 0 THEN {DISTANCE_SQL} END AS diameter")

    def build_flank_exprs(template: str) -> list:
        return exprs(
            *(template.format(flank=flank, i=i) for i, flank in enumerate(flanks))
        )

    snp_keys = ["CH", "POS", "Finish", "n_snps"]
    locus_keys = [*_LOCUS_COLUMNS, "n_genes"]
    totals = (
        pairs.selectExpr("*", "n_genes AS weight")
        .groupingSets([snp_keys, locus_keys], *snp_keys, *locus_keys[1:])
        .agg(*build_flank_exprs("sum(if(diameter <= {flank}, weight, 0)) AS genes_{i}"))
        # Each row is now either a SNP interval (null n_genes) or a locus (null n_snps).
        .groupBy("CH")
        .agg(
            *exprs("sum(n_snps) AS n_snps"),
            *build_flank_exprs("sum(n_snps * genes_{i}) AS pairs_{i}"),
            *build_flank_exprs("sum(if(genes_{i} > 0, n_snps, 0)) AS mapped_{i}"),
            *build_flank_exprs("sum(if(genes_{i} > 0, n_genes, 0)) AS hit_{i}"),
        )
    )
    stack_values = ", ".join(
        f"{flank}L, CH, pairs_{i}, mapped_{i}, n_snps - mapped_{i}, hit_{i}"
        for i, flank in enumerate(flanks)
    )
    output_columns = "flank, CH, n_pairs, n_mapped_snps, n_unmapped_snps, n_genes_hit"
    return totals.selectExpr(
        f"stack({len(flanks)}, {stack_values}) AS ({output_columns})"
    )


def bin_density(
    snp_table: DataFrame,
    gene_table: DataFrame,
    flank: int = DEFAULT_FLANK,
    bin_size: int = 1_000_000,
) -> DataFrame:
    """Count the distinct SNPs that start in each genomic bin and the flanked gene loci that overlap it."""
    snps = distinct_snps(snp_table).selectExpr(
        "CH", f"{floor_div('POS', bin_size)} AS bin", "true AS is_snp"
    )
    loci = (
        bin_intervals(get_gene_loci(gene_table), "start", "`end`", flank, bin_size)
        .where("CH IS NOT NULL AND lblock <= rblock")
        .selectExpr("CH", "explode(sequence(lblock, rblock)) AS bin", "false AS is_snp")
    )
    count_exprs = exprs("count_if(is_snp) AS n_snps", "count_if(NOT is_snp) AS n_loci")
    return snps.union(loci).groupBy("CH", "bin").agg(*count_exprs)
