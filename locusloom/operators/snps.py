"""Operators for the SNP table (ID, CH, POS, TAIL) and the SNP bank's IDs and alleles."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode_outer, expr

from locusloom.functions import variants
from locusloom.functions.sql import exprs, utc_date
from locusloom.operators.graphs import connected_components
from locusloom.runtime import (
    checkpoint,
    broadcast_if_small,
    materialize_with_metrics,
    salted_join,
    with_group_aggregates,
)

ALLELE_KINDS = (
    "transition",
    "transversion",
    "insertion",
    "deletion",
    "substitution",
    "other",
)

# The Bloom filter is stored as a table of 64-bit words. Each ID sets three bits of one word.
_SIEVE_WORD = f"pmod(shiftright(xxhash64(ID), 18), {1 << 19})"
_BLOOM_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(xxhash64(ID), {shift}) & 63))"
    for shift in (0, 6, 12)
)


def explode_variant_ids(records: DataFrame) -> DataFrame:
    """Explode the ``names`` array in place into one row per record and ID. Records without an ID are dropped."""
    # A plain explode makes Spark infer a filter that parses the ID field two more times.
    return records.withColumn("names", explode_outer("names")).where(
        "names IS NOT NULL"
    )


def snp_table(records: DataFrame, *keep: str) -> DataFrame:
    """Return one row per record and ID with its 0-based half-open interval. Rows are not deduplicated."""
    return explode_variant_ids(records).selectExpr(
        "names AS ID", "contigName AS CH", "start AS POS", "`end` AS TAIL", *keep
    )


def distinct_snps(table: DataFrame) -> DataFrame:
    """Return the distinct (ID, CH, POS, Finish) rows of a SNP table whose end column is ``TAIL`` or ``END``."""
    end_col = "TAIL" if "TAIL" in table.columns else "`END`"
    return table.selectExpr("ID", "CH", "POS", f"{end_col} AS Finish").distinct()


def filter_by_ids(table: DataFrame, ids: DataFrame) -> DataFrame:
    """Filter a SNP table to the rows whose ID is in the single-column DataFrame ``ids``.

    If there are too many IDs to broadcast, a fixed-size Bloom filter drops most non-matching rows before the shuffle.
    """
    target_ids = materialize_with_metrics(ids.toDF("ID"))
    if not target_ids.can_broadcast:
        ids_by_word = target_ids.frame.groupBy(*exprs(f"{_SIEVE_WORD} AS _word"))
        bloom_filter = materialize_with_metrics(
            ids_by_word.agg(*exprs(f"bit_or({_BLOOM_MASK_SQL}) AS _bits"))
        )
        if bloom_filter.can_broadcast:
            might_contain = expr(
                f"{_SIEVE_WORD} = _word AND (_bits | {_BLOOM_MASK_SQL}) = _bits"
            )
            table = table.join(bloom_filter.as_lookup(), might_contain, "left_semi")
    return table.join(target_ids.as_lookup(), "ID", "left_semi")


def current_places(releases: DataFrame) -> DataFrame:
    """Return the latest row for each ID by ``released_at``, breaking ties by the smallest CH, POS and TAIL."""
    return (
        releases.groupBy("ID")
        .agg(
            *exprs(
                "min(struct(-unix_micros(released_at) AS age, CH, POS, TAIL)) AS best"
            )
        )
        .selectExpr(
            "ID",
            "best.CH",
            "best.POS",
            "best.TAIL",
            "timestamp_micros(-best.age) AS released_at",
        )
    )


def merge_positions(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into a ``current_places`` table. Stored rows with no update pass through unshuffled."""
    updated_ids = broadcast_if_small(updates.select("ID").distinct())
    candidates = stored.join(updated_ids, "ID", "left_semi").unionByName(updates)
    return stored.join(updated_ids, "ID", "left_anti").unionByName(
        current_places(candidates)
    )


def find_id_conflicts(table: DataFrame) -> DataFrame:
    """Find IDs that map to multiple positions and would therefore cause fan-out in lookup joins."""
    return (
        table.groupBy("ID", "CH")
        .agg(*exprs("count(DISTINCT POS) AS n_places", "max(POS) - min(POS) AS spread"))
        .groupBy("ID")
        .agg(
            *exprs(
                "sum(n_places) AS n_places",
                "count(*) AS n_contigs",
                "CASE WHEN count(*) = 1 THEN max(spread) END AS spread",
            )
        )
        .where("n_places > 1")
    )


def alias_groups(records: DataFrame) -> DataFrame:
    """Transitively group IDs that share a record, using each group's shortest ID as its canonical ID."""
    # Linking each ID to its record's minimum ID gives the same connected components as linking every pair.
    edges = (
        records.where("size(names) > 1")
        .selectExpr("array_except(names, array('', '.')) AS ids")
        .selectExpr("array_min(ids) AS a", "ids")
        .selectExpr("a", "explode(ids) AS b")
        .distinct()
    )
    aggregates = (
        "min(struct(length(node), node)).node AS canonical_id",
        "count(*) AS group_size",
    )
    members = with_group_aggregates(
        connected_components(edges), ["component"], *aggregates
    )
    return members.selectExpr("node AS ID", "canonical_id", "group_size")


def count_allele_kinds(records: DataFrame) -> DataFrame:
    """Count each contig's distinct alleles by variant type and compute the transition/transversion ratio."""
    kind_sql = r"""CASE WHEN ref = alt OR concat(ref, '>', alt) NOT RLIKE r'^[ACGT]+>[ACGT]+\z' THEN 'other'
                    WHEN concat(ref, alt) IN ('AG', 'GA', 'CT', 'TC') THEN 'transition'
                    WHEN length(ref) + length(alt) = 2 THEN 'transversion'
                    WHEN length(alt) > length(ref) THEN 'insertion'
                    WHEN length(alt) < length(ref) THEN 'deletion'
                    ELSE 'substitution' END"""
    return (
        records.selectExpr("*", "explode(alternateAlleles) AS allele")
        .selectExpr(
            "contigName AS chrom",
            "start",
            "upper(referenceAllele) AS ref",
            "upper(allele) AS alt",
        )
        .distinct()
        .selectExpr("chrom", f"{kind_sql} AS kind")
        .groupBy("chrom")
        .agg(
            *exprs(*(f"count_if(kind = '{name}') AS n_{name}" for name in ALLELE_KINDS))
        )
        .selectExpr("*", "try_divide(n_transition, n_transversion) AS ts_tv_ratio")
    )


def approx_ids_by_year(releases: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate the distinct ID count per contig for each UTC year, both annual and cumulative.

    One HyperLogLog sketch of 2^``precision`` buckets (0.8% standard error at 14) is built per contig and
    year, and the running totals merge those sketches rather than rows.
    """
    cumulative_sketch_sql = (
        "hll_union_agg(sketch) OVER (PARTITION BY chrom ORDER BY release_year)"
    )
    return (
        releases.groupBy(
            *exprs("CH AS chrom", f"year({utc_date('released_at')}) AS release_year")
        )
        .agg(*exprs(f"hll_sketch_agg(xxhash64(ID), {precision}) AS sketch"))
        .selectExpr(
            "chrom",
            "release_year",
            "hll_sketch_estimate(sketch) AS approx_ids",
            f"hll_sketch_estimate({cumulative_sketch_sql}) AS approx_ids_to_date",
        )
    )


def recover_ids(records: DataFrame, bank: DataFrame) -> DataFrame:
    """Look up SNP bank IDs by position and alleles for records that have no ID.

    Matching ignores a ``chr`` prefix and allele case. ``novel`` flags records that match no bank row.
    """
    join_keys = ["contig", "start", "ref", "alt"]

    def explode_alleles(df: DataFrame, *keep: str) -> DataFrame:
        return df.selectExpr(
            "*", "explode_outer(alternateAlleles) AS allele"
        ).selectExpr(
            f"{variants.strip_chr_prefix('contigName')} AS contig",
            "start",
            "upper(referenceAllele) AS ref",
            "upper(allele) AS alt",
            *keep,
        )

    without_ids = checkpoint(
        explode_alleles(
            records.where("size(names) = 0"), "file_name", "line_no", "contigName"
        )
    )
    # Aggregate the bank to one row per join key first, to avoid a many-to-many join on duplicate keys.
    bank_ids = (
        explode_alleles(bank, "names")
        .join(
            broadcast_if_small(without_ids.select(join_keys).distinct()),
            join_keys,
            "left_semi",
        )
        .selectExpr(*join_keys, "explode_outer(names) AS ID")
        .groupBy(join_keys)
        .agg(*exprs("collect_set(ID) AS ids"))
    )
    return (
        salted_join(without_ids, bank_ids, join_keys, "left")
        .groupBy("file_name", "line_no", "contigName", "start")
        .agg(
            *exprs(
                "sort_array(array_distinct(flatten(collect_list(ids)))) AS ids",
                "count(ids) = 0 AS novel",
            )
        )
    )
