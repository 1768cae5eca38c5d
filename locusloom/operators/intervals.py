"""Joins and merges of genomic intervals. Variants are (CH, POS, Finish) and loci are (CH, start, end).

Spark would evaluate a plain range join by comparing every pair of rows on a contig. These functions
rewrite it as an equi-join on contig and bin.
"""

from pyspark.sql import DataFrame

from locusloom.functions.sql import exprs, floor_div, identifier, evaluate_once
from locusloom.operators.ordering import with_preceding_max
from locusloom.runtime import (
    Measured,
    checkpoint,
    materialize_with_metrics,
    salted_join,
)

DEFAULT_FLANK = 10_000
BIN_SIZE = 1 << 16

# Distance a variant extends beyond a locus; 0 if it is fully contained.
DISTANCE_SQL = "greatest(0, start - POS, Finish - `end`)"

# Each level of bins is 2^10 times coarser than the one below.
_LEVEL_BITS = 10

# Approximate maximum number of loci collected into one array.
BUNDLE_SIZE = 4096


def bin_intervals(
    df: DataFrame, start: str, end: str, flank: int = 0, bin_size: int = 1_000_000
) -> DataFrame:
    """Add ``lblock`` and ``rblock``, the start and end bins of the flanked interval. They can be negative."""
    return df.selectExpr(
        "*",
        f"{floor_div(f'{start} - {flank}', bin_size)} AS lblock",
        f"{floor_div(f'{end} + {flank}', bin_size)} AS rblock",
    )


def _explode_to_bins(
    intervals: DataFrame, low: str, high: str, bin_size: int
) -> Measured:
    """Explode each interval to one row per overlapping ``_bin`` at its ``_level``.

    The ``levels`` metric lists the levels in use.
    """
    first_bin = floor_div(low, bin_size)
    last_bin = floor_div(high, bin_size)
    level_sql = f"{_LEVEL_BITS} * int(log2(greatest({last_bin} - {first_bin}, 1)) / {_LEVEL_BITS})"
    return materialize_with_metrics(
        intervals.where(f"CH IS NOT NULL AND {low} <= {high}")
        .selectExpr("*", f"{level_sql} AS _level")
        .selectExpr(
            "*",
            f"explode(sequence(shiftright({first_bin}, _level), shiftright({last_bin}, _level))) AS _bin",
        ),
        "collect_set(_level) AS levels",
    )


def point_join(
    points: DataFrame,
    position: str,
    intervals: DataFrame,
    between: tuple[str, str],
    condition: str = "true",
    bin_size: int = BIN_SIZE,
    outer: bool = False,
) -> DataFrame:
    """Join each point to the intervals on its ``CH`` that contain it (bounds inclusive) and satisfy ``condition``.

    An interval is replicated to every bin it overlaps and a point probes only its own bin, so each
    pair is produced once. Very long intervals use a coarser bin level, which caps replication at
    about a thousand rows. With ``outer``, all points are kept, and even matched points may have extra
    rows with null interval columns; that output is intended for aggregation.
    """
    low, high = between
    binned = _explode_to_bins(intervals, low, high, bin_size)
    levels_sql = ", ".join(map(str, sorted(binned.figures["levels"] or [0])))
    probes = points.selectExpr(
        "*", f"explode(array({levels_sql})) AS _level"
    ).selectExpr("*", f"shiftright({floor_div(position, bin_size)}, _level) AS _bin")
    join_condition = f"{position} >= {low} AND {position} <= {high} AND {condition}"
    pairs = salted_join(
        probes,
        binned,
        ["CH", "_level", "_bin"],
        "left" if outer else "inner",
        condition=join_condition,
    )
    return pairs.drop("_level", "_bin")


def join_collected_items(
    rows: DataFrame, right: DataFrame, keys: list[str], item_sql: str
) -> tuple[DataFrame, bool]:
    """Left-join ``rows`` to ``bundle``, an array of ``item_sql`` collected per key of ``right`` (null if unmatched).

    Also returns whether any key had too many items for one array. If so, the arrays are split into chunks and
    each row is repeated once per chunk.
    """
    (max_group_size,) = (
        right.groupBy(keys).count().selectExpr("nvl(max(count), 0)").first()
    )
    n_chunks = 1 + max_group_size // BUNDLE_SIZE
    grouped = right.groupBy(
        *exprs(*keys, f"pmod(xxhash64({item_sql}), {n_chunks}) AS _part")
    )
    collected = grouped.agg(*exprs(f"collect_list({item_sql}) AS bundle")).drop("_part")
    return salted_join(rows, collected, keys, "left"), n_chunks > 1


def with_containing_loci(
    variants: DataFrame,
    loci: DataFrame,
    flank: int | str = DEFAULT_FLANK,
    bin_size: int = BIN_SIZE,
) -> tuple[DataFrame, bool]:
    """Add each variant's ``containment_join`` matches as a ``loci`` array, avoiding one row per pair.

    Also returns whether a variant may span multiple rows. If so, its loci are the union of those rows'
    arrays, which may overlap.
    """
    binned = _explode_to_bins(
        loci.selectExpr("*", f"{flank} AS _flank"),
        "start - _flank",
        "`end` + _flank",
        bin_size,
    )
    locus_sql = f"struct({', '.join(map(identifier, loci.drop('CH').columns))}, _flank)"
    contains_sql = "POS >= locus.start - locus._flank AND greatest(POS, Finish) <= locus.`end` + locus._flank"
    annotated = variants
    levels = sorted(binned.figures["levels"] or [0])
    any_split = False
    for level in levels:
        probes = annotated.selectExpr(
            "*", f"shiftright({floor_div('POS', bin_size)}, {level}) AS _bin"
        )
        joined, is_split = join_collected_items(
            probes, binned.frame.where(f"_level = {level}"), ["CH", "_bin"], locus_sql
        )
        level_loci_sql = f"filter(coalesce(bundle, array()), locus -> {contains_sql} AND Finish IS NOT NULL) AS _loci_{level}"
        annotated = joined.selectExpr(
            *map(identifier, annotated.columns), level_loci_sql
        )
        any_split = any_split or is_split
    all_loci_sql = f"concat({', '.join(f'_loci_{level}' for level in levels)})"
    return (
        annotated.selectExpr(
            *map(identifier, variants.columns), evaluate_once(all_loci_sql, "loci")
        ),
        any_split,
    )


def containment_join(
    variants: DataFrame,
    loci: DataFrame,
    flank: int | str = DEFAULT_FLANK,
    bin_size: int = BIN_SIZE,
    outer: bool = False,
) -> DataFrame:
    """Join each variant to the loci that contain it when extended by ``flank`` on both sides.

    ``flank`` is a number of bases or a column of ``loci``. ``bin_size`` affects only performance.
    """
    low, high = f"start - {flank}", f"`end` + {flank}"
    return point_join(
        variants, "POS", loci, (low, high), f"Finish <= {high}", bin_size, outer
    )


def overlap_join(
    variants: DataFrame, loci: DataFrame, bin_size: int = BIN_SIZE
) -> DataFrame:
    """Join variants and loci of any length that overlap by at least one base.

    When two intervals overlap, one starts inside the other, so two point joins produce each pair exactly once.
    """
    variants = variants.where("POS < Finish")
    loci = loci.where("start < `end`")
    starts_in_locus = point_join(
        variants, "POS", loci, ("start", "`end` - 1"), bin_size=bin_size
    )
    starts_before_locus = point_join(
        loci, "start", variants, ("POS + 1", "Finish - 1"), bin_size=bin_size
    )
    return starts_in_locus.unionByName(starts_before_locus)


def _with_preceding_max_end(loci: DataFrame, keys: list[str]) -> DataFrame:
    """Return one row per group and ``start``, with the maximum end of all earlier-starting loci as ``reach``."""
    loci_by_start = loci.groupBy(*keys, "start").agg(
        *exprs("max(`end`) AS `end`", "count(*) AS n_loci")
    )
    return with_preceding_max(
        checkpoint(loci_by_start), keys, "start", "`end`", "reach"
    )


def merge_intervals(loci: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent loci into (CH, region_start, region_end, n_loci)."""
    region_start_sql = "CASE WHEN reach IS NULL OR reach < start THEN start END"
    with_region_starts = checkpoint(
        _with_preceding_max_end(loci, ["CH"]).selectExpr(
            "*", f"{region_start_sql} AS opens"
        )
    )
    return (
        with_preceding_max(with_region_starts, ["CH"], "start", "opens", "opened")
        .groupBy(*exprs("CH", "coalesce(opens, opened) AS region_start"))
        .agg(*exprs("max(`end`) AS region_end", "sum(n_loci) AS n_loci"))
    )


def count_covered_bases(loci: DataFrame, key: str) -> DataFrame:
    """Count the loci (``n_loci``) and the bases covered by at least one locus (``n_bases``) per ``key``."""
    new_bases_sql = "greatest(0, `end` - greatest(start, reach))"
    aggregates = exprs("sum(n_loci) AS n_loci", f"sum({new_bases_sql}) AS n_bases")
    return _with_preceding_max_end(loci, [key, "CH"]).groupBy(key).agg(*aggregates)
