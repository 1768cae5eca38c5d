"""Linkage disequilibrium (LD): pairwise correlation of nearby SNPs, pruning and clumping."""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from locusloom.functions.batches import (
    Columns,
    map_batches,
    serialize_table,
    unpack_table,
)
from locusloom.functions.sql import compare_ratio, exprs
from locusloom.operators.blocks import (
    Block,
    GenotypeMatrix,
    SnpDetails,
    to_hard_calls,
    chunk_indices,
)
from locusloom.operators.graphs import greedy_cover
from locusloom.operators.scan_results import SIGNIFICANCE_ORDER
from locusloom.runtime import checkpoint, with_group_aggregates

_SUM_COLUMNS = ("n", "x", "y", "xx", "yy", "xy")
_COLUMNS_AT_ONCE = 512

# Number of blocks in a batch whose sums for one column chunk share a partition, as they mostly cover the same pairs.
_BLOCKS_PER_BATCH = 32


def _pair_sums(
    block: Block, snps: SnpDetails, window: int, min_subjects: int, min_r2: float
) -> Iterator[Columns]:
    """Yield one block's partial sums for the correlation of each pair of SNPs within ``window``.

    If either SNP occurs only in this block, the sums are final, so pairs below the thresholds are filtered early.
    """
    _, contigs = np.unique(snps["CH"], return_inverse=True)
    order = np.lexsort(
        (np.unique(snps["SNP"], return_inverse=True)[1], snps["POS"], contigs)
    )
    positions = snps["POS"][order]
    # Map all contigs onto one coordinate axis, separated by gaps wider than the window.
    gaps = np.where(
        np.diff(contigs[order]) == 0,
        np.minimum(np.diff(positions), window + 1),
        window + 1,
    )
    offsets = np.concatenate([[0], np.cumsum(gaps)])
    is_block_local = snps["only_here"][order]

    def get_mask_and_calls(indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        calls = to_hard_calls(block.dense(snps["column"][order[indices]]))
        return (~np.isnan(calls)).astype(np.float32), np.nan_to_num(calls)

    for left in chunk_indices(len(order), _COLUMNS_AT_ONCE):
        has_x, x = get_mask_and_calls(left)
        window_end = np.searchsorted(offsets, offsets[left[-1]] + window, "right")
        for right in (
            left[0] + chunk
            for chunk in chunk_indices(window_end - left[0], _COLUMNS_AT_ONCE)
        ):
            has_y, y = get_mask_and_calls(right)
            i, j = np.nonzero(
                (right > left[:, None])
                & (offsets[right] - offsets[left, None] <= window)
            )
            operands = (
                (has_x, has_y),
                (x, has_y),
                (has_x, y),
                (x * x, has_y),
                (has_x, y * y),
                (x, y),
            )
            sums = np.array([(u.T @ v)[i, j] for u, v in operands], np.int64)
            n, sx, sy, sxx, syy, sxy = sums
            variance_product = (n * sxx - sx * sx) * (n * syy - sy * sy)
            meets_thresholds = (n >= min_subjects) & (
                (n * sxy - sx * sy) ** 2 > 0.999 * min_r2 * variance_product
            )
            keep = (n > 0) & (
                meets_thresholds | ~(is_block_local[left[i]] | is_block_local[right[j]])
            )
            a, b = left[i[keep]], right[j[keep]]
            yield dict(
                zip(_SUM_COLUMNS, sums[:, keep]),
                first=snps["SNP"][order[a]],
                second=snps["SNP"][order[b]],
                CH=snps["CH"][order[a]],
                distance=positions[b] - positions[a],
            )


def _packed_pair_sums(block: Block, snps: SnpDetails, **limits) -> Iterator[Columns]:
    """Serialize ``_pair_sums`` as compressed chunks, so a wide block's pairs can be aggregated across many tasks."""
    block_group = (
        f"{block.feature('batch')[0]}:{block.feature('block')[0] // _BLOCKS_PER_BATCH}"
    )
    for chunk_index, sums in enumerate(_pair_sums(block, snps, **limits)):
        if len(sums["n"]):
            yield {
                "tile": [f"{block_group}:{chunk_index}"],
                "pack": [serialize_table(pa.table(sums))],
            }


def _unpack_pair_sums(batch: pa.RecordBatch) -> Iterator[Columns]:
    for table in map(unpack_table, batch["pack"]):
        yield {name: table[name].combine_chunks() for name in table.column_names}


def linkage_pairs(
    matrix: GenotypeMatrix,
    places: DataFrame,
    min_r2: Fraction = Fraction(1, 5),
    window: int = 250_000,
    min_subjects: int = 20,
) -> DataFrame:
    """Return SNP pairs within ``window`` bases whose hard calls have r² above ``min_r2``.

    ``places`` lists the SNPs as (SNP, CH, POS). Each block of subjects computes partial sums using matrix products
    along the genome. Spark aggregates them, and the threshold is applied in exact decimal arithmetic.
    """
    blocks = matrix.in_blocks()
    block_snps = blocks.snps()
    block_local_flags = block_snps.groupBy("SNP").agg(
        *exprs("count(*) = 1 AS only_here")
    )
    snp_details = block_local_flags.join(places.select("SNP", "CH", "POS"), "SNP")
    serialized_sums = blocks.map_with_details(
        block_snps.join(snp_details, "SNP"),
        partial(
            _packed_pair_sums,
            window=window,
            min_subjects=min_subjects,
            min_r2=float(min_r2),
        ),
        "tile string, pack binary",
    )
    partial_sums = map_batches(
        serialized_sums.repartition(matrix.files.n_tasks, "tile"),
        _unpack_pair_sums,
        "first string, second string, CH string, distance bigint, "
        + ", ".join(f"{name} bigint" for name in _SUM_COLUMNS),
    )

    def scaled_covariance_sql(u: str, v: str) -> str:
        return f"cast(cast(n AS decimal(18)) * {u}{v} - cast({u} AS decimal(18)) * {v} AS decimal(38))"

    return (
        partial_sums.groupBy("first", "second", "CH", "distance")
        .agg(*exprs(*(f"sum({name}) AS {name}" for name in _SUM_COLUMNS)))
        .selectExpr(
            "*",
            f"{scaled_covariance_sql('x', 'y')} * {scaled_covariance_sql('x', 'y')} AS explained",
            f"{scaled_covariance_sql('x', 'x')} * {scaled_covariance_sql('y', 'y')} AS spread",
        )
        .where(
            f"n >= {min_subjects} AND {compare_ratio('explained', 'spread', '>', min_r2)}"
        )
        .selectExpr(
            "least(first, second) AS snp_a",
            "greatest(first, second) AS snp_b",
            "CH",
            "distance",
            "n AS n_subjects",
            "double(explained) / double(spread) AS r2",
        )
    )


def _with_representative_snp(
    snps: DataFrame, pairs: DataFrame, rank_sql: str, name: str
) -> DataFrame:
    """Add each SNP's representative: the first kept SNP in LD with it by ``rank_sql`` order, or itself if kept."""
    ranks = snps.selectExpr("SNP", rank_sql)
    edges = (
        pairs.selectExpr("snp_a AS a", "snp_b AS b")
        .join(ranks.toDF("a", "rank_a"), "a")
        .join(ranks.toDF("b", "rank_b"), "b")
    )
    representatives = greedy_cover(edges).withColumnRenamed("node", "SNP")
    return snps.join(representatives, "SNP", "left").selectExpr(
        "*", f"coalesce(cover, SNP) AS {name}"
    )


def prune(places: DataFrame, pairs: DataFrame) -> DataFrame:
    """Prune SNPs in genomic order, keeping each unless it is in LD with an earlier kept SNP, its ``tag_snp``."""
    tagged = _with_representative_snp(places, pairs, "struct(CH, POS)", "tag_snp")
    return tagged.selectExpr("SNP", "CH", "POS", "tag_snp = SNP AS kept", "tag_snp")


def clump(hits: DataFrame, pairs: DataFrame) -> DataFrame:
    """Assign each hit, most significant first, to the first lead SNP in LD with it, or make it a new lead."""
    clumped = checkpoint(
        _with_representative_snp(
            hits, pairs, f"struct({', '.join(SIGNIFICANCE_ORDER)})", "lead_snp"
        )
    )
    with_sizes = with_group_aggregates(clumped, ["lead_snp"], "count(*) AS clump_size")
    return with_sizes.select("SNP", "p_value", "lead_snp", "clump_size")


def credible_sets(
    lead_snps: DataFrame,
    pairs: DataFrame,
    coefficients: DataFrame,
    prior_variance: float = 0.25,
    coverage: float = 0.95,
) -> DataFrame:
    """Compute a credible set from each ``lead_snp`` and the SNPs in LD with it, assuming a single causal variant.

    ``posterior`` comes from approximate Bayes factors (Wakefield 2009), computed in log space to avoid overflow on
    strong signals. ``in_set`` marks the most probable SNPs until their cumulative posterior reaches ``coverage``;
    tied SNPs are included together.
    """
    linked_snps = pairs.selectExpr(
        "stack(2, snp_a, snp_b, snp_b, snp_a) AS (lead_snp, SNP)"
    ).join(lead_snps, "lead_snp")
    total_variance_sql = f"({prior_variance}D + std * std)"
    log_bayes_factor_sql = f"ln(std) - ln({total_variance_sql}) / 2 + {prior_variance}D / {total_variance_sql} * t_value * t_value / 2"
    cumulative_posterior_sql = (
        "sum(posterior) OVER (PARTITION BY lead_snp ORDER BY posterior DESC)"
    )
    tied_posterior_sql = "sum(posterior) OVER (PARTITION BY lead_snp, posterior)"
    return (
        linked_snps.union(lead_snps.select("lead_snp", "lead_snp"))
        .join(
            coefficients.selectExpr(
                "SNP", f"round({log_bayes_factor_sql}, 6) AS evidence"
            ),
            "SNP",
        )
        .selectExpr(
            "*", "exp(evidence - max(evidence) OVER (PARTITION BY lead_snp)) AS odds"
        )
        .selectExpr(
            "lead_snp",
            "SNP",
            "odds / sum(odds) OVER (PARTITION BY lead_snp) AS posterior",
        )
        .selectExpr(
            "*",
            f"{cumulative_posterior_sql} - {tied_posterior_sql} < {coverage}D AS in_set",
        )
    )
