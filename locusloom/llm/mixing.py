"""Mix sources to target weights by sampling fixed-length blocks of words into shards.

Each source's documents are concatenated and split into blocks. Every shard samples how many of its slots go to
each source; a source's n-th draw takes the block at position n of its permutation for that epoch. Planning uses
only word counts, so the text goes through a shuffle only if the caller requests it.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from locusloom.functions.batches import Columns, map_batches
from locusloom.functions.sql import exprs
from locusloom.llm.feistel import permute_index
from locusloom.llm.ragged import Ragged, lengths_to_offsets
from locusloom.llm.rows import add_unique_key, unwrap_row
from locusloom.llm.text import compute_text_columns, find_word_spans
from locusloom.operators.ordering import with_preceding_sum
from locusloom.runtime import broadcast_if_small, stage

# The source plan is built on the driver and broadcast, so a corpus with more sources is rejected.
MAX_SOURCES = 200_000

# Number of consecutive shards that sample from a shared pool of blocks, independently of all other shards.
SHARDS_PER_RUN = 64

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class Mixture:
    """A planned data mixture. In all three DataFrames, ``key`` identifies an input row."""

    rows: DataFrame
    # One row per document: key, doc_id, source, size, source_size, target.
    documents: DataFrame
    # One row per document span in a sampled block: shard, slot, offset in the block, key, doc_id, source, epoch,
    # and the start and length within the document, in words.
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return ``documents`` with ``taken``, the number of words sampled from each, including repeats."""
        sampled_counts = self.spans.groupBy("key").agg(*exprs("sum(length) AS taken"))
        return self.documents.join(sampled_counts, "key", "left").selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "nvl(taken, 0) AS taken",
            "source",
        )

    def excerpts(self) -> DataFrame:
        """Return each input row once per epoch and contiguous range of words sampled from it.

        ``text`` is sliced to that range; a document sampled in full keeps its text unchanged.
        """
        skipped_expr = (
            "start + length - sum(length) OVER (PARTITION BY key, epoch ORDER BY start)"
        )
        merged_spans = (
            self.spans.selectExpr("*", f"{skipped_expr} AS skipped")
            .groupBy("key", "epoch", "skipped")
            .agg(*exprs("int(min(start)) AS start", "int(sum(length)) AS length"))
            .join(self.documents.select("key", "size"), "key")
            .groupBy("key", "size")
            .agg(
                *exprs(
                    "collect_list(struct(start, length)) AS stretches",
                    "any(length < size) AS is_cut",
                )
            )
        )
        words_expr = r"array(if(is_cut, regexp_extract_all(row.text, r'[^\x20\x09-\x0D]+[\x20\x09-\x0D]*', 0), NULL))"
        slice_expr = r"trim(TRAILING ' \t\n\u000B\u000C\r' FROM array_join(slice(words, s.start + 1, s.length), ''))"
        texts_expr = f"transform({words_expr}, words -> transform(stretches, s -> if(s.length < size, {slice_expr}, row.text)))[0]"
        sampled_rows = self.rows.join(broadcast_if_small(merged_spans), "key")
        return unwrap_row(
            sampled_rows.selectExpr("row", f"explode({texts_expr}) AS text"), "text"
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> Mixture:
    """Plan a mixture of documents (doc_id, source, text) with ``budget`` times their total word count.

    ``weights`` maps sources to weights (0 if missing), or is a sequence cycled over the sources in code point
    order, nulls last. Each source contributes its target (see ``compute_capped_targets``), rounded to the nearest
    word and sampled without replacement within an epoch. Only the last block of an epoch or target can be partial.
    Shards have about ``shard_blocks`` slots. Output is deterministic for a given seed, regardless of partitioning.

    Null is treated as a separate source. Null or blank text has size 0 and is never sampled; long text spans
    multiple blocks. Rows with null or duplicate IDs are treated as ordinary documents. Empty input gives an empty
    mixture. Other columns are used only by ``Mixture.excerpts``, which passes them through.
    """
    rows = add_unique_key(docs, "doc_id")
    size_col = compute_text_columns("row.text", _count_words, "size long")
    doc_sizes = stage(
        rows.select("key", "row.doc_id", expr("string(row.source) AS source"), size_col)
    )
    plan = _plan_sources(doc_sizes, weights, budget, max_epochs, block_words)
    sources = broadcast(docs.sparkSession.createDataFrame(plan))
    planned_docs = doc_sizes.join(sources, expr("source <=> name")).selectExpr(
        *doc_sizes.columns, "source_no", "source_size", "target", "source_start"
    )
    doc_offsets = stage(
        with_preceding_sum(
            planned_docs,
            ["source_no", f"xxhash64({seed}L, key)", "key"],
            "size",
            "before",
        )
    )
    draws = _sample_source_counts(docs, plan["n_draws"].to_numpy(), shard_blocks, seed)
    slots = _assign_blocks_to_slots(draws.join(sources, "source_no"), block_words, seed)
    spans = (
        _split_into_blocks(doc_offsets, block_words)
        .join(slots.hint("merge"), ["source_no", "block"])
        .where("offset < wanted")
        .selectExpr(
            *"shard slot offset key doc_id source epoch start".split(),
            "least(length, wanted - offset) length",
        )
    )
    return Mixture(
        rows, doc_offsets.select(*doc_sizes.columns, "source_size", "target"), spans
    )


def _count_words(texts: pa.Array) -> Columns:
    starts, _ = find_word_spans(Ragged.from_bytes(texts))
    return {"size": starts.lengths}


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], total: Fraction, max_epochs: int
) -> list[Fraction]:
    """Allocate ``total`` by weight, capping each target at ``max_epochs`` * size and redistributing the excess."""
    if any(weight < 0 for weight in weights):
        raise ValueError("Weights must not be negative.")
    nonzero_weights = {
        index: Fraction(weight) for index, weight in enumerate(weights) if weight
    }
    targets = [Fraction(0)] * len(sizes)
    remaining_weight = sum(nonzero_weights.values())
    for index in sorted(
        nonzero_weights, key=lambda index: sizes[index] / nonzero_weights[index]
    ):
        targets[index] = min(
            total * nonzero_weights[index] / remaining_weight,
            Fraction(max_epochs * sizes[index]),
        )
        total -= targets[index]
        remaining_weight -= nonzero_weights[index]
    return targets


def _plan_sources(
    doc_sizes: DataFrame,
    weights: Weights,
    budget: float,
    max_epochs: int,
    block_words: int,
) -> pa.Table:
    source_sizes = dict(doc_sizes.groupBy("source").sum("size").take(MAX_SOURCES + 1))
    if len(source_sizes) > MAX_SOURCES:
        raise ValueError(
            f"A mix can have at most {MAX_SOURCES:,} sources; group them first."
        )
    names = sorted(source_sizes, key=lambda name: (name is None, name))
    if not isinstance(weights, Mapping):
        weights = dict(zip(names, cycle(weights)))
    word_counts = np.array([source_sizes[name] for name in names], np.int64)
    word_budget = Fraction(budget) * sum(source_sizes.values())
    targets = compute_capped_targets(
        word_counts.tolist(),
        [weights.get(name, 0) for name in names],
        word_budget,
        max_epochs,
    )
    quotas = np.array([round(target) for target in targets], np.int64)
    n_blocks = -(-word_counts // block_words)
    full_epochs, remainder = np.divmod(quotas, np.maximum(word_counts, 1))
    return pa.table(
        {
            "source_no": np.arange(len(names)),
            "name": pa.array(names, pa.string()),
            "source_size": word_counts,
            "source_start": lengths_to_offsets(word_counts)[:-1],
            "target": np.array(targets, float),
            "quota": quotas,
            "n_blocks": n_blocks,
            "n_draws": full_epochs * n_blocks - (-remainder // block_words),
        }
    )


def sample_shard_counts(
    rng: np.random.Generator, available: np.ndarray, n_slots: int
) -> np.ndarray:
    """Sample multinomial counts proportional to each source's ``available`` blocks, resampling any overflow."""
    counts = np.zeros_like(available)
    while n_unfilled := n_slots - counts.sum():
        remaining = available - counts
        counts += np.minimum(
            rng.multinomial(n_unfilled, remaining / remaining.sum()), remaining
        )
    return counts


def _sample_source_counts(
    docs: DataFrame, n_draws: np.ndarray, shard_blocks: int, seed: int
) -> DataFrame:
    """Return one row per (shard, source) with its sampled slot count, first slot and first draw index."""
    n_runs = max(1, math.ceil(n_draws.sum() / (shard_blocks * SHARDS_PER_RUN)))
    # Stagger the sources so that those with fewer draws than runs don't all land in the same run.
    phases = np.arange(len(n_draws)) % n_runs

    def sample_runs(batch: pa.RecordBatch) -> Iterator[Columns]:
        for run in batch["id"].to_pylist():
            rng = np.random.default_rng([seed % (1 << 64), run])
            next_draw, end_draw = (
                (n_draws * boundary + phases) // n_runs for boundary in (run, run + 1)
            )
            n_shards = (
                SHARDS_PER_RUN
                if n_runs > 1
                else math.ceil(n_draws.sum() / shard_blocks)
            )
            for shard in range(n_shards):
                counts = sample_shard_counts(
                    rng,
                    end_draw - next_draw,
                    (end_draw - next_draw).sum() // (n_shards - shard),
                )
                source_ids = np.flatnonzero(counts)
                yield {
                    "shard": np.full(len(source_ids), run * SHARDS_PER_RUN + shard),
                    "n_slots": np.full(len(source_ids), counts.sum()),
                    "source_no": source_ids,
                    "count": counts[source_ids],
                    "first_slot": lengths_to_offsets(counts)[source_ids],
                    "first_draw": next_draw[source_ids],
                }
                next_draw = next_draw + counts

    schema = "shard long, n_slots long, source_no long, count long, first_slot long, first_draw long"
    runs = docs.sparkSession.range(0, n_runs, 1, math.ceil(n_runs / 4))
    return map_batches(runs, sample_runs, schema)


def _assign_blocks_to_slots(draws: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Return one row per slot with its assigned ``block``. A source's partial block comes last in every epoch."""
    n_full_blocks = f"(source_size div {block_words})"
    return (
        draws.selectExpr("*", "explode(sequence(0, count - 1)) AS step")
        .selectExpr(
            "*",
            "(first_draw + step) div n_blocks AS epoch",
            "(first_draw + step) % n_blocks AS place",
        )
        .selectExpr(
            "shard",
            f"{permute_index('first_slot + step', 'n_slots', f'{seed}L, shard')} AS slot",
            "source_no",
            "epoch",
            f"if(place < {n_full_blocks}, {permute_index('place', n_full_blocks, f'{seed}L, name, epoch')}, place) AS block",
            f"quota - epoch * source_size - place * {block_words} AS wanted",
        )
    )


def _split_into_blocks(doc_offsets: DataFrame, block_words: int) -> DataFrame:
    """Split documents at their source's block boundaries, returning one row per (document, block) overlap."""
    return (
        doc_offsets.where("size > 0")
        .selectExpr(
            "*",
            "before - source_start AS begins",
            "before - source_start + size AS ends",
        )
        .selectExpr(
            "*",
            f"explode(sequence(begins div {block_words}, (ends - 1) div {block_words})) AS block",
        )
        .selectExpr("*", f"greatest(begins, block * {block_words}) AS since")
        .selectExpr(
            *"source_no block key doc_id source".split(),
            f"since - block * {block_words} AS offset",
            "since - begins AS start",
            f"least(ends, (block + 1) * {block_words}) - since AS length",
        )
    )
