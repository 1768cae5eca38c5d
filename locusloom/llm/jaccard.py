"""An exact self-join of documents on the Jaccard similarity of their word shingles, using PartEnum signatures.

1. Group documents with identical shingle sets.
2. Count every signature and prune the sets with too many singleton signatures to match any other set. This
   eliminates most of a corpus without shuffling its shingles.
3. Partition the remaining sets into blocks of bounded size, co-locating similar sets.
4. Replicate each set to the blocks it shares a signature with. One task per block pair matches signatures,
   verifies the candidate pairs exactly, and emits link counts and a spanning forest instead of the pairs.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from locusloom.functions.batches import Columns, map_groups
from locusloom.functions.sql import exprs
from locusloom.llm.links import (
    LINKS_SCHEMA,
    group_by_fingerprint,
    find_link_components,
    add_component_labels,
    summarize_links,
)
from locusloom.llm.partenum import PartEnum
from locusloom.llm.ragged import Ragged, lengths_to_offsets
from locusloom.llm.rows import add_unique_key, unwrap_row
from locusloom.llm.text import (
    to_ascii_lowercase,
    map_texts,
    hash_ngrams,
    mix64,
    compute_text_columns,
    hash_words,
)
from locusloom.operators.ordering import with_preceding_sum
from locusloom.runtime import (
    checkpoint,
    broadcast_if_small,
    materialize_with_metrics,
    salted_join,
    stage,
    with_group_aggregates,
)

BLOCK_SHINGLES = 1 << 19
BLOCK_SETS = 1024

# Number of smallest shingle hashes in a set's bottom-k sketch, which is used to co-locate similar sets.
SKETCH_SIZE = 4


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Link all documents (doc_id, text) whose sets of lowercased word shingles meet the Jaccard ``threshold``.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the minimum ID in its connected
    component) and ``n_links`` (the number of other rows directly linked to it). There are no false negatives;
    ``block_shingles`` only controls task size.

    Text with fewer than ``shingle_words`` words forms a single shingle. Null or blank text has no shingles and no
    links. The threshold is inclusive. Rows with null or duplicate IDs are processed normally, and a component with
    only null IDs has a null ``component_id``. Other columns are ignored, and empty input produces empty output.
    """
    state = _JaccardJoinState(
        add_unique_key(docs, "doc_id"), shingle_words, threshold, block_shingles
    )
    links = state.compare(
        _route_to_blocks(state.routes, state.routes), within_blocks=True
    )
    return state.labelled(links).selectExpr(
        "id AS doc_id", "n_shingles", "component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Deduplicate documents, keeping the full row with the minimum ``doc_id`` in each ``jaccard_join`` component.

    Link counts are not needed here, so sets already known to be connected are not compared. Each block is first
    compared only with the lowest-numbered block it shares a signature with, and then with the sets still in a
    different component. Large near-duplicate clusters therefore take linear time. Exact duplicates are reduced to
    one row, except for rows with no words, which are all kept.
    """
    rows = add_unique_key(docs, "doc_id")
    state = _JaccardJoinState(rows, shingle_words, threshold, block_shingles)
    routes = checkpoint(
        with_group_aggregates(state.routes, ["route"], "min(block) AS hub")
    )
    links = state.compare(
        _route_bidirectionally(routes.where("block = hub"), routes), within_blocks=True
    )
    non_hub_routes = checkpoint(
        routes.where("block != hub").join(find_link_components(links), "key", "left")
    )
    component_sizes = (
        non_hub_routes.where("component IS NOT NULL")
        .groupBy("route", "component")
        .count()
    )
    largest_components = component_sizes.groupBy("route").agg(
        *exprs("max(struct(count, component)).component AS largest")
    )
    unresolved = materialize_with_metrics(
        salted_join(non_hub_routes, largest_components, ["route"], "left").where(
            "nvl(component != largest, true)"
        )
    )
    if unresolved.n_rows:
        links = links.union(
            state.compare(
                _route_bidirectionally(unresolved.frame, non_hub_routes),
                within_blocks=False,
            )
        )
    duplicate_keys = state.labelled(links).where("NOT kept").select("key")
    return unwrap_row(rows.join(broadcast_if_small(duplicate_keys), "key", "left_anti"))


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> Ragged:
    """Return the distinct shingle hashes of each text, in ascending order."""
    words = hash_words(to_ascii_lowercase(texts))
    pad_lengths = np.where(
        words.lengths > 0, np.maximum(shingle_words - words.lengths, 0), 0
    )
    if pad_lengths.any():
        padded = np.insert(words.values, words.offsets[1:].repeat(pad_lengths), 0)
        words = Ragged(padded, lengths_to_offsets(words.lengths + pad_lengths))
    return hash_ngrams(words, shingle_words).distinct()[0]


def _route_to_blocks(source_routes: DataFrame, target_routes: DataFrame) -> DataFrame:
    """Map each source set to every ``other`` block containing a target set that shares one of its routes."""
    target_blocks = target_routes.selectExpr("route", "block AS other").distinct()
    return salted_join(
        source_routes, target_blocks, ["route"], condition="block != other"
    ).select("key", "other")


def _route_bidirectionally(
    left_routes: DataFrame, right_routes: DataFrame
) -> DataFrame:
    return _route_to_blocks(left_routes, right_routes).union(
        _route_to_blocks(right_routes, left_routes)
    )


class _JaccardJoinState:
    """Staged tables for one join: row summaries, fingerprint groups, and candidate sets with their routes."""

    def __init__(
        self, rows: DataFrame, shingle_words: int, threshold: float, block_shingles: int
    ):
        self.scheme = PartEnum(Fraction(threshold).limit_denominator(10**6))
        texts = rows.selectExpr("key", "row.doc_id AS id", "string(row.text) AS text")
        self.rows = stage(_summarize_shingle_sets(texts, shingle_words, self.scheme))
        self.classes = stage(
            group_by_fingerprint(
                self.rows, "n_shingles", "sketch", "spare_even", "spare_odd"
            )
        )
        singleton_counts = _count_singleton_signatures(
            texts, shingle_words, self.scheme
        )
        candidates = stage(
            self.classes.join(singleton_counts, "key", "left")
            .where(
                "nvl(unshared_even, 0) <= spare_even OR nvl(unshared_odd, 0) <= spare_odd"
            )
            .select("key", "copies", "n_shingles", "sketch")
        )
        shingles = compute_text_columns(
            "text",
            lambda batch: {
                "shingles": compute_shingle_sets(batch, shingle_words).to_bytes()
            },
            "shingles binary",
        )
        texts_with_blocks = texts.join(
            broadcast_if_small(_assign_blocks(candidates, block_shingles)), "key"
        )
        self.sets = stage(texts_with_blocks.select("key", "copies", "block", shingles))
        self.routes = stage(_build_routes(self.sets, self.scheme))

    def compare(self, target_blocks: DataFrame, within_blocks: bool) -> DataFrame:
        """Return ``LINKS_SCHEMA`` rows for sets routed to each other's blocks, and optionally within each block."""
        scheme = self.scheme

        def compare_block_pair(block_pair: pa.Table) -> Iterator[Columns]:
            blocks = dict.fromkeys(
                [block_pair["low"][0].as_py(), block_pair["high"][0].as_py()]
            )
            sides = [
                block_pair.filter(pc.equal(block_pair["block"], block))
                for block in blocks
            ]
            sets = [Ragged.from_bytes(side["shingles"], np.uint64) for side in sides]
            groups = [
                {name: side[name].to_numpy() for name in ("key", "copies")}
                for side in sides
            ]
            yield summarize_links(
                scheme.similar(sets[0], sets[-1]), groups[0], groups[-1]
            )

        replicated_sets = self.sets.join(
            broadcast_if_small(target_blocks.distinct()), "key"
        )
        if within_blocks:
            replicated_sets = replicated_sets.unionByName(
                self.sets.selectExpr("*", "block AS other")
            )
        block_pairs = replicated_sets.selectExpr(
            "*", "least(block, other) AS low", "greatest(block, other) AS high"
        )
        return stage(
            map_groups(block_pairs, ["low", "high"], compare_block_pair, LINKS_SCHEMA)
        )

    def labelled(self, links: DataFrame) -> DataFrame:
        return add_component_labels(
            self.rows.select("key", "id", "fingerprint", "n_shingles"),
            self.classes,
            links,
        )


def _summarize_shingle_sets(
    texts: DataFrame, shingle_words: int, scheme: PartEnum
) -> DataFrame:
    """Compute each set's size, 128-bit fingerprint, sketch, and allowed number of unmatched signatures per parity."""

    def summarize_batch(batch: pa.Array) -> Columns:
        sets = compute_shingle_sets(batch, shingle_words)
        hash_sums = np.stack(
            [sets.totals(sets.values), sets.totals(mix64(sets.values))], axis=1
        )
        fingerprints = Ragged(
            hash_sums.ravel(), 2 * np.arange(len(sets) + 1)
        ).to_bytes()
        sketch_indices = Ragged.ranges(
            sets.offsets[:-1], np.minimum(sets.lengths, SKETCH_SIZE)
        )
        max_unmatched = np.full((2, len(sets)), -1)
        for parity in (0, 1):
            signature_plan = scheme.signing(sets.lengths, parity)
            max_unmatched[parity, signature_plan.sets] = (
                signature_plan.n_signatures - signature_plan.min_shared
            )
        return {
            "n_shingles": sets.lengths,
            "fingerprint": pc.if_else(sets.lengths > 0, fingerprints, None),
            "sketch": pa.ListArray.from_arrays(
                sketch_indices.offsets,
                sets.values[sketch_indices.values].view(np.int64),
            ),
            "spare_even": max_unmatched[0],
            "spare_odd": max_unmatched[1],
        }

    schema = "n_shingles long, fingerprint binary, sketch array<long>, spare_even long, spare_odd long"
    return texts.select(
        "key", "id", compute_text_columns("text", summarize_batch, schema)
    )


def _count_singleton_signatures(
    texts: DataFrame, shingle_words: int, scheme: PartEnum
) -> DataFrame:
    """Count the signatures unique to each row. Map-side aggregation reduces frequent ones to one row per task."""

    def compute_signatures(batch: pa.RecordBatch) -> Columns:
        signatures, row_indices, _ = scheme.signatures(
            compute_shingle_sets(batch["text"], shingle_words)
        )
        return {"signature": signatures, "key": batch["key"].to_numpy()[row_indices]}

    return (
        map_texts(
            texts.select("key", "text"), compute_signatures, "signature long, key long"
        )
        .groupBy("signature")
        .agg(*exprs("min(key) AS key", "count(*) AS n_rows"))
        .where("n_rows = 1")
        .groupBy("key")
        .agg(
            *exprs(
                "count_if(signature % 2 = 0) AS unshared_even",
                "count_if(signature % 2 != 0) AS unshared_odd",
            )
        )
    )


def _assign_blocks(candidates: DataFrame, block_shingles: int) -> DataFrame:
    """Assign each set to a ``block``, sorting by the most frequent sketch values to co-locate near-duplicates."""
    sketch_values = candidates.selectExpr(
        "key", "copies", "n_shingles", "explode(sketch) AS mark"
    )
    with_sort_key = (
        with_group_aggregates(sketch_values, ["mark"], "-count(*) AS rarity")
        .groupBy("key", "copies", "n_shingles")
        .agg(*exprs("sort_array(collect_list(struct(rarity, mark))).mark AS family"))
    )
    weight_expr = f"greatest(n_shingles, {block_shingles // BLOCK_SETS})"
    return with_preceding_sum(
        with_sort_key, ["family", "key"], weight_expr, "before"
    ).selectExpr("key", "copies", f"before div {block_shingles} AS block")


def _build_routes(sets: DataFrame, scheme: PartEnum) -> DataFrame:
    """Return (key, block, route) rows such that similar sets in different blocks share a route.

    A route is a join key for all signatures that occur in the same blocks. Similar sets share at least
    ``min_shared`` signatures, so each can drop the ``min_shared - 1`` that span the most blocks (prefix filtering).
    These typically come from boilerplate.
    """

    def build_postings(batch: pa.RecordBatch) -> Columns:
        signatures, row_indices, min_shared = scheme.signatures(
            Ragged.from_bytes(batch["shingles"], np.uint64)
        )
        set_columns = {
            name: batch[name].to_numpy()[row_indices] for name in ("key", "block")
        }
        return {"signature": signatures, "min_shared": min_shared, **set_columns}

    schema = "signature long, min_shared long, key long, block long"
    postings = map_texts(
        sets.select("key", "block", "shingles"), build_postings, schema
    )
    cross_block_signatures = (
        postings.select("signature", "block")
        .distinct()
        .groupBy("signature")
        .agg(*exprs("count(*) AS n_blocks", "bit_xor(xxhash64(block)) AS route"))
        .where("n_blocks > 1")
    )
    window_spec = (
        "PARTITION BY key, signature & 1 ORDER BY n_blocks DESC, route, signature"
    )
    return (
        salted_join(
            postings,
            materialize_with_metrics(cross_block_signatures, keep=stage),
            ["signature"],
            spread_by="key",
        )
        .selectExpr("*", f"row_number() OVER ({window_spec}) AS place")
        .where("place >= min_shared")
        .select("key", "block", "route")
        .distinct()
    )
