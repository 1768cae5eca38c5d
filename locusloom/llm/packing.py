"""Tokenize documents and pack them into training sequences with little padding and no unnecessary splits."""

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from locusloom.functions.batches import Columns
from locusloom.functions.sql import exprs
from locusloom.llm.packing_plan import PackingStrategy, plan_windows
from locusloom.llm.ragged import Ragged, lengths_to_offsets
from locusloom.llm.text import map_texts
from locusloom.llm.tokenization import Encoder
from locusloom.operators.ordering import with_row_number
from locusloom.runtime import broadcast_if_small, stage

# Larger than other operators' batches, because each distinct word is looked up only once per batch.
BATCH_BYTES = 4 << 20


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | Path,
    eos_id: int,
    window: int = 2048,
    depth: int = 3,
    special_as_text: bool = False,
) -> DataFrame:
    """Tokenize documents (doc_id, text), append ``eos_id`` to each, and pack them into ``window``-token sequences.

    Only documents longer than the window are split, into full windows plus a remainder. The packing plan is
    computed from the histogram of chunk lengths (see ``plan_windows``), and chunks are assigned to it by rank.

    Returns one row per chunk: ``doc_id``, ``start`` and ``length`` within the document's ``doc_tokens``, ``ids`` as
    little-endian 32-bit integers, ``sequence_id`` and the ``offset`` in that sequence. Output is deterministic.

    Null or empty text yields only the EOS token. Rows with null or duplicate IDs are treated as ordinary documents,
    so a duplicate row is packed twice. Other columns are ignored, and empty input gives empty output. Special token
    strings in the text are encoded as special tokens unless ``special_as_text`` is set. The tokenizer file is only
    needed on the driver.
    """
    spark = docs.sparkSession
    chunks = stage(
        _tokenize_and_chunk(
            docs,
            Path(tokenizer_path).read_text("utf-8"),
            eos_id,
            window,
            special_as_text,
        ).selectExpr(
            "*",
            "xxhash64(doc_id, start, doc_tokens, ids) AS content",
            "monotonically_increasing_id() AS piece",
        )
    )
    histogram = np.zeros(window + 1, np.int64)
    for length, count in chunks.groupBy("length").count().collect():
        histogram[length] = count
    rank_ranges = broadcast(
        spark.createDataFrame(
            _build_sequence_assignments(plan_windows(histogram, depth), histogram)
        )
    )
    assignments = (
        with_row_number(
            chunks.select("length", "content", "piece"),
            ["length", "content", "piece"],
            "rank",
        )
        .join(rank_ranges, "length")
        .where("rank BETWEEN first_rank AND last_rank")
        .selectExpr(
            "*", "first_sequence + (rank - first_rank) div per_sequence AS sequence_id"
        )
        .selectExpr(
            "piece",
            "sequence_id",
            "sum(length) OVER (PARTITION BY sequence_id ORDER BY rank DESC) - length AS offset",
        )
    )
    return chunks.join(broadcast_if_small(assignments), "piece").drop(
        "piece", "content"
    )


def assemble_sequences(chunks: DataFrame, pad_id: int, window: int = 2048) -> DataFrame:
    """Return one row per sequence: its ``ids``, plus its chunks' ``doc_ids`` and ``lengths`` for attention masks.

    A sequence is padded to the window unless its length is a power of two, which can be batched without padding.
    """
    pad_hex = pad_id.to_bytes(4, "little").hex()
    parts_expr = "sort_array(collect_list(struct(offset, doc_id, length, ids)))"
    return (
        chunks.groupBy("sequence_id")
        .agg(*exprs(f"{parts_expr} AS parts", "sum(length) AS n_tokens"))
        .selectExpr(
            "*",
            f"unhex(repeat('{pad_hex}', if(bit_count(n_tokens) = 1, 0, {window} - n_tokens))) AS padding",
        )
        .selectExpr(
            "sequence_id",
            "n_tokens",
            "concat(aggregate(parts.ids, X'', (all_ids, more) -> concat(all_ids, more)), padding) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.length AS lengths",
        )
    )


def _tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_json: str,
    eos_id: int,
    window: int,
    special_as_text: bool,
) -> DataFrame:
    # Workers cache broadcast values across tasks, so the encoder and its word cache are reused too.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )

    def tokenize_batch(batch: pa.RecordBatch) -> Columns:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = Encoder(
                broadcast_state.value["definition"], special_as_text
            )
        tokens = broadcast_state.value["encoder"].encode(batch["text"])
        chunks = Ragged.ranges(0, tokens.lengths // window + 1)
        starts = window * chunks.values
        doc_tokens = chunks.spread(tokens.lengths + 1)
        lengths = np.minimum(doc_tokens - starts, window)
        ids = Ragged(
            np.insert(tokens.values, tokens.offsets[1:], eos_id),
            lengths_to_offsets(lengths),
        ).to_bytes()
        doc_ids = batch["doc_id"].take(chunks.owners)
        return {
            "doc_id": doc_ids,
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens,
            "ids": ids,
        }

    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    return map_texts(
        texts,
        tokenize_batch,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
        BATCH_BYTES,
    )


def _build_sequence_assignments(
    strategies: list[PackingStrategy], histogram: np.ndarray
) -> pa.Table:
    """Build a lookup table from rank ranges to sequences, where chunks are ranked globally by length."""
    next_rank = lengths_to_offsets(histogram) + 1
    sequence_id = 0
    rank_ranges = []
    for length_counts, repeats in strategies:
        for length, count in length_counts.items():
            rank_ranges.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + count * repeats - 1,
                    sequence_id,
                    count,
                )
            )
            next_rank[length] += count * repeats
        sequence_id += repeats
    column_names = [
        "length",
        "first_rank",
        "last_rank",
        "first_sequence",
        "per_sequence",
    ]
    return pa.table(
        list(np.array(rank_ranges, np.int64).reshape(-1, len(column_names)).T),
        column_names,
    )
