"""Vectorized extraction of words and n-grams from batches of UTF-8 text, represented as 64-bit hashes.

Words are delimited by ASCII whitespace: the space and the control characters from tab to carriage return.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, expr, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from locusloom.functions.batches import Columns, map_batches, to_record_batch
from locusloom.llm.ragged import Ragged, slice_by_size

# Bytes of text to process at a time; NumPy's temporary arrays can be a dozen or more times this size.
SLICE_BYTES = 1 << 19

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_BYTE_PREFIX_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which every input bit affects every output bit."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the full contents of each byte span in 8-byte blocks."""
    blocks = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )

    def hash_block(pos: np.ndarray, n_left: np.ndarray) -> np.ndarray:
        return mix64(
            (blocks[pos] & _BYTE_PREFIX_MASKS[np.minimum(n_left, 8)])
            + n_left.astype(np.uint64) * GOLDEN_GAMMA
        )

    lengths = ends - starts
    hashes = hash_block(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    tails = Ragged.ranges(1, (lengths[long_spans] - 1) // 8)
    pos = tails.spread(starts[long_spans]) + 8 * tails.values
    hashes[long_spans] = mix64(
        hashes[long_spans]
        + tails.totals(hash_block(pos, tails.spread(ends[long_spans]) - pos))
    )
    return hashes


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 32) | (data - np.uint8(9) < 5)


def is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    return (data & 0xC0) != 0x80


def find_byte_runs(texts: Ragged, mask: np.ndarray) -> tuple[Ragged, np.ndarray]:
    """Return the start and end offsets of each text's runs of bytes where ``mask`` is true."""
    prev_mask = np.concatenate([[False], mask])
    next_mask = np.concatenate([mask, [False]])
    prev_mask[texts.offsets] = next_mask[texts.offsets] = False
    starts = np.flatnonzero(mask > prev_mask[:-1])
    return (
        Ragged(starts, np.searchsorted(starts, texts.offsets)),
        np.flatnonzero(mask > next_mask[1:]) + 1,
    )


def find_word_spans(texts: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return the start and end byte offsets of the words in each text."""
    return find_byte_runs(texts, ~is_space(texts.values))


def hash_words(texts: Ragged) -> Ragged:
    starts, ends = find_word_spans(texts)
    return starts.holding(hash_spans(texts.values, starts.values, ends))


def to_ascii_lowercase(texts: pa.Array) -> Ragged:
    """Return the bytes of each text with ASCII letters lowercased."""
    return Ragged.from_bytes(pc.ascii_lower(texts))


def hash_ngrams(tokens: Ragged, n: int) -> Ragged:
    """Hash every n-gram in each row. Rows with fewer than ``n`` tokens yield no hashes."""
    n_windows = max(len(tokens.values) - n + 1, 0)
    rolling_hashes = tokens.values[:n_windows].astype(np.uint64)
    for offset in range(1, n):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += tokens.values[offset : offset + n_windows]
    within_row = np.ones(len(tokens.values) + n, bool)
    for offset in range(1, n):
        within_row[tokens.offsets - offset] = False
    lengths = np.maximum(tokens.lengths - n + 1, 0)
    return Ragged(
        mix64(rolling_hashes[within_row[:n_windows]]),
        np.concatenate([[0], np.cumsum(lengths)]),
    )


def slice_texts_by_bytes(
    texts: pa.Array | pa.ChunkedArray, target_bytes: int = SLICE_BYTES
) -> list[slice]:
    """Return slices covering about ``target_bytes`` each of a string or binary column. Values are never split."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), target_bytes)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    target_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to batches of rows, each holding about ``target_bytes`` in its last column."""

    def process_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        return (
            func(batch[chunk])
            for chunk in slice_texts_by_bytes(batch.columns[-1], target_bytes)
        )

    return map_batches(df, process_batch, schema)


def compute_text_columns(
    text_column: str, func: Callable[[pa.Array], Columns], schema: str
) -> Column:
    """Build a select expression for the columns ``func`` computes. Only ``text_column`` is sent to Python."""
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        batches = (
            to_record_batch(func(texts[chunk]), arrow_schema)
            for chunk in slice_texts_by_bytes(texts)
        )
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    return inline(
        array(arrow_udf(process_batch, return_type)(expr(f"string({text_column})")))
    )
