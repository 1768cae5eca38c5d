"""Document quality scoring with two heuristic rules and a calibrated logistic regression on hashed n-grams."""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from locusloom.functions.batches import Columns
from locusloom.functions.sql import exprs
from locusloom.llm.averaging import train_and_average
from locusloom.llm.ragged import Ragged
from locusloom.llm.rows import unwrap_row, wrap_row
from locusloom.llm.text import (
    GOLDEN_GAMMA,
    hash_spans,
    is_space,
    to_ascii_lowercase,
    hash_ngrams,
    find_byte_runs,
    is_utf8_start_byte,
    compute_text_columns,
    slice_texts_by_bytes,
    hash_words,
    find_word_spans,
)
from locusloom.runtime import broadcast_if_small, materialize_with_metrics, stage

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
STATISTICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
BASE_FAILED_CONDITION = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"

# Each n-gram type is hashed into its own block of 2^FEATURE_BITS weights; the last weight is the intercept.
WORD_ORDERS = (1, 2)
CHARACTER_ORDERS = (3, 4)
FEATURE_BITS = 17
N_WEIGHTS = (len(WORD_ORDERS + CHARACTER_ORDERS) << FEATURE_BITS) + 1

EPOCHS, LEARNING_RATE, WEIGHT_DECAY = 8, 1.0, 1e-5
SHARD_BYTES = 3 << 20
CALIBRATION_FOLDS = 5

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def text_statistics(batch: pa.Array) -> Columns:
    """Compute the ``STATISTICS_SCHEMA`` columns for each text. See ``score_quality`` for their definitions."""
    texts = Ragged.from_bytes(batch)
    data = texts.values
    starts, ends = find_word_spans(texts)
    words = starts.holding(hash_spans(data, starts.values, ends))

    line_starts, line_ends = find_byte_runs(texts, data != ord("\n"))
    has_word = np.searchsorted(starts.values, line_starts.values) < np.searchsorted(
        starts.values, line_ends
    )
    lines = line_starts.holding(hash_spans(data, line_starts.values, line_ends)).pick(
        np.flatnonzero(has_word)
    )

    windows = hash_ngrams(words, REPEAT_WINDOW)
    salted_hashes = windows.values + windows.spread(
        np.arange(len(texts), dtype=np.uint64) * GOLDEN_GAMMA
    )
    order = np.argsort(salted_hashes)
    dupes = np.flatnonzero(np.diff(salted_hashes[order]) == 0)
    dupe_starts = Ragged.ranges(words.offsets[:-1], windows.lengths).values[
        order[np.concatenate([dupes, dupes + 1])]
    ]
    is_repeat = np.zeros(len(words.values), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeat[dupe_starts + offset] = True

    return {
        "n_words": words.lengths,
        "word_chars": texts.totals(is_utf8_start_byte(data) > is_space(data)),
        "n_symbols": texts.pick(np.flatnonzero(_IS_SYMBOL.take(data))).lengths,
        "n_dup_lines": lines.lengths - lines.distinct()[0].lengths,
        "n_repeat_words": words.totals(is_repeat),
    }


def _hash_characters(texts: Ragged) -> Ragged:
    """Map each code point to an integer: its byte value if ASCII, otherwise a hash of its UTF-8 bytes."""
    starts = np.flatnonzero(is_utf8_start_byte(texts.values))
    characters = texts.pick(starts)
    values = characters.values.astype(np.uint64)
    non_ascii = np.flatnonzero(characters.values > 127)
    values[non_ascii] = hash_spans(
        texts.values,
        starts[non_ascii],
        np.append(starts, len(texts.values))[non_ascii + 1],
    )
    return characters.holding(values)


def extract_hashed_features(batch: pa.Array) -> list[tuple[Ragged, np.ndarray]]:
    """Return one sparse feature matrix per n-gram type, as (feature indices, values) with a row per text.

    Each value is the square root of the n-gram's relative frequency, so row norms do not depend on text length.
    """
    texts = to_ascii_lowercase(batch)
    words = hash_words(texts)
    characters = _hash_characters(texts)
    ngram_types = [
        *((words, n) for n in WORD_ORDERS),
        *((characters, n) for n in CHARACTER_ORDERS),
    ]
    features = []
    for type_index, (tokens, n) in enumerate(ngram_types):
        ngrams = hash_ngrams(tokens, n)
        indices = (ngrams.values >> 64 - FEATURE_BITS).astype(np.int32) + (
            type_index << FEATURE_BITS
        )
        distinct, counts = ngrams.holding(indices).distinct()
        frequencies = counts.astype(np.float32) / distinct.spread(
            len(ngram_types) * ngrams.lengths.astype(np.float32)
        )
        features.append((distinct, np.sqrt(frequencies)))
    return features


@dataclass(frozen=True)
class QualityModel:
    """Linear model with ``N_WEIGHTS`` weights. Platt scaling maps its margin to the log-odds of a good document."""

    weights: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def margins(self, batch: pa.Array) -> np.ndarray:
        terms = (
            rows.totals(self.weights.take(rows.values) * values)
            for rows, values in extract_hashed_features(batch)
        )
        return (self.weights[-1] + sum(terms)).astype(float)

    def probabilities(self, batch: pa.Array) -> np.ndarray:
        return _sigmoid(self.slope * self.margins(batch) + self.shift)


def _train_shard_sgd(shard: pa.Table) -> np.ndarray:
    """Fit logistic regression weights on one shard using stochastic gradient descent."""
    examples = []
    for chunk in slice_texts_by_bytes(shard["text"]):
        features_by_type = [
            zip(
                np.split(rows.values, rows.offsets[1:-1]),
                np.split(values, rows.offsets[1:-1]),
            )
            for rows, values in extract_hashed_features(shard["text"][chunk])
        ]
        examples += [
            tuple(map(np.concatenate, zip(*doc_features)))
            for doc_features in zip(*features_by_type)
        ]
    weights = np.zeros(N_WEIGHTS, np.float32)
    labels = shard["is_good"].to_pylist()
    for epoch in range(EPOCHS):
        learning_rate = LEARNING_RATE * (1 - epoch / EPOCHS)
        for (indices, values), label in zip(examples, labels):
            active_weights = weights.take(indices)
            step = learning_rate * (
                label - _sigmoid(active_weights @ values + weights[-1])
            )
            weights.put(
                indices,
                active_weights * (1 - learning_rate * WEIGHT_DECAY) + step * values,
            )
            weights[-1] += step
    return weights


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept. Label smoothing keeps both finite on separable data."""
    n_positive = labels.sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (len(labels) - n_positive + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    params = np.zeros(2)

    def loss(candidate: np.ndarray) -> float:
        return (
            np.logaddexp(0, design @ candidate) - targets * (design @ candidate)
        ).sum()

    while True:
        fitted = _sigmoid(design @ params)
        step = np.linalg.lstsq(
            design.T * (fitted * (1 - fitted)) @ design, design.T @ (targets - fitted)
        )[0]
        while loss(params + step) > loss(params):
            step /= 2
        if loss(params) - loss(params + step) < 1e-9:
            return tuple(params + step)
        params += step


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000, seed: int = 0
) -> QualityModel:
    """Train a quality classifier on documents (doc_id, text) and labels (doc_id, quality: 1 good, 0 bad).

    Up to ``max_examples`` labelled IDs are sampled by hash. Documents that fail the base rules are excluded, since
    scoring rejects them regardless of the model. About 80% of the examples train per-shard weights, which are then
    averaged. The rest are held out for calibration, which is skipped unless they contain both classes.

    Null IDs and null labels are ignored. An ID with multiple labels is good only if all of them are, and an ID
    with multiple texts contributes just one. With no examples, the model predicts 0.5 for every text.
    """
    sampled_labels = (
        labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(*exprs("min(int(quality)) > 0 AS is_good"))
        .orderBy(*exprs(f"xxhash64({seed}L, doc_id)", "doc_id"))
        .limit(max_examples)
    )
    examples = materialize_with_metrics(
        docs.selectExpr("doc_id", "string(text) AS text")
        .join(broadcast_if_small(sampled_labels), "doc_id")
        .groupBy("doc_id", "is_good")
        .agg(*exprs("max(text) AS text"))
        .select("*", compute_text_columns("text", text_statistics, STATISTICS_SCHEMA))
        .where(f"NOT ({BASE_FAILED_CONDITION})")
        .selectExpr(
            "text",
            "is_good",
            f"xxhash64(doc_id, {seed}L) AS order",
            f"pmod(hash(doc_id), {CALIBRATION_FOLDS}) = 0 AS calibrates",
        ),
        keep=stage,
    )
    n_shards = max(1, math.ceil(examples.n_bytes / SHARD_BYTES))
    weights = train_and_average(
        examples.frame.where("NOT calibrates"), n_shards, _train_shard_sgd
    )
    model = QualityModel(
        np.zeros(N_WEIGHTS, np.float32) if weights is None else weights
    )
    margin = compute_text_columns(
        "text", lambda batch: {"margin": model.margins(batch)}, "margin double"
    )
    calibration_rows = sorted(
        examples.frame.where("calibrates").select(margin, "is_good").collect()
    )
    if len({row.is_good for row in calibration_rows}) < 2:
        return model
    slope, shift = fit_platt_scaling(*map(np.array, zip(*calibration_rows)))
    return replace(model, slope=slope, shift=shift)


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = 0.5,
    high_threshold: float = 0.9,
) -> DataFrame:
    """Add statistics and a quality classification for each row's full ``text``, in one pass with no shuffle.

    The statistics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (non-blank
    lines that duplicate an earlier line) and ``n_repeat_words`` (words in five-word windows that occur more than
    once). ``base_failed`` flags texts with fewer than ten words or more than 20% repeated words. Any other text is
    ``kept`` if its ``probability`` of being good is at least ``threshold``. Its ``tier`` is then "high" at or above
    ``high_threshold`` and "medium" otherwise; rejected texts are "low".

    A null text has no words and fails the base rules. Rows are scored independently, so IDs and duplicate rows
    have no effect, and empty input yields empty output. Result columns replace input columns of the same name;
    all other columns are preserved.
    """
    scored = _evaluate_quality(docs, model, threshold).selectExpr(
        "*",
        f"CASE WHEN NOT kept THEN 'low' WHEN probability >= {high_threshold} THEN 'high' ELSE 'medium' END AS tier",
    )
    return unwrap_row(scored, *scored.columns[1:])


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as ``kept``, with only their original columns."""
    return unwrap_row(_evaluate_quality(docs, model, threshold).where("kept"))


def _evaluate_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    def score_batch(batch: pa.Array) -> Columns:
        return {**text_statistics(batch), "probability": model.probabilities(batch)}

    return (
        wrap_row(docs)
        .select(
            "row",
            compute_text_columns(
                "row.text", score_batch, f"{STATISTICS_SCHEMA}, probability double"
            ),
        )
        .selectExpr("*", f"{BASE_FAILED_CONDITION} AS base_failed")
        .selectExpr("*", f"NOT base_failed AND probability >= {threshold} AS kept")
    )
