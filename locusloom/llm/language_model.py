"""Train a hashed maximum-entropy language model on a full corpus, and score documents with it.

The vocabulary stays in a Spark table. Tasks hold only the weights and a lexicon of frequent tokens; the counts
and vocabulary indices of rare tokens are joined in, so a frequent token is never used as a join key.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from locusloom.functions.batches import Columns, map_batches
from locusloom.functions.sql import exprs
from locusloom.llm.averaging import train_and_average
from locusloom.llm.maxent import (
    CONTEXT_OFFSETS,
    SMOOTHING,
    Vocabulary,
    MaxEntModel,
    hash_contexts,
    hash_tokens,
)
from locusloom.llm.ragged import Ragged, slice_by_size
from locusloom.llm.text import (
    SLICE_BYTES,
    map_texts,
    compute_text_columns,
    slice_texts_by_bytes,
)
from locusloom.operators.ordering import with_row_number
from locusloom.runtime import Measured, materialize_with_metrics, salted_join, stage

# Token counts are pre-aggregated over this many bytes of text before being passed to Spark.
TOKEN_COUNT_BATCH_BYTES = 32 << 20


@dataclass(frozen=True)
class LanguageModel:
    n_tokens: int
    lexicon: Vocabulary
    # Training tokens outside the lexicon, as (token, count, place), where place is the vocabulary index.
    rare_tokens: Measured
    state: np.ndarray


def train_language_model(
    docs: DataFrame,
    table_bits: int = 18,
    lexicon_size: int = 1 << 18,
    n_steps: int = 3,
    shard_tokens: int = 3_000_000,
) -> LanguageModel:
    """Train on all tokens of the documents (doc_id, text): their ASCII-lowercased words plus an end token.

    Documents are hash-partitioned across ``n_steps`` steps. In each step, shards of about ``shard_tokens`` tokens
    run gradient ascent from the current weights, and their results are averaged. The weight table has
    2^``table_bits`` rows. Every distinct token is a separate outcome; tasks look up the ``lexicon_size`` most
    frequent locally, and Spark joins in the rest.

    Null text is treated as empty and yields only the end token. IDs only determine training order, so they may be
    null or duplicated; duplicate rows are counted each time. Other columns are ignored. With empty input, every
    token is unknown.
    """
    texts = docs.selectExpr("doc_id", "string(text) AS text")
    partial_counts = map_texts(
        texts.select("text"),
        _count_tokens,
        "token long, count long",
        TOKEN_COUNT_BATCH_BYTES,
    )
    vocabulary = stage(
        partial_counts.groupBy("token").agg(*exprs("sum(count) AS count"))
    )
    histogram = vocabulary.groupBy(*exprs("floor(8 * log2(count))")).agg(
        *exprs("count(*)", "sum(count)", "max(count)")
    )
    n_distinct = n_tokens = max_rare_count = 0
    for _, bucket_size, bucket_tokens, bucket_max_count in sorted(
        histogram.collect(), reverse=True
    ):
        n_distinct = n_distinct + bucket_size
        n_tokens = n_tokens + bucket_tokens
        if n_distinct > lexicon_size:
            max_rare_count = max(max_rare_count, bucket_max_count)
    frequent = vocabulary.where(f"count > {max_rare_count}").toArrow()
    frequent = frequent.sort_by([("count", "descending"), ("token", "ascending")])
    total_mass = n_tokens + SMOOTHING * (n_distinct + 1)
    rare_df = vocabulary.where(f"count <= {max_rare_count}")
    rare_histogram = sorted(
        map(tuple, rare_df.groupBy("count").agg(*exprs("count(*) AS size")).collect()),
        reverse=True,
    )
    lexicon = Vocabulary(
        frequent["token"].to_numpy().view(np.uint64),
        frequent["count"].to_numpy(),
        total_mass,
        tuple(rare_histogram),
    )
    ranked_df = with_row_number(
        rare_df.selectExpr("token", "-count AS rarity"), ["rarity", "token"], "number"
    )
    indexed_df = ranked_df.selectExpr(
        "token", "-rarity AS count", f"number - 1 + {len(frequent)}L AS place"
    )
    rare_tokens = materialize_with_metrics(indexed_df, keep=stage)

    state = MaxEntModel.initial_state(table_bits)
    n_shards = max(1, math.ceil(n_tokens / n_steps / shard_tokens))
    training_docs = texts.selectExpr(
        f"pmod(hash(doc_id), {n_steps}) AS step",
        "xxhash64(doc_id, text) AS order",
        "text",
    )
    rows = training_docs.unionByName(
        _build_shard_vocabularies(training_docs, n_shards, lexicon, rare_tokens),
        allowMissingColumns=True,
    )
    for step in range(n_steps):
        state = _train_step(
            rows.where(f"step = {step}").drop("step"), n_shards, lexicon, state
        )
    return LanguageModel(n_tokens, lexicon, rare_tokens, state)


def _count_tokens(batch: pa.RecordBatch) -> Columns:
    token_hashes = [
        hash_tokens(batch["text"][chunk]).values
        for chunk in slice_texts_by_bytes(batch["text"])
    ]
    tokens, counts = np.unique(
        np.concatenate(token_hashes).view(np.int64), return_counts=True
    )
    return {"token": tokens, "count": counts}


def _build_shard_vocabularies(
    training_docs: DataFrame, n_shards: int, lexicon: Vocabulary, rare_tokens: Measured
) -> DataFrame:
    """Return (step, order, token, place) for each shard's rare tokens, where ``order`` routes the row to that shard."""

    def extract_rare_tokens(batch: pa.RecordBatch) -> Columns:
        tokens = hash_tokens(batch["text"])
        rare = tokens.pick(np.flatnonzero(lexicon.find(tokens.values) < 0))
        steps = batch["step"].to_numpy()
        shards = batch["order"].to_numpy() % n_shards
        return {
            "step": rare.spread(steps),
            "order": rare.spread(shards),
            "token": rare.values.view(np.int64),
        }

    rare_occurrences = map_texts(
        training_docs, extract_rare_tokens, "step int, order long, token long"
    )
    return stage(
        rare_occurrences.join(rare_tokens.select("token", "place").as_lookup(), "token")
    )


def _train_step(
    rows: DataFrame, n_shards: int, lexicon: Vocabulary, state: np.ndarray
) -> np.ndarray:
    def train_shard(shard: pa.Table) -> np.ndarray:
        maxent = MaxEntModel(lexicon, state)
        text_indices = np.flatnonzero(shard["token"].is_null())
        rare, first_indices = np.unique(
            shard["token"].drop_null().to_numpy().view(np.uint64), return_index=True
        )
        rare_lookup = pd.Index(rare)
        rare_vocab_indices = shard["place"].drop_null().to_numpy()[first_indices]
        for chunk in slice_by_size(
            pc.binary_length(shard["text"]).fill_null(0).to_numpy()[text_indices],
            SLICE_BYTES,
        ):
            tokens = hash_tokens(shard["text"].take(text_indices[chunk]))
            vocab_indices = lexicon.find(tokens.values)
            vocab_indices[vocab_indices < 0] = rare_vocab_indices[
                rare_lookup.get_indexer(tokens.values[vocab_indices < 0])
            ]
            maxent.learn(tokens, vocab_indices)
        return np.subtract(maxent.state, state, out=maxent.state)

    delta = train_and_average(rows, n_shards, train_shard)
    return state if delta is None else state + delta


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score the full text of each document (doc_id, text).

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` (log10 probability under
    a unigram model with additive smoothing of 0.1), ``score`` (log10 probability under the trained model) and
    ``perplexity`` (per token, derived from ``score``). Both models treat all unknown tokens as a single outcome.

    Null or empty text is scored as just the end token. Rows are scored independently, regardless of ID, so
    duplicate rows get equal scores. Other columns are ignored, and empty input produces empty output.
    """
    lexicon = model.lexicon
    maxent = MaxEntModel(model.lexicon, model.state)

    def score_texts(texts: pa.Array) -> Columns:
        tokens = hash_tokens(texts)
        vocab_indices = lexicon.find(tokens.values)
        rare = tokens.pick(np.flatnonzero(vocab_indices < 0))
        counts = np.append(lexicon.counts, 0)[vocab_indices]
        contexts = hash_contexts(tokens).T[vocab_indices < 0]
        context_bytes = Ragged(
            contexts.ravel(), contexts.shape[1] * np.arange(len(contexts) + 1)
        ).to_bytes()
        return {
            "n_tokens": tokens.lengths,
            "as_if_unknown": tokens.totals(
                np.log10((counts + SMOOTHING) / lexicon.total_mass)
            ),
            "lift": tokens.totals(maxent.lifts(tokens, vocab_indices)),
            "n_rare": rare.lengths,
            "rare": pa.ListArray.from_arrays(rare.offsets, rare.values.view(np.int64)),
            "contexts": pa.ListArray.from_arrays(rare.offsets, context_bytes),
        }

    def score_rare_tokens(batch: pa.RecordBatch) -> Iterator[Columns]:
        contexts = (
            Ragged.from_bytes(batch["context"], np.uint32)
            .values.reshape(-1, len(CONTEXT_OFFSETS))
            .T.copy()
        )
        lifts = maxent.lifts_in_class(
            contexts, batch["place"].fill_null(lexicon.unknown_place).to_numpy()
        )
        yield {"key": batch["key"], "count": batch["count"], "lift": lifts}

    schema = "n_tokens long, as_if_unknown double, lift double, n_rare long, rare array<long>, contexts array<binary>"
    partial_scores = docs.select(
        "doc_id", compute_text_columns("text", score_texts, schema)
    )
    keyed_scores = stage(
        partial_scores.selectExpr("*", "monotonically_increasing_id() AS key")
    )
    rare_occurrences = keyed_scores.selectExpr(
        "key", "inline(arrays_zip(rare, contexts)) AS (token, context)"
    )
    indexed_df = salted_join(
        rare_occurrences, model.rare_tokens, ["token"], "left"
    ).drop("token")
    corrections = (
        map_batches(indexed_df, score_rare_tokens, "key long, count long, lift double")
        .groupBy("key")
        .agg(
            *exprs(
                "count(count) AS n_found",
                f"sum(log10(1 + count / {SMOOTHING}D)) AS gain",
                "sum(lift) AS rest",
            )
        )
    )
    return (
        keyed_scores.join(corrections, "key", "left")
        .selectExpr(
            "*",
            "n_tokens - n_rare + nvl(n_found, 0) AS n_known",
            "as_if_unknown + nvl(gain, 0) AS base_score",
        )
        .selectExpr(
            "doc_id",
            "n_tokens",
            "n_known",
            "base_score",
            "base_score + lift + nvl(rest, 0) AS score",
        )
        .selectExpr("*", "pow(10, -score / n_tokens) AS perplexity")
    )
