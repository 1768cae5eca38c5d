import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from locusloom.llm import maxent
from locusloom.llm.averaging import train_and_average
from locusloom.llm.language_model import score_documents, train_language_model
from locusloom.llm.maxent import Vocabulary, MaxEntModel, hash_tokens
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    sort_rows,
    edge_case_documents,
    with_conflicting_columns,
    split_words,
)


def make_patterned_text(rng: random.Random) -> str:
    """Generate three-word phrases where the first word determines the third and the second is random."""
    pattern_ids = rng.choices(range(8), k=40)
    return " ".join(f"open{n} any{rng.randrange(300)} close{n}" for n in pattern_ids)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(18)
    return [
        (doc_id, make_patterned_text(rng), "a") for doc_id in range(600)
    ] + edge_case_documents()


@pytest.fixture(scope="module")
def counts(rows) -> Counter:
    return Counter(
        token for _, text, _ in rows for token in [*split_words(text, lower=True), None]
    )


@pytest.fixture(scope="module")
def model(spark, rows):
    docs = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))
    return train_language_model(
        docs, table_bits=16, lexicon_size=200, shard_tokens=15_000
    )


def test_counts_and_base_scores_are_exact_with_rare_and_unknown_tokens(
    spark, rows, counts, model
):
    eval_rows = [*rows[-40:], (7000, "never seen OPEN1 never", "a")]
    docs = with_conflicting_columns(spark.createDataFrame(eval_rows, DOCUMENTS_SCHEMA))
    expected = []
    for doc_id, text, _ in eval_rows:
        token_counts = [
            counts[token] for token in [*split_words(text, lower=True), None]
        ]
        base_score = sum(
            math.log10((count + 0.1) / (counts.total() + 0.1 * (len(counts) + 1)))
            for count in token_counts
        )
        expected.append(
            (
                doc_id,
                len(token_counts),
                sum(map(bool, token_counts)),
                round(base_score, 4),
            )
        )
    actual = score_documents(docs, model).collect()
    assert sort_rows((*row[:3], round(row[3], 4)) for row in actual) == sort_rows(
        expected
    )
    assert (
        model.n_tokens == counts.total()
        and 0 < len(model.lexicon.tokens) <= 200 < model.rare_tokens.n_rows
    )


@pytest.mark.parametrize("context", ["", "open3 any7", "some other words"])
def test_next_token_probabilities_sum_to_one(counts, model, context):
    outcomes = {**counts, "unknown": 0}
    tokens = hash_tokens(pa.array([f"{context} {token or ''}" for token in outcomes]))
    lifts = MaxEntModel(model.lexicon, model.state).lifts(
        tokens, model.lexicon.find(tokens.values)
    )
    unigram = (np.array(list(outcomes.values())) + 0.1) / model.lexicon.total_mass
    assert unigram @ 10 ** lifts[
        tokens.offsets[:-1] + len(context.split())
    ] == pytest.approx(1, abs=1e-5)


def test_held_out_text_scores_above_unigram_baseline_and_corrupted_text(spark, model):
    text = make_patterned_text(random.Random(19))
    words = text.split()
    words[2::3] = words[-1::-3]
    docs = spark.createDataFrame(
        [(1, text, "a"), (2, " ".join(words), "a")], DOCUMENTS_SCHEMA
    )
    original, corrupted = sorted(score_documents(docs, model).collect())
    assert original.base_score == pytest.approx(corrupted.base_score)
    assert (
        original.score > original.base_score + 40
        and original.score > corrupted.score + 20
    )


@pytest.mark.parametrize("lexicon_size", [10, 10_000])
def test_each_word_is_a_distinct_output_class(spark, lexicon_size):
    # Synthetic bigrams where each cue determines the next word.
    rng, n_words = random.Random(21), 600
    rows = [
        (
            i,
            " ".join(f"cue{n} word{n}" for n in rng.sample(range(n_words), n_words)),
            "a",
        )
        for i in range(60)
    ]
    trained_model = train_language_model(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), lexicon_size=lexicon_size
    )
    candidates = spark.createDataFrame(
        [(n, f"cue7 word{n}", "a") for n in range(n_words)], DOCUMENTS_SCHEMA
    )
    best, second = (
        score_documents(candidates, trained_model)
        .orderBy("score", ascending=False)
        .take(2)
    )
    assert best.doc_id == 7 and best.score > second.score + 0.3


def test_probabilities_sum_to_one_with_one_leaf_per_rare_token(model):
    rare_tokens = model.rare_tokens.frame.orderBy("place").collect()
    assert [row.place for row in rare_tokens] == list(
        range(len(model.lexicon.tokens), model.lexicon.unknown_place)
    )
    unigram = (
        np.array([*model.lexicon.counts, *(row["count"] for row in rare_tokens), 0])
        + 0.1
    ) / model.lexicon.total_mass
    tokens = hash_tokens(pa.array(["open3"] * len(unigram)))
    lifts = MaxEntModel(model.lexicon, model.state).lifts(
        tokens, np.arange(len(unigram)).repeat(2)
    )[1::2]
    assert unigram @ 10**lifts == pytest.approx(1, abs=1e-5)


def test_model_trained_on_empty_input_treats_all_tokens_as_unknown(spark):
    empty_docs = spark.createDataFrame([], DOCUMENTS_SCHEMA)
    empty_model = train_language_model(empty_docs, table_bits=8, n_steps=1)
    assert score_documents(empty_docs, empty_model).collect() == []
    assert tuple(
        score_documents(
            spark.createDataFrame([(1, "a", "")], DOCUMENTS_SCHEMA), empty_model
        ).first()
    ) == (1, 2, 0, 0, 0, 1)


def test_weights_are_averaged_across_multiple_aggregation_levels(spark):
    df = spark.range(20).selectExpr("id AS order")
    mean = train_and_average(
        df, 5, lambda shard: np.arange(40) * shard["order"][0].as_py(), fan_in=2
    )
    assert mean.tolist() == (2 * np.arange(40)).tolist()


@pytest.mark.parametrize("table_bits", [4, 16])
def test_gradient_updates_accumulate_for_repeated_weight_rows(table_bits):
    rng = random.Random(20)
    tokens = hash_tokens(
        pa.array([*(make_patterned_text(rng) for _ in range(18)), "same " * 200, None])
    )
    distinct, counts = np.unique(tokens.values, return_counts=True)
    order = np.argsort(-counts)
    vocabulary = Vocabulary(
        distinct[order], counts[order], counts.sum() + 0.1 * (len(counts) + 1)
    )
    initial_state = MaxEntModel.initial_state(table_bits)
    maxent_model = MaxEntModel(vocabulary, initial_state)
    maxent_model.learn(tokens)

    weights = np.zeros(maxent_model.weights.shape)
    update_counts = np.zeros(maxent_model.n_rows)
    for rows, priors, outcomes in maxent_model._choices(
        tokens, vocabulary.find(tokens.values)
    ):
        unnormalized = priors * np.exp(weights[rows].sum(0))
        gradients = np.eye(maxent.WIDTH)[
            outcomes % maxent.WIDTH
        ] - unnormalized / unnormalized.sum(1, keepdims=True)
        update_counts += np.bincount(rows.ravel(), minlength=len(update_counts))
        for (_, example), row in np.ndenumerate(rows):
            weights[row] += (
                gradients[example] * maxent.RATE / (maxent.DAMPING + update_counts[row])
            )
    assert np.allclose(maxent_model.weights, weights, atol=1e-5) and np.array_equal(
        maxent_model.uses, update_counts
    )
    assert weights.any() and not initial_state.any()
