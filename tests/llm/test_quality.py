from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from locusloom.llm import quality
from locusloom.llm.queries import read_corpus_table
from tests.helpers import data_dir, get_physical_plan
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    sort_rows,
    edge_case_documents,
    with_conflicting_columns,
    split_words,
)

LABELS_SCHEMA = "doc_id long, quality int"
STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def count_by_hand(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none()
        | st.lists(
            st.sampled_from(["a ", "a\n", "A ", *"é😀#\n\r\xa0"]), max_size=60
        ).map("".join)
    )
)
def test_text_statistics_match_reference(texts):
    actual = quality.text_statistics(pa.array(texts, pa.string()))
    assert list(zip(*(actual[name].tolist() for name in STATISTIC_COLUMNS))) == list(
        map(count_by_hand, texts)
    )


def test_margins_are_independent_of_batching():
    model = quality.QualityModel(
        np.random.default_rng(13).normal(size=quality.N_WEIGHTS).astype(np.float32)
    )
    texts = pa.array([text for _, text, _ in edge_case_documents()])
    assert model.margins(texts) == pytest.approx(
        [model.margins(texts[i : i + 1])[0] for i in range(len(texts))]
    )


def test_platt_scaling_recovers_true_parameters():
    rng = np.random.default_rng(14)
    margins = rng.normal(size=50_000)
    labels = rng.random(50_000) < 1 / (1 + np.exp(1 - 3 * margins))
    assert quality.fit_platt_scaling(margins, labels) == pytest.approx((3, -1), abs=0.1)


def test_model_predicts_held_out_labels(spark):
    docs, labels = (
        read_corpus_table(spark, data_dir("sf0.1"), name)
        for name in ("documents", "labels")
    )
    model = quality.train_quality_model(
        docs, labels.where("doc_id % 2 = 0"), max_examples=1500
    )
    scored = quality.score_quality(
        docs.join(labels.where("doc_id % 2 = 1"), "doc_id"), model
    ).where("NOT base_failed")
    y_true, y_pred, probability = np.array(
        scored.select("quality", "kept", "probability").collect()
    ).T
    assert y_pred[y_true == 1].mean() > 0.99 and y_pred[y_true == 0].mean() < 0.1
    assert np.mean((probability - y_true) ** 2) < 0.01


def test_handles_edge_case_documents_and_labels(spark):
    # 10 repeated words out of 50 is exactly the maximum allowed ratio; 10 out of 49 exceeds it.
    rows = [
        (n, "a b c d e " * 2 + " ".join(map(str, range(n - 10))), "a") for n in (49, 50)
    ] + edge_case_documents()
    docs = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))
    labels = spark.createDataFrame(
        [(9001, 1), (9001, 1), (None, 0), (-5, None), (8000, 0), (8008, 1)],
        LABELS_SCHEMA,
    )
    model = quality.train_quality_model(docs, with_conflicting_columns(labels))
    scored = quality.score_quality(docs, model).collect()
    assert sort_rows(row[:3] for row in scored) == sort_rows(rows)
    for row in scored:
        assert tuple(row[name] for name in STATISTIC_COLUMNS) == count_by_hand(row.text)
        assert (
            row.kept
            != row.base_failed
            == (row.n_words < 10 or 5 * row.n_repeat_words > row.n_words)
        )
    assert {row.doc_id: row.kept for row in scored if row.doc_id in (49, 50)} == {
        49: False,
        50: True,
    }
    filtered = quality.drop_low_quality(docs, model)
    assert filtered.columns == docs.columns and filtered.count() == sum(
        row.kept for row in scored
    )
    assert get_physical_plan(filtered).count(
        ") ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(filtered)


def test_empty_training_set_produces_neutral_model(spark):
    docs = spark.createDataFrame([], DOCUMENTS_SCHEMA)
    model = quality.train_quality_model(docs, spark.createDataFrame([], LABELS_SCHEMA))
    assert model.probabilities(pa.array(["any text"])).tolist() == [0.5]
    assert quality.score_quality(docs, model).collect() == []
