import random
from fractions import Fraction

import numpy as np
import pytest

from locusloom.llm.jaccard import drop_near_duplicates, jaccard_join
from locusloom.llm.partenum import PartEnum, count_overlaps
from locusloom.llm.ragged import Ragged, lengths_to_offsets
from tests.llm import corpus
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    apply_random_edits,
    sort_rows,
    random_text,
    with_conflicting_columns,
    split_words,
)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Pairs above and below the thresholds, a near-duplicate cluster, an edit chain, and boilerplate-heavy texts."""
    rng = random.Random(4)
    texts = [random_text(rng, n_words) for n_words in (4, 12, 13, 25, 60, 61, 200, 900)]
    texts += [
        apply_random_edits(rng, text, rng.randrange(2 + len(text) // 100))
        for text in texts
        for _ in range(7)
    ]
    base_text = random_text(rng, 150)
    boilerplate = random_text(rng, 80)
    texts += [
        apply_random_edits(rng, base_text, rng.randrange(6)) for _ in range(70)
    ] + [base_text.upper()] * 5
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 3))
    texts += [f"{boilerplate} {random_text(rng, n_words)}" for n_words in range(1, 40)]
    ids = rng.sample(range(1000), len(texts))
    return [
        (doc_id, text, "a") for doc_id, text in zip(ids, texts)
    ] + corpus.edge_case_documents()


def compare_all_pairs(rows: list[tuple], n: int, min_pct: int) -> list[tuple]:
    doc_words = [split_words(text, lower=True) for _, text, _ in rows]
    shingle_sets = [
        {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))} - {()}
        for words in doc_words
    ]
    neighbours = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if i != j
            and 0 < (100 + min_pct) * len(a & b) >= min_pct * (len(a) + len(b))
        ]
        for i, a in enumerate(shingle_sets)
    ]
    labels = corpus.brute_force_components([row[0] for row in rows], neighbours)
    return [
        (row[0], len(shingles), component, degree)
        for row, shingles, (degree, component) in zip(rows, shingle_sets, labels)
    ]


def test_join_with_small_blocks_matches_brute_force(spark, rows):
    docs = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))
    actual = jaccard_join(docs, 3, 0.9, block_shingles=1500).collect()
    assert sort_rows(actual) == sort_rows(compare_all_pairs(rows, 3, 90))


def test_deduplication_keeps_min_id_per_component(spark, rows):
    docs = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))
    deduplicated = drop_near_duplicates(docs, block_shingles=400)
    expected = {
        row
        for row, labelled in zip(rows, compare_all_pairs(rows, 5, 80))
        if labelled[2] == row[0]
    }
    assert deduplicated.columns == docs.columns
    assert sort_rows(row[:3] for row in deduplicated.collect()) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    docs = spark.createDataFrame([], DOCUMENTS_SCHEMA)
    assert jaccard_join(docs).collect() == drop_near_duplicates(docs).collect() == []


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(9, 10)])
def test_sets_at_threshold_share_minimum_signature_count(threshold):
    rng = np.random.default_rng(5)
    scheme = PartEnum(threshold)
    for union_size in [*range(10, 300), 5000]:
        values = rng.integers(0, 1 << 64, union_size, np.uint64)
        n_different = int(union_size * (1 - threshold))
        for n_dropped in (0, n_different // 2):
            a = values[n_dropped:]
            b = values[: union_size - n_different + n_dropped]
            signatures, set_ids, min_shared = scheme.signatures(
                Ragged(np.append(a, b), lengths_to_offsets([len(a), len(b)]))
            )
            shared = np.intersect1d(signatures[set_ids == 0], signatures[set_ids == 1])
            min_counts = [
                min_shared[signatures % 2 == parity].max(initial=1) for parity in (0, 1)
            ]
            assert (np.bincount(shared % 2, minlength=2) >= min_counts).any()


def test_similarity_threshold_is_inclusive():
    values = np.random.default_rng(6).integers(0, 1 << 64, 20, np.uint64)
    sets = Ragged(
        np.concatenate([values, values[:18], values[3:]]),
        lengths_to_offsets([20, 18, 17]),
    )
    assert np.argwhere(PartEnum(Fraction(9, 10)).similar(sets, sets)).tolist() == [
        [0, 1],
        [1, 0],
    ]


def test_overlap_counts_match_matrix_product():
    rng = np.random.default_rng(7)
    left, right = (
        rng.random((n_rows, 400)) < np.linspace(0, 1, 400) ** 6 for n_rows in (90, 70)
    )
    actual = count_overlaps(left.nonzero()[::-1], right.nonzero()[::-1], (90, 70))
    assert (actual == left.astype(int) @ right.T).all()
