import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from locusloom.llm.mixing import (
    compute_capped_targets,
    sample_shard_counts,
    mix_sources,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    sort_rows,
    edge_case_documents,
    random_text,
    with_conflicting_columns,
    split_words,
)

BLOCK_SIZE = 50


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(8)
    return [
        (doc_id, random_text(rng, rng.randrange(1, 300)), rng.choice("aaabc"))
        for doc_id in range(150)
    ] + edge_case_documents()


@pytest.fixture(scope="module")
def mixture(spark, rows):
    docs = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))
    return mix_sources(docs, (1, 2, 3), block_words=BLOCK_SIZE, shard_blocks=8)


@pytest.fixture(scope="module")
def spans(mixture):
    return mixture.spans.collect()


def test_excess_from_capped_sources_is_redistributed():
    # Redistributing the first source's excess pushes the second over its own cap.
    assert compute_capped_targets(
        [1, 9, 90, 0, 5], [3, 1, 1, 2, 0], Fraction(100), 3
    ) == [3, 27, 70, 0, 0]
    assert compute_capped_targets([1, 2], [1, 1], Fraction(100), 3) == [3, 6]


def test_shard_counts_are_multinomial_and_capped_by_available_blocks():
    rng = np.random.default_rng(9)
    counts = np.array(
        [
            sample_shard_counts(rng, np.array([10**6, 3 * 10**6]), 400)
            for _ in range(2000)
        ]
    )
    assert counts[:, 0].mean() == pytest.approx(100, abs=1) and counts[
        :, 0
    ].var() == pytest.approx(75, rel=0.1)
    assert sample_shard_counts(rng, np.array([3, 0, 5]), 8).tolist() == [3, 0, 5]


def test_every_source_meets_its_target(mixture, rows):
    usage = mixture.usage().collect()
    sizes = Counter()
    sampled_words = Counter()
    assert sort_rows((row.doc_id, row.size, row.source) for row in usage) == sort_rows(
        (doc_id, len(split_words(text)), source) for doc_id, text, source in rows
    )
    for row in usage:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    sources = ["B", "a", "b", "c", "é", None]
    targets = dict(
        zip(
            sources,
            compute_capped_targets(
                [sizes[name] for name in sources], [1, 2, 3] * 2, sizes.total(), 3
            ),
        )
    )
    assert sampled_words == {name: round(target) for name, target in targets.items()}
    for row in usage:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(float(targets[row.source])),
        )
        epochs = targets[row.source] // row.source_size
        assert epochs * row.size <= row.taken <= min(epochs + 1, 3) * row.size


def test_blocks_are_contiguous_and_spans_do_not_overlap_within_an_epoch(spans):
    blocks = defaultdict(list)
    slots = defaultdict(set)
    for span in sorted(spans, key=lambda span: span.offset):
        assert span.offset == sum(
            previous.length for previous in blocks[span.shard, span.slot]
        )
        blocks[span.shard, span.slot].append(span)
        slots[span.shard].add(span.slot)
    assert all(
        slot_ids == set(range(len(slot_ids))) and 4 <= len(slot_ids) <= 8
        for slot_ids in slots.values()
    )
    partial_block_starts = [
        block[0]
        for block in blocks.values()
        if sum(span.length for span in block) != BLOCK_SIZE
    ]
    assert (
        max(
            Counter((span.source, span.epoch) for span in partial_block_starts).values()
        )
        == 1
    )
    positions = [
        (span.key, span.epoch, pos)
        for span in spans
        for pos in range(span.start, span.start + span.length)
    ]
    assert len(positions) == len(set(positions))


def test_excerpt_words_match_spans(mixture, spans):
    words_by_key = {
        row.key: split_words(row.row.text) for row in mixture.rows.collect()
    }
    expected = Counter(
        (s.doc_id, word)
        for s in spans
        for word in words_by_key[s.key][s.start : s.start + s.length]
    )
    excerpts = mixture.excerpts().collect()
    assert (
        Counter(
            (row.doc_id, word) for row in excerpts for word in split_words(row.text)
        )
        == expected
    )
    assert {row.length for row in excerpts} == {"mine"}


def test_mixture_is_independent_of_row_order_and_partitioning(spark, rows, spans):
    docs = with_conflicting_columns(
        spark.createDataFrame(rows[::-1], DOCUMENTS_SCHEMA)
    ).repartition(3)
    assert sort_rows(
        mix_sources(
            docs, (1, 2, 3), block_words=BLOCK_SIZE, shard_blocks=8
        ).spans.collect()
    ) == sort_rows(spans)


def test_applies_named_weights_and_budget(spark):
    docs = spark.createDataFrame(
        [(1, "a b c d", "x"), (2, "e f", "y"), (3, "g h", "unnamed")], DOCUMENTS_SCHEMA
    )
    usage = mix_sources(docs, {"x": 1, "y": 3}, budget=0.5).usage()
    assert sorted((row.doc_id, row.taken) for row in usage.collect()) == [
        (1, 1),
        (2, 3),
        (3, 0),
    ]


@pytest.mark.parametrize("given", [[], [(1, None, None)]])
def test_corpus_without_words_returns_empty_mixture(spark, given):
    mixed = mix_sources(spark.createDataFrame(given, DOCUMENTS_SCHEMA), (1, 2))
    assert [row.taken for row in mixed.usage().collect()] == [0] * len(
        given
    ) and mixed.excerpts().collect() == []
