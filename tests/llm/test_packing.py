import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from locusloom.llm.packing import assemble_sequences, pack_documents
from locusloom.llm.packing_plan import plan_windows, solve_repeats
from locusloom.llm.queries import get_default_tokenizer_path
from locusloom.llm.tokenization import Encoder
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    sort_rows,
    edge_case_documents,
    random_text,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"ab1.,'é😀’ \n\t\r\x00\x1c\x85\xa0\u1680\u2003\u2028\u3000",
    "  ",
    "'s",
    "'re",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(str(get_default_tokenizer_path()))


@pytest.fixture(scope="module")
def encoder(tokenizer) -> Encoder:
    return Encoder(tokenizer.to_str())


def encode_token_ids(encoder: Encoder, texts: list) -> list[list[int]]:
    encoded = encoder.encode(pa.array(texts, pa.string())).to_bytes()
    return [np.frombuffer(ids, "<u4").tolist() for ids in encoded.tolist()]


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    assert encoder.by_word
    assert encode_token_ids(encoder, texts) == [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_other_tokenizers_fall_back_to_full_text_encoding():
    word_tokenizer = Tokenizer.from_file(
        str(get_default_tokenizer_path().with_name("word_bpe_49k.json"))
    )
    expected = word_tokenizer.encode("Two  Words.", add_special_tokens=False).ids
    assert encode_token_ids(Encoder(word_tokenizer.to_str()), ["Two  Words."]) == [
        expected
    ]


def test_special_tokens_can_be_encoded_as_plain_text(tokenizer, encoder):
    assert encode_token_ids(encoder, [" <|endoftext|>"]) == [[220, 50256]]
    assert (
        50256
        not in encode_token_ids(
            Encoder(tokenizer.to_str(), special_as_text=True), [" <|endoftext|>"]
        )[0]
    )


def test_least_squares_satisfies_kkt_conditions():
    rng = np.random.default_rng(10)
    combinations = rng.integers(0, 30, (60, 3))
    targets = rng.integers(0, 100, 30) ** 2.0
    weights = rng.random(30)
    repeats = solve_repeats(combinations, targets, weights)
    matrix = weights * np.array(
        [np.bincount(row, minlength=30) for row in combinations]
    )
    gradient = matrix @ (weights * targets - repeats @ matrix)
    assert (
        repeats.min() == 0
        and gradient.max() < 1e-3
        and np.abs(gradient[repeats > 0]).max() < 1e-3
    )


def test_least_squares_finds_perfect_packing_where_greedy_fails():
    histogram = np.bincount([51, 26, 23] * 600 + [27, 27, 23, 23] * 300, minlength=101)
    assert sum(pattern.repeats for pattern in plan_windows(histogram, depth=4)) == 900


@pytest.mark.parametrize("window, scale", [(1, 3), (7, 3), (1000, 1), (2048, 10**8)])
def test_plan_packs_each_chunk_once_with_low_padding(window, scale):
    lengths = (
        np.random.default_rng(11).lognormal(np.log(window / 3), 0.9, 5000).astype(int)
        % window
        + 1
    )
    histogram = scale * np.bincount(lengths, minlength=window + 1)
    packed_counts = np.zeros(window + 1, int)
    patterns = plan_windows(histogram)
    for chunk_lengths, repeats in patterns:
        assert repeats > 0 and sum(chunk_lengths.elements()) <= window
        np.add.at(packed_counts, list(chunk_lengths.elements()), repeats)
    assert (packed_counts == histogram).all()
    assert (
        window * sum(pattern.repeats for pattern in patterns)
        <= 1.02 * scale * lengths.sum()
    )


def test_edge_case_documents_round_trip_through_packing(spark, tokenizer):
    rng = random.Random(12)
    rows = [
        (doc_id, random_text(rng, rng.randrange(80)), "a") for doc_id in range(200)
    ] + edge_case_documents()
    rows += [(300 + extra, " a" * (127 + extra), "a") for extra in (0, 1)]
    docs = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))
    packed = pack_documents(docs, get_default_tokenizer_path(), 1, window=128)
    chunks, expected = packed.collect(), Counter()
    for doc_id, text, _ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        expected.update(
            (doc_id, start, len(ids), ids[start : start + 128].tobytes())
            for start in range(0, len(ids), 128)
        )
    assert (
        Counter(
            (row.doc_id, row.start, row.doc_tokens, bytes(row.ids)) for row in chunks
        )
        == expected
    )

    sequences = defaultdict(bytes)
    for row in sorted(chunks, key=lambda row: row.offset):
        assert (4 * row.offset, 4 * row.length) == (
            len(sequences[row.sequence_id]),
            len(row.ids),
        )
        sequences[row.sequence_id] += row.ids
    assert sorted(sequences) == list(range(len(sequences)))
    assert 128 * len(sequences) < 1.01 * sum(row.length for row in chunks)
    padded = {
        n: ids if len(ids).bit_count() == 1 else (ids + b"\7\0\0\0" * 128)[:512]
        for n, ids in sequences.items()
    }
    assert {
        row.sequence_id: bytes(row.ids)
        for row in assemble_sequences(packed, 7, 128).collect()
    } == padded
    assert sort_rows(
        pack_documents(
            docs.repartition(3), get_default_tokenizer_path(), 1, 128
        ).collect()
    ) == sort_rows(chunks)


def test_empty_input_returns_no_chunks(spark):
    assert (
        pack_documents(
            spark.createDataFrame([], DOCUMENTS_SCHEMA), get_default_tokenizer_path(), 1
        ).collect()
        == []
    )
