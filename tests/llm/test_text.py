import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from locusloom.llm.ragged import Ragged, slice_by_size
from locusloom.llm.text import to_ascii_lowercase, hash_ngrams, hash_words
from tests.llm.corpus import split_words

TEXTS = st.lists(
    st.none()
    | st.text("aAbé😀\x00\xa0 \t\n\r", max_size=40)
    | st.text("ab", min_size=7, max_size=26)
)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 4))
def test_hashes_are_equal_iff_ngrams_are_equal(texts, n):
    hashes = hash_ngrams(
        hash_words(to_ascii_lowercase(pa.array(["sliced off", *texts])[1:])), n
    )
    doc_words = [split_words(text, lower=True) for text in texts]
    expected = [
        [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
        for words in doc_words
    ]
    ngrams = sum(expected, [])
    assert hashes.lengths.tolist() == list(map(len, expected))
    assert (
        len(set(zip(ngrams, hashes.values)))
        == len(set(ngrams))
        == len(set(hashes.values))
    )


def test_long_word_hash_depends_on_chunk_order():
    chunks = "aaaaaaaa", "bbbbbbbb", "cccccccc"
    texts = pa.array(
        [
            chunks[0] + chunks[1] + chunks[2],
            chunks[0] + chunks[2] + chunks[1],
            chunks[1] + chunks[0] + chunks[2],
        ]
    )
    assert len(set(hash_words(Ragged.from_bytes(texts)).values)) == 3


def test_distinct_deduplicates_within_each_row():
    distinct, counts = Ragged(
        np.array([3, 1, 3, 3, 3]), np.array([0, 0, 3, 5, 5])
    ).distinct()
    assert (distinct.values.tolist(), counts.tolist()) == ([1, 3, 3], [1, 2, 2])
    assert distinct.lengths.tolist() == [0, 2, 1, 0]


def test_slices_cover_all_items_without_splitting_any():
    assert slice_by_size(np.array([4, 4, 4, 50, 0, 1]), 10) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 6),
    ]
    assert slice_by_size(np.array([], int), 10) == []
