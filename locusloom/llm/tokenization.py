"""Batch tokenization that matches the ``tokenizers`` library exactly, with a cache to avoid re-encoding words."""

import json
import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from locusloom.llm.ragged import Ragged, lengths_to_offsets
from locusloom.llm.text import is_space, slice_texts_by_bytes

# Size limit for a worker's cache of words and token IDs. Once it is full, new words are not cached.
MEMORY_BYTES = 32 << 20

_PUNCTUATION = ".,"
_WORDS_PER_CALL = 256


def _splits_into_words(config: dict) -> bool:
    """Check whether ``config`` describes a plain byte-level BPE whose tokens never cross a word boundary."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        not config["normalizer"]
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "unk_token",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                ),
            )
        )
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or char.isspace()
            or char in _PUNCTUATION
            for token in config["added_tokens"]
            for char in token["content"]
        )
    )


def _ends_word(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Check whether the character before each position is definitely not ASCII or Unicode whitespace."""
    last, second_last, third_last = (
        data.take(positions - offset, mode="clip") for offset in (1, 2, 3)
    )
    return (last > 32) & (
        (last < 128)
        | ((second_last != 0xC2) & ((third_last < 0xE1) | (third_last > 0xE3)))
    )


def _find_word_boundaries(texts: Ragged) -> np.ndarray:
    """Return offsets where the byte-level regex always splits: after a word, and between a letter and punctuation."""
    data = texts.values
    spaces = np.flatnonzero(is_space(data))
    punct = np.flatnonzero(sum(data == ord(char) for char in _PUNCTUATION) > 0)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces] = _ends_word(data, spaces)
    is_boundary[punct] = data[punct - 1] - np.uint8(ord("a")) < 26
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


class Encoder:
    """Encodes text without adding special tokens, truncating or padding. ``definition`` is a tokenizer JSON string."""

    def __init__(self, definition: str, special_as_text: bool = False):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = special_as_text
        self.by_word = _splits_into_words(json.loads(definition))
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        sizes = {token_id: len(token) for token, token_id in vocabulary.items()}
        sizes |= {
            i: len(token.content.encode())
            for i, token in self.tokenizer.get_added_tokens_decoder().items()
        }
        self.token_bytes = np.zeros(max(sizes) + 1, np.int64)
        self.token_bytes[list(sizes)] = list(sizes.values())
        self.known_words = self.known_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the 32-bit token IDs for each text. Null texts yield empty rows."""
        data = Ragged.from_bytes(texts)
        if not self.by_word:
            return self._encode_each(data.to_bytes())
        boundaries = _find_word_boundaries(data)
        words = Ragged(data.values, boundaries).to_bytes().dictionary_encode()
        ids = Ragged.from_bytes(
            self._look_up(words.dictionary).take(words.indices), np.uint32
        )
        # Otherwise Arrow holds this batch's hash table memory for the worker's lifetime and NumPy cannot reuse it.
        pa.default_memory_pool().release_unused()
        return Ragged(
            ids.values, ids.offsets[np.searchsorted(boundaries, data.offsets)]
        )

    def _encode_each(self, texts: pa.Array) -> Ragged:
        ids, lengths = [np.zeros(0, np.uint32)], []
        for chunk in slice_texts_by_bytes(texts):
            decoded = [
                text.decode(errors="replace") for text in texts[chunk].to_pylist()
            ]
            id_lists = [
                encoded.ids
                for encoded in self.tokenizer.encode_batch_fast(
                    decoded, add_special_tokens=False
                )
            ]
            ids.append(np.fromiter(chain.from_iterable(id_lists), np.uint32))
            lengths += map(len, id_lists)
        return Ragged(np.concatenate(ids), lengths_to_offsets(lengths))

    def _encode_together(self, words: pa.Array) -> Ragged:
        """Encode space-prefixed words in concatenated batches, then split the token IDs by word using byte offsets."""
        data = Ragged.from_bytes(words)
        batch_offsets = np.append(
            data.offsets[:-1][::_WORDS_PER_CALL], len(data.values)
        )
        ids = self._encode_each(Ragged(data.values, batch_offsets).to_bytes()).values
        token_offsets = lengths_to_offsets(self.token_bytes[ids])
        if token_offsets[-1] != len(data.values):
            return self._encode_each(words)
        return Ragged(ids, np.searchsorted(token_offsets, data.offsets))

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token IDs of distinct words as bytes, encoding only those missing from this worker's cache."""
        matches = pc.index_in(self.known_words, words).fill_null(-1).to_numpy()
        indices = np.full(len(words), -1)
        indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        data = Ragged.from_bytes(words)
        can_batch = is_space(data.values[data.offsets[:-1]]) & _ends_word(
            data.values, data.offsets[1:]
        )
        batched = np.flatnonzero((indices < 0) & can_batch)
        unbatched = np.flatnonzero((indices < 0) & ~can_batch)
        encoded = self._encode_together(words.take(batched)), self._encode_each(
            words.take(unbatched)
        )
        cache_misses = np.concatenate([batched, unbatched])
        indices[cache_misses] = len(self.known_words) + np.arange(len(cache_misses))
        ids = pa.concat_arrays([self.known_ids, *(part.to_bytes() for part in encoded)])
        if self.known_words.nbytes + ids.nbytes < MEMORY_BYTES:
            self.known_words, self.known_ids = (
                pa.concat_arrays([self.known_words, words.take(cache_misses)]),
                ids,
            )
        return ids.take(indices)
