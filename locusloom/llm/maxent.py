"""The arithmetic of a hashed maximum-entropy language model with a class-factored softmax, on batches of tokens.

P(word | context) = P(class | context) * P(word | class, context), with classes of equal frequency mass (Goodman
2001; Mikolov et al. 2011). The second factor is a tree of softmaxes (Morin and Bengio 2005) with as many levels as
it takes to give every word of the class a leaf of its own. Each softmax starts from the unigram distribution and
is tilted by the summed weights of the context's features. Each (feature, node) is hashed to a row of one table.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from locusloom.llm.ragged import Ragged, lengths_to_offsets
from locusloom.llm.text import GOLDEN_GAMMA, to_ascii_lowercase, mix64, hash_words

# The number of classes, which is also the number of branches at each node within a class.
_DIGIT_BITS = 4
WIDTH = 1 << _DIGIT_BITS

# How far back the words of each feature lie: a bigram, a trigram and two skip bigrams.
CONTEXT_OFFSETS = (1,), (1, 2), (2,), (3,)

# A row's step is RATE / (DAMPING + the times it has been used), so rare contexts stay near the unigram model.
RATE, DAMPING = 4.0, 60.0
BATCH_CHOICES = 4096

SMOOTHING = 0.1

# Stand for the end of a text and for the places before its start; no word is likely to have these hashes.
END, BEFORE_START = np.uint64(1), np.uint64(2)

_ONES = np.ones(WIDTH, np.float32)

# A whole row of weights as one item. It is as long as a cache line.
_ROW_DTYPE = np.dtype((np.void, 4 * WIDTH))


def hash_tokens(texts: pa.Array) -> Ragged:
    """The hashes of each text's lower-cased words, followed by ``END``."""
    words = hash_words(to_ascii_lowercase(texts))
    return Ragged(
        np.insert(words.values, words.offsets[1:], END),
        words.offsets + np.arange(len(words) + 1),
    )


def _get_node_index(
    classes: np.ndarray | int, levels: np.ndarray | int, offsets: np.ndarray
) -> np.ndarray:
    """The number of the node that chooses a digit of a word's offset in its class. The root, 0, chooses the class."""
    return (
        ((offsets >> _DIGIT_BITS * (levels + 1)) * WIDTH + levels) * WIDTH + classes + 1
    )


class WordTree:
    """A leaf for each place in a vocabulary, which is given as runs of ``sizes`` words with equal ``counts``.

    The words after the first ``n_frequent`` make up the last class. A node within one run has even priors and is
    not stored, so the tree grows with the number of distinct counts rather than with the number of words.
    """

    def __init__(self, counts: np.ndarray, sizes: np.ndarray, n_frequent: int):
        runs = lengths_to_offsets(sizes)
        masses = np.append(0, np.cumsum(sizes * (counts + SMOOTHING)))
        before = np.interp(np.arange(n_frequent + 1), runs, masses)
        self._classes = np.append(
            (before[:-1] * (WIDTH - 1) / before[-1]).astype(int), WIDTH - 1
        )
        self._starts = np.append(
            np.searchsorted(self._classes, np.arange(WIDTH)), runs[-1]
        )
        self._depths = np.searchsorted(WIDTH ** np.arange(WIDTH), np.diff(self._starts))
        nodes, edges = [[0]], [self._starts]
        for number, (start, stop) in enumerate(pairwise(self._starts)):
            last_of_runs = (
                np.append(runs[(runs > start) & (runs < stop)], stop) - 1 - start
            )
            for level in range(self._depths[number]):
                firsts = np.unique(last_of_runs - last_of_runs % WIDTH ** (level + 1))
                nodes.append(_get_node_index(number, level, firsts))
                edges.append(
                    np.minimum(
                        start + firsts[:, None] + WIDTH**level * np.arange(WIDTH + 1),
                        stop,
                    )
                )
        shares = np.vstack([np.diff(np.interp(np.vstack(edges), runs, masses)), _ONES])
        self._stored = pd.Index(np.concatenate(nodes))
        self._priors = (shares / shares.sum(1, keepdims=True)).astype(np.float32)

    def priors(self, nodes: np.ndarray) -> np.ndarray:
        """The unigram model's distribution over the branches of each node."""
        return self._priors.take(self._stored.get_indexer(nodes), 0)

    def paths(
        self, places: np.ndarray, from_root: bool = True
    ) -> tuple[Ragged, np.ndarray]:
        """The nodes on the way to each place, and the branches taken there. The way to -1 ends at the last class."""
        classes = self._classes[np.minimum(places, len(self._classes) - 1)]
        levels = Ragged.ranges(
            0, np.where(places < 0, 0, self._depths[classes]) + from_root
        )
        offsets = levels.spread(places - self._starts[classes])
        nodes = _get_node_index(levels.spread(classes), levels.values, offsets)
        branches = (offsets >> _DIGIT_BITS * levels.values) & (WIDTH - 1)
        if from_root:
            nodes[levels.offsets[1:] - 1], branches[levels.offsets[1:] - 1] = 0, classes
        return levels.holding(nodes), branches


@dataclass(frozen=True)
class Vocabulary:
    """The frequent tokens, commonest first. The rare ones take the places after them, and the unknown one the last."""

    tokens: np.ndarray
    counts: np.ndarray
    # The smoothed counts of the whole vocabulary and of one unknown token, added up.
    total_mass: float
    # Each count of the rare tokens, from the greatest down, and how many of them have it.
    rare_runs: tuple[tuple[int, int], ...] = ()

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.tokens)

    def find(self, tokens: np.ndarray) -> np.ndarray:
        """Each token's place in the lexicon, or -1."""
        return self._index.get_indexer(tokens)

    @property
    def unknown_place(self) -> int:
        return len(self.tokens) + sum(size for _, size in self.rare_runs)

    @cached_property
    def tree(self) -> WordTree:
        frequent_runs = np.column_stack(np.unique(self.counts, return_counts=True))[
            ::-1
        ]
        return WordTree(
            *np.vstack([frequent_runs, *self.rare_runs, (0, 1)]).T, len(self.tokens)
        )


def hash_contexts(tokens: Ragged) -> np.ndarray:
    """A hash for each feature and token."""
    earlier = {0: tokens.values}
    places = tokens.offsets[:-1]
    for back in range(1, max(map(max, CONTEXT_OFFSETS)) + 1):
        earlier[back] = np.roll(earlier[back - 1], 1)
        earlier[back][places] = BEFORE_START
    hashes = np.empty((len(CONTEXT_OFFSETS), len(tokens.values)), np.uint32)
    for number, feature in enumerate(CONTEXT_OFFSETS):
        rolled = np.full(len(tokens.values), number + 1, np.uint64)
        for back in feature:
            rolled = rolled * GOLDEN_GAMMA + earlier[back]
        hashes[number] = mix64(rolled) >> 32
    return hashes


def _aligned_copy(values: np.ndarray) -> np.ndarray:
    """A copy in which no row straddles two cache lines, so that reading a row at random costs one miss."""
    room = np.empty(len(values) + WIDTH, np.float32)
    copy = room[-room.ctypes.data % _ROW_DTYPE.itemsize // room.itemsize :][
        : len(values)
    ]
    copy[:] = values
    return copy


def _compute_prior_multipliers(weights: np.ndarray) -> np.ndarray:
    """The factor by which the (feature, choice, column) ``weights`` change each outcome's prior."""
    logits = weights.sum(0)
    return np.exp(logits.clip(-30, 30, out=logits), out=logits)


class MaxEntModel:
    """The table of weights and each row's use count, as views of one flat ``state`` that can be averaged.

    It works on its own copy of the given state, which is made on first use, and so only once it has reached a task.
    """

    def __init__(self, lexicon: Vocabulary, state: np.ndarray):
        self.lexicon = lexicon
        self.n_rows = len(state) // (WIDTH + 1)
        self._given = state

    @staticmethod
    def initial_state(table_bits: int) -> np.ndarray:
        return np.zeros((WIDTH + 1) << table_bits, np.float32)

    @cached_property
    def state(self) -> np.ndarray:
        return _aligned_copy(self._given)

    @property
    def weights(self) -> np.ndarray:
        return self.state[: -self.n_rows].reshape(-1, WIDTH)

    @property
    def uses(self) -> np.ndarray:
        return self.state[-self.n_rows :]

    def _batches(self, contexts: np.ndarray, nodes: Ragged, branches: np.ndarray):
        """Batches of the choices along some paths: their features' rows, their priors and their outcomes."""
        owners = nodes.owners
        spare_bits = 33 - self.n_rows.bit_length()
        for start in range(0, len(branches), BATCH_CHOICES):
            batch = slice(start, start + BATCH_CHOICES)
            multipliers = (
                mix64(nodes.values[batch].view(np.uint64)).astype(np.uint32) | 1
            )
            rows = (contexts.take(owners[batch], 1) * multipliers >> spare_bits).astype(
                np.intp
            )
            outcomes = WIDTH * np.arange(len(multipliers)) + branches[batch]
            yield rows, self.lexicon.tree.priors(nodes.values[batch]), outcomes

    def _choices(self, tokens: Ragged, places: np.ndarray):
        return self._batches(hash_contexts(tokens), *self.lexicon.tree.paths(places))

    def learn(self, tokens: Ragged, places: np.ndarray | None = None) -> None:
        """One pass of mini-batch gradient ascent on the log-likelihood; by default, the lexicon gives the places."""
        places = self.lexicon.find(tokens.values) if places is None else places
        last_turns = np.empty(
            self.n_rows, np.min_scalar_type(len(CONTEXT_OFFSETS) * BATCH_CHOICES)
        )
        for rows, priors, outcomes in self._choices(tokens, places):
            weights = self.weights.take(rows, 0)
            gradients = _compute_prior_multipliers(weights)
            gradients *= priors
            gradients /= -(gradients @ _ONES)[:, None]
            gradients.ravel()[outcomes] += 1
            np.add.at(self.uses, rows.ravel(), np.float32(1))
            steps = np.einsum(
                "fi,ij->fij", RATE / (DAMPING + self.uses.take(rows)), gradients
            )
            self._add_steps(
                rows.ravel(),
                weights.reshape(-1, WIDTH),
                steps.reshape(-1, WIDTH),
                last_turns,
            )

    def _add_steps(
        self,
        rows: np.ndarray,
        weights: np.ndarray,
        steps: np.ndarray,
        last_turns: np.ndarray,
    ) -> None:
        """Add the ``steps`` to their ``rows``, whose current ``weights`` are given; ``last_turns`` is scratch space.

        Writing whole rows is fast but keeps only each row's last step, so its earlier ones are added one by one.
        """
        turns = np.arange(len(rows), dtype=last_turns.dtype)
        weights += steps
        self.weights.view(_ROW_DTYPE).put(rows, weights.view(_ROW_DTYPE))
        last_turns.put(rows, turns)
        earlier = np.flatnonzero(last_turns.take(rows) != turns)
        # Viewed as complex numbers, two columns are updated by each step of the scatter.
        pairs = np.add.outer(np.arange(WIDTH // 2), rows.take(earlier) * (WIDTH // 2))
        missed = steps.take(earlier, 0).view(np.complex64).T
        np.add.at(
            self.weights.view(np.complex64).ravel(), pairs.ravel(), missed.ravel()
        )

    def lifts(self, tokens: Ragged, places: np.ndarray) -> np.ndarray:
        """For each token, log10 of its probability in its context over its unigram probability.

        At place -1 this is the lift of the class of rare tokens, to which ``lifts_in_class`` adds the rest.
        """
        return self._lifts(hash_contexts(tokens), *self.lexicon.tree.paths(places))

    def lifts_in_class(self, contexts: np.ndarray, places: np.ndarray) -> np.ndarray:
        """The part of each token's lift that comes from the choices within its class."""
        return self._lifts(contexts, *self.lexicon.tree.paths(places, from_root=False))

    def _lifts(
        self, contexts: np.ndarray, nodes: Ragged, branches: np.ndarray
    ) -> np.ndarray:
        found = [np.zeros(0)]
        for rows, priors, outcomes in self._batches(contexts, nodes, branches):
            tilts = _compute_prior_multipliers(self.weights.take(rows, 0))
            found.append(
                np.log10(tilts.take(outcomes) / np.einsum("ij,ij->i", priors, tilts))
            )
        return nodes.totals(np.concatenate(found))
