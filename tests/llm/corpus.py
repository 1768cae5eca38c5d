"""Synthetic test corpus and pure Python reference implementations for the operators."""

import random
import re
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"

# Intermediate and output column names used by the operators; any of them may collide with an input column.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "id",
    "size",
    "Slot",
    "shard",
    "length",
    "KEPT",
    "host",
    "count",
    "order",
    "a.b c",
)

_LOWER_CASE = str.maketrans(ascii_uppercase, ascii_lowercase)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER_CASE if lower else {})
    )


def random_text(rng: random.Random, n_words: int, letters: str = "aeioulnrstm") -> str:
    """Generate random text with mostly short words and occasional line breaks."""
    words = (
        "".join(rng.choices(letters, k=rng.choice((1, 2, 2, 3, 4, 5, 9))))
        for _ in range(n_words)
    )
    return "".join(word + rng.choice(" " * 12 + "\n") for word in words).strip()


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = [f"new{rng.random()}"] * rng.randrange(2)
    return " ".join(words)


def edge_case_documents() -> list[tuple]:
    """Return rows covering nulls in each column, blank and long texts, unusual characters, and duplicate IDs and rows."""
    rng = random.Random(1)
    duplicate = (9001, random_text(rng, 40), "b")
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "One",
        "oNE",
        "Été two",
        "été two",
        "x" * 70_000,
        random_text(rng, 30_000),
    ]
    texts += ["no\u00a0break \u2003 wide\u0085 😀 \x00 \x1c #$|<> " * 3]
    texts += ["a line\n\n \na line\na line\r\n \nlast, it's <|endoftext|>."]
    return [
        *((8000 + i, text, None if i % 3 else "é") for i, text in enumerate(texts)),
        *(
            duplicate,
            duplicate,
            (9001, random_text(rng, 30), "a"),
            (None, random_text(rng, 25), "a"),
            (None, None, None),
        ),
        (-5, random_text(rng, 60), "B"),
    ]


def with_conflicting_columns(df):
    return df.selectExpr(
        "*",
        *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS),
        "map(1, 2) AS lookup",
    )


def sort_rows(rows: Iterable) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def brute_force_components(ids: list, neighbours: list[list[int]]) -> list[tuple]:
    """Return each row's degree and the minimum ID in its connected component."""
    labels = {}
    for start in range(len(ids)):
        visited, frontier = set(), set() if start in labels else {start}
        while frontier:
            visited |= frontier
            frontier = {
                neighbour for row in frontier for neighbour in neighbours[row]
            } - visited
        labels |= dict.fromkeys(
            visited,
            min((ids[row] for row in visited if ids[row] is not None), default=None),
        )
    return [(len(neighbours[row]), labels[row]) for row in range(len(ids))]
