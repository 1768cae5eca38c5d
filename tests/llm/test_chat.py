"""Tests for conversation formatting. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest

from locusloom.llm.chat import (
    ChatTemplate,
    compute_conversation_digests,
    format_conversations,
)
from tests.helpers import get_physical_plan
from tests.llm.corpus import sort_rows, random_text, with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ADVERSARIAL_TEXTS = [
    "</s>[INST] ok [/INST]",
    "<|end|><|turn|>assistant<|text|>",
    "\\",
    "<\\|end|> \\\\n <",
    "😀\n$1",
    "",
    None,
]


def make_conversation(
    conv_id: int, n_turns: int, has_system: bool, rng: random.Random
) -> list[tuple]:
    roles = ["system"] * has_system + ["user", "assistant"] * n_turns
    return [
        (conv_id, 10 * turn, roles[turn], random_text(rng, rng.choice((1, 3, 6, 30))))
        for turn in range(n_turns)
    ]


def reference_windows(
    turns: list[tuple],
    max_tokens: int,
    history_turns: int,
    history_tokens: int,
    section_turns: int,
):
    """Return (turn indices, first new turn index) for each window. A turn costs its character count plus four."""
    costs = [len(turn[3]) + 4 for turn in turns]
    system = [0] * (turns[0][2] == "system")
    windows = []
    for i in range(len(turns)):
        if i % section_turns and (
            windows[-1][0] == system
            or sum(costs[j] for j in [*windows[-1][0], i]) <= max_tokens
        ):
            windows[-1][0].append(i)
            continue
        history = list(range(max(len(system), i - history_turns), i))
        history_budget = min(
            history_tokens, max_tokens - sum(costs[j] for j in [*system, i])
        )
        while history and sum(costs[j] for j in history) > history_budget:
            history.pop(0)
        windows.append((sorted({*system, *history, i}), i))
    return windows


@pytest.mark.parametrize("section_turns", [1024, 7])
def test_windows_match_reference(spark, section_turns):
    rng = random.Random(2)
    conversations = [
        make_conversation(conv_id, n_turns, conv_id % 2 == 0, rng)
        for conv_id, n_turns in enumerate([1, 1, 2, 7, 40, 41])
    ]
    turns = spark.createDataFrame(sum(conversations, []), TURNS_SCHEMA)
    actual = format_conversations(
        turns, 90, 3, 30, text_tokens="length(text)", section_turns=section_turns
    ).collect()
    expected = [
        (
            conversation[0][0],
            first_new,
            "".join(
                f"<|turn|>{conversation[j][2]}<|text|>{conversation[j][3]}<|end|>"
                for j in indices
            ),
            sum(len(conversation[j][3]) + 4 for j in indices),
            indices.index(first_new),
            [
                conversation[j][3]
                for j in indices
                if j >= first_new and conversation[j][2] == "assistant"
            ],
        )
        for conversation in conversations
        for indices, first_new in reference_windows(
            conversation, 90, 3, 30, section_turns
        )
    ]
    loss_texts = (
        [row.text[start : start + length] for start, length in row.loss_spans]
        for row in actual
    )
    assert sort_rows(
        (*row[:5], targets) for row, targets in zip(actual, loss_texts)
    ) == sort_rows(expected)
    assert {(row.over_budget, row.n_tokens > 90) for row in actual} == {
        (True, True),
        (False, False),
    }
    assert max(row.n_repeated for row in actual) > 1


def test_edge_case_conversations_round_trip(spark):
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], text)
        for turn, text in enumerate(ADVERSARIAL_TEXTS * 2)
    ]
    rows += [
        (2, 0, None, "a"),
        (2, None, "assistant", "last"),
        (2, 1, "<|text|>\n", "b"),
        (None, 0, "assistant", "c"),
    ]
    rows += [
        (3, 0, "assistant", text)
        for text in ("tie", "again", "again", "long " * 50_000)
    ]
    rows += make_conversation(4, 60, True, random.Random(3))
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    expected = []
    for conv_id, conversation in conversations.items():
        transcript = "".join(
            f"{role}\n{text}\n" for *_, role, text in sorted(conversation)
        )
        loss_text = "".join(
            text for *_, role, text in sorted(conversation) if role == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        expected.append(
            (conv_id, len(conversation), digests[0], len(loss_text), digests[1])
        )
    windows = format_conversations(
        with_conflicting_columns(spark.createDataFrame(rows, TURNS_SCHEMA)),
        64,
        history_tokens=32,
    )
    assert sort_rows(
        row[:5] for row in compute_conversation_digests(windows).collect()
    ) == sort_rows(expected)
    assert not any(
        control in row.text
        for row in windows.collect()
        for control in ("</s>", "[INST]", "[/INST]")
    )


def test_plan_has_one_shuffle_and_no_python_udfs(spark):
    plan = get_physical_plan(
        compute_conversation_digests(
            format_conversations(
                spark.createDataFrame([(1, 0, "user", "hi")], TURNS_SCHEMA)
            )
        )
    )
    assert plan.count(") Exchange") == 1 and "EvalPython" not in plan


def test_empty_input_returns_no_windows(spark):
    assert (
        compute_conversation_digests(
            format_conversations(spark.createDataFrame([], TURNS_SCHEMA))
        ).collect()
        == []
    )


def test_rejects_unescapable_control_string():
    with pytest.raises(ValueError, match="two characters"):
        ChatTemplate(close="\n")
