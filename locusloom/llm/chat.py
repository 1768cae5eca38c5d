"""Format conversations as training windows within a token budget, using only built-in Spark functions."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame

from locusloom.functions.sql import exprs, literal, evaluate_once
from locusloom.operators.ordering import with_group_row_number
from locusloom.runtime import materialize_with_metrics, salted_join

# Approximate token count: a token is up to four letters, up to three digits or any other non-whitespace character.
ESTIMATED_TOKENS = r"regexp_count(text, r'\p{L}{1,4}|\p{N}{1,3}|\S')"

_TURN_ORDER = ["turn IS NULL", "turn", "role", "text"]


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``open``, role, ``separator``, text and ``close``.

    Within roles and texts, these three delimiters and the ``reserved`` control strings are escaped with a backslash
    after their first character, and backslashes are doubled. This prevents turn injection and is fully reversible.
    """

    open: str = "<|turn|>"
    separator: str = "<|text|>"
    close: str = "<|end|>"
    # Control strings used by common tokenizers and chat templates.
    reserved: tuple[str, ...] = (
        "<|",
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
    )

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "A control string needs at least two characters and may hold no backslash."
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.open, self.separator, self.close, *self.reserved

    def escape(self, text: str) -> str:
        """Build SQL that escapes control strings and backslashes in ``text``."""
        pattern = "|".join(
            [
                r"\\",
                *(
                    f"{re.escape(control[0])}(?={re.escape(control[1:])})"
                    for control in self.controls
                ),
            ]
        )
        replacement = literal(r"$0\\")
        return f"regexp_replace({text}, {literal(pattern)}, {replacement})"

    def unescape(self, text: str) -> str:
        """Build SQL that reverses ``escape``."""
        return rf"regexp_replace({text}, r'(?s)\\(.)', '$1')"

    def read_turns(self, text: str) -> str:
        """Build SQL that parses a rendered window into an array of (role, text) structs."""
        role = self.unescape(f"split_part(part, {literal(self.separator)}, 1)")
        body = self.unescape(
            f"split_part(split_part(part, {literal(self.separator)}, 2), {literal(self.close)}, 1)"
        )
        parts = f"filter(split({text}, {literal(re.escape(self.open))}), (part, i) -> i > 0)"
        return f"transform({parts}, part -> struct({role} AS role, {body} AS text))"

    def read_targets(self, text: str, spans: str) -> str:
        """Build SQL that extracts the array of unescaped texts covered by a window's loss mask."""
        return f"transform({spans}, span -> {self.unescape(f'substr({text}, span.start + 1, span.length)')})"


def format_conversations(
    turns: DataFrame,
    max_tokens: int = 1024,
    history_turns: int = 2,
    history_tokens: int = 256,
    template: ChatTemplate = ChatTemplate(),
    text_tokens: str = ESTIMATED_TOKENS,
    section_turns: int = 1024,
) -> DataFrame:
    """Format (conv_id, turn, role, text) rows as windows of complete turns that fit within ``max_tokens``.

    Each window starts with the conversation's opening system turn, if any. It then repeats as many preceding turns
    as ``history_turns`` and ``history_tokens`` allow, and appends new turns while they fit. A turn's token count is
    the SQL expression ``text_tokens``, which may name a column of exact counts, plus four for role and delimiters.

    Returns ``conv_id``, ``first_turn`` (the 0-based index of the first new turn, which orders the windows),
    ``text``, ``n_tokens``, ``n_repeated`` (the number of leading turns repeated from earlier windows) and
    ``loss_spans`` (the start and length, in code points, of each new assistant text). Each target is therefore
    covered by the loss mask exactly once.

    Turns are never truncated or dropped: an oversized turn gets its own window with ``over_budget`` set. A null role
    or text is treated as empty, a null ``turn`` sorts last, and rows with a null ``conv_id`` form one conversation.
    Ties on ``turn`` are broken by role and text, and duplicate rows count as separate turns. Other columns are
    ignored, and empty input returns no rows. A window boundary is also forced every ``section_turns`` turns, so
    very long conversations can be split across tasks.
    """
    normalized = turns.selectExpr(
        "conv_id",
        "turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
        f"4L + coalesce({text_tokens}, 0) AS tokens",
    )
    sections = _collect_section_turns(
        _assign_sections(normalized, section_turns, history_turns), template
    )
    windows = sections.selectExpr(
        "*",
        evaluate_once(
            _window_bounds_sql(max_tokens, history_turns, history_tokens), "cuts"
        ),
    ).selectExpr("conv_id", "section", f"inline({_windows_sql()})")
    return windows.selectExpr(
        "conv_id",
        f"section * {section_turns} + first_turn AS first_turn",
        "text",
        "n_tokens",
        "n_repeated",
        "loss_spans",
        f"n_tokens > {max_tokens} AS over_budget",
    )


def _assign_sections(
    df: DataFrame, section_turns: int, history_turns: int
) -> DataFrame:
    """Split long conversations into sections, copying in the context turns each may need, flagged as ``carried``."""
    default_flags = ["false AS carried", "true AS may_open"]
    keyed = df.selectExpr("*", "struct(conv_id) AS name")
    long_conversations = materialize_with_metrics(
        keyed.groupBy("name").count().where(f"count > {section_turns}")
    )
    if not long_conversations.n_rows:
        return df.selectExpr("*", *default_flags)
    joined = salted_join(keyed, long_conversations, ["name"], "left")
    numbered = with_group_row_number(
        joined.where("count IS NOT NULL"), ["conv_id"], _TURN_ORDER
    )
    first_section = f"(place - 1) div {section_turns}"
    context_end = f"if(place = 1 AND role = 'system', group_size, least(place + {history_turns}, group_size))"
    exploded = numbered.selectExpr(
        "*",
        f"explode(sequence({first_section}, ({context_end} - 1) div {section_turns})) AS section",
    )
    return exploded.selectExpr(
        *df.columns,
        "section",
        f"section != {first_section} AS carried",
        "place = 1 AS may_open",
    ).union(
        joined.where("count IS NULL").selectExpr(
            *df.columns, "0L AS section", *default_flags
        )
    )


def _collect_section_turns(df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Aggregate each section into one row with its rendered ``turns`` in order, with token and character offsets."""
    keys = [name for name in ("conv_id", "section") if name in df.columns]
    over_clause = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(_TURN_ORDER)} ROWS UNBOUNDED PRECEDING)"
    header = f"concat({literal(template.open)}, {template.escape('role')}, {literal(template.separator)})"
    turn_struct = f"""struct(
        sum(tokens) {over_clause} - tokens AS before, sum(length(piece)) {over_clause} - length(piece) AS chars_before,
        tokens, piece, length(head) AS head_chars, length(body) AS body_chars, carried,
        role = 'assistant' AS is_target, role = 'system' AND may_open AS opens)"""
    return (
        df.repartition(*keys)
        .selectExpr("*", f"{header} AS head", f"{template.escape('text')} AS body")
        .selectExpr("*", f"concat(head, body, {literal(template.close)}) AS piece")
        .selectExpr(*keys, f"{turn_struct} AS turn")
        .groupBy(*keys)
        .agg(
            *exprs(
                "sort_array(collect_list(turn)) AS turns",
                "int(count_if(turn.carried)) AS n_carried",
            )
        )
        .selectExpr(
            "conv_id",
            "section" if "section" in keys else "0L AS section",
            "turns",
            "n_carried",
            "int(turns[0].opens) AS n_system",
        )
    )


def _token_count_sql(first: str, last: str) -> str:
    """Build SQL that counts the tokens in the system turn plus turns ``first`` through ``last``, inclusive."""
    end_offset = f"turns[{last}].before + turns[{last}].tokens"
    return f"n_system * turns[0].tokens + coalesce({end_offset} - get(turns, {first}).before, 0)"


def _window_bounds_sql(max_tokens: int, history_turns: int, history_tokens: int) -> str:
    """Build SQL for the start indices of each window's history (``since``) and new turns (``fresh``)."""
    history_start = f"""array_min(filter(
        sequence(greatest(n_system, i - {history_turns}), greatest(n_system, i)),
        j -> if(j >= i, true,
            turns[i].before - turns[j].before <= {history_tokens} AND {_token_count_sql("j", "i")} <= {max_tokens})))"""
    current_start = "element_at(found, -1).since"
    return f"""aggregate(
        sequence(n_carried, size(turns) - 1),
        cast(array() AS array<struct<since: int, fresh: int>>),
        (found, i) -> if(
            size(found) > 0 AND (i = {current_start} OR {_token_count_sql(current_start, "i")} <= {max_tokens}),
            found,
            array_append(found, struct({history_start} AS since, i AS fresh))))"""


def _windows_sql() -> str:
    """Build SQL for the array of windows in a section."""
    bounds = "transform(cuts, (cut, i) -> struct(cut, coalesce(get(cuts, i + 1).fresh, size(turns)) AS stop))"
    window_turns = "concat(slice(turns, 1, n_system), slice(turns, w.cut.since + 1, w.stop - w.cut.since))"
    targets = (
        "filter(slice(turns, w.cut.fresh + 1, w.stop - w.cut.fresh), t -> t.is_target)"
    )
    span_start = "n_system * length(turns[0].piece) + t.chars_before - turns[w.cut.since].chars_before + t.head_chars"
    return f"""transform({bounds}, w -> struct(
        w.cut.fresh - n_carried AS first_turn,
        array_join({window_turns}.piece, '') AS text,
        {_token_count_sql("w.cut.since", "w.stop - 1")} AS n_tokens,
        n_system + w.cut.fresh - w.cut.since AS n_repeated,
        transform({targets}, t -> struct(int({span_start}) AS start, t.body_chars AS length)) AS loss_spans))"""


def compute_conversation_digests(
    windows: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the windows and checksum each conversation, to verify that formatting dropped or duplicated nothing.

    ``turns_sha256`` hashes role, newline, text, newline for every non-repeated turn; ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text in the loss spans. SHA-256 does not support partial aggregation, so
    unlike formatting, this requires each conversation to fit in a single row.
    """
    new_turns = f"filter({template.read_turns('w.text')}, (t, i) -> i >= w.n_repeated)"
    return (
        windows.groupBy("conv_id")
        .agg(
            *exprs(
                "sort_array(collect_list(struct(first_turn, text, n_repeated, loss_spans))) AS windows",
                "sum(length(text)) AS formatted_chars",
                "count(*) AS n_windows",
            )
        )
        .selectExpr(
            "*",
            f"flatten(transform(windows, w -> {new_turns})) AS turns",
            f"array_join(flatten(transform(windows, w -> {template.read_targets('w.text', 'w.loss_spans')})), '') loss",
        )
        .selectExpr(
            "conv_id",
            "bigint(size(turns)) AS n_turns",
            r"sha2(array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), ''), 256) AS turns_sha256",
            "bigint(length(loss)) AS loss_chars",
            "sha2(loss, 256) AS loss_sha256",
            "formatted_chars",
            "n_windows",
        )
    )
