"""Format conversations as training windows that fit a token budget.

Spans of whole turns are selected using prefix sums of token counts. Later windows start with the conversation's system
turn and a short history. These repeated turns are masked, so each assistant message is a loss target exactly once.

Conversations are partitioned into sections of consecutive turn numbers. Each section also receives the system turn and
the last turns of the previous section, so a long conversation is spread across tasks and never fully held in memory.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate, chain, islice
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, desc, lit, pmod, struct

from marquee.llm import chat_template as template
from marquee.llm.batches import Record, map_groups
from marquee.llm.frames import sanitise_text
from marquee.llm.vocabulary import Vocabulary

SYSTEM, ASSISTANT = "system", "assistant"

# Longer turns are counted in chunks, since a million consecutive spaces would overflow the encoder's stack.
_TOKEN_COUNT_CHUNK_CHARS = 200_000
_UNNUMBERED_SECTION = (1 << 63) - 1
_WINDOW_SCHEMA = (
    "conv_id bigint, section bigint, window_no int, text string, n_tokens bigint, repeated_turns int, "
    "loss_spans array<struct<start: int, end: int>>"
)
_DIGEST_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, n_windows bigint"
)


@dataclass(frozen=True)
class WindowSettings:
    """Window size limits. Repeated history is capped at ``history_turns`` turns and ``history_tokens`` total tokens."""

    budget_tokens: int = 2_048
    history_turns: int = 2
    history_tokens: int = 512
    section_turns: int = 4_096

    def __post_init__(self) -> None:
        if self.budget_tokens < 1 or not 0 <= self.history_turns < self.section_turns:
            raise ValueError(
                "the budget must be positive, and a section must be longer than the history"
            )


class _Turn(NamedTuple):
    role: str
    formatted: str
    tokens: int


def format_windows(
    turns: DataFrame,
    vocabulary: Vocabulary,
    settings: WindowSettings = WindowSettings(),
) -> DataFrame:
    """Pack ``(conv_id, turn, role, text)`` rows into training windows, and return one row per window.

    A conversation's window order is given by ``section`` and ``window_no``. The first ``repeated_turns`` turns in
    ``text`` are context, and ``loss_spans`` holds the code point ranges of the new assistant messages. ``n_tokens``
    sums the token counts of the turns, each encoded separately. An oversized turn is not truncated, so its window
    exceeds the budget.

    Null roles and texts are treated as empty. Turns with duplicate numbers are all kept, ordered by role and text.
    Turns with a null number form a final section. Rows with a null ``conv_id`` are treated as one conversation.
    Extra columns are ignored.
    """
    # Broadcast the encoder so that it is built once per worker instead of once per task.
    encoder_bc = turns.sparkSession.sparkContext.broadcast(vocabulary.encoder())

    def format_turn(record: Record) -> _Turn:
        formatted = (
            template.format_turn_header(record["role"])
            + template.escape(record["text"])
            + template.TURN_END
        )
        chunks = (
            formatted[i : i + _TOKEN_COUNT_CHUNK_CHARS]
            for i in range(0, len(formatted), _TOKEN_COUNT_CHUNK_CHARS)
        )
        return _Turn(
            record["role"],
            formatted,
            sum(len(encoder_bc.value.encode_ordinary(chunk)) for chunk in chunks),
        )

    def format_section(records: Iterator[Record]) -> Iterator[tuple]:
        first = next(records)
        for window_no, window in enumerate(
            _generate_section_windows(chain([first], records), format_turn, settings)
        ):
            yield first["conv_id"], first["section"], window_no, *window

    order_by = [desc("is_context"), "turn", "role", "text"]
    return map_groups(
        _assign_sections(turns, settings),
        ["conv_id", "section"],
        order_by,
        format_section,
        _WINDOW_SCHEMA,
    )


def compute_conversation_digests(windows: DataFrame) -> DataFrame:
    """Parse :func:`format_windows` output, and compute SHA-256 digests of each conversation's turns and loss text.

    Hashing is sequential, so a conversation's windows are streamed through a single task, one at a time.
    """

    def hash_conversation(records: Iterator[Record]) -> Iterator[tuple]:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = n_windows = 0
        for window in records:
            text = window["text"]
            new_turns = template.parse_turns(text)[window["repeated_turns"] :]
            loss_text = "".join(
                template.unescape(text[span["start"] : span["end"]])
                for span in window["loss_spans"]
            )
            turns_hash.update(
                "".join(f"{role}\n{content}\n" for role, content in new_turns).encode()
            )
            loss_hash.update(loss_text.encode())
            n_turns = n_turns + len(new_turns)
            loss_chars = loss_chars + len(loss_text)
            formatted_chars = formatted_chars + len(text)
            n_windows = n_windows + 1
        digests = n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest()
        yield window["conv_id"], *digests, formatted_chars, n_windows

    return map_groups(
        windows,
        ["conv_id"],
        ["section", "window_no"],
        hash_conversation,
        _DIGEST_SCHEMA,
    )


def _assign_sections(turns: DataFrame, settings: WindowSettings) -> DataFrame:
    """Assign each turn to a section, and replicate it to any later sections that need it as context."""
    turn = col("turn").cast("bigint")
    section_size = settings.section_turns
    section = call_function("div", turn, lit(section_size)) - (
        turn % section_size < 0
    ).cast("int")
    assigned = turns.select(
        col("conv_id").cast("bigint"),
        turn,
        sanitise_text("role").alias("role"),
        sanitise_text().alias("text"),
        coalesce(section, lit(_UNNUMBERED_SECTION)).alias("section"),
    )
    last_turns = assigned.filter(
        pmod("turn", lit(section_size)) >= section_size - settings.history_turns
    )
    history = last_turns.withColumn("section", col("section") + 1)
    system_turns = assigned.filter(col("role") == SYSTEM).groupBy(
        col("conv_id").alias("owner")
    )
    system_turns = system_turns.agg(
        F.min(struct("section", "turn", "role", "text")).alias("system")
    )
    is_later_section = col("conv_id").eqNullSafe(col("owner")) & (
        col("section") > col("system.section")
    )
    system_context = (
        assigned.select("conv_id", "section")
        .distinct()
        .join(system_turns, is_later_section)
    )
    context = history.union(
        system_context.select(
            "conv_id", "system.turn", "system.role", "system.text", "section"
        )
    )
    return assigned.withColumn("is_context", lit(False)).union(
        context.withColumn("is_context", lit(True))
    )


def _generate_section_windows(
    records: Iterator[Record],
    format_turn: Callable[[Record], _Turn],
    settings: WindowSettings,
) -> Iterator[tuple]:
    """Yield the windows of one section.

    Duplicate turn numbers can make a section arbitrarily large, so it is read in chunks, carrying history forward.
    """
    system: _Turn | None = None
    turns: list[_Turn] = []
    while chunk := list(
        islice(records, settings.section_turns + settings.history_turns + 1)
    ):
        turns = turns[max(len(turns) - settings.history_turns, 0) :]
        start = len(turns) + sum(record["is_context"] for record in chunk)
        turns += map(format_turn, chunk)
        prefix_sums = [0, *accumulate(turn.tokens for turn in turns)]
        system = system or _find_first_system_turn(turns[:start])
        while start < len(turns):
            history_start, end = _find_window_bounds(
                prefix_sums,
                start,
                settings.budget_tokens - (system.tokens if system else 0),
                settings,
            )
            history = [turn for turn in turns[history_start:start] if turn != system]
            yield _window([system, *history] if system else history, turns[start:end])
            system, start = system or _find_first_system_turn(turns[start:end]), end


def _find_first_system_turn(turns: list[_Turn]) -> _Turn | None:
    return next((turn for turn in turns if turn.role == SYSTEM), None)


def _find_window_bounds(
    prefix_sums: list[int], start: int, budget: int, settings: WindowSettings
) -> tuple[int, int]:
    """Return the history start and window end indices. The new turn at ``start`` takes priority over history."""
    history_budget = min(
        settings.history_tokens, budget - (prefix_sums[start + 1] - prefix_sums[start])
    )
    history_start = bisect_left(
        prefix_sums,
        prefix_sums[start] - history_budget,
        max(start - settings.history_turns, 0),
        start,
    )
    return history_start, max(
        bisect_right(prefix_sums, prefix_sums[history_start] + budget) - 1, start + 1
    )


def _window(context: list[_Turn], new_turns: list[_Turn]) -> tuple:
    offsets = accumulate(
        (len(turn.formatted) for turn in new_turns),
        initial=sum(len(turn.formatted) for turn in context),
    )
    loss_spans = [
        (
            offset + len(template.format_turn_header(ASSISTANT)),
            offset + len(turn.formatted) - len(template.TURN_END),
        )
        for offset, turn in zip(offsets, new_turns)
        if turn.role == ASSISTANT
    ]
    turns = context + new_turns
    return (
        "".join(turn.formatted for turn in turns),
        sum(turn.tokens for turn in turns),
        len(context),
        loss_spans,
    )
