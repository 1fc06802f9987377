"""Format conversations into training windows that fit a token budget.

Window boundaries are computed from prefix sums of the per-turn token counts. Each window contains the system turn,
some recent history, and as many new turns as fit. The loss mask covers only the new assistant messages, so each one
contributes to the loss exactly once.

Conversations are split into chapters (chunks with a fixed number of turns), and each chapter is formatted by a single
task. For the rare conversation with multiple chapters, turns are numbered in parallel across tasks, and each chapter
gets a copy of the turns it may need as context.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import accumulate, groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lodgewatch.llm.batches import decode_strings, split_text_batches
from lodgewatch.llm.chat_template import render_turn
from lodgewatch.llm.stages import checkpoint_table
from lodgewatch.llm.tokens import (
    TOKEN_SLICE_BYTES,
    TextEncoder,
    broadcast_tokenizer,
    get_worker_encoder,
)
from lodgewatch.operators.combine import union_all
from lodgewatch.operators.running import running_sum, with_running_aggregates
from lodgewatch.operators.skew import split_by_group_size

WINDOWS_PER_BATCH = 500

# Values of the `part` column, in sort order: copied system turn, copied history, then the chapter's own turns.
_SYSTEM_COPY, _HISTORY_COPY, _OWN = range(3)
_WINDOW = pa.struct(
    {
        "conv_id": pa.int64(),
        "first_turn": pa.int64(),
        "n_repeated": pa.int64(),
        "n_new": pa.int64(),
        "n_tokens": pa.int64(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)


class ChatSettings(NamedTuple):
    """Token budget per window, token and turn limits for repeated history, and number of turns per chapter."""

    budget: int = 2048
    history_tokens: int = 512
    history_turns: int = 4
    chapter_turns: int = 256


class WindowSpan(NamedTuple):
    """Turn indices of a window: an optional system turn 0, context in [history, start), new turns in [start, stop)."""

    repeats_system: bool
    history: int
    start: int
    stop: int


class _Turn(NamedTuple):
    conv_id: int | None
    chapter: int
    part: int
    role: str
    tokens: int
    formatted: str
    text_start: int
    text_end: int


def build_chat_windows(
    turns: DataFrame,
    tokenizer_path: str | None = None,
    settings: ChatSettings = ChatSettings(),
) -> DataFrame:
    """Build one row per training window from `turns` (conv_id, turn, role, text).

    Each row has a conv_id, the formatted `text`, its token count `n_tokens`, and `loss_spans` as code point offsets.
    The text contains `n_repeated` turns from earlier windows followed by `n_new` new turns. `first_turn` is the
    zero-based position of the first new turn in the conversation. A conversation's first turn is treated as its system
    turn if it has the system role.

    Turns are never truncated or dropped: an oversized turn gets its own window, which exceeds the budget. Null roles
    and texts become empty strings, null turn numbers sort last, and null ids are grouped into one conversation. Rows
    with the same turn number, including duplicates, are separate turns ordered by role and text. Other columns are
    ignored, and empty input produces empty output.
    """
    if settings.chapter_turns <= settings.history_turns:
        raise ValueError("A chapter must have more turns than the history.")
    filled_cols = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    turns = turns.select(
        F.struct(F.col("conv_id").cast("bigint").alias("id")).alias("conversation"),
        "turn",
        *filled_cols,
    )
    short_convs, long_convs = split_by_group_size(
        turns, ["conversation"], settings.chapter_turns
    )
    chapters = _assign_chapter(short_convs, F.lit(0), _OWN)
    if long_convs is not None:
        chapters = chapters.unionByName(_split_into_chapters(long_convs, settings))

    partition_cols = ("conv_id", "chapter")
    partitioned = chapters.repartition(*partition_cols).sortWithinPartitions(
        *partition_cols, "part", *_turn_order()
    )
    tokenizer = broadcast_tokenizer(turns.sparkSession, tokenizer_path)
    format_partition = partial(_format_chapters, tokenizer=tokenizer, settings=settings)
    return partitioned.mapInArrow(
        format_partition, from_arrow_schema(pa.schema(_WINDOW))
    )


def choose_spans(
    token_counts: Sequence[int], has_system: bool, start: int, settings: ChatSettings
) -> Iterator[WindowSpan]:
    """Yield window spans from per-turn token counts, so each turn from `start` onward is new in exactly one window."""
    prefix_sums = [0, *accumulate(token_counts)]
    while start < len(token_counts):
        repeats_system = has_system and start > 0
        available_tokens = settings.budget - token_counts[0] * repeats_system
        history_budget = max(
            0, min(settings.history_tokens, available_tokens - token_counts[start])
        )
        earliest_in_budget = bisect_left(
            prefix_sums, prefix_sums[start] - history_budget
        )
        history_start = max(
            earliest_in_budget, start - settings.history_turns, int(repeats_system)
        )
        stop = max(
            start + 1,
            bisect_right(prefix_sums, prefix_sums[history_start] + available_tokens)
            - 1,
        )
        yield WindowSpan(repeats_system, history_start, start, stop)
        start = stop


def _turn_order() -> list[Column]:
    return [F.asc_nulls_last("turn"), F.asc("role"), F.asc("text")]


def _assign_chapter(turns: DataFrame, chapter: Column, part: int) -> DataFrame:
    key_cols = {
        "conv_id": F.col("conversation.id"),
        "chapter": chapter.cast("bigint"),
        "part": F.lit(part),
    }
    return turns.withColumns(key_cols).select(*key_cols, "turn", "role", "text")


def _split_into_chapters(turns: DataFrame, settings: ChatSettings) -> DataFrame:
    turns = checkpoint_table(
        turns.withColumn("copy", F.monotonically_increasing_id()), "long-conversations"
    )
    numbered = with_running_aggregates(
        turns,
        ["conversation"],
        [*_turn_order(), "copy"],
        {"position": running_sum(F.lit(1))},
    )
    numbered = checkpoint_table(numbered, "numbered-turns")
    chapter = F.expr(f"position DIV {settings.chapter_turns}")
    offset = F.col("position") % settings.chapter_turns

    later_chapter_starts = numbered.where((offset == 0) & (chapter > 0)).select(
        "conversation", "position"
    )
    system_turns = (
        numbered.where("position = 0 AND role = 'system'")
        .drop("position")
        .hint("merge")
    )
    history_turns = numbered.where(
        offset >= settings.chapter_turns - settings.history_turns
    )
    return union_all(
        [
            _assign_chapter(
                later_chapter_starts.join(system_turns, "conversation"),
                chapter,
                _SYSTEM_COPY,
            ),
            _assign_chapter(history_turns, chapter + 1, _HISTORY_COPY),
            _assign_chapter(numbered, chapter, _OWN),
        ]
    )


def _format_chapters(
    batches: Iterable[pa.RecordBatch], tokenizer: Broadcast, settings: ChatSettings
) -> Iterator[pa.RecordBatch]:
    chapters = groupby(
        _render_turns(batches, get_worker_encoder(tokenizer)),
        key=lambda turn: (turn.conv_id, turn.chapter),
    )
    windows = (
        window for _, turns in chapters for window in _windows(list(turns), settings)
    )
    while rows := list(islice(windows, WINDOWS_PER_BATCH)):
        yield pa.RecordBatch.from_struct_array(pa.array(rows, _WINDOW))


def _render_turns(
    batches: Iterable[pa.RecordBatch], encoder: TextEncoder
) -> Iterator[_Turn]:
    for batch in split_text_batches(batches, TOKEN_SLICE_BYTES):
        roles = decode_strings(batch["role"])
        formatted, starts, ends = zip(
            *map(render_turn, roles, decode_strings(batch["text"]))
        )
        token_counts = np.diff(encoder.encode(pa.array(formatted))[1]).tolist()
        key_cols = (batch[name].to_pylist() for name in ("conv_id", "chapter", "part"))
        yield from map(_Turn, *key_cols, roles, token_counts, formatted, starts, ends)


def _windows(turns: list[_Turn], settings: ChatSettings) -> Iterator[tuple]:
    first = turns[0]
    n_copied = sum(turn.part != _OWN for turn in turns)
    has_system = first.part == _SYSTEM_COPY or (
        first.chapter == 0 and first.role == "system"
    )
    for span in choose_spans(
        [turn.tokens for turn in turns], has_system, n_copied, settings
    ):
        repeated, new = (
            turns[: span.repeats_system] + turns[span.history : span.start],
            turns[span.start : span.stop],
        )
        offsets = [0, *accumulate(len(turn.formatted) for turn in repeated + new)][
            len(repeated) :
        ]
        loss_spans = [
            (offset + turn.text_start, offset + turn.text_end)
            for offset, turn in zip(offsets, new)
            if turn.role == "assistant"
        ]
        first_turn = first.chapter * settings.chapter_turns + span.start - n_copied
        n_tokens = sum(turn.tokens for turn in repeated + new)
        text = "".join(turn.formatted for turn in repeated + new)
        yield first.conv_id, first_turn, len(repeated), len(
            new
        ), n_tokens, text, loss_spans
