"""Tests that chat windows respect the token budget and preserve every turn. The conversations are synthetic."""

import hashlib
from collections import defaultdict
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lodgewatch.llm.chat import (
    ChatSettings,
    WindowSpan,
    build_chat_windows,
    choose_spans,
)
from lodgewatch.llm.chat_template import parse_turns, render_turn, unescape
from lodgewatch.llm.jobs import chat_round_trip
from tests.comparison import assert_same_rows
from tests.llm.corpus import make_documents_df, generate_text, tokenizer_file

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from(
        ["<turn>", "</turn>", "<say>", "<|endoftext|>", "\\", "<", "\n", "é"]
    )
).map("".join)


@given(st.lists(st.tuples(EDGE_CASE_TEXT_STRATEGY, EDGE_CASE_TEXT_STRATEGY)))
def test_render_and_parse_round_trip(turns):
    rendered = "".join(render_turn(*turn)[0] for turn in turns)
    assert list(parse_turns(rendered)) == turns
    assert rendered.count("</turn>") == len(turns) and "<|" not in rendered


def test_choose_spans_matches_worked_example():
    settings = ChatSettings(budget=100, history_tokens=30)
    assert list(choose_spans([10, 40, 20, 10, 50, 200, 80, 5], True, 0, settings)) == [
        WindowSpan(False, 0, 0, 4),
        WindowSpan(True, 2, 4, 5),
        WindowSpan(True, 5, 5, 6),
        WindowSpan(True, 6, 6, 8),
    ]


@pytest.mark.parametrize("chapter_turns", [7, 1000])
def test_windows_include_system_turn_and_history_within_token_budget(
    spark, chapter_turns
):
    rng = Random(1)
    turns = [("system", "Be brief.")]
    turns += [
        (
            ["user", "assistant"][n % 2],
            generate_text(n, 200 if n == 31 else rng.randrange(12)),
        )
        for n in range(69)
    ]
    settings = ChatSettings(
        budget=160, history_tokens=60, history_turns=2, chapter_turns=chapter_turns
    )
    turns_df = make_documents_df(
        spark,
        [(None, n, *turn) for n, turn in enumerate(turns)] + [(2, 0, "user", "Hi")],
        TURN_SCHEMA,
    )
    windows = (
        build_chat_windows(turns_df, tokenizer_file(), settings)
        .filter("conv_id IS NULL")
        .orderBy("first_turn")
        .collect()
    )
    tokenizer = Tokenizer.from_file(tokenizer_file())
    seen_turns = []
    targets = []

    for window in windows:
        window_turns = list(parse_turns(window.text))
        assert window.n_tokens == len(tokenizer.encode(window.text).ids)
        assert window.n_tokens <= 160 or window_turns == [turns[0], turns[32]]
        assert (window_turns[0], window.first_turn, len(window_turns)) == (
            turns[0],
            len(seen_turns),
            window.n_repeated + window.n_new,
        )
        history = window_turns[1 : window.n_repeated]
        assert (
            len(history) <= 2
            and history == seen_turns[len(seen_turns) - len(history) :]
        )
        seen_turns += window_turns[window.n_repeated :]
        targets += [
            unescape(window.text[start:end]) for start, end in window.loss_spans
        ]
    assert seen_turns == turns
    assert targets == [text for role, text in turns if role == "assistant"]
    assert sum(window.n_repeated > 1 for window in windows) >= len(windows) - 3


def test_round_trip_preserves_edge_case_rows(spark):
    tokenizer_file()
    rows = [
        (1, 0, "user", None),
        (1, 1, "assistant", ""),
        (1, 2, None, "\\<say>"),
        (1, None, "assistant", "last 🙂"),
    ]
    rows += [
        (2, 5, "assistant", "a"),
        (2, 5, "assistant", "b"),
        *[(3, 0, "assistant", "again")] * 600,
    ]
    rows += [
        (None, 0, "system", generate_text(1, 3000)),
        (None, 1, "assistant", generate_text(2, 200_000)),
    ]
    conversations = defaultdict(list)
    for conv_id, _, role, text in rows:
        conversations[conv_id].append((role or "", text or ""))

    def compute_digests(turns: list[tuple[str, str]]) -> tuple:
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        transcript_digest, assistant_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        )
        return len(turns), transcript_digest, len(assistant_text), assistant_digest

    actual = [
        row[:5]
        for row in chat_round_trip(
            make_documents_df(spark, rows, TURN_SCHEMA)
        ).collect()
    ]
    assert_same_rows(
        actual,
        [
            (conv_id, *compute_digests(turns))
            for conv_id, turns in conversations.items()
        ],
    )
    assert chat_round_trip(make_documents_df(spark, [], TURN_SCHEMA)).collect() == []
