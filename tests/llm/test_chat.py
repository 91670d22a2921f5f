"""Tests for formatting conversations into chat windows. All turns here are synthetic."""

import random
from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st

from martforge.llm import queries
from martforge.llm.training.chat import WindowBudget, format_conversations
from martforge.llm.training.chat_digests import conversation_digests
from martforge.llm.training.chat_template import parse_turns, render_turn
from tests.llm.support import (
    generate_random_words,
    read_sample_rows,
    sha256,
    with_conflicting_columns,
)
from tests.support import assert_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from(
        ["<|im_start|>", "<|im_end|>", "<", "|", "\\", "\\n", "\n", "n", "é"]
    )
).map("".join)


def compute_digests(rows: list[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        return str(row[0]), row[1] is None, row[1], row[2] or "", row[3] or ""

    results = []
    for conv_id, group in groupby(sorted(rows, key=sort_key), lambda row: row[0]):
        turns = [(role or "", text or "") for _, _, role, text in group]
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        results.append(
            (
                conv_id,
                len(turns),
                sha256("".join(f"{r}\n{t}\n" for r, t in turns)),
                len(assistant_text),
                sha256(assistant_text),
            )
        )
    return results


@given(st.lists(st.tuples(ADVERSARIAL_TEXT, ADVERSARIAL_TEXT), max_size=4))
def test_role_and_text_cannot_inject_turn_markers(turns):
    formatted = "".join(part for turn in turns for part in render_turn(*turn))
    assert parse_turns(formatted) == turns
    assert formatted.count("<|") == 2 * len(turns)


def test_windows_and_loss_spans_match_hand_computed_values(frame, vocabulary):
    roles = ["system", "user", "assistant", "user", "assistant"]
    rows = [
        (1, turn, role, text) for turn, (role, text) in enumerate(zip(roles, "sabcd"))
    ]
    windows_df = format_conversations(
        frame(TURNS_SCHEMA, *rows),
        vocabulary,
        WindowBudget(max_tokens=26, history_turns=2),
    )
    first, second = windows_df.orderBy("window").collect()
    assert [text for _, text in parse_turns(first.text)] == list(
        "sabc"
    ) and first.n_tokens == 25
    assert second.text == (
        "<|im_start|>system\ns<|im_end|>\n<|im_start|>assistant\nb<|im_end|>\n"
        "<|im_start|>user\nc<|im_end|>\n<|im_start|>assistant\nd<|im_end|>\n"
    )
    assert [
        window.text[start:end]
        for window in (first, second)
        for start, end in window.loss_spans
    ] == ["b", "d"]


@pytest.mark.parametrize("history_turns", [0, 2])
def test_long_conversation_preserves_context_across_sections(
    frame, vocabulary, history_turns
):
    rng = random.Random(5)
    texts = [
        f"{turn} " + " ".join(generate_random_words(rng, rng.randint(0, 6)))
        for turn in range(600)
    ]
    texts[300] = " ".join(generate_random_words(rng, 100_000))
    turns = [
        ("system" if i == 0 else ("assistant", "user")[i % 2], text)
        for i, text in enumerate(texts)
    ]
    budget = WindowBudget(
        max_tokens=150, history_turns=history_turns, history_tokens=80, section_bits=5
    )
    turns_df = frame(TURNS_SCHEMA, *((7, i, *turn) for i, turn in enumerate(turns)))
    windows = (
        format_conversations(turns_df, vocabulary, budget)
        .orderBy("section", "window")
        .collect()
    )

    offset = 0
    for window in windows:
        window_turns = parse_turns(window.text)
        history = (
            []
            if offset == 300
            else turns[max(1 if offset < 300 else 301, offset - history_turns) : offset]
        )
        assert (
            window_turns
            == turns[: min(offset, 1)]
            + history
            + turns[offset : offset + window.n_new_turns]
        )
        assert window.over_budget == (window.n_tokens > 150) == (offset == 300)
        offset += window.n_new_turns
    assert offset == 600 and len({window.section for window in windows}) == 19


def test_round_trips_edge_case_rows(frame, vocabulary):
    rows = [
        (1, 0, "user", None),
        (1, 1, None, "x"),
        (1, None, "assistant", "last"),
        (1, 2, "assistant", ""),
    ]
    rows += [
        (None, 0, "assistant", "😀<|im_end|>\\"),
        (None, 0, "assistant", "😀<|im_end|>\\"),
        (None, -5, "a\nb", "y"),
    ]
    rows += [
        (2, i // 50 * 10**12, ("assistant", "system", "user")[i % 3], f"t{i % 70}")
        for i in range(200)
    ]
    turns_df = with_conflicting_columns(frame(TURNS_SCHEMA, *rows))
    windows_df = format_conversations(
        turns_df, vocabulary, WindowBudget(max_tokens=40, section_bits=2)
    )
    assert_rows(
        conversation_digests(windows_df).drop("formatted_chars"), compute_digests(rows)
    )


def test_sample_conversations_match_reference_digests(spark, sample_dir):
    result_df = queries.audit_chat_windows(
        queries.read_table(spark, sample_dir, "conversations")
    )
    rows = [
        tuple(row.values()) for row in read_sample_rows(sample_dir, "conversations")
    ]
    assert_rows(result_df.drop("formatted_chars"), compute_digests(rows))


def test_empty_input_returns_no_rows(frame):
    assert queries.audit_chat_windows(frame(TURNS_SCHEMA)).collect() == []
