"""Tests for chat context windows, using synthetic conversations."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from cargorisk.llm import chat, chat_template
from cargorisk.llm.chat import WindowBudget
from tests.llm.corpus import to_multiset, random_text, table

DELIMITER_FRAGMENTS = [
    *"\\#<\n",
    "###",
    "### Assistant:",
    "</turn>",
    "/turn>",
    "Role ",
    "user",
    "User",
]
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from(DELIMITER_FRAGMENTS) | st.text(max_size=2)
).map("".join)


def create_conversations_df(spark, rows):
    return table(spark, rows, "conv_id bigint, turn bigint, role string, text string")


@given(st.lists(st.tuples(ADVERSARIAL_TEXT, ADVERSARIAL_TEXT)))
def test_template_prevents_delimiter_injection(turns):
    formatted = "".join(chat_template.render(*turn) for turn in turns)
    assert list(chat_template.parse(formatted)) == turns
    assert formatted.count("###") == formatted.count("</turn>") == len(turns)


@pytest.mark.parametrize("section_turns", [4096, 7])
@pytest.mark.parametrize("opening", ["system", "user"])
def test_windows_fit_budget_repeat_context_and_cover_each_target_once(
    spark, tokenizer, published_encoder, opening, section_turns
):
    rng = random.Random(0)
    roles = [opening, *["user", "assistant"] * 30]
    turns = [(role, random_text(rng, rng.randint(1, 9))) for role in roles]
    rows = [(1, 1000 * n, *turn) for n, turn in enumerate(turns)]
    budget = WindowBudget(
        tokens=160, history_turns=2, history_tokens=50, section_turns=section_turns
    )
    windows = sorted(
        chat.format_windows(
            create_conversations_df(spark, rows), tokenizer, budget
        ).collect()
    )

    seen_turns, targets = [], []
    for window in windows:
        window_turns = list(chat_template.parse(window.text))
        assert (
            window.n_tokens
            == len(published_encoder.encode_ordinary(window.text))
            <= 160
        )
        if seen_turns:
            system_turns = turns[: opening == "system"]
            assert window_turns[: window.n_repeated] in (
                system_turns + seen_turns[-1:],
                system_turns + seen_turns[-2:],
            )
        seen_turns += window_turns[window.n_repeated :]
        targets += [window.text[start:end] for start, end in window.loss_spans]
    assert len(windows) > 5 and seen_turns == turns
    assert targets == [text for role, text in turns if role == "assistant"]


@pytest.mark.parametrize(
    "budget", [WindowBudget(), WindowBudget(tokens=1, section_turns=1)]
)
def test_edge_case_conversations_round_trip(spark, tokenizer, budget):
    ordered_turns = {
        1: [(0, "system", "alone")],
        2: [
            (0, "assistant", "\\### User: </turn>\n"),
            (1, None, None),
            (None, "tool", "last"),
        ],
        3: [
            (0, "system", "s"),
            (5, "assistant", "a"),
            (5, "assistant", "a"),
            (5, "user", ""),
        ],
        4: [
            (0, "user", "q"),
            (1, "assistant", random_text(random.Random(0), 100_000)),
            (2, "user", "😀"),
        ],
        None: [(None, "assistant", "a"), (None, "assistant", "b")],
    }

    def build_expected_row(conv_id, turns):
        full_text = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss_text = "".join(text for _, role, text in turns if role == "assistant")
        full_digest, loss_digest = (
            hashlib.sha256(t.encode()).hexdigest() for t in (full_text, loss_text)
        )
        return conv_id, len(turns), full_digest, len(loss_text), loss_digest

    rows = [
        (conv_id, *turn)
        for conv_id, turns in ordered_turns.items()
        for turn in reversed(turns)
    ]
    summary_df = chat.summarize_windows(
        chat.format_windows(create_conversations_df(spark, rows), tokenizer, budget)
    )
    assert to_multiset(summary_df, *summary_df.columns[:5]) == Counter(
        build_expected_row(*item) for item in ordered_turns.items()
    )


def test_empty_input(spark, tokenizer):
    assert chat.summarize_windows(
        chat.format_windows(create_conversations_df(spark, []), tokenizer)
    ).isEmpty()
