"""Split conversations into training windows that fit a token budget.

Windows span whole turns, selected using prefix sums of token counts. Each window after the first
repeats the initial system turn and a short history. Repeated turns are masked from the loss, so
each assistant message is a target exactly once.

Turns are ordered by ``turn``, nulls last, with ties broken by role and text. A null role or text is
treated as empty, duplicate rows are kept as separate turns, and rows with a null ``conv_id`` form
one conversation. Turns are never split: one that does not fit alongside the system turn gets a
window that exceeds the budget. Empty input produces an empty result, and other columns are ignored.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, batched, groupby
from operator import attrgetter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargorisk.llm import chat_template, tasks
from cargorisk.llm.bpe import Tokenizer
from cargorisk.llm.chat_template import ASSISTANT, END, SYSTEM
from cargorisk.llm.documents import materialize, text_or_empty
from cargorisk.operators.ranking import top_k_per_group

_WINDOW_SCHEMA = """conv_id bigint, section bigint, window int, text string, n_tokens int,
    n_repeated int, loss_spans array<struct<start: int, end: int>>"""
_TURN_SORT_COLUMNS = ["turn", "role", "text"]


@dataclass(frozen=True)
class WindowBudget:
    """Size limits for a window (``tokens``) and its repeated history (``history_*``).

    A conversation longer than ``section_turns`` is split across tasks into sections: equal-width
    ranges of ``turn`` with that many turns on average. Each section starts a new window and is
    streamed, so it can be any size.
    """

    tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    section_turns: int = 4096


def format_windows(
    turns: DataFrame, tokenizer: Tokenizer, budget: WindowBudget = WindowBudget()
) -> DataFrame:
    """Build training windows for each ``conv_id``. ``section`` and ``window`` define their order.

    Each row has ``text``, ``n_tokens``, ``n_repeated`` (the number of leading turns repeated from
    an earlier window) and ``loss_spans`` (the code point ranges of new assistant messages).
    """
    broadcast_tokenizer = turns.sparkSession.sparkContext.broadcast(tokenizer)

    def generate_windows(batches: tasks.Batches) -> Iterator[tuple]:
        rendered = (_Turn(row) for row in tasks.iter_records(batches))
        tokenized = _tokenize_turns(rendered, broadcast_tokenizer.value)
        for section_key, section in groupby(tokenized, attrgetter("place")):
            for window_index, window in enumerate(_split_into_windows(section, budget)):
                yield *section_key, window_index, *window

    sorted_turns = (
        _assign_sections(turns, budget)
        .repartition("conversation", "section")
        .sortWithinPartitions("conversation", "section", "is_new", *_TURN_SORT_COLUMNS)
        .select("conversation.conv_id", "section", "role", "text", "is_new")
    )
    return tasks.map_batches(
        sorted_turns,
        lambda batches: tasks.rows_to_columns(generate_windows(batches)),
        _WINDOW_SCHEMA,
    )


def summarize_windows(windows: DataFrame) -> DataFrame:
    """Summarize window texts and loss masks per ``conv_id`` to verify that no data was lost.

    ``turns_sha256`` hashes the role and text of all ``n_turns`` turns, with a newline after each
    field. ``loss_chars`` and ``loss_sha256`` cover the unescaped targets. Windows are streamed.
    """
    sorted_windows = windows.repartition("conv_id").sortWithinPartitions(
        "conv_id", "section", "window"
    )
    return tasks.map_batches(
        sorted_windows,
        _digest_conversations,
        """conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint,
        loss_sha256 string, formatted_chars bigint, n_windows bigint""",
    )


def _assign_sections(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """Assign each turn to a ``section`` and replicate turns that later sections need as context."""
    turns = turns.select(
        F.expr("struct(bigint(conv_id) AS conv_id) AS conversation"),
        F.expr("struct(turn IS NULL AS missing, turn AS number) AS turn"),
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    long_convs = materialize(
        turns.groupBy("conversation")
        .agg(
            *map(
                F.expr,
                [
                    "count(*) AS n",
                    "min(turn.number) AS low",
                    "max(turn.number) AS high",
                ],
            )
        )
        .filter(F.col("n") > budget.section_turns)
    )
    relative_position = (
        "(double(coalesce(turn.number, high)) - low) / (double(high) - low + 1)"
    )
    section = F.expr(
        f"coalesce(floor({relative_position} * n / {budget.section_turns}), 0) AS section"
    )
    assigned_turns = turns.join(long_convs, "conversation", "left").select(
        *turns.columns, section
    )

    long_conv_turns = turns.join(long_convs, "conversation").select(
        *turns.columns, section
    )
    next_section = F.lead("section").over(
        Window.partitionBy("conversation").orderBy("section")
    )
    sections = (
        long_conv_turns.groupBy("conversation", "section")
        .count()
        .withColumn("next", next_section)
    )
    first_turns = top_k_per_group(
        long_conv_turns, ["conversation"], _TURN_SORT_COLUMNS, 1
    ).drop("section")
    last_turns = top_k_per_group(
        long_conv_turns,
        ["conversation", "section"],
        list(map(F.desc, _TURN_SORT_COLUMNS)),
        budget.history_turns,
    )
    # The conversation's first turn is always replicated, so exclude it from the history.
    history = last_turns.join(sections, ["conversation", "section"]).filter(
        "section > 0 OR position < count"
    )
    context = (
        first_turns.join(sections, "conversation")
        .unionByName(history)
        .filter("next IS NOT NULL")
    )
    return assigned_turns.withColumn("is_new", F.lit(True)).unionByName(
        context.selectExpr(*turns.columns, "next AS section", "false AS is_new")
    )


class _Turn:
    """A rendered turn. The ``tokens`` count is set later by batch tokenization."""

    def __init__(self, row):
        self.place = row.conv_id, row.section
        self.role, self.is_new = row.role, row.is_new
        self.text = chat_template.render(row.role, row.text)
        self.tokens = 0


def _tokenize_turns(turns: Iterable[_Turn], tokenizer: Tokenizer) -> Iterator[_Turn]:
    """Set each turn's token count. No token spans two turns, so counts sum to the window total."""
    for batch, ids in tokenizer.encode((turn, turn.text) for turn in turns):
        for turn, n_tokens in zip(batch, ids.value_lengths().to_pylist()):
            turn.tokens = n_tokens
            yield turn


def _split_into_windows(
    section: Iterator[_Turn], budget: WindowBudget
) -> Iterator[tuple]:
    """Split a section into windows. It must start with the first turn of its conversation."""
    first_turn = next(section)
    system_turns, turns = (
        ([first_turn], [])
        if first_turn.role == SYSTEM
        else ([], [first_turn] * first_turn.is_new)
    )
    for batch in batched(section, 2 * budget.section_turns):
        turns += batch
        prefix_sums = [0, *accumulate(turn.tokens for turn in turns)]
        available_tokens = budget.tokens - sum(turn.tokens for turn in system_turns)
        start = sum(not turn.is_new for turn in turns)
        while start < len(turns):
            min_token_offset = max(
                prefix_sums[start] - budget.history_tokens,
                prefix_sums[start + 1] - available_tokens,
            )
            history_start = max(
                bisect_left(prefix_sums, min_token_offset, hi=start),
                start - budget.history_turns,
            )
            end = max(
                bisect_right(prefix_sums, prefix_sums[history_start] + available_tokens)
                - 1,
                start + 1,
            )
            yield _build_window(system_turns + turns[history_start:end])
            start = end
        turns = turns[max(len(turns) - budget.history_turns, 0) :]
    if first_turn.is_new:
        yield _build_window([first_turn])


def _build_window(turns: list[_Turn]) -> tuple:
    """Concatenate turns into a window and clear their ``is_new`` flags."""
    end_offsets = accumulate(len(turn.text) for turn in turns)
    loss_spans = [
        (end - len(turn.text) + len(chat_template.header(ASSISTANT)), end - len(END))
        for turn, end in zip(turns, end_offsets)
        if turn.is_new and turn.role == ASSISTANT
    ]
    n_repeated = sum(not turn.is_new for turn in turns)
    for turn in turns:
        turn.is_new = False
    text = "".join(turn.text for turn in turns)
    return text, sum(turn.tokens for turn in turns), n_repeated, loss_spans


def _digest_conversations(batches: tasks.Batches) -> Iterator[tuple]:
    def summarize_conversation(conv_id: int | None, windows: Iterable) -> tuple:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = n_windows = 0
        for window in windows:
            for role, text in list(chat_template.parse(window.text))[
                window.n_repeated :
            ]:
                turns_hash.update(f"{role}\n{text}\n".encode())
                n_turns += 1
            for span in window.loss_spans:
                target = chat_template.unescape(
                    window.text[span["start"] : span["end"]]
                )
                loss_hash.update(target.encode())
                loss_chars += len(target)
            formatted_chars += len(window.text)
            n_windows += 1
        stats = loss_chars, loss_hash.hexdigest(), formatted_chars, n_windows
        return conv_id, n_turns, turns_hash.hexdigest(), *stats

    conversations = groupby(tasks.iter_records(batches), attrgetter("conv_id"))
    return tasks.rows_to_columns(
        summarize_conversation(*conversation) for conversation in conversations
    )
