"""Formatting conversations as training windows that fit a token budget."""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lead,
    lit,
    sequence,
    shiftright,
    sort_array,
    struct,
    when,
)

from martforge.llm.support.columns import map_partition_slices, text_or_empty
from martforge.llm.support.scratch import store
from martforge.llm.training.bpe import ByteBpe
from martforge.llm.training.chat_template import TOKENS_PER_TURN, escape, render_turn

_WINDOW_SCHEMA = """
    conv_id long, section long, window int, text string, loss_spans array<struct<start int, end int>>,
    n_repeated_turns int, n_new_turns int, n_tokens long, over_budget boolean
"""
_MAX_TURN = 2**63 - 1


@dataclass(frozen=True)
class WindowBudget:
    """Size limits for a training window.

    A window holds at most ``max_tokens``. The history it repeats is capped at ``history_turns`` turns and
    ``history_tokens`` tokens in total.

    Long conversations are split into sections of about ``2 ** section_bits`` turns and formatted in parallel. Each
    section starts a new window.
    """

    max_tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    section_bits: int = 8


def _choose_spans(
    token_counts: list[int], system_indices: list[int], start: int, budget: WindowBudget
) -> Iterator[tuple[list[int], range]]:
    """Yield the repeated and new turn indices of each window from ``start``, using prefix sums of token counts."""
    prefix_sums = [0, *accumulate(token_counts)]
    while start < len(token_counts):
        pinned_indices = [i for i in system_indices if i < start]
        available_tokens = budget.max_tokens - sum(
            token_counts[i] for i in pinned_indices
        )
        history_budget = max(
            0, min(budget.history_tokens, available_tokens - token_counts[start])
        )
        first_within_budget = bisect_left(
            prefix_sums, prefix_sums[start] - history_budget
        )
        history_start = max(
            first_within_budget,
            start - budget.history_turns,
            *(i + 1 for i in pinned_indices),
        )
        end = max(
            bisect_right(prefix_sums, prefix_sums[history_start] + available_tokens)
            - 1,
            start + 1,
        )
        yield [*pinned_indices, *range(history_start, start)], range(start, end)
        start = end


def _render_window(
    repeated_turns: list[dict], new_turns: list[dict], budget: WindowBudget
) -> dict:
    parts, loss_spans, offset = [], [], 0
    for i, turn in enumerate(repeated_turns + new_turns):
        prefix, body, suffix = render_turn(turn["role"], turn["text"])
        if turn["role"] == "assistant" and i >= len(repeated_turns):
            loss_spans.append(
                {"start": offset + len(prefix), "end": offset + len(prefix) + len(body)}
            )
        parts.append(prefix + body + suffix)
        offset += len(parts[-1])
    n_tokens = sum(turn["tokens"] for turn in repeated_turns + new_turns)
    return {
        "text": "".join(parts),
        "loss_spans": loss_spans,
        "n_repeated_turns": len(repeated_turns),
        "n_new_turns": len(new_turns),
        "n_tokens": n_tokens,
        "over_budget": n_tokens > budget.max_tokens,
    }


def _build_section_windows(
    rows: Iterator[dict], budget: WindowBudget
) -> Iterator[dict]:
    """Yield the windows of one section, reading it in chunks because duplicate turn numbers can make it large."""
    context = []
    while chunk := list(islice(rows, 4 << budget.section_bits)):
        turns = context + chunk
        system_indices = [
            i for i, turn in enumerate(turns) if turn["role"] == "system"
        ][:1]
        start = len(context) + sum(turn["is_context"] for turn in chunk)
        for repeated_indices, new_range in _choose_spans(
            [turn["tokens"] for turn in turns], system_indices, start, budget
        ):
            yield _render_window(
                [turns[i] for i in repeated_indices],
                turns[new_range.start : new_range.stop],
                budget,
            )
        history_indices = range(max(0, len(turns) - budget.history_turns), len(turns))
        context = [turns[i] for i in sorted({*system_indices, *history_indices})]


def _iter_turns_with_token_counts(
    batches: Iterator[pa.RecordBatch], tokenizer: ByteBpe
) -> Iterator[dict]:
    for batch in batches:
        turns = batch.to_pylist()
        texts = pa.array(
            [escape(turn[field]) for turn in turns for field in ("role", "text")],
            pa.string(),
        )
        counts = tokenizer.encode(texts).value_lengths().to_pylist()
        for turn, role_tokens, text_tokens in zip(turns, counts[::2], counts[1::2]):
            yield turn | {"tokens": role_tokens + text_tokens + TOKENS_PER_TURN}


def _map_blocks_to_sections(turns_df: DataFrame, budget: WindowBudget) -> DataFrame:
    """Map each block of turn numbers to the sections that need its turns, for multi-section conversations only."""
    turns_desc = sort_array(collect_set("turn"), asc=False)
    blocks_df = turns_df.groupBy("block").agg(
        count("*").alias("count"),
        array_min(F.slice(turns_desc, 1, budget.history_turns)).alias("history_from"),
        F.min(when(col("role") == "system", col("turn"))).alias("system_turn"),
    )
    conversation_window = Window.partitionBy("block.conv_id")
    ordered_window = conversation_window.orderBy("block.number")
    turn_offset = F.sum("count").over(ordered_window) - col("count")
    assigned_df = blocks_df.withColumn(
        "home", shiftright(turn_offset, budget.section_bits)
    )
    return assigned_df.select(
        "block",
        "home",
        "history_from",
        lead("home").over(ordered_window).alias("next_home"),
        F.max("home").over(conversation_window).alias("last_home"),
        F.min("system_turn").over(conversation_window).alias("system_turn"),
    ).where(col("last_home") > 0)


def _assign_turns_to_sections(
    conversations_df: DataFrame, budget: WindowBudget
) -> DataFrame:
    """Assign each turn to its primary section, and replicate it to later sections that need it as context."""
    turns_df = conversations_df.select(
        col("conv_id").cast("long"),
        coalesce(col("turn").cast("long"), lit(_MAX_TURN)).alias("turn"),
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    ).withColumn(
        "block",
        struct("conv_id", shiftright("turn", budget.section_bits).alias("number")),
    )
    primary_section = coalesce("home", lit(0))
    is_system = (col("role") == "system") & (col("turn") == col("system_turn"))
    is_history = (col("next_home") > primary_section) & (
        col("turn") >= col("history_from")
    )
    sections = when(is_system, sequence(primary_section, "last_home")).when(
        is_history, array(primary_section, "next_home")
    )
    joined_df = turns_df.join(
        store(_map_blocks_to_sections(turns_df, budget)), "block", "left"
    )
    exploded_df = joined_df.withColumn(
        "section", explode(sections.otherwise(array(primary_section)))
    )
    return exploded_df.select(
        "conv_id",
        "section",
        "turn",
        "role",
        "text",
        (col("section") > primary_section).alias("is_context"),
    )


def format_conversations(
    conversations_df: DataFrame,
    tokenizer: ByteBpe,
    budget: WindowBudget = WindowBudget(),
) -> DataFrame:
    """Format ``conv_id, turn, role, text`` rows as windows of complete turns; other columns are ignored.

    Every turn is new in exactly one window. Each window is prefixed with the conversation's first system turn and as
    much recent history as the budget allows. ``loss_spans`` holds the code point offsets in ``text`` of the new
    assistant responses, so each response is a training target once. ``section`` and ``window`` give the window order.

    Turns are never truncated: an oversized turn gets its own window, flagged ``over_budget``. A null role or text is
    treated as empty, null turn numbers sort last, and rows with a null ``conv_id`` form one conversation. Rows that
    share a turn number, including exact duplicates, are all kept, ordered by role and text. Empty input produces no
    windows.
    """

    def format_sections(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for (conv_id, section), turns in groupby(
            _iter_turns_with_token_counts(batches, tokenizer),
            itemgetter("conv_id", "section"),
        ):
            for window_idx, window in enumerate(_build_section_windows(turns, budget)):
                yield {
                    "conv_id": conv_id,
                    "section": section,
                    "window": window_idx,
                    **window,
                }

    partitioned_df = _assign_turns_to_sections(conversations_df, budget).repartition(
        "conv_id", "section"
    )
    sorted_df = partitioned_df.sortWithinPartitions(
        "conv_id", "section", "turn", "role", "text"
    )
    return map_partition_slices(sorted_df, format_sections, _WINDOW_SCHEMA)
