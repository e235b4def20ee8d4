"""Formatting of chosen and rejected conversations for preference training, using only built-in DataFrame functions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    expr,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from freightmart.llm.corpus import corpus_job, text_or_empty
from freightmart.operators.joins import join_lookup
from freightmart.sources.scratch import stage


@dataclass(frozen=True)
class ChatTemplate:
    """Template for rendering a turn as ``start``, role, ``separator``, text and ``end``. Defaults to ChatML."""

    start: str = "<|im_start|>"
    separator: str = "\n"
    end: str = "<|im_end|>\n"
    trained_role: str = "assistant"


@corpus_job
def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = 1024,
) -> DataFrame:
    """Return rows ``(conv_id, part, prompt_turns, prompt, chosen, rejected, chosen_mask, rejected_mask)``.

    Both inputs have columns ``(conv_id, turn, role, text)``. Turns before the first turn number at which the two
    sides diverge are rendered once as the prompt; the rest of each side is its completion. Each loss mask lists the
    half-open ``(start, end)`` ranges of a completion, in code points, that contribute to the loss: the text and
    end marker of each assistant turn.

    Each pair normally produces one row, part 0. Conversations with more turn numbers than ``turns_per_row`` are
    split into further parts to bound task memory. Identical sides produce empty completions, and a missing side
    produces an empty prompt and completion. Null roles and texts are treated as empty, rows are deduplicated, and
    ties on turn number are ordered by role and text. Rows with a null ``conv_id`` or ``turn`` are dropped.
    """
    turns = _select_turns(chosen, "chosen").union(_select_turns(rejected, "rejected"))
    divergence_points = stage(
        turns.groupBy("conv_id", "turn", xxhash64("role", "text").alias("content"))
        .agg(
            (count_if(col("side") == "chosen") % count("*") == 0).alias("is_one_sided")
        )
        .filter("is_one_sided")
        .groupBy("conv_id")
        .agg(F.min("turn").alias("fork"))
    )
    section = when(col("turn") >= col("fork"), col("side")).when(
        col("side") == "chosen", "prompt"
    )
    agg_exprs = [
        sort_array(
            collect_set(when(section == name, struct("turn", "role", "text")))
        ).alias(name)
        for name in ("prompt", "chosen", "rejected")
    ]
    return (
        join_lookup(turns, divergence_points, ["conv_id"], "left", spread_by=["turn"])
        .groupBy("conv_id", expr(f"turn DIV {turns_per_row}").alias("part"))
        .agg(*agg_exprs)
        .select(
            "conv_id",
            "part",
            size("prompt").alias("prompt_turns"),
            *(
                _render(col(name), template).alias(name)
                for name in ("prompt", "chosen", "rejected")
            ),
            *(
                _build_mask_ranges(col(name), template).alias(f"{name}_mask")
                for name in ("chosen", "rejected")
            ),
        )
    )


def _select_turns(conversations: DataFrame, side: str) -> DataFrame:
    content_cols = coalesce("role", lit("")).alias("role"), text_or_empty().alias(
        "text"
    )
    return conversations.select(
        "conv_id", "turn", *content_cols, lit(side).alias("side")
    ).dropna()


def _render_turn_header(turn: Column, template: ChatTemplate) -> Column:
    return concat(lit(template.start), turn["role"], lit(template.separator))


def _render(turns: Column, template: ChatTemplate) -> Column:
    rendered_turns = transform(
        turns,
        lambda turn: concat(
            _render_turn_header(turn, template), turn["text"], lit(template.end)
        ),
    )
    return array_join(rendered_turns, "")


def _build_mask_ranges(turns: Column, template: ChatTemplate) -> Column:
    def accumulate_ranges(acc: Column, turn: Column) -> Column:
        start = acc["position"] + length(_render_turn_header(turn, template))
        end = start + length(turn["text"]) + len(template.end)
        extended_ranges = array_append(
            acc["ranges"], struct(start.alias("start"), end.alias("end"))
        )
        ranges = when(turn["role"] == template.trained_role, extended_ranges).otherwise(
            acc["ranges"]
        )
        return struct(end.alias("position"), ranges.alias("ranges"))

    empty_ranges = array().cast("array<struct<start: int, end: int>>")
    return aggregate(
        turns,
        struct(lit(0).alias("position"), empty_ranges.alias("ranges")),
        accumulate_ranges,
    )["ranges"]
