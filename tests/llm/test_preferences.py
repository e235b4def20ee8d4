"""All chat turns in this module are synthetic test data."""

import pytest

from freightmart.llm.preferences import ChatTemplate, format_preferences
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpora import with_clashing_columns

MINIMAL_TEMPLATE = ChatTemplate(start="<", separator=":", end=">", trained_role="bot")


def make_turns_df(spark, *rows):
    return with_clashing_columns(
        make_df(spark, "conv_id long, turn long, role string, text string", rows)
    )


def make_conversation_rows(conv_id, *texts):
    return [
        (conv_id, turn, ("me", "bot")[turn % 2], text)
        for turn, text in enumerate(texts)
    ]


@pytest.mark.parametrize("size", ["spark", "as_if_huge"])
def test_prompt_is_common_prefix_and_only_responses_are_unmasked(spark, request, size):
    request.getfixturevalue(size)
    chosen = make_turns_df(
        spark,
        *reversed(
            make_conversation_rows(1, "Hi", "Yo", "Sum?", "4 📦", "Sure?", "Yes")
        ),
    )
    rejected = make_turns_df(
        spark, *make_conversation_rows(1, "Hi", "Yo", "Sum?", "5", "Sure?")
    )
    (pair,) = format_preferences(chosen, rejected, MINIMAL_TEMPLATE).collect()
    assert (pair.prompt_turns, pair.prompt) == (3, "<me:Hi><bot:Yo><me:Sum?>")
    assert (pair.chosen, pair.rejected) == (
        "<bot:4 📦><me:Sure?><bot:Yes>",
        "<bot:5><me:Sure?>",
    )
    assert [pair.chosen[start:end] for start, end in pair.chosen_mask] == [
        "4 📦>",
        "Yes>",
    ]
    assert [pair.rejected[start:end] for start, end in pair.rejected_mask] == ["5>"]


def test_handles_edge_case_conversations(spark):
    long_text = "x" * 2_000_000
    shared = [
        *make_conversation_rows(1, "same", "same"),
        (None, 0, "me", "lost"),
        (1, None, "me", "lost"),
    ]
    chosen = [
        *shared,
        *shared,
        *make_conversation_rows(2, "alone"),
        (3, 0, None, None),
        (3, 1, "bot", "b"),
        (3, 1, "bot", "a"),
    ]
    chosen += [*make_conversation_rows(4, long_text), (5, 0, "me", "role")]
    rejected = [
        *shared,
        (3, 0, "", ""),
        (3, 1, "bot", "a"),
        *make_conversation_rows(4, long_text, "more"),
        (5, 0, "bot", "role"),
    ]
    pairs = format_preferences(
        make_turns_df(spark, *chosen), make_turns_df(spark, *rejected), MINIMAL_TEMPLATE
    )
    assert collect_sorted_rows(pairs, "conv_id", "prompt", "chosen", "rejected") == [
        (1, "<me:same><bot:same>", "", ""),
        (2, "", "<me:alone>", ""),
        (3, "<:>", "<bot:a><bot:b>", "<bot:a>"),
        (4, f"<me:{long_text}>", "", "<bot:more>"),
        (5, "", "<me:role>", "<bot:role>"),
    ]


def test_splits_long_conversation_across_rows(spark):
    chosen, rejected = (
        make_turns_df(spark, *make_conversation_rows(1, *texts))
        for texts in ("abcdef", "abcXef")
    )
    assert collect_sorted_rows(
        format_preferences(chosen, rejected, MINIMAL_TEMPLATE, turns_per_row=2),
        "part",
        "prompt",
        "rejected",
    ) == [
        (0, "<me:a><bot:b>", ""),
        (1, "<me:c>", "<bot:X>"),
        (2, "", "<me:e><bot:f>"),
    ]


def test_handles_empty_inputs(spark):
    assert format_preferences(make_turns_df(spark), make_turns_df(spark)).count() == 0
