"""All chat turns in these tests are synthetic."""

import random

import pytest

from lintel.llm.quotations import format_conversations, link_replies, parse_message
from lintel.sources.tables import create_local_dataframe
from tests.helpers import index_by_key
from tests.llm.samples import with_conflicting_columns


def messages(spark, rows):
    df = create_local_dataframe(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )
    return with_conflicting_columns(
        df, ["message", "parent", "position", "depth", "quoted"]
    )


@pytest.mark.parametrize(
    ("text", "own", "levels"),
    [
        ("On Monday, Ada wrote:\r\n\r\n> > deep\r\n> near\r\nmine", "mine", {1, 2}),
        ("first\n>>>three\nsecond, as 2 > 1", "first\nsecond, as 2 > 1", {3}),
        ("```\n>>> 1 + 1\n```\n> quoted", "```\n>>> 1 + 1\n```", {1}),
        ("This is what I wrote:", "This is what I wrote:", set()),
        (">\n> ...", "", set()),
    ],
)
def test_parse_message_separates_quote_levels_from_unquoted_text(text, own, levels):
    unquoted_text, _, quotes = parse_message(text)
    assert (unquoted_text, {level for _, level, _ in quotes}) == (own, levels)


def test_replies_are_ordered_after_the_quoted_message(spark):
    texts = [
        "Which pump fits the old well? Mine broke.",
        "Unrelated: the fence needs paint",
        "> WHICH pump fits the\n> old   well?\nTry a piston pump.",
        "> unrelated - the fence needs paint\nGreen, please.",
        "> > Which pump fits the old well? Mine broke.\n> Try a piston pump.\nToo loud.",
        "> Never said here.\n> Said only later.\nWho said that?",
        "Said only later.\n> Mine broke.",
    ]
    rows = [(1, turn, "user", text) for turn, text in enumerate(texts)] + [
        (2, 9, "assistant", "> Mine broke.\nOh.")
    ]
    parts = index_by_key(
        format_conversations(link_replies(messages(spark, rows)), messages_per_part=4),
        "conv_id",
        "part",
    )
    assert {key: (part["turns"], part["reply_to"]) for key, part in parts.items()} == {
        (1, 0): ([0, 2, 4, 6], [None, 0, 2, 0]),
        (1, 1): ([1, 3, 5], [None, 1, None]),
        (2, 0): ([9], [None]),
    }
    assert parts[2, 0]["text"] == "<|im_start|>assistant\nOh.<|im_end|>\n"


def test_reply_can_link_to_a_repeated_message(spark):
    texts = [
        "Continue.",
        "> Continue.\nFirst part",
        "Continue.",
        "> Continue.\nContinue.",
        "Continue.",
    ]
    rows = [(1, turn, "user", text) for turn, text in enumerate(texts)]
    texts = [
        "Hi\nPlease go on now",
        "Please go on now",
        "> Hi\n> Please go on now\nAll right",
    ]
    rows += [(2, turn, "user", text) for turn, text in enumerate(texts)]
    replies = (
        link_replies(messages(spark, rows)).where("reply_to IS NOT NULL").collect()
    )
    assert {(row.conv_id, row.turn): row.reply_to for row in replies} == {
        (1, 1): 0,
        (1, 3): 2,
        (2, 2): 0,
    }


def test_reply_parents_match_brute_force(spark, as_if_large):
    rng, rows, expected = random.Random(2), [], {}
    lines = [f"line{i} " * (1 + i % 4) for i in range(60)]
    for conv_id, n_lines in [(1, 4), (None, 12), (3, 60)]:
        passages_by_turn = []
        for turn in range(60):
            text = "\n".join(
                rng.choice(["", "> ", "> > "]) + line
                for line in rng.choices(lines[:n_lines], k=7)
            )
            _, unquoted_passages, quotes = parse_message(text)
            candidates = [
                (-level, n_words, source_turn)
                for source_turn, passages in enumerate(passages_by_turn)
                for level in (1, 2)
                if (
                    n_words := sum(
                        n
                        for passage, quote_level, n in quotes
                        if quote_level == level and passage in passages
                    )
                )
            ]
            expected[conv_id, turn] = max(candidates)[2] if candidates else None
            rows += [(conv_id, turn, "user", text)] * rng.choice([1, 1, 1, 2])
            passages_by_turn.append(unquoted_passages)
    linked_messages = index_by_key(
        link_replies(messages(spark, rows)), "conv_id", "turn"
    )
    assert {key: row["reply_to"] for key, row in linked_messages.items()} == expected


def test_deep_wide_and_random_trees_are_numbered_in_preorder(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr("lintel.llm.quotations.MAX_WALKED_MESSAGES", 25)
    rng = random.Random(1)
    parents_by_conv = {
        1: [None, *range(59)],
        None: [None] + [0] * 39,
        3: [rng.choice([None, *range(turn)]) for turn in range(30)],
        4: [rng.choice([None, *range(turn)]) for turn in range(25)],
        5: [None],
    }
    rows, expected = [], {}
    for conv_id, parents in parents_by_conv.items():
        rows += [
            (conv_id, turn, "user", f"> note {parent}\nnote {turn}")
            for turn, parent in enumerate(parents)
        ]
        paths = []
        for turn, parent in enumerate(parents):
            paths.append([turn] if parent is None else [*paths[parent], turn])
        expected |= {
            (conv_id, path[-1]): (position, len(path) - 1)
            for position, path in enumerate(sorted(paths))
        }
    linked_messages = index_by_key(
        link_replies(messages(spark, rows)), "conv_id", "turn"
    )
    assert {
        key: (row["position"], row["depth"]) for key, row in linked_messages.items()
    } == expected


def test_handles_nulls_duplicates_and_long_messages(spark):
    long_text = "\n".join(f"Line {i} of many." for i in range(20_000))
    rows = [
        (1, None, None, "no turn"),
        (1, 1, "user", None),
        (1, 1, "user", None),
        (1, 2, "user", "> no turn\nyes"),
    ]
    rows += [
        (None, 0, "user", long_text),
        (None, 1, "a", "> Line 19999 of many."),
        (None, 1, "b", "> Line 7 of many."),
    ]
    parts = index_by_key(
        format_conversations(link_replies(messages(spark, rows)), template="%s:%s|"),
        "conv_id",
    )
    assert parts[1]["text"] == "unknown:no turn|user:yes|user:|"
    assert parts[None]["reply_to"] == [None, 0, 0]
    assert parts[None]["text"] in (
        f"user:{long_text}|a:|b:|",
        f"user:{long_text}|b:|a:|",
    )


def test_handles_empty_input(spark):
    assert format_conversations(link_replies(messages(spark, []))).count() == 0
