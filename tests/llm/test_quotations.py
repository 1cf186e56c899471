"""Quotation linking and chat formatting tests. All messages are synthetic."""

import random

from ledgerflow.llm.quotations import format_chats, link_quotations
from tests.helpers import get_query_plan, collect_sorted_rows, table
from tests.llm.corpora import generate_prose, with_conflicting_columns

MESSAGES_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def test_links_and_formats_example_thread(spark, capsys):
    texts = [
        "Shall we ship on Monday?\nOr wait a week?\n\nWho pays?",
        "On 1 May, Ann wrote:\r\n> shall we ship on\r\n> Monday? Or wait a week?\r\n\r\nWait, please.",
        "> Who pays?\nI do, if 3 > 2.",
        "Bo wrote:\n> Ann wrote:\n> > Or wait a week?\n >\n > WAIT please\nAgreed.\n> never said\nBye.",
        ">> I do, if 3 > 2.\n> Or wait a week?\nNo.",
        "> Said only later.\nNew topic.",
        "Said only later.",
    ]
    rows = [(1, turn, f"role{turn}", text) for turn, text in enumerate(texts)]
    rows.append((2, 9, "stranger", "> Who pays?\nHm"))
    linked_df = link_quotations(table(spark, MESSAGES_SCHEMA, rows))
    assert collect_sorted_rows(linked_df.drop("role")) == [
        (1, 0, 0, texts[0], None, 0),
        (1, 1, 1, "Wait, please.", 0, 1),
        (1, 2, 3, "Agreed.\nBye.", 1, 2),
        (1, 3, 2, "I do, if 3 > 2.", 0, 1),
        (1, 4, 4, "No.", 0, 1),
        (1, 5, 5, "New topic.", None, 0),
        (1, 6, 6, texts[6], None, 0),
        (2, 0, 9, "Hm", None, 0),
    ]
    chats_df = format_chats(linked_df, part_messages=2)
    second_part = "<|role3|>\nAgreed.\nBye.\n<|role2|>\nI do, if 3 > 2."
    assert collect_sorted_rows(chats_df.drop("messages"))[1] == (1, 1, second_part)
    assert not any(
        operator in get_query_plan(chats_df, capsys)
        for operator in ("Python", "Pandas", "Arrow", "Cartesian")
    )


def test_orders_deep_and_wide_reply_tree_depth_first(spark, as_if_large):
    rng = random.Random(0)
    parents = [
        None,
        *(
            rng.choice([0, n - 1, n - 1, n - 1, rng.randrange(n)])
            for n in range(1, 120)
        ),
    ]
    rows = [
        (1, n, "user", f"> message {parent}\nmessage {n}\nregards")
        for n, parent in enumerate(parents)
    ]

    def walk(message, depth):
        yield message, parents[message], depth
        for reply in (n for n, parent in enumerate(parents) if parent == message):
            yield from walk(reply, depth + 1)

    linked_df = link_quotations(table(spark, MESSAGES_SCHEMA, rows)).select(
        "position", "turn", "reply_to", "depth"
    )
    assert collect_sorted_rows(linked_df) == [
        (position, *node) for position, node in enumerate(walk(0, 0))
    ]


def test_handles_edge_case_rows(spark):
    long_text = generate_prose("long", 60_000).replace(" ", "\n")
    rows = [
        (None, 0, "user", long_text),
        (None, 1, None, "> " + long_text.replace("\n", "\n> ")),
        (1, None, "user", "> first one\nlast"),
        (1, 0, "user", "first one"),
        (1, 0, "user", "first one"),
        (1, 1, "user", None),
        (1, 1, "bot", ""),
    ]
    linked_df = link_quotations(
        with_conflicting_columns(table(spark, MESSAGES_SCHEMA, rows))
    )
    assert collect_sorted_rows(linked_df.drop("role", "depth")) == [
        (1, 0, 0, "first one", None),
        (1, 1, None, "last", 0),
        (1, 2, 1, "", None),
        (1, 3, 1, "", None),
        (None, 0, 0, long_text, None),
        (None, 1, 1, "", 0),
    ]
    assert (
        format_chats(linked_df)
        .where("conv_id IS NULL")
        .first()
        .chat.endswith("\n<|unknown|>\n")
    )


def test_empty_table(spark):
    assert (
        format_chats(link_quotations(table(spark, MESSAGES_SCHEMA, []))).collect() == []
    )
