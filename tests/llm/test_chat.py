"""Tests for deduplicating and rendering conversation snapshots. All chat turns are synthetic."""

import random
import re

from levybook.llm.chat import (
    MAXIMAL_CONVERSATIONS_SQL,
    ChatTemplate,
    chat_snapshot_collapse,
    format_conversations,
)
from tests.helpers import assert_same_rows, get_final_plan
from tests.llm.corpora import run_corpus_sql, with_clashing_columns

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
MINIMAL_TEMPLATE = ChatTemplate("<", ":", ">")


def test_keeps_only_maximal_conversations(table, many_tasks):
    rng = random.Random(1)
    chats = [
        [
            (["user", "assistant"][index % 2], rng.choice("ab😀"))
            for index in range(rng.randrange(1, 7))
        ]
        for _ in range(300)
    ]
    rows = [
        (n, n % 3 + index * (n % 2 + 1), *turn)
        for n, chat in enumerate(chats)
        for index, turn in enumerate(chat)
    ]
    maximal_chats = {
        n: chat
        for n, chat in enumerate(chats)
        if not any(
            other[: len(chat)] == chat and (len(other) > len(chat) or m < n)
            for m, other in enumerate(chats)
        )
    }
    rendered_rows = format_conversations(
        table(rows, TURNS_SCHEMA), MINIMAL_TEMPLATE
    ).collect()
    assert (
        sorted(row.conv_id for row in rendered_rows) == list(maximal_chats)
        and len(maximal_chats) < 200
    )
    for row in rendered_rows:
        assert row.text == "".join(
            f"<{role}:{text}>" for role, text in maximal_chats[row.conv_id]
        )
        assistant_texts = [
            f"{text}>"
            for role, text in maximal_chats[row.conv_id]
            if role == "assistant"
        ]
        assert [row.text[start:end] for start, end in row.trained] == assistant_texts


def test_handles_edge_case_rows(table):
    long_text = "x" * 1_000_000
    rows = [
        *[(1, None, "user", "last"), (1, 5, None, None), (1, 5, None, None)],
        *[
            (2, 0, "user", "a"),
            (2, 0, "user", "b"),
            (3, 7, "user", "b"),
            (3, 7, "user", "a"),
        ],
        *[
            (None, 0, "user", "nobody's"),
            (4, 0, "user", "nobody's"),
            (5, 0, "system", long_text),
        ],
        *[(6, 0, "ab", "c"), (7, 0, "a", "bc")],
    ]
    rendered_df = format_conversations(
        with_clashing_columns(table(rows, TURNS_SCHEMA)), MINIMAL_TEMPLATE
    )
    texts = dict(rendered_df.select("conv_id", "text").collect())
    assert texts.pop(2) in ("<user:a><user:b>", "<user:b><user:a>")
    assert texts.pop(5) == f"<system:{long_text}>"
    assert texts == {
        1: "<unknown:><user:last>",
        4: "<user:nobody's>",
        6: "<ab:c>",
        7: "<a:bc>",
    }


def test_long_conversation_is_hashed_across_tasks_and_rendered_in_parts(
    table, many_tasks
):
    rows = [
        (conv_id, n, "user", str(n))
        for conv_id, length in ((1, 2499), (None, 2500))
        for n in range(length)
    ]
    rendered_df = format_conversations(table(rows, TURNS_SCHEMA), MINIMAL_TEMPLATE)
    parts = rendered_df.sort("part").collect()
    assert [row[:3] for row in parts] == [
        (None, 0, 1000),
        (None, 1, 1000),
        (None, 2, 500),
    ]
    assert "".join(row.text for row in parts) == "".join(
        f"<user:{n}>" for n in range(2500)
    )
    assert not re.search("Python|Arrow", get_final_plan(rendered_df))


def test_empty_input_returns_no_rows(table):
    assert format_conversations(table([], TURNS_SCHEMA)).collect() == []


def test_sample_corpus_matches_reference(spark, county):
    assert_same_rows(
        chat_snapshot_collapse(spark, county),
        run_corpus_sql(county, MAXIMAL_CONVERSATIONS_SQL),
    )
