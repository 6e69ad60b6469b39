"""Tests for chat deduplication and rendering against a brute-force Python reference."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from orderloom.llm import chat, queries
from orderloom.runtime.session import unless_set
from orderloom.runtime.workspace import create_small_df
from tests.support import get_query_plan


def make_chat_log_df(spark, rows):
    schema = "conv_id bigint, turn bigint, role string, text string, chat string, part string"
    return create_small_df(
        spark, [(*row, "extra", "extra") for row in rows], schema
    ).repartition(3)


def generate_chat_turns():
    """Generate chats from few distinct turns, so many are prefixes or duplicates of others."""
    rng, rows = random.Random(0), []
    for conv_id in range(150):
        first_turn = rng.randint(-3, 3)
        step = rng.randint(1, 3)
        for i in range(rng.randint(1, 7)):
            role = ("user", "assistant")[i % 2]
            rows.append(
                (conv_id, first_turn + i * step, role, rng.choice(["yes", "nö 🙂"]))
            )
    edge_cases = [
        *[(200, 0, None, None), (200, None, "user", "last"), (200, 1, "assistant", "")],
        *[
            (201, 0, "user", "tie a"),
            (201, 0, "user", "tie b"),
            (201, 0, "system", "tie c"),
        ],
        *[(None, 0, "user", "nameless"), (202, 0, "user", "long " * 50_000)],
        *[(203, 0, "use", "rx"), (204, 0, "user", "x")],
        *((205, turn, "user", "and again") for turn in range(1500)),
        *((206, turn, "user", "and again") for turn in range(7, 1400)),
        *((207, [0, 1, None][n % 3], "user", f"tie {n}") for n in range(3000)),
    ]
    return rows + edge_cases + rows[:40]


def brute_force_maximal_chats(rows):
    turns_by_id = defaultdict(set)
    for conv_id, turn, role, text in rows:
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        turns_by_id[conv_id].add(
            (turn is None, turn, role or "unknown", digest, text or "")
        )
    chats = {
        chat_id: [(turn[2], turn[4]) for turn in sorted(turns)]
        for chat_id, turns in turns_by_id.items()
    }

    def is_superseded(chat_id, turns):
        prefix_matches = (
            (other_id, other)
            for other_id, other in chats.items()
            if other[: len(turns)] == turns
        )
        return any(
            len(other) > len(turns) or other_id != chat_id and other_id < chat_id
            for other_id, other in prefix_matches
        )

    return {
        chat_id: turns
        for chat_id, turns in chats.items()
        if not is_superseded(chat_id, turns)
    }


@pytest.mark.parametrize("part_turns", [chat.TURNS_PER_CHUNK, 3])
def test_only_maximal_conversations_are_rendered(spark, part_turns):
    rows = chat.format_conversations(
        make_chat_log_df(spark, generate_chat_turns()), part_turns=part_turns
    ).collect()
    actual = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.part):
        actual[row.conv_id].append(row)

    expected = brute_force_maximal_chats(generate_chat_turns())
    assert actual.keys() == expected.keys()
    for conv_id, turns in expected.items():
        parts = actual[conv_id]
        assert [row.part for row in parts] == list(range(len(parts)))
        assert max(row.n_turns for row in parts) <= max(part_turns, 10)
        assert sum(row.n_turns for row in parts) == len(turns)
        assert "".join(row.text for row in parts) == "".join(
            f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns
        )
        target_texts = [
            row.text[start:end] for row in parts for start, end in row.learned_spans
        ]
        assert target_texts == [
            f"{text}<|im_end|>\n" for role, text in turns if role == "assistant"
        ]


def test_renders_with_custom_template(spark):
    # A synthetic chat and an earlier snapshot of it, taken before the reply.
    rows = [(1, 0, "human", "Hi"), (2, 0, "human", "Hi"), (2, 1, "bot", "Hello")]
    template = chat.ChatTemplate("[", "] ", "\n", learned_role="bot")
    (row,) = chat.format_conversations(
        make_chat_log_df(spark, rows), template
    ).collect()
    assert tuple(row) == (2, 0, 2, "[human] Hi\n[bot] Hello\n", [(17, 23)])


def test_text_is_shuffled_once(spark, small_tables):
    with unless_set(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_query_plan(queries.chat_transcripts(spark, small_tables))
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert (
        sum(
            bool(re.search(r"\b(text|buf|turns)#", columns))
            for columns in exchange_inputs
        )
        == 1
    )


def test_empty_input_returns_no_rows(spark):
    assert not chat.format_conversations(make_chat_log_df(spark, [])).collect()
