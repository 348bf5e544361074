"""Tests for chat formatting. All conversations are synthetic."""

import random
from collections import Counter, defaultdict
from itertools import groupby

import pytest
from pyspark.sql.functions import col, lit

from drawhouse.llm.chat import EVENT_KINDS, ChatTemplate, turns_to_events, format_chats
from tests.llm.corpus import (
    assert_runs_no_python,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import create_df, collect_sorted_rows

EVENTS = (
    "conv_id bigint, turn bigint, seq bigint, kind string, role string, text string"
)
TURNS = "conv_id bigint, turn bigint, role string, text string"
TEMPLATE = ChatTemplate()


def parse_rendered_conversations(parts, template=TEMPLATE) -> dict:
    """Parse each conversation's turns and loss span texts from the rendered output alone."""
    parts = parts.withColumns(
        {
            "turns": template.parse(col("text")),
            "trained": template.trained_texts(col("text"), col("loss_spans")),
        }
    )
    conversations = defaultdict(lambda: ([], []))
    for part in sorted(parts.collect(), key=lambda part: part.part):
        assert part.n_turns == len(part.turns)
        conversations[part.conv_id][0].extend(map(tuple, part.turns))
        conversations[part.conv_id][1].extend(part.trained)
    return dict(conversations)


def with_assistant_texts(turns: list[tuple]) -> tuple:
    return turns, [text for role, text in turns if role == "assistant"]


def test_event_log_renders_expected_text_and_loss_spans(spark):
    log = [
        (1, 0, 0, "message", "user", "Helo"),
        (1, 1, 1, "message", "assistant", None),
        (1, 1, 2, "delta", None, "Wha"),
        (1, 0, 3, "edit", None, "Hello"),
        (1, 1, 4, "regenerate", None, "H"),
        (1, 1, 6, "delta", None, "😀!"),
        (1, 1, 5, "delta", None, "i "),
        (1, 1, 5, "delta", None, "i "),
        (1, 2, 7, "message", "user", "oops"),
        (1, 2, 8, "delete", None, None),
    ]
    text = "<|im_start|>user<|im_sep|>Hello<|im_end|><|im_start|>assistant<|im_sep|>Hi 😀!<|im_end|>"
    start = text.index("Hi")
    result = format_chats(create_df(spark, log, EVENTS))
    assert collect_sorted_rows(result) == [(1, 0, 1, 2, text, [(start, start + 5)])]
    assert_runs_no_python(result)


def test_random_logs_match_sequential_replay(spark, either_plan):
    rng, log = random.Random(1), []
    kinds = ["message", "delta", "delta", "delta", "edit", "regenerate", "delete"]
    for seq in range(1500):
        conv_id = max(0, rng.randrange(-10, 20))
        turn = rng.randrange(12)
        role = rng.choice(["user", "assistant", None])
        log.append((conv_id, turn, seq, rng.choice(kinds), role, f"t{seq}"))

    expected = defaultdict(list)
    for (conv_id, _), events in groupby(sorted(log), lambda event: event[:2]):
        messages = []
        for *_, kind, role, text in events:
            if kind == "message" or not messages:
                messages.append({"role": None, "text": "", "deleted": False})
            latest = messages[-1]
            latest["role"] = latest["role"] or role
            latest["text"] = latest["text"] + text if kind == "delta" else text
            latest["deleted"] = (
                latest["deleted"] if kind == "delta" else kind == "delete"
            )
        visible_turns = [
            (msg["role"] or "", msg["text"]) for msg in messages if not msg["deleted"]
        ]
        expected[conv_id] += visible_turns

    shuffled_log = rng.sample(log + log[::7], len(log) + len(log[::7]))
    parts = format_chats(create_df(spark, shuffled_log, EVENTS), turns_per_part=5)
    assert parse_rendered_conversations(parts) == {
        key: with_assistant_texts(turns) for key, turns in expected.items()
    }
    assert (
        parts.groupBy("conv_id", "n_parts").count().where("count <> n_parts").isEmpty()
    )


@pytest.mark.parametrize(
    "template", [TEMPLATE, ChatTemplate("[T]", "[$]", "[/T]", reserved=())]
)
def test_escapes_control_strings_in_content(spark, template):
    rng = random.Random(2)
    fragments = [
        *template.control_strings,
        *"\\<>[]|$\né😀",
        "<\\",
        "<|im_",
        "end|>",
        "/s>",
        "$1",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(400)]
    turns = [
        (rng.choice(["assistant", texts[i - 1]]), text) for i, text in enumerate(texts)
    ]
    turns_df = create_df(spark, [(1, i, *turn) for i, turn in enumerate(turns)], TURNS)

    parts = format_chats(turns_to_events(turns_df), template)
    assert parse_rendered_conversations(parts, template) == {
        1: with_assistant_texts(turns)
    }
    rendered = "".join(text for (text,) in collect_sorted_rows(parts, "text"))
    counts = [rendered.count(marker) for marker in template.control_strings]
    assert counts == [len(turns)] * 3 + [0] * len(template.reserved)


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "é" * 300_000
    rows = [
        (None, 0, "user", "no id"),
        (1, None, "assistant", long_text),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, -300, None, None),
        (1, 5, "assistant", ""),
    ]
    events = with_clashing_columns(turns_to_events(create_df(spark, rows, TURNS)))
    user_turns = [("user", "a"), ("user", "a"), ("user", "b")]
    assert parse_rendered_conversations(
        format_chats(events.withColumn("part", lit("x")))
    ) == {
        None: ([("user", "no id")], []),
        1: (
            [("", ""), *user_turns, ("assistant", ""), ("assistant", long_text)],
            ["", long_text],
        ),
    }


def test_unknown_kinds_default_to_message_and_deleted_parts_are_empty(spark):
    log = [
        (1, 0, None, None, "user", "a"),
        (1, 0, 1, "shout", "user", "b"),
        (2, 0, 1, "delete", None, None),
    ]
    assert parse_rendered_conversations(
        format_chats(create_df(spark, log, EVENTS))
    ) == {
        1: ([("user", "b"), ("user", "a")], []),
        2: ([], []),
    }


def test_splits_duplicate_or_null_turns_at_message_boundaries(spark, either_plan):
    rng = random.Random(2)
    kinds = [*EVENT_KINDS, "message", "delta", "delta"]
    log = [
        (
            conv_id,
            rng.choice(turns),
            seq if seq % 9 else None,
            kind,
            "assistant",
            f"{seq} ",
        )
        for conv_id, turns, num_events in [
            (1, [0, 1, 900], 300),
            (None, [None], 300),
            (2, [0, 1], 9),
        ]
        for seq, kind in enumerate(rng.choices(kinds, k=num_events))
    ]
    events = create_df(spark, log + log[::3], EVENTS)
    parts = format_chats(events, events_per_part=20)

    assert parse_rendered_conversations(parts) == parse_rendered_conversations(
        format_chats(events)
    )
    sizes = collect_sorted_rows(parts, "conv_id", "n_parts", "n_turns")
    counts = Counter(conv_id for conv_id, *_ in sizes)
    assert counts[2] == 1 and min(counts[1], counts[None]) > 10
    assert all(
        n_parts == counts[conv_id] and n_turns <= 20
        for conv_id, n_parts, n_turns in sizes
    )
    assert_runs_no_python(parts)


def test_empty_log_returns_no_rows(spark):
    assert format_chats(create_df(spark, [], EVENTS)).isEmpty()


@pytest.mark.parametrize(
    "markers", [("ab", "bc", "de"), ("a", "<b>", "<c>"), ("<a>", "<a>", "<b>")]
)
def test_rejects_ambiguous_templates(markers):
    with pytest.raises(ValueError):
        ChatTemplate(*markers)


def test_sample_conversations_round_trip(spark, sample_dir):
    rows = sorted(
        read_sample_rows(sample_dir, "conversations", "conv_id", "turn", "role", "text")
    )
    expected = {
        conv_id: with_assistant_texts([row[2:] for row in turns])
        for conv_id, turns in groupby(rows, lambda row: row[0])
    }
    assert (
        parse_rendered_conversations(
            format_chats(turns_to_events(create_df(spark, rows, TURNS)))
        )
        == expected
    )
