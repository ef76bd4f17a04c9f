"""Tests for chat log formatting. All conversations are synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lotline.llm import chat
from lotline.workspace import create_small_df
from tests.llm.support import uses_python_workers
from tests.support import collect_by_key

SCHEMA = "conv_id long, turn long, message_id long, seq long, kind string, role string, text string"
TEMPLATE = chat.ChatTemplate()


def collect_conversations(spark, events, **options) -> dict:
    events_df = create_small_df(spark, events, SCHEMA).withColumns(
        {"page": F.lit("clash"), "formatted": F.lit(1)}
    )
    transcripts = chat.format_log(events_df.repartition(3), **options)
    assert not uses_python_workers(transcripts)
    turns_col = TEMPLATE.turns(F.col("formatted")).alias("turns")
    trained_col = TEMPLATE.trained_texts(F.col("formatted"), F.col("loss_spans")).alias(
        "trained"
    )
    conversations = collect_by_key(
        transcripts.select("*", turns_col, trained_col), "conv_id"
    )
    return {
        conv_id: {**row, "turns": [tuple(turn.values()) for turn in row["turns"]]}
        for conv_id, row in conversations.items()
    }


def test_reconstructs_final_messages_from_event_log(spark):
    events = [
        (1, 0, 0, 0, "message", "user", "Helo"),
        (1, 1, 1, 1, "delta", "assistant", "Go away"),
        (1, 0, 0, 2, "edit", None, "Héllo"),
        (1, 1, 1, 3, "regenerate", None, None),
        (1, 1, 1, 5, "delta", None, " there"),
        (1, 1, 1, 4, "delta", None, "Hi"),
        (1, 1, 1, 4, "delta", None, "Hi"),
        (1, 2, 2, 6, "message", "user", "oops"),
        (1, 2, 2, 7, "delete", None, None),
        (1, 2, 2, 8, "delta", None, "late"),
        (1, 1, 1, 9, "typing", None, "ignored"),
    ]
    [actual] = collect_conversations(spark, events).values()
    assert (
        actual["formatted"]
        == "<|im_start|>user\nHéllo<|im_end|>\n<|im_start|>assistant\nHi there<|im_end|>\n"
    )
    assert (actual["n_turns"], actual["loss_spans"]) == (2, [{"start": 56, "end": 64}])


def test_random_logs_match_sequential_replay(spark):
    rng = random.Random(1)
    events = []
    state = defaultdict(dict)
    for seq in range(0, 30_000, 10):
        conv_id, turn = rng.choice([0, rng.randrange(1, 40)]), rng.choice(
            [0, rng.randrange(150)]
        )
        kind, text = rng.choices(chat.EVENT_KINDS, [1, 12, 1, 1, 1])[0], f"é{seq} "
        events.append(
            (conv_id, turn, turn, seq, kind, ("user", "assistant")[turn % 2], text)
        )
        prev_text = state[conv_id].get(turn, "")
        state[conv_id][turn] = {
            "delete": None,
            "delta": None if prev_text is None else prev_text + text,
        }.get(kind, text)
    events += rng.sample(events, 300)
    rng.shuffle(events)
    actual = collect_conversations(spark, events, events_per_task=100)
    for conv_id, messages in state.items():
        turns = [
            (("user", "assistant")[turn % 2], text)
            for turn, text in sorted(messages.items())
            if text is not None
        ]
        assert actual[conv_id]["turns"] == turns
        assert actual[conv_id]["trained"] == [
            text for role, text in turns if role == "assistant"
        ]


def test_escapes_control_tokens_in_text_and_role(spark):
    control_tokens = [TEMPLATE.start, TEMPLATE.end, *TEMPLATE.reserved]
    fragments = [
        *control_tokens,
        "&",
        "#60;",
        "&#38;",
        "&#10;",
        "\n",
        "<",
        "[",
        "|im_end|>",
        "$1\\",
        "😀",
    ]
    rng = random.Random(2)
    texts = ["".join(rng.choices(fragments, k=6)) for _ in range(300)]
    turns = [
        (rng.choice(["assistant", random_role]), text)
        for text, random_role in zip(texts, reversed(texts))
    ]
    [actual] = collect_conversations(
        spark, [(1, n, n, n, "message", *turn) for n, turn in enumerate(turns)]
    ).values()
    assert actual["turns"] == turns
    assert actual["trained"] == [text for role, text in turns if role == "assistant"]
    assert [actual["formatted"].count(token) for token in control_tokens] == [
        300,
        300,
    ] + [0] * len(TEMPLATE.reserved)


def test_handles_nulls_ties_and_long_texts(spark):
    events = [
        (None, None, None, None, "message", None, None),
        (None, 3, 0, 0, "message", "assistant", ""),
        (2, 0, 0, 1, "delta", "assistant", "b"),
        (2, 0, 0, 1, "delta", "assistant", "a"),
        (2, 0, 0, 1, "message", "assistant", "z"),
        (2, 0, 1, 0, "message", "user", "é" * 1_000_000),
        (3, 0, 0, 0, None, "user", "no kind"),
    ]
    actual = {
        conv_id: row["turns"]
        for conv_id, row in collect_conversations(spark, events).items()
    }
    assert actual == {
        None: [("assistant", ""), ("", "")],
        2: [("user", "é" * 1_000_000), ("assistant", "zab")],
    }
    assert collect_conversations(spark, []) == {}


def test_rejects_marker_that_conflicts_with_escape_sequences():
    with pytest.raises(ValueError, match="escape"):
        chat.ChatTemplate(start="### ")


def test_breaks_ties_by_role_and_text_regardless_of_message_id(spark):
    tied_messages = [
        ("user", "b"),
        (None, "a"),
        ("user", "a"),
        ("assistant", "z"),
        ("user", "a"),
    ]
    [actual] = collect_conversations(
        spark,
        [
            (1, 0, message_id, 0, "message", *message)
            for message_id, message in enumerate(tied_messages)
        ],
    ).values()
    assert actual["turns"] == [
        ("assistant", "z"),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("", "a"),
    ]
