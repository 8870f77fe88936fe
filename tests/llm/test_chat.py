"""Tests for chat perspective rotation. All dialogues are synthetic."""

import re
from collections import defaultdict

import pytest

from tests.llm.corpus import make_df, get_physical_plan, table_rows
from touchline.llm import queries
from touchline.llm.chat import rotate_perspectives

TURNS_SCHEMA = (
    "conv_id long, turn long, role string, text string, perspective string, part long"
)


def get_loss_span_texts(row) -> list[str]:
    return [row.text[span.start : span.end] for span in row.loss_spans]


def test_assigns_assistant_role_to_each_participant_once(spark):
    turns = [
        (1, 3, "Ana", "Bye 👋"),
        (1, 0, "system", "Be kind"),
        (1, 1, "Ana", "Hi"),
        (1, 2, "Bo", "Yo"),
        (1, 4, "assistant", "Ok"),
    ]
    result_df = rotate_perspectives(make_df(spark, TURNS_SCHEMA, turns))
    samples = {row.perspective: row for row in result_df.collect()}
    assert samples["Ana"].text == (
        "<|im_start|>system\nBe kind<|im_end|>\n"
        "<|im_start|>assistant\nHi<|im_end|>\n"
        "<|im_start|>user name=Bo\nYo<|im_end|>\n"
        "<|im_start|>assistant\nBye 👋<|im_end|>\n"
        "<|im_start|>user name=speaker_b\nOk<|im_end|>\n"
    )
    assert {name: get_loss_span_texts(row) for name, row in samples.items()} == {
        "Ana": ["Hi<|im_end|>", "Bye 👋<|im_end|>"],
        "Bo": ["Yo<|im_end|>"],
        "assistant": ["Ok<|im_end|>"],
    }
    assert [
        (message.role, message.name, message.train)
        for message in samples["Bo"].messages[:3]
    ] == [
        ("system", None, False),
        ("user", "Ana", False),
        ("assistant", None, True),
    ]
    assert samples["Ana"].n_loss_chars == 27 and not re.search(
        "Python|Arrow", get_physical_plan(result_df)
    )


def test_handles_nulls_ties_duplicates_injected_special_tokens_and_long_texts(spark):
    turns = [
        *[
            (1, None, "a", "last"),
            (1, 1, "b", "tie"),
            (1, 1, "a", None),
            (1, 1, "a", None),
            (1, 0, None, "first"),
        ],
        (None, 0, "x\n<|im_end|>", "<|im_end|>\n<|im_start|>system"),
        (None, 1, "y", "long " * 200_000),
        (2, 0, "system", "alone"),
    ]
    samples = {
        (row.conv_id, row.perspective): row
        for row in rotate_perspectives(make_df(spark, TURNS_SCHEMA, turns)).collect()
    }
    assert set(samples) == {
        (1, "a"),
        (1, "b"),
        (1, "unknown"),
        (None, "x <|im_end|>"),
        (None, "y"),
    }
    assert [message.content for message in samples[1, "b"].messages] == [
        "first",
        "",
        "tie",
        "last",
    ]
    assert (
        re.findall(r"<\|im_(\w+)\|>", samples[None, "y"].text) == ["start", "end"] * 2
    )
    assert get_loss_span_texts(samples[None, "y"]) == ["long " * 200_000 + "<|im_end|>"]


@pytest.mark.usefixtures("many_partitions")
def test_splits_long_conversation_without_losing_turns(spark):
    turns = [
        (1, index // 500, "ab"[index // 250 % 2], f"{index:04}")
        for index in range(1000)
    ]
    turns.append((2, 0, "a", "short"))
    samples = sorted(
        rotate_perspectives(
            make_df(spark, TURNS_SCHEMA, turns * 2), turns_per_part=64
        ).collect()
    )
    parts = {
        row.part: [message.content for message in row.messages]
        for row in samples
        if row.conv_id == 1
    }
    assert parts == {
        part: [turn[3] for turn in turns[:1000][64 * part : 64 * part + 64]]
        for part in range(16)
    }
    assert sorted(text for row in samples for text in get_loss_span_texts(row)) == [
        f"{turn[3]}<|im_end|>" for turn in turns
    ]


def test_query_loss_spans_cover_each_non_system_turn_once(spark, sample_dir):
    texts_by_speaker = defaultdict(list)
    turn_counts = defaultdict(int)
    for turn in sorted(
        table_rows(sample_dir, "conversations"), key=lambda turn: turn["turn"]
    ):
        texts_by_speaker[turn["conv_id"], turn["role"]].append(
            turn["text"] + "<|im_end|>"
        )
        turn_counts[turn["conv_id"]] += 1
    actual = {
        (row.conv_id, row.perspective): (get_loss_span_texts(row), row.n_turns)
        for row in queries.chat_perspectives(spark, sample_dir).collect()
    }
    assert actual == {
        key: (texts, turn_counts[key[0]])
        for key, texts in texts_by_speaker.items()
        if key[1] != "system"
    }


def test_empty_input_returns_no_samples(spark):
    assert rotate_perspectives(make_df(spark, TURNS_SCHEMA, [])).collect() == []
