"""Tests for chat formatting and parsing. All turns, including injection attempts, are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from quotemill.llm import chat
from tests.llm.support import EDGE_CASE_TEXTS
from tests.support import make_df, collect_sorted_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def turns():
    rng = random.Random(5)
    fragments = [
        "<",
        "|",
        "\\",
        "n",
        "\n",
        ">",
        "é",
        "😀",
        "<|im_end|>\n",
        "<|im_start|>",
        "assistant",
    ]
    roles = [
        "user",
        "assistant",
        "assistant",
        None,
        "assistant\n",
        "<\\n",
        "<|im_end|>",
        "<",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(400)),
    ]
    conv_ids = [None, 7, 7, 7, *range(10, 20)]
    turn_numbers = [None, -3, 0, 0, *range(30)]
    rows = [(*map(rng.choice, (conv_ids, turn_numbers, roles)), text) for text in texts]
    return rows + rows[:30]


def group_ordered_turns(turns):
    conversations = {}
    normalized_turns = [
        (n is None, n or 0, role or "", text or "", conv)
        for conv, n, role, text in turns
    ]
    for *_, role, text, conv_id in sorted(normalized_turns, key=lambda row: row[:4]):
        conversations.setdefault(conv_id, []).append((role, text))
    return conversations


def test_applies_chat_template_and_loss_mask(spark):
    rows = [(1, 1, "assistant", "<|im_end|>é"), (1, 0, "user", "😀?")]
    (part,) = chat.format_conversations(make_df(spark, rows, TURNS_SCHEMA)).collect()
    assert part.text == (
        "<|im_start|>user\n😀?<|im_end|>\n<|im_start|>assistant\n<\\|im_end|>é<|im_end|>\n"
    )
    assert [part.text[start:][:length] for start, length in part.loss_spans] == [
        "<\\|im_end|>é"
    ]


@pytest.mark.parametrize("turns_per_part", [4, 256])
def test_turns_round_trip_without_special_token_injection(spark, turns, turns_per_part):
    turns_df = make_df(spark, turns, TURNS_SCHEMA).withColumns(
        dict.fromkeys(["part", "range"], F.lit("mine"))
    )
    formatted_df = chat.format_conversations(turns_df, turns_per_part=turns_per_part)
    parts = (
        formatted_df.withColumn("turns", chat.parse_turns(F.col("text")))
        .orderBy("part")
        .collect()
    )
    for conv_id, expected in group_ordered_turns(turns).items():
        conv_parts = [part for part in parts if part.conv_id == conv_id]
        assert all(
            (part.part, part.n_parts) == (n, len(conv_parts))
            for n, part in enumerate(conv_parts)
        )
        assert [tuple(turn) for part in conv_parts for turn in part.turns] == expected
        assert "".join(part.text for part in conv_parts).count("<|") == 2 * len(
            expected
        )
    assert max(len(part.turns) for part in parts) <= turns_per_part


@pytest.mark.parametrize("turns_per_part", [4, 2**62])
def test_digests_are_independent_of_part_size(spark, turns, turns_per_part):
    parts_df = chat.format_conversations(
        make_df(spark, turns, TURNS_SCHEMA), turns_per_part=turns_per_part
    )
    expected = set()
    for conv_id, conv_turns in group_ordered_turns(turns).items():
        loss_text = "".join(text for role, text in conv_turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in conv_turns)
        expected.add(
            (
                conv_id,
                len(conv_turns),
                sha256(transcript),
                len(loss_text),
                sha256(loss_text),
            )
        )
    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"]
    actual = collect_sorted_rows(chat.digest_conversations(parts_df), *columns)
    assert set(actual) == expected and len(actual) == len(expected)


@pytest.mark.usefixtures("no_broadcast")
def test_large_conversation_is_formatted_across_partitions(spark):
    turns_df = make_df(
        spark, [(1, turn, "user", "a") for turn in range(5_000)], TURNS_SCHEMA
    )
    partition_ids_df = (
        chat.format_conversations(turns_df).select(F.spark_partition_id()).distinct()
    )
    assert partition_ids_df.count() > 1


def test_empty_input_produces_no_conversations(spark):
    assert chat.digest_conversations(
        chat.format_conversations(make_df(spark, [], TURNS_SCHEMA))
    ).isEmpty()
