"""Exact round-trip tests for chat examples. All turns in this file are synthetic."""

from __future__ import annotations

import random
from hashlib import sha256
from itertools import groupby

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from railhouse.llm.chat import ChatTemplate, expand_replies, loss_text
from railhouse.llm.queries import chat_digests, read_table
from tests.llm.corpus import table, collect_sorted, with_clashing_columns

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
SHORT_TEMPLATE = ChatTemplate("<a>", "<b>", "<c>", reserved=())


def collect_examples(spark, rows: list[tuple], **options) -> list[tuple]:
    """Return the conversation ID, turns and trainable text of each example."""
    examples_df = expand_replies(
        with_clashing_columns(table(spark, rows, TURNS_SCHEMA)), **options
    )
    parsed_turns = ChatTemplate().parse(F.col("text"))
    examples = collect_sorted(
        examples_df.select("conv_id", "n_turns", parsed_turns, loss_text())
    )
    return [
        (conv_id, list(map(tuple, turns)), loss) for conv_id, _, turns, loss in examples
    ]


def test_examples_include_full_history_and_train_only_on_last_reply(spark):
    messages = zip(["user", "assistant"] * 3, ["😀?", "é<c>", "and", "no", ""])
    turns_df = table(
        spark, [(1, n, *turn) for n, turn in enumerate(messages)][::-1], TURNS_SCHEMA
    )
    first = "<a>user<b>😀?<c><a>assistant<b>é<\\c><c>"
    second = first + "<a>user<b>and<c><a>assistant<b>no<c>"
    expected = [(1, 2, first, False, 30, 35), (1, 4, second, False, 69, 71)]
    assert collect_sorted(expand_replies(turns_df, SHORT_TEMPLATE)) == expected
    with_end_marker = collect_sorted(
        expand_replies(
            turns_df, SHORT_TEMPLATE, train_end_marker=True, keep_unanswered=True
        )
    )
    assert [text[start:end] for *_, text, _, start, end in with_end_marker] == [
        "é<\\c><c>",
        "no<c>",
        "",
    ]


def test_escaping_prevents_turn_injection_and_round_trips(spark):
    controls = ["<|im_start|>", "<|im_sep|>", "<|im_end|>", "</s>", "[INST]", "[/INST]"]
    parts = [
        *controls,
        *(control[1:] for control in controls),
        "<",
        "[",
        "\\",
        "$1",
        "\n",
        "<|im_",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=8)) for _ in range(500)]
    rows = [
        row
        for n, t in enumerate(texts)
        for row in ((n, 0, t, t), (n, 1, "assistant", t))
    ]
    expected = [
        (n, [(text, text), ("assistant", text)], text) for n, text in enumerate(texts)
    ]
    assert collect_examples(spark, rows) == expected
    for example in expand_replies(table(spark, rows, TURNS_SCHEMA)).collect():
        assert [example.text.count(control) for control in controls] == [
            2,
            2,
            2,
            0,
            0,
            0,
        ]


def test_ordinary_backslashes_and_brackets_are_not_escaped(spark):
    text = r"\frac{a}{b} <div> [1] <\ C:\\"
    assert spark.range(1).select(ChatTemplate().escape(F.lit(text))).first()[0] == text


@pytest.mark.parametrize("end", ["", "<", "<<x", "<\\x"])
def test_rejects_markers_that_cannot_be_escaped(end):
    with pytest.raises(ValueError, match="Control strings"):
        ChatTemplate(end=end)


@pytest.mark.parametrize("options", [{}, {"part_bytes": 1}])
def test_handles_null_tied_and_duplicate_turns(spark, options):
    long_text = "x" * 2_000_000
    rows = [
        (1, None, "assistant", long_text),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, 0, None, None),
        (None, 0, "assistant", None),
        (2, 0, "user", "anyone?"),
    ]
    answered = [
        (None, [("assistant", "")], ""),
        (
            1,
            [
                ("", ""),
                ("user", "a"),
                ("user", "a"),
                ("user", "b"),
                ("assistant", long_text),
            ],
            long_text,
        ),
    ]
    unanswered = (2, [rows[-1][2:]], "")
    assert collect_examples(spark, rows, **options) == answered
    assert collect_examples(spark, rows, keep_unanswered=True, **options) == [
        *answered,
        unanswered,
    ]
    assert collect_examples(spark, [], **options) == []


def test_splitting_a_conversation_does_not_change_examples(spark, like_a_cluster):
    messages = [(("user", "assistant")[n % 2], f"turn {n}") for n in range(300)]
    rows = [(1, n, *turn) for n, turn in enumerate(messages)]
    expected = [(1, messages[: n + 1], messages[n][1]) for n in range(1, 300, 2)]
    assert collect_examples(spark, rows) == expected
    assert collect_examples(spark, rows, part_bytes=30_000) == expected


def test_long_conversation_is_expanded_across_partitions(spark):
    rows = [(1, n, ("user", "assistant")[n % 2], f"{n:4}" * 250) for n in range(1200)]
    turns_df = table(spark, rows, TURNS_SCHEMA)
    examples = (
        expand_replies(turns_df)
        .select(F.octet_length("text"), F.spark_partition_id())
        .collect()
    )
    assert (
        len(examples) == 600 and len({partition_id for _, partition_id in examples}) > 3
    )
    (digest,) = chat_digests(turns_df).collect()
    replies = "".join(text for *_, text in rows[1::2])
    assert (digest.n_turns, digest.loss_sha256) == (
        1200,
        sha256(replies.encode()).hexdigest(),
    )


def test_digests_of_normal_sized_conversations_use_one_shuffle(spark, usual_data):
    digests_df = chat_digests(read_table(spark, usual_data, "conversations"))
    union_plan = digests_df._jdf.queryExecution().executedPlan().initialPlan()
    assert union_plan.children().head().toString().count("Exchange") == 1


def test_digests_match_input_conversations(spark, usual_data):
    records = pq.read_table(f"{usual_data}/conversations.parquet").to_pylist()
    expected = []
    for conv_id, group in groupby(
        sorted(tuple(row.values()) for row in records), lambda r: r[0]
    ):
        turns = [row[2:] for row in group]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        replies = "".join(text for role, text in turns if role == "assistant")
        digests = [sha256(text.encode()).hexdigest() for text in (transcript, replies)]
        expected.append((conv_id, len(turns), digests[0], len(replies), digests[1]))
    actual = collect_sorted(
        chat_digests(read_table(spark, usual_data, "conversations"))
    )
    assert [row[:5] for row in actual] == expected
