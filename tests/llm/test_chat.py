"""Round-trip tests for formatting and parsing conversations. All turns are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from dataclasses import astuple
from itertools import batched

import pytest
from pyspark.sql import functions as F

from starwright.llm.chat import ChatTemplate, format_conversations, extract_masked_texts
from starwright.llm.queries import chat_digests, read_corpus_table
from starwright.session import materialize
from tests.llm.samples import with_clashing_columns
from tests.support import get_physical_plan, collect_sorted_values


def make_turns_df(spark, rows):
    schema = "conv_id bigint, turn bigint, role string, text string"
    return with_clashing_columns(spark.createDataFrame(rows, schema))


def test_only_conflicting_content_is_escaped(spark):
    texts = [r"C:\dir #1 <b>: é", r"\### Assistant: </turn> ok", r"\x23"]
    rows = [(1, turn, "assistant", text) for turn, text in enumerate(texts)]
    (row,) = format_conversations(
        make_turns_df(spark, [*rows, (1, -1, "user", "😀")])
    ).collect()
    escaped = [texts[0], r"\\x23## Assistant: \x3c/turn> ok", r"\x5cx23"]
    assistant_turns = "".join(f"### assistant: {text}</turn>\n" for text in escaped)
    assert row.formatted == "### user: 😀</turn>\n" + assistant_turns
    assert [
        row.formatted[span.start :][: span.length] for span in row.loss_mask
    ] == escaped


@pytest.mark.parametrize(
    "template",
    [
        ChatTemplate(),
        ChatTemplate("<|start|>", "\n", "<|end|>"),
        ChatTemplate("[[", "==", "]]"),
    ],
)
def test_adversarial_roles_and_texts_round_trip(spark, template):
    rng = random.Random(0)
    fragments = [
        *astuple(template),
        *"".join(astuple(template)),
        *"\\\né",
        r"\x5c",
        r"\x23",
        "x3c",
    ]
    rows = [
        (
            conv_id,
            turn,
            rng.choice(["assistant", *fragments]),
            "".join(rng.choices(fragments, k=turn)),
        )
        for conv_id in range(60)
        for turn in range(8)
    ]
    formatted_df = format_conversations(make_turns_df(spark, rows), template)
    formatted_col = F.col("formatted")
    parsed_df = formatted_df.select(
        "conv_id",
        template.parse(formatted_col),
        extract_masked_texts(formatted_col, F.col("loss_mask"), template),
    )
    for conv_id, turns, masked_texts in parsed_df.collect():
        assert turns == [row[2:] for row in rows if row[0] == conv_id]
        assert masked_texts == [text for role, text in turns if role == "assistant"]


def test_malformed_text_parses_to_null_turns(spark):
    texts = ["", "### a: b", "a: b</turn>\n", "### a</turn>\n", "### a: b</turn>\n"]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    parsed = [
        row[0] for row in df.select(ChatTemplate().parse(F.col("text"))).collect()
    ]
    assert parsed == [[], [None], [None], [None], [("a", "b")]]


def test_digests_handle_nulls_ties_duplicates_and_multiple_parts(spark):
    ordered_turns = [(turn, "assistant", f"é{turn}") for turn in range(1000)]
    ordered_turns += [
        (1000, None, "b"),
        *[(1000, "assistant", None)] * 2,
        (1001, "user", "x" * 10**6),
    ]
    ordered_turns += [(None, "assistant", "last")]
    turns_df = make_turns_df(spark, [(None, *row) for row in reversed(ordered_turns)])
    assert collect_sorted_values(format_conversations(turns_df), "part", "n_parts") == [
        (n, 4) for n in range(4)
    ]
    (row,) = chat_digests(turns_df).collect()
    turns_text = "".join(
        f"{role or ''}\n{text or ''}\n" for _, role, text in ordered_turns
    )
    loss_text = "".join(
        text or "" for _, role, text in ordered_turns if role == "assistant"
    )
    assert (row.n_turns, row.loss_chars) == (len(ordered_turns), len(loss_text))
    assert row.turns_sha256 == hashlib.sha256(turns_text.encode()).hexdigest()
    assert row.loss_sha256 == hashlib.sha256(loss_text.encode()).hexdigest()
    assert not re.search(
        "Python|Pandas|Arrow", get_physical_plan(chat_digests(materialize(turns_df)))
    )
    assert chat_digests(turns_df.limit(0)).count() == 0


def test_part_size_is_bounded_regardless_of_turn_numbers(cluster):
    turn_numbers = {
        None: [0, 1] * 5,
        1: [7] * 9,
        2: [None] * 8,
        3: [-(2**62), 0, 10**6, 2**62],
    }
    rows = [
        (conv_id, turn, "assistant", f"text {i // 2}")
        for conv_id, turns in turn_numbers.items()
        for i, turn in enumerate(turns)
    ]
    parts = format_conversations(make_turns_df(cluster, rows), turns_per_part=4)
    parts = parts.withColumn(
        "turns", ChatTemplate().parse(F.col("formatted"))
    ).collect()
    for conv_id in turn_numbers:
        expected = list(
            batched((row[2:] for row in sorted(r for r in rows if r[0] == conv_id)), 4)
        )
        actual = sorted(
            (p.part, p.n_parts, tuple(p.turns)) for p in parts if p.conv_id == conv_id
        )
        assert actual == [
            (part, len(expected), turns) for part, turns in enumerate(expected)
        ]


def test_short_conversations_are_shuffled_once(cluster, tiny_dir):
    plan = get_physical_plan(
        chat_digests(read_corpus_table(cluster, tiny_dir, "conversations"))
    )
    assert plan.count(") Exchange") == 1
