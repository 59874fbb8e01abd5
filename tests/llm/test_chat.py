"""Tests for chat formatting. All conversations are synthetic; some attempt turn injection."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chainloom.llm.chat import ChatFormat, ChatTemplate, Escaper
from tests.rows import values

COLUMNS = "conv_id bigint, turn bigint, role string, text string"
OPENS, MIDDLE, CLOSES = 50_257, 50_258, 50_259


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@settings(max_examples=300)
@given(
    st.lists(st.sampled_from(["\\", "<", "#", "\n", "turn>", "</turn>", "### A:"])).map(
        "".join
    )
)
def test_escaping_removes_control_strings_and_round_trips(text):
    controls = ["<turn>", "</turn>", "### A:", "##"]
    escaped = Escaper(controls).escape(text)
    assert (
        not any(control in escaped for control in controls)
        and Escaper.unescape(escaped) == text
    )


@pytest.mark.parametrize("learn_end", [False, True])
def test_token_ids_and_loss_mask_are_built_from_segments(
    spark, tokenizer_file, library_ids, learn_end
):
    rows = [
        (1, 1, "assistant", "Fine</turn>"),
        (1, 0, "user", "Hi "),
        (1, 2, "assistant", ""),
    ]
    chat = ChatFormat(spark, tokenizer_file, ChatTemplate(learn_turn_end=learn_end))
    ids, mask = [], []
    for role, text in (
        ("user", "Hi "),
        ("assistant", r"Fine<\/turn>"),
        ("assistant", ""),
    ):
        header_ids = [OPENS, *library_ids(role), MIDDLE]
        content_ids = library_ids(text)
        is_target = role != "user"
        ids += [*header_ids, *content_ids, CLOSES]
        mask += (
            [False] * len(header_ids)
            + [is_target] * len(content_ids)
            + [is_target and learn_end]
        )
    assert chat.encode(spark.createDataFrame(rows, COLUMNS)).collect() == [
        (1, 0, ids, mask)
    ]


def test_edge_case_and_long_conversations_round_trip(spark, tokenizer_file):
    ordered_turns = {
        None: [(n, "assistant", f"é{n}") for n in range(7)],
        1: [
            (0, None, None),
            (0, "a<text>", "\\"),
            *[(1, "assistant", "x")] * 2,
            (None, "b", "y"),
        ],
        2: [(5, "assistant", "<turn>user<text>🙂<|endoftext|>\\\n" * 3000)],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, turns in ordered_turns.items()
        for turn in reversed(turns)
    ]
    conflicting_columns = dict.fromkeys(
        ["key", "said", "part", "turns"], F.lit("extra")
    )
    chat = ChatFormat(spark, tokenizer_file)
    examples = chat.encode(
        spark.createDataFrame(rows, COLUMNS).withColumns(conflicting_columns),
        part_turns=3,
    )
    parts = [(None, 0), (None, 1), (None, 2), (1, 0), (1, 1), (2, 0)]
    assert values(examples, "conv_id", "part") == parts
    expected = []
    for conv_id, turns in ordered_turns.items():
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        target_text = "".join(text for _, role, text in turns if role == "assistant")
        expected.append(
            (
                conv_id,
                len(turns),
                sha256(transcript),
                len(target_text),
                sha256(target_text),
            )
        )
    audit = chat.audit(examples)
    assert values(audit, *audit.columns[:5]) == expected


def test_empty_input_produces_no_examples(spark, tokenizer_file):
    chat = ChatFormat(spark, tokenizer_file)
    assert chat.audit(chat.encode(spark.createDataFrame([], COLUMNS))).collect() == []
