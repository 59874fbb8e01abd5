"""Tests for decoding frames, responses and messages. The malformed payloads are synthetic."""

import json

from chainloom.ingest import blocks, heads, messages
from chainloom.schemas import TRANSACTION_COLUMNS
from tests.compare import assert_same_rows
from tests.rows import (
    START,
    block,
    entry,
    frame,
    message,
    record,
    response,
    table,
    values,
)


def flatten_entries(spark, *entries, **block_fields) -> list[dict]:
    responses = table(
        spark, "block_responses", [response(1, 100, block(*entries, **block_fields))]
    )
    records = blocks.flatten_blocks(
        blocks.parse_valid_blocks(responses, blocks.ENTRY_TYPES)
    )
    return records.orderBy("tx_index").drop("tx_index").toArrow().to_pylist()


def decode_payloads(spark, *payloads):
    rows = [message(offset, payload) for offset, payload in enumerate(payloads)]
    return messages.decode_messages(table(spark, "topic_messages", rows)).orderBy(
        "offset_no"
    )


def test_transactions_are_scaled_rounded_and_defaulted(spark):
    cases = [
        ({}, {}),
        ({"to": None, "from": "0xAbC"}, dict(to_address="", from_address="0xabc")),
        (dict(value=hex(2**200)), dict(value_eth=2**200 / 1e18)),
        (dict(value=10, gas="ff"), dict(value_eth=0, gas_limit=255)),
        (dict(blockNumber="0xzz"), dict(block_number=0)),
        (dict(gas=hex(2**63)), dict(gas_limit=None)),
        (
            dict(gasPrice=hex(150_000)),
            dict(gas_price_gwei=0.0001, tx_fee_eth=round(3.15e-9, 10)),
        ),
        (dict(input=None), dict(input_data=None)),
    ]
    actual = flatten_entries(
        spark, *(entry("0xAa", **overrides) for overrides, _ in cases)
    )
    assert actual == [record("0xAa", **expected) for _, expected in cases]


def test_empty_entry_uses_default_values(spark):
    (row,) = flatten_entries(spark, {}, timestamp=None)
    assert list(row.values()) == [
        "ethereum",
        None,
        0,
        0,
        "",
        "",
        0,
        0,
        0,
        0,
        "0x",
        START + 1,
    ]


def test_non_object_entry_does_not_affect_other_entries(spark):
    rows = flatten_entries(spark, entry("a"), "0xonly-a-hash", None, entry("b"))
    assert [row["tx_hash"] for row in rows] == ["a", None, None, "b"]


def test_responses_get_first_matching_outcome(spark):
    cases = [
        (None, block(), "no_answer", None),
        (429, block(), "http_error", None),
        (200, None, "bad_body", None),
        (200, '{"result": {"hash": "0x', "bad_body", None),
        (200, '{"error": {"code": 1}}', "no_block", None),
        (200, {}, "no_block", None),
        (200, '{"result": [1]}', "no_block", None),
        (200, {"unknown": None}, "ok", 0),
        (302, block(entry("a"), entry("a")), "ok", 2),
    ]
    rows = [
        response(n, 100, case[1], http_status=case[0]) for n, case in enumerate(cases)
    ]
    parsed_df = blocks.parse_responses(table(spark, "block_responses", rows))
    expected = [(n, *case[2:]) for n, case in enumerate(cases)]
    assert values(parsed_df, "response_id", "outcome", "tx_count") == expected


def test_decode_heads_requires_valid_hex_block_number(spark):
    payloads = [
        {"number": number} for number in ("0x10", "0X00FF", "10", 16, "0x", hex(2**63))
    ]
    payloads += [
        None,
        '{"id": 1, "result": "0xab"}',
        '{"params": {"result": {"number": "0x1"',
    ]
    frames = [frame(*row) for row in enumerate(payloads)]
    heads_df = heads.decode_heads(table(spark, "head_frames", frames))
    assert values(heads_df, "frame_id", "block_number") == [(0, 16), (1, 255), (2, 16)]


def test_head_matches_first_block_within_timeout(spark):
    seconds = [0, 0.000001, 10.000001, 11]
    frames = [
        frame(n, {"number": hex(100)}, second) for n, second in enumerate(seconds)
    ]
    responses = [response(n, 100, block(), 10.000001) for n in (8, 7)]
    responses += [response(1, 100, {}, 1), response(2, 100, block(), 1, chain="base")]
    matched_df = heads.match_heads(
        heads.decode_heads(table(spark, "head_frames", frames)),
        blocks.parse_valid_blocks(table(spark, "block_responses", responses)),
    )
    assert values(matched_df, "frame_id", "response_id") == [
        (0, None),
        (1, 7),
        (2, 7),
        (3, None),
    ]


def test_messages_get_first_matching_rejection_reason(spark):
    cases = [
        (record(""), None),
        (record("a", ingested_at=None, extra=[1]), None),
        (None, "no_value"),
        (b"", "no_value"),
        (b'{"tx_hash": "\xff"}', "not_object"),
        (json.dumps([record("a")]).encode(), "not_object"),
        (record(None, chain=None), "no_tx_hash"),
        (record("a", chain=None), "no_chain"),
        (record("a", block_number="100"), "bad_block_number"),
        (record("a", block_number=100.0), "bad_block_number"),
        (record("a", block_timestamp=START * 1000), "bad_block_timestamp"),
    ]
    rows = decode_payloads(spark, *(payload for payload, _ in cases)).collect()
    assert [row.reason for row in rows] == [reason for _, reason in cases]


def test_mistyped_or_duplicate_field_does_not_affect_other_fields(spark):
    payloads = [
        b'{"tx_hash": 7, "gas_limit": "1", "value_eth": 2}',
        b'{"tx_hash": {"a": [1, true]}, "gas_limit": 1, "value_eth": "NaN"}',
        b'{"tx_hash": "a", "tx_hash": "b", "gas_limit": 1, "gas_limit": 1.5, "value_eth": 1e2}',
        b'{"tx_hash": "a", "tx_hash": null, "gas_limit": [], "gas_limit": 3, "value_eth": {}}',
    ]
    rows = (
        decode_payloads(spark, *payloads)
        .select("tx_hash", "gas_limit", "value_eth")
        .collect()
    )
    assert rows == [
        ("7", None, 2),
        ('{"a":[1,true]}', 1, None),
        ("b", None, 100),
        (None, 3, None),
    ]


def test_encoded_messages_have_key_topic_and_explicit_nulls(spark):
    records = [record("0xAa"), record("", chain="base"), record(None, input_data=None)]
    encoded = messages.encode_messages(spark.createDataFrame(records)).collect()
    assert [json.loads(row.value) for row in encoded] == records
    assert [row.key for row in encoded] == [b"0xAa", None, None]
    assert [row.topic for row in encoded[:2]] == [
        "eth_raw_transactions",
        "base_raw_transactions",
    ]


def test_records_round_trip_through_message_encoding(spark, mixed, tmp_path):
    records = blocks.normalise_transactions(spark, mixed)
    messages.encode_messages(records).write.parquet(str(tmp_path / "topics"))
    decoded_df = messages.decode_messages(spark.read.parquet(str(tmp_path / "topics")))
    expected_df = messages.with_timestamps(records).select(*TRANSACTION_COLUMNS)
    assert_same_rows(decoded_df.select(*TRANSACTION_COLUMNS), expected_df, tolerance=0)
