"""Tests for message audit edge cases that SQL cannot express. Corrupt payloads are synthetic."""

from chainloom.quality.repairs import repair_dead_letters
from chainloom.quality.topic_audits import dead_letter_messages, profile_json_fields
from chainloom.schemas import TRANSACTION_COLUMNS
from tests.compare import assert_same_rows
from tests.rows import START, write_inputs, message, record, table, transaction, values


def test_duplicate_json_key_is_counted_once_with_last_type(spark):
    payload = rb'{"a": 1, "say \"b\"": {"nested": 1}, "a": "1", "A": null, "a": [2]}'
    fields = profile_json_fields(
        table(spark, "topic_messages", [message(n, payload) for n in (0, 1)])
    )
    expected = [("A", "null", 2), ("a", "array", 2), ('say "b"', "object", 2)]
    assert values(fields, "field_name", "json_type", "message_count") == expected


def test_dead_letters_preserve_raw_bytes(spark, inbox, warehouse):
    write_inputs(
        inbox,
        topic_messages=[message(0, record("a")), message(1, b"\xff{", key=b"\x00")],
    )
    assert values(dead_letter_messages(spark, inbox, warehouse), "value_bytes") == [2]
    dead_letters = spark.table(warehouse.name("dead_letter_messages"))
    assert values(dead_letters, "key", "value", "reason") == [
        (b"\x00", b"\xff{", "not_object")
    ]


def test_repairs_only_recoverable_format_errors(spark, inbox):
    payloads = [
        {name.upper(): value for name, value in record("shouted").items()},
        record("quoted", block_number="100", value_eth="1e0"),
        record("millis", block_timestamp=START * 1000 + 999),
        record("accepted already"),
        record("fraction", block_number=100.5),
        record("no time", block_timestamp="yesterday"),
        b'{"tx_hash": "cut',
    ]
    write_inputs(inbox, topic_messages=[message(*args) for args in enumerate(payloads)])
    repaired = repair_dead_letters(spark, inbox).select(*TRANSACTION_COLUMNS)
    expected = [transaction(name) for name in ("shouted", "quoted", "millis")]
    assert_same_rows(repaired, table(spark, "raw_transactions", expected))
