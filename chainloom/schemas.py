"""Explicit input schemas. The library never infers a schema from payloads."""

from collections.abc import Mapping

# Maps each chain to its transaction topic.
CHAIN_TOPICS = {"ethereum": "eth_raw_transactions", "base": "base_raw_transactions"}

# The columns of the raw and staged tables, in table order.
TRANSACTION_TYPES = {
    "chain": "string",
    "tx_hash": "string",
    "block_number": "bigint",
    "block_timestamp": "timestamp",
    "from_address": "string",
    "to_address": "string",
    "value_eth": "double",
    "gas_limit": "bigint",
    "gas_price_gwei": "double",
    "tx_fee_eth": "double",
    "input_data": "string",
    "ingested_at": "timestamp",
}
TRANSACTION_COLUMNS = tuple(TRANSACTION_TYPES)
TIME_COLUMNS = ("block_timestamp", "ingested_at")

# A message has the same fields as the table, with both timestamps in epoch seconds.
MESSAGE_TYPES = TRANSACTION_TYPES | dict.fromkeys(TIME_COLUMNS, "bigint")


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Format a mapping of column names to SQL types as a DDL schema string."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in column_types.items())


INPUT_SCHEMAS = {
    "raw_transactions": to_ddl(TRANSACTION_TYPES),
    # `topic` is last because it may be a partition column of the message directory.
    "topic_messages": (
        "partition_no bigint, offset_no bigint, appended_at timestamp, "
        "key binary, value binary, topic string"
    ),
    "head_frames": "frame_id bigint, chain string, received_at timestamp, frame string",
    "block_responses": (
        "response_id bigint, chain string, fetched_at timestamp, block_number bigint, "
        "http_status int, body string"
    ),
    "address_labels": "address string, label string",
    "node_answers": (
        "answer_id bigint, chain string, answered_at timestamp, block_number bigint, "
        "latency_ms bigint, transport_error string, http_status int, body string"
    ),
}
