"""Encode and decode topic messages: one keyed JSON object per transaction."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.functions import json_text, utc
from chainloom.schemas import (
    CHAIN_TOPICS,
    MESSAGE_TYPES,
    TIME_COLUMNS,
    TRANSACTION_COLUMNS,
    to_ddl,
)
from chainloom.sources.inputs import Data, read_input


def topic_of_chain(topics: Mapping[str, str] = CHAIN_TOPICS) -> Column:
    """Return the topic for the row's `chain`, or null if it has none."""
    topic_map = F.create_map(*(F.lit(name) for item in topics.items() for name in item))
    return F.try_element_at(topic_map, F.col("chain"))


def message_key() -> Column:
    """Return `tx_hash` as UTF-8 bytes, or null if it is null or empty."""
    return F.nullif(F.col("tx_hash"), F.lit("")).cast("binary")


def encode_messages(
    records: DataFrame, topics: Mapping[str, str] = CHAIN_TOPICS
) -> DataFrame:
    """Serialise normalised transactions into `topic`, `key` and `value` columns."""
    payload = F.to_json(F.struct(*TRANSACTION_COLUMNS), {"ignoreNullFields": "false"})
    return records.select(
        topic_of_chain(topics).alias("topic"),
        message_key().alias("key"),
        payload.cast("binary").alias("value"),
    )


def with_timestamps(records: DataFrame) -> DataFrame:
    """Convert both time columns from epoch seconds to timestamps."""
    return records.withColumns(
        {name: utc.from_epoch_seconds(F.col(name)) for name in TIME_COLUMNS}
    )


def missing_column_reason() -> Column:
    """Return the raw table's rejection reason for a typed row, or null if the row is valid."""
    return (
        F.when(F.col("tx_hash").isNull(), "no_tx_hash")
        .when(F.col("chain").isNull(), "no_chain")
        .when(F.col("block_number").isNull(), "bad_block_number")
        .when(F.col("block_timestamp").isNull(), "bad_block_timestamp")
    )


def _reparse_numbers(text: Column) -> Column:
    """Parse a message so each mistyped number nulls only its own field, even as a duplicate key."""
    numeric_types = {
        name: sql_type
        for name, sql_type in MESSAGE_TYPES.items()
        if sql_type != "string"
    }
    untyped = json_text.read(
        text, to_ddl(MESSAGE_TYPES | dict.fromkeys(numeric_types, "variant"))
    )

    def cast_numeric_fields(fields: Column) -> Column:
        values = {name: fields[name] for name in MESSAGE_TYPES}
        for name, sql_type in numeric_types.items():
            values[name] = json_text.number_value(values[name], sql_type)
        return F.struct(*(value.alias(name) for name, value in values.items()))

    return F.transform(F.array(untyped), cast_numeric_fields)[0]


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add the twelve transaction columns and a rejection `reason` to every message.

    `reason` is null if the raw table accepts the message. Otherwise it is the first failed
    check: `no_value`, `not_object`, `no_tx_hash`, `no_chain`, `bad_block_number` or
    `bad_block_timestamp`. Bad values never fail the job, and those that overflow a double are null.
    """
    text = json_text.utf8_text(F.col("value"))
    parsed = messages.select(
        "*",
        json_text.parse_object(text, to_ddl(MESSAGE_TYPES), _reparse_numbers).alias(
            "_payload"
        ),
    )
    reason = (
        F.when(F.coalesce(F.octet_length("value"), F.lit(0)) == 0, "no_value")
        .when(F.col("_payload").isNull(), "not_object")
        .otherwise(missing_column_reason())
    )
    double_columns = (
        name for name, sql_type in MESSAGE_TYPES.items() if sql_type == "double"
    )
    finite_values = {
        name: F.when(F.abs(name) < math.inf, F.col(name)) for name in double_columns
    }
    typed = with_timestamps(parsed.select("*", "_payload.*").withColumns(finite_values))
    return typed.withColumn("reason", reason).drop("_payload")


def is_accepted() -> Column:
    """Return whether a decoded message is valid for the raw table."""
    return F.col("reason").isNull()


def is_well_formed() -> Column:
    """Return whether a decoded message is a JSON object with a chain and a hash."""
    return F.col("chain").isNotNull() & F.col("tx_hash").isNotNull()


def accepted_rows(messages: DataFrame) -> DataFrame:
    """Decode messages and return the accepted ones with the raw table's twelve columns."""
    return decode_messages(messages).where(is_accepted()).select(*TRANSACTION_COLUMNS)


def parse_messages(spark: SparkSession, data: Data) -> DataFrame:
    """Parse topic messages into typed rows, dropping malformed messages.

    Rows without a block number or timestamp are kept here and rejected during the load.
    """
    decoded = decode_messages(read_input(spark, data, "topic_messages"))
    return decoded.where(is_well_formed()).select(*TRANSACTION_COLUMNS)
