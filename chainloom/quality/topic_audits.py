"""Topic audits for rejected messages, routing errors and schema drift."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainloom.functions import json_text
from chainloom.ingest import messages
from chainloom.schemas import TRANSACTION_COLUMNS
from chainloom.sources.inputs import Data, read_input
from chainloom.sources.topics import MESSAGE_COLUMNS
from chainloom.sources.warehouse import Warehouse, rebuild_table


def dead_letters(decoded: DataFrame) -> DataFrame:
    """Return the messages rejected from the raw table, unmodified, with the rejection reason."""
    return decoded.where(~messages.is_accepted()).select(*MESSAGE_COLUMNS, "reason")


def audit_routing(decoded: DataFrame) -> DataFrame:
    """Report each partition's share of its topic and count messages with a wrong topic or key."""
    is_parsed = messages.is_well_formed()
    topic_matches = F.col("topic").eqNullSafe(messages.topic_of_chain())
    key_matches = F.col("key").eqNullSafe(messages.message_key())
    counts = decoded.groupBy("topic", "partition_no").agg(
        F.count("*").alias("message_count"),
        F.count_if(is_parsed).alias("parsed_count"),
        F.count_if(is_parsed & ~topic_matches).alias("wrong_topic"),
        F.count_if(is_parsed & ~key_matches).alias("wrong_key"),
    )
    topic_total = F.sum("message_count").over(Window.partitionBy("topic"))
    return counts.select(
        "topic",
        "partition_no",
        "message_count",
        (F.col("message_count") / topic_total).alias("topic_share"),
        "parsed_count",
        "wrong_topic",
        "wrong_key",
    )


def profile_json_fields(topic_messages: DataFrame) -> DataFrame:
    """Count each topic's top-level keys by the JSON type of their values."""
    text = F.col("text")
    payloads = topic_messages.withColumn("text", json_text.utf8_text(F.col("value")))
    # Nearly all messages share a few schemas, so aggregate by schema before exploding the fields.
    schema_counts = (
        payloads.where(json_text.is_object(text))
        .groupBy(
            "topic",
            F.json_object_keys(text).alias("field_name"),
            json_text.value_types(text).alias("json_type"),
        )
        .agg(
            F.count("*").alias("message_count"),
            F.min("appended_at").alias("first_seen"),
            F.max("appended_at").alias("last_seen"),
        )
    )
    # Sort by name and position, so a duplicate key's last value comes just before the next key.
    positions = F.transform("field_name", lambda _, position: position).alias(
        "position"
    )
    sorted_fields = F.sort_array(F.arrays_zip("field_name", positions, "json_type"))
    last_values = F.filter(
        "fields",
        lambda field, i: ~field["field_name"].eqNullSafe(
            F.get("fields", i + 1)["field_name"]
        ),
    )
    return (
        schema_counts.withColumn("fields", sorted_fields)
        .select(
            "topic", "message_count", "first_seen", "last_seen", F.inline(last_values)
        )
        .groupBy("topic", "field_name", "json_type")
        .agg(
            F.sum("message_count").alias("message_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn("declared", F.col("field_name").isin(*TRANSACTION_COLUMNS))
    )


def dead_letter_messages(
    spark: SparkSession, data: Data, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write every rejected message to the dead-letter table for repair and replay.

    The table keeps the original key and value. Returns each message's position and reason.
    """
    decoded = messages.decode_messages(read_input(spark, data, "topic_messages"))
    stored = rebuild_table(warehouse, "dead_letter_messages", dead_letters(decoded))
    value_bytes = F.octet_length("value").cast("bigint").alias("value_bytes")
    return stored.select("topic", "partition_no", "offset_no", "reason", value_bytes)


def topic_routing_audit(spark: SparkSession, data: Data) -> DataFrame:
    """Report partition skew and check that messages are keyed by hash on their chain's topic."""
    return audit_routing(
        messages.decode_messages(read_input(spark, data, "topic_messages"))
    )


def message_schema_drift(spark: SparkSession, data: Data) -> DataFrame:
    """Report the fields and types that producers send, including those the fixed schema hides."""
    return profile_json_fields(read_input(spark, data, "topic_messages"))
