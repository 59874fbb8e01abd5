"""Decode new-block announcements (heads) and match them to fetched blocks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.functions import hexadecimal, json_text
from chainloom.ingest.blocks import BLOCK_KEY, parse_valid_blocks
from chainloom.operators.as_of import bucketed_as_of_join
from chainloom.sources.inputs import Data, read_input
from chainloom.sources.node import FETCH_TIMEOUT_SECONDS

FRAME_FIELDS = (
    "params struct<result struct<number variant, hash string, parentHash string>>"
)


def decode_heads(frames: DataFrame) -> DataFrame:
    """Decode the frames that announce a block with a valid number, dropping all others."""
    parsed = frames.select(
        "frame_id",
        "chain",
        "received_at",
        json_text.parse_object(F.col("frame"), FRAME_FIELDS).alias("frame"),
    )
    head = F.col("frame.params.result")
    digits = hexadecimal.significant_digits(json_text.string_value(head["number"]))
    heads = parsed.withColumn("digits", digits).select(
        "frame_id",
        "chain",
        "received_at",
        hexadecimal.to_bigint(F.col("digits")).alias("block_number"),
        head["hash"].alias("block_hash"),
        head["parentHash"].alias("parent_hash"),
    )
    return heads.where(F.col("block_number").isNotNull())


def match_heads(heads: DataFrame, blocks: DataFrame, *extra_columns: str) -> DataFrame:
    """Join each head to the first block with the same number fetched within the timeout.

    Adds `missed`, and the block's `fetched_at`, `response_id` and `extra_columns`. Ties on
    `fetched_at` are broken by the lowest `response_id`.
    """
    announced = heads.select("frame_id", *BLOCK_KEY, "received_at")
    fetched = blocks.select(*BLOCK_KEY, "fetched_at", "response_id", *extra_columns)
    matched = bucketed_as_of_join(
        announced,
        fetched,
        BLOCK_KEY,
        "received_at",
        "fetched_at",
        FETCH_TIMEOUT_SECONDS,
    )
    return matched.select(
        *announced.columns, "match.*", F.col("match").isNull().alias("missed")
    )


def extract_heads(spark: SparkSession, data: Data) -> DataFrame:
    """Extract block announcements from the subscription frames and decode their block numbers."""
    return decode_heads(read_input(spark, data, "head_frames"))


def head_block_lookup(spark: SparkSession, data: Data) -> DataFrame:
    """Return each head's matching response and transaction count, or flag it as missed."""
    blocks = parse_valid_blocks(read_input(spark, data, "block_responses"))
    matched = match_heads(extract_heads(spark, data), blocks, "tx_count")
    return matched.select("frame_id", *BLOCK_KEY, "response_id", "tx_count", "missed")
