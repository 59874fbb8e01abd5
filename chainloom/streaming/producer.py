"""Producer that converts new heads and their blocks into one topic message per transaction."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.functions import json_text
from chainloom.ingest.blocks import (
    BLOCK_KEY,
    ENTRY_TYPES,
    flatten_blocks,
    parse_valid_blocks,
)
from chainloom.ingest.messages import encode_messages
from chainloom.operators.scratch import Saved
from chainloom.operators.skew import find_hot_keys, can_broadcast, salted_join
from chainloom.plans.models import stage_transactions
from chainloom.schemas import CHAIN_TOPICS, MESSAGE_TYPES, to_ddl
from chainloom.sources.inputs import Data
from chainloom.sources.sinks import Batch, BatchLog, Sink
from chainloom.sources.topics import TopicFolders
from chainloom.sources.transaction_table import RAW_TABLE, TransactionTable
from chainloom.sources.warehouse import Warehouse
from chainloom.streaming.block_feeds import BlockFeed, LandedFeed
from chainloom.streaming.feed_events import EventLog
from chainloom.streaming.job import StreamJob
from chainloom.streaming.load import RawLoad

log = logging.getLogger(__name__)

BLOCK_LOG_COLUMNS = (
    "frame_id bigint, chain string, block_number bigint, response_id bigint, missed boolean, "
    "tx_seen bigint, tx_sent bigint, failure string"
)


class Producer(StreamJob):
    """Consumes heads from `feed` and publishes each block's transactions to `sink`.

    Only chains in `topics` are consumed. A duplicate head republishes its block. The table
    `<name>_blocks` logs one row per head: the transactions seen and sent, or a missed flag with
    the failure reason, if known. A head gets a second row if its block arrives later.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        feed: BlockFeed,
        sink: Sink,
        topics: Mapping[str, str] = CHAIN_TOPICS,
        name: str = "producer",
    ):
        super().__init__(warehouse, name)
        self.feed = feed
        self.sink = sink
        self.topics = topics
        self.block_log = BatchLog(warehouse, f"{name}_blocks", BLOCK_LOG_COLUMNS)
        self._events = EventLog(warehouse, name)

    def source(self) -> DataFrame:
        return self.feed.events(self.spark, list(self.topics), self.checkpoint)

    def handle(self, batch_df: DataFrame, batch: Batch) -> None:
        fetch_results = self.feed.answer(batch_df, batch, self._events)
        if not (fetch_results and (matches := fetch_results.matches).count):
            return
        sent_count = matches.measures["transactions"]
        missed_count = matches.measures["missed"]
        if sent_count:
            self.sink.append_batch(
                self._messages(matches, fetch_results.responses), batch
            )
        # The sink has acknowledged every message by now, or the batch has failed as a whole.
        tx_count = F.coalesce("tx_count", F.lit(0))
        outcome_columns = (
            tx_count.alias("tx_seen"),
            tx_count.alias("tx_sent"),
            "failure",
        )
        outcomes = matches.rows.select(
            "frame_id", *BLOCK_KEY, "response_id", "missed", *outcome_columns
        )
        self.block_log.append_batch(outcomes, batch)
        log.info(
            "%s: %d heads, %d transactions sent", batch.tag, matches.count, sent_count
        )
        if missed_count:
            log.warning(
                "%s: no block for %d heads, see %s",
                batch.tag,
                missed_count,
                self.block_log.name,
            )

    def _messages(self, matches: Saved, responses: DataFrame) -> DataFrame:
        """Flatten each matched response once, and replicate its messages per matching head."""
        matched_heads = matches.rows.where("tx_count > 0").select(
            "frame_id", "response_id"
        )
        hot_keys = find_hot_keys(matches, "response_id")
        # Salt the head counts so a block announced very many times is split across buckets.
        salt = F.pmod(
            F.hash("frame_id"), F.lit(max(hot_keys.values(), default=1))
        ).alias("lot")
        head_counts = matched_heads.groupBy("response_id", salt).agg(
            F.count("*").alias("heads")
        )
        if can_broadcast(matches.count) and not hot_keys:
            head_counts = F.broadcast(head_counts)
        bodies = salted_join(head_counts, responses, ["response_id"], hot_keys)
        records = flatten_blocks(
            parse_valid_blocks(bodies, ENTRY_TYPES), keep=["heads"]
        )
        replicated = records.withColumn(
            "head", F.explode(F.sequence(F.lit(1), "heads"))
        )
        return encode_messages(replicated, self.topics)


def publish_block_transactions(
    spark: SparkSession, data: Data, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the landed heads' transactions to topic folders, then read and parse the messages."""
    warehouse = warehouse or Warehouse.scratch(spark)
    folders = TopicFolders(warehouse)
    Producer(warehouse, LandedFeed(data), folders).drain()
    payload = json_text.read(F.col("value").cast("string"), to_ddl(MESSAGE_TYPES))
    key = F.col("key").cast("string").alias("message_key")
    return folders.table.read().select("topic", key, F.inline(F.array(payload)))


def blocks_to_staged(
    spark: SparkSession, data: Data, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run the pipeline end to end: publish block transactions, load the raw table, then stage it.

    Both streams checkpoint to the warehouse, so subsequent runs process only new data.
    Returns the staged view.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    folders = TopicFolders(warehouse)
    raw_table = TransactionTable(warehouse, RAW_TABLE)
    Producer(warehouse, LandedFeed(data), folders).drain()
    RawLoad(
        warehouse, folders.as_source(), raw_table, start="earliest", log_offsets=False
    ).drain()
    return stage_transactions(spark, raw_table.as_input(), warehouse)
