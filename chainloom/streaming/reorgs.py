"""Track the transactions in each chain's current blocks across reorganisations (reorgs)."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.ingest.blocks import (
    BLOCK_KEY,
    ENTRY_TYPES,
    flatten_blocks,
    parse_valid_blocks,
)
from chainloom.operators.as_of import bucketed_as_of_join
from chainloom.operators.ranking import first_per_key
from chainloom.operators.scratch import Saved
from chainloom.operators.skew import semi_join
from chainloom.schemas import MESSAGE_TYPES, to_ddl
from chainloom.sources.inputs import Data
from chainloom.sources.node import FETCH_TIMEOUT_SECONDS
from chainloom.sources.sinks import Batch
from chainloom.sources.warehouse import Table, Warehouse
from chainloom.streaming import feed_events
from chainloom.streaming.job import StreamJob
from chainloom.streaming.live_table import LiveTable

log = logging.getLogger(__name__)

BLOCK_HASH_KEY = [*BLOCK_KEY, "block_hash"]
ENTRY_KEY = ["response_id", "tx_index"]


def current_blocks(events: DataFrame) -> DataFrame:
    """Return the latest announced block per height, with its first response within the timeout."""
    heads, blocks = feed_events.split_heads_and_blocks(
        events.where("block_hash IS NOT NULL")
    )
    joined = bucketed_as_of_join(
        heads.select(*BLOCK_HASH_KEY, "received_at", "frame_id"),
        blocks.select(*BLOCK_HASH_KEY, "fetched_at", "response_id"),
        BLOCK_HASH_KEY,
        row_time="received_at",
        event_time="fetched_at",
        within_seconds=FETCH_TIMEOUT_SECONDS,
    )
    announced = joined.groupBy(*BLOCK_HASH_KEY).agg(
        F.max(F.struct("received_at", "frame_id")).alias("last_head"),
        F.min("match").alias("match"),
    )
    return first_per_key(announced, BLOCK_KEY, [F.desc("last_head")]).select(
        *BLOCK_HASH_KEY, "match.*"
    )


class ReorgFollower(StreamJob):
    """Maintains the view `<name>`: one row per transaction in the current block at each height.

    `<name>_blocks` maps each height to its current response, and `<name>_contents` stores the
    transactions of every response ever selected. A reorg of any depth therefore updates one small
    row per height in a single write, and a block that becomes current again needs no new
    transaction rows.
    """

    def __init__(
        self, warehouse: Warehouse, data: Data, name: str = "current_transactions"
    ):
        super().__init__(warehouse, name)
        self.data = data
        self._warehouse = warehouse
        self._events = feed_events.EventLog(warehouse, name)
        keys = dict(chain="string", height="bigint")
        values = dict(block_hash="string", response_id="bigint")
        self.blocks = LiveTable(warehouse, f"{name}_blocks", keys, values)
        schema = to_ddl(
            dict(response_id="bigint", tx_index="int", **MESSAGE_TYPES, page="bigint")
        )
        self._contents = Table(
            warehouse, f"{name}_contents", schema, ["page"], append_only=True
        )

    def read(self) -> DataFrame:
        """Create the view of current transactions and return it as a DataFrame."""
        self.blocks.read()
        self._contents.read()
        fields = ", ".join(name for name in MESSAGE_TYPES if name != "chain")
        query = f"""
            SELECT chain, height, block_hash, tx_index, {fields}
            FROM {self._warehouse.name(f"{self.name}_blocks")}
            JOIN {self._contents.name} USING (chain, response_id)
        """
        return self._warehouse.create_view(self.name, query)

    def missed(self) -> DataFrame:
        """Return the current blocks that have no matching response."""
        return self.blocks.read().where("response_id IS NULL").drop("response_id")

    def source(self) -> DataFrame:
        self.read()
        return feed_events.stream_events(self.spark, self.data)

    def handle(self, batch_df: DataFrame, batch: Batch) -> None:
        events = self._events.note(batch_df, batch)
        if not events.count:
            return
        fetched_micros = F.unix_micros("fetched_at")
        time_range = dict(first=F.min(fetched_micros), last=F.max(fetched_micros))
        current = Saved(
            current_blocks(events.rows), served=F.count("response_id"), **time_range
        )
        if current.measures["served"]:
            self._store_contents(current, events.measures["pages"])
        self.blocks.upsert(
            current.rows.withColumnRenamed("block_number", "height"), batch
        )
        if missed_count := current.count - current.measures["served"]:
            log.warning("%s: no content for %d current blocks", batch.tag, missed_count)

    def _store_contents(self, current: Saved, pages: list[int]) -> None:
        """Append the selected responses' transactions, skipping those already stored."""
        time_range = current.measures["first"], current.measures["last"]
        responses = feed_events.read_responses_between(
            current.rows.sparkSession, self.data, *time_range
        )
        page = F.shiftright("block_number", feed_events.PAGE_BITS)
        selected = semi_join(responses, current, ["response_id"]).withColumn(
            "page", page
        )
        entries = flatten_blocks(
            parse_valid_blocks(selected, ENTRY_TYPES), keep=["response_id", "page"]
        )
        existing_keys = (
            self._contents.read()
            .where(feed_events.page_filter(pages))
            .select(*ENTRY_KEY)
        )
        new_entries = entries.join(
            semi_join(existing_keys, current, ["response_id"]), ENTRY_KEY, "left_anti"
        )
        self._contents.append(new_entries.hint("rebalance", "page"))


def stream_follow_reorgs(
    spark: SparkSession, data: Data, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return transactions from the latest announced block per height, excluding replaced blocks."""
    return ReorgFollower(warehouse or Warehouse.scratch(spark), data).drain().read()
