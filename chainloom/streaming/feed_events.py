"""A single stream of lightweight head and valid block response events, in any arrival order.

A stream-stream join would drop data that arrives after the watermark. Instead, jobs log the events
to a table and use it to rematch the block heights present in each batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.functions import utc
from chainloom.ingest.blocks import BLOCK_KEY, parse_valid_blocks
from chainloom.ingest.heads import decode_heads
from chainloom.operators.scratch import Saved
from chainloom.operators.skew import semi_join
from chainloom.schemas import to_ddl
from chainloom.sources.inputs import Data, read_input, stream_input
from chainloom.sources.sinks import Batch
from chainloom.sources.warehouse import Table, Warehouse

EVENT_TYPES = {
    "is_head": "boolean",
    "id": "bigint",
    "chain": "string",
    "block_number": "bigint",
    "time": "timestamp",
    "block_hash": "string",
    "tx_count": "bigint",
}
# Each `page` partition is a range of block heights covering three days on the fastest chain.
PAGE_BITS = 17


def stream_events(spark: SparkSession, data: Data) -> DataFrame:
    """Stream the landed heads and valid block responses with the `EVENT_TYPES` schema."""
    heads = decode_heads(stream_input(spark, data, "head_frames")).select(
        F.lit(True), "frame_id", *BLOCK_KEY, "received_at", "block_hash", F.lit(None)
    )
    blocks = parse_valid_blocks(stream_input(spark, data, "block_responses")).select(
        F.lit(False), "response_id", *BLOCK_KEY, "fetched_at", "block.hash", "tx_count"
    )
    return heads.union(blocks).toDF(*EVENT_TYPES)


def split_heads_and_blocks(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split events into heads and blocks, restoring their source column names."""
    heads = events.where("is_head").drop("tx_count")
    blocks = events.where("NOT is_head")
    return (
        heads.withColumnsRenamed({"id": "frame_id", "time": "received_at"}),
        blocks.withColumnsRenamed({"id": "response_id", "time": "fetched_at"}),
    )


def page_filter(pages: list[int]) -> str:
    """Build a SQL predicate that prunes a table's `page` partitions."""
    return f"page IN ({', '.join(map(str, pages))})" if pages else "false"


def read_responses_between(
    spark: SparkSession, data: Data, start: int, end: int
) -> DataFrame:
    """Read responses fetched in an inclusive range of epoch microseconds, skipping other files."""
    in_range = F.col("fetched_at").between(
        utc.from_epoch_micros(start), utc.from_epoch_micros(end)
    )
    return read_input(spark, data, "block_responses").where(in_range)


class EventLog:
    """The append-only table `<name>_events`, partitioned by block height range (`page`)."""

    def __init__(self, warehouse: Warehouse, name: str):
        schema_ddl = to_ddl(EVENT_TYPES | {"batch_no": "bigint", "page": "bigint"})
        self._table = Table(
            warehouse, f"{name}_events", schema_ddl, ["page"], append_only=True
        )

    def note(self, events: DataFrame, batch: Batch) -> Saved:
        """Append a batch's events and return them with all prior events at the same block heights.

        The result's measures are `pages` (its partitions) and `earlier` (the number of prior
        events). A retried batch gets the same rows.
        """
        batch_no = F.col("batch_no")
        measures = dict(
            pages=F.collect_set("page"), earlier=F.count_if(batch_no < batch.number)
        )
        metadata_columns = {
            "batch_no": F.lit(batch.number).cast("bigint"),
            "page": F.shiftright("block_number", PAGE_BITS),
        }
        new_events = Saved(events.withColumns(metadata_columns), **measures)
        if new_events.count:
            self._table.append(new_events.rows.hint("rebalance", "page"))
        if not (new_events.count and batch.number):
            return new_events
        stored = self._table.read().where(page_filter(new_events.measures["pages"]))
        # Deduplicate, because a retried batch appends its events again.
        prior_events = semi_join(
            stored.where(batch_no < batch.number), new_events, BLOCK_KEY
        ).distinct()
        return Saved(new_events.rows.unionByName(prior_events), **measures)
