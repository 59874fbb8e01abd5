"""Streaming job that parses and validates both chains' topics and appends to the raw table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chainloom.ingest.messages import decode_messages, is_accepted
from chainloom.operators.ranges import consecutive_runs, gaps_between
from chainloom.quality.topic_audits import dead_letters
from chainloom.schemas import INPUT_SCHEMAS, TRANSACTION_COLUMNS
from chainloom.sources import files
from chainloom.sources.inputs import Data
from chainloom.sources.sinks import Batch, BatchLog, Sink
from chainloom.sources.topics import LandedTopics, Topics
from chainloom.sources.transaction_table import RAW_TABLE, TransactionTable
from chainloom.sources.warehouse import Warehouse
from chainloom.streaming.job import DEFAULT_INTERVAL, StreamJob

log = logging.getLogger(__name__)

START_POSITIONS = ("latest", "earliest")
PARTITION_KEY = ["topic", "partition_no"]
REJECT_COLUMNS = f"{INPUT_SCHEMAS['topic_messages']}, reason string"
OFFSET_COLUMNS = (
    "topic string, partition_no bigint, first bigint, last bigint, "
    "messages_read bigint, rows_loaded bigint"
)


class RawLoad(StreamJob):
    """Appends every accepted message to `sink`, including duplicates and late arrivals.

    Messages that are malformed or violate the table's schema go to the dead-letter table
    `<name>_rejects` with a rejection reason. With `log_offsets`, consumed offsets are written
    to `<name>_offsets`.

    `start` is `latest` or `earliest`, and applies to the first start only. Messages missing from
    a topic are skipped unless `fail_on_data_loss` is set. When it is set, landed files must
    arrive in offset order, since any gap is treated as data loss.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        topics: Topics,
        sink: Sink,
        start: str = "latest",
        fail_on_data_loss: bool = False,
        log_offsets: bool = True,
        name: str = "raw_load",
    ):
        if start not in START_POSITIONS:
            raise ValueError(f"start must be latest or earliest, not {start!r}")
        super().__init__(warehouse, name)
        self.topics = topics
        self.sink = sink
        self.start_position = start
        self.fail_on_data_loss = fail_on_data_loss
        self.log_offsets = log_offsets or fail_on_data_loss
        self.rejects = BatchLog(warehouse, f"{name}_rejects", REJECT_COLUMNS)
        self.offsets = BatchLog(warehouse, f"{name}_offsets", OFFSET_COLUMNS)

    def source(self) -> DataFrame:
        return self.topics.stream(
            self.spark, self.start_position, self.fail_on_data_loss
        )

    def start(self, interval: str | None = DEFAULT_INTERVAL) -> StreamingQuery:
        marker_path = f"{self.checkpoint}/_STARTED"
        if not files.exists(self.spark, marker_path):
            if self.start_position == "latest" and not self.topics.knows_offsets:
                # Checkpoint the existing files as processed without reading them.
                self._launch(
                    lambda batch_df, batch_id: None, interval=None
                ).awaitTermination()
            files.touch(self.spark, marker_path)
        return super().start(interval)

    def handle(self, batch_df: DataFrame, batch: Batch) -> None:
        rejected_payloads = {
            name: F.when(~is_accepted(), F.col(name)) for name in ("key", "value")
        }
        decoded = decode_messages(batch_df).withColumns(rejected_payloads).persist()
        try:
            if self.fail_on_data_loss and not self.topics.knows_offsets:
                self._refuse_gaps(decoded)
            reject_counts = dict(decoded.groupBy("reason").count().collect())
            accepted_count = reject_counts.pop(None, 0)
            if accepted_count:
                self.sink.append_batch(
                    decoded.where(is_accepted()).select(*TRANSACTION_COLUMNS), batch
                )
            if reject_counts:
                self.rejects.append_batch(dead_letters(decoded), batch)
            if self.log_offsets and (accepted_count or reject_counts):
                self.offsets.append_batch(offset_runs(decoded), batch)
            log.info(
                "%s: %d rows loaded, set aside: %s",
                batch.tag,
                accepted_count,
                reject_counts or "none",
            )
        finally:
            decoded.unpersist()

    def _refuse_gaps(self, decoded: DataFrame) -> None:
        ranges = offset_runs(decoded).unionByName(
            self.offsets.read(), allowMissingColumns=True
        )
        if gap := gaps_between(ranges, PARTITION_KEY).first():
            raise RuntimeError(f"messages were lost: {gap.asDict()}")

    def progress(self) -> DataFrame:
        """Return the messages read, offset range and rows loaded so far per topic partition."""
        return (
            self.offsets.read()
            .groupBy(*PARTITION_KEY)
            .agg(
                F.sum("messages_read").alias("messages_read"),
                F.min("first").alias("first_offset"),
                F.max("last").alias("last_offset"),
                F.sum("rows_loaded").alias("rows_loaded"),
            )
        )

    def lost_offsets(self) -> DataFrame:
        """Return the missing offset ranges between the offsets consumed so far."""
        return gaps_between(self.offsets.read(), PARTITION_KEY)


def offset_runs(decoded: DataFrame) -> DataFrame:
    """Return a batch's contiguous offset ranges: a few per partition unless messages are lost."""
    return consecutive_runs(
        decoded.where(F.col("offset_no").isNotNull()),
        PARTITION_KEY,
        "offset_no",
        messages_read=F.lit(1),
        rows_loaded=is_accepted().cast("int"),
    )


def stream_load_raw(
    spark: SparkSession, data: Data, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load all landed messages into the raw table, and return the table."""
    warehouse = warehouse or Warehouse.scratch(spark)
    raw_table = TransactionTable(warehouse, RAW_TABLE)
    RawLoad(
        warehouse, LandedTopics(data), raw_table, start="earliest", log_offsets=False
    ).drain()
    return raw_table.transactions()


def stream_past_lost_offsets(
    spark: SparkSession, data: Data, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the available messages into the raw table, and return the missing offset ranges."""
    warehouse = warehouse or Warehouse.scratch(spark)
    raw_table = TransactionTable(warehouse, RAW_TABLE)
    return (
        RawLoad(warehouse, LandedTopics(data), raw_table, start="earliest")
        .drain()
        .lost_offsets()
    )
