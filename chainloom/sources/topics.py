"""Message topics backed by Kafka or by directories of Parquet files."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.functions import utc
from chainloom.schemas import CHAIN_TOPICS, INPUT_SCHEMAS
from chainloom.sources.inputs import Data, Dataset, stream_input
from chainloom.sources.sinks import Batch, ConnectorSink, filter_unwritten_rows
from chainloom.sources.warehouse import Table, Warehouse

MESSAGE_COLUMNS = ("topic", "partition_no", "offset_no", "appended_at", "key", "value")

# Split a large backlog into successive micro-batches of tens of gigabytes each.
DEFAULT_BATCH_MESSAGES = 100_000_000
# Number of partition IDs reserved for each `TopicFolders` write.
TASKS_PER_WRITE = 1_000_000


@dataclass(frozen=True)
class KafkaTopics:
    """A source and sink for Kafka topics. Requires Spark's Kafka connector.

    `options` are passed to the connector, for example `maxOffsetsPerTrigger` and `minPartitions`.
    """

    servers: str
    topics: Sequence[str] = tuple(CHAIN_TOPICS.values())
    options: Mapping[str, str] = field(default_factory=dict)

    # The connector handles starting offsets and data loss detection itself.
    knows_offsets: ClassVar[bool] = True

    def read_options(self, start: str, fail_on_data_loss: bool) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": ",".join(self.topics),
            "startingOffsets": start,
            "failOnDataLoss": str(fail_on_data_loss).lower(),
            "maxOffsetsPerTrigger": str(DEFAULT_BATCH_MESSAGES),
            **self.options,
        }

    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "kafka.acks": "all",
            **self.options,
        }

    def stream(
        self, spark: SparkSession, start: str, fail_on_data_loss: bool
    ) -> DataFrame:
        options = self.read_options(start, fail_on_data_loss)
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )

    def append_batch(self, df: DataFrame, batch: Batch) -> None:
        ConnectorSink("kafka", self.write_options()).append_batch(df, batch)


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Rename and cast the Kafka connector's columns to match the `topic_messages` schema."""
    return records_df.select(
        "topic",
        F.col("partition").cast("bigint").alias("partition_no"),
        F.col("offset").alias("offset_no"),
        F.col("timestamp").alias("appended_at"),
        "key",
        "value",
    )


@dataclass(frozen=True)
class LandedTopics:
    """A source for the `topic_messages` input. `options` are passed to Spark's file source."""

    data: Data
    options: Mapping[str, str] = field(default_factory=dict)

    knows_offsets: ClassVar[bool] = False

    def stream(
        self, spark: SparkSession, start: str, fail_on_data_loss: bool
    ) -> DataFrame:
        options = {
            "ignoreMissingFiles": str(not fail_on_data_loss).lower(),
            **self.options,
        }
        return stream_input(spark, self.data, "topic_messages", **options).select(
            *MESSAGE_COLUMNS
        )


Topics = KafkaTopics | LandedTopics


class TopicFolders:
    """A file sink partitioned by topic and write date, for deployments without a broker.

    Each task writes its own topic partition, numbered from the write timestamp and task index. This
    keeps (partition, offset) pairs unique and offsets contiguous without a shared counter.
    """

    def __init__(self, warehouse: Warehouse, name: str = "topic_messages"):
        schema_ddl = (
            f"written_by string, {INPUT_SCHEMAS['topic_messages']}, written_on date"
        )
        self.table = Table(
            warehouse, name, schema_ddl, ["topic", "written_on"], append_only=True
        )

    def append_batch(self, df: DataFrame, batch: Batch) -> None:
        now = F.current_timestamp()
        partition_id = F.spark_partition_id().cast("bigint")
        metadata_columns = dict(
            partition_no=F.unix_millis(now) * TASKS_PER_WRITE + partition_id,
            # The lower 33 bits of the ID hold the row number within the Spark partition.
            offset_no=F.monotonically_increasing_id() % 2**33,
            appended_at=now,
            written_on=utc.date(now),
        )
        unwritten_df = filter_unwritten_rows(self.table, df, batch, "written_on")
        self.table.append(
            unwritten_df.sortWithinPartitions("topic").withColumns(metadata_columns)
        )

    def as_source(self) -> LandedTopics:
        return LandedTopics(
            Dataset(relations={"topic_messages": self.table.relation()})
        )
