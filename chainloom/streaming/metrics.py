"""Streaming aggregations over the topics. Late rows always update the affected results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.functions import utc
from chainloom.functions.amounts import total
from chainloom.functions.transactions import inclusion_id, has_block_timestamp
from chainloom.ingest.messages import decode_messages, is_accepted, is_well_formed
from chainloom.marts.addresses import explode_by_party, side_totals
from chainloom.sources.inputs import Data
from chainloom.sources.sinks import Batch
from chainloom.sources.topics import LandedTopics, Topics
from chainloom.sources.warehouse import Warehouse
from chainloom.streaming.deduplicate import ResendDeduplicator
from chainloom.streaming.job import TransactionStreamJob
from chainloom.streaming.live_table import LiveTable


class AggregateJob(TransactionStreamJob):
    """A stateful aggregation that upserts its updated groups into `table`.

    Without a watermark, Spark retains every group in the state store, but each micro-batch
    updates only the groups it has rows for.
    """

    output_mode = "update"
    table: LiveTable

    def handle(self, batch_df: DataFrame, batch: Batch) -> None:
        self.table.upsert(batch_df, batch)


class LoadThroughput(AggregateJob):
    """Messages received, dropped, rejected and loaded per topic and 30 seconds of append time."""

    def __init__(
        self, warehouse: Warehouse, topics: Topics, name: str = "load_throughput"
    ):
        super().__init__(warehouse, topics, name)
        counts = (
            "message_count",
            "dropped_count",
            "rejected_count",
            "loaded_count",
            "value_bytes",
        )
        keys = dict(topic="string", interval_start="timestamp")
        self.table = LiveTable(warehouse, name, keys, dict.fromkeys(counts, "bigint"))

    def source(self) -> DataFrame:
        return (
            decode_messages(self.messages())
            .groupBy("topic", F.window("appended_at", "30 seconds"))
            .agg(
                F.count("*").alias("message_count"),
                F.count_if(~is_well_formed()).alias("dropped_count"),
                F.count_if(is_well_formed() & ~is_accepted()).alias("rejected_count"),
                F.count_if(is_accepted()).alias("loaded_count"),
                total(F.octet_length("value")).alias("value_bytes"),
            )
            .withColumn("interval_start", F.col("window.start"))
        )


class SlidingGasPrice(AggregateJob):
    """Gas price statistics per chain in 10-minute block time windows sliding every 2 minutes."""

    def __init__(
        self, warehouse: Warehouse, topics: Topics, name: str = "sliding_gas_price"
    ):
        super().__init__(warehouse, topics, name)
        keys = dict(chain="string", window_start="timestamp")
        values = dict(
            row_count="bigint", avg_gwei="double", min_gwei="double", max_gwei="double"
        )
        self.table = LiveTable(warehouse, name, keys, values)

    def source(self) -> DataFrame:
        price = F.col("gas_price_gwei")
        priced_transactions = (
            super().source().where((price > 0) & has_block_timestamp())
        )
        return (
            priced_transactions.groupBy(
                "chain", F.window("block_timestamp", "10 minutes", "2 minutes")
            )
            .agg(
                F.count("*").alias("row_count"),
                F.avg(price).alias("avg_gwei"),
                F.min(price).alias("min_gwei"),
                F.max(price).alias("max_gwei"),
            )
            .withColumn("window_start", F.col("window.start"))
        )


class MinuteVolume(TransactionStreamJob):
    """Transactions, ether and fees per chain and minute of block time, deduplicating resends."""

    def __init__(
        self, warehouse: Warehouse, topics: Topics, name: str = "minute_volume"
    ):
        super().__init__(warehouse, topics, name)
        keys = dict(chain="string", minute_start="timestamp")
        values = dict(
            tx_count="bigint", total_value_eth="double", total_fee_eth="double"
        )
        self.table = LiveTable(warehouse, name, keys, values)
        self._resends = ResendDeduplicator(warehouse, name)

    def handle(self, batch_df: DataFrame, batch: Batch) -> None:
        required_columns = ["chain", "block_timestamp", "value_eth", "tx_fee_eth"]
        deduplicated = self._resends.admit(batch_df, batch, required_columns)
        minute = utc.period_start("block_timestamp", utc.MINUTE).alias("minute_start")
        volumes = deduplicated.groupBy("chain", minute).agg(
            F.count("*").alias("tx_count"),
            total("value_eth").alias("total_value_eth"),
            total("tx_fee_eth").alias("total_fee_eth"),
        )
        self.table.accumulate(volumes, batch)


class AddressTotals(AggregateJob):
    """Sent and received totals per chain and address, deduplicating resends."""

    def __init__(
        self, warehouse: Warehouse, topics: Topics, name: str = "address_totals"
    ):
        super().__init__(warehouse, topics, name)
        values = dict(
            sent_count="bigint",
            received_count="bigint",
            sent_eth="double",
            received_eth="double",
            last_seen="timestamp",
        )
        self.table = LiveTable(
            warehouse, name, dict(chain="string", address="string"), values
        )

    def source(self) -> DataFrame:
        required_columns = [
            "chain",
            "block_timestamp",
            "from_address",
            "to_address",
            "value_eth",
        ]
        inclusions = super().source().select(inclusion_id(), *required_columns)
        return (
            explode_by_party(inclusions.dropDuplicates(["inclusion_id"]))
            .groupBy("chain", "address")
            .agg(*side_totals(), F.max("block_timestamp").alias("last_seen"))
        )


def stream_load_throughput(
    spark: SparkSession, data: Data, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return message counts by load outcome for each topic and 30-second window."""
    job = LoadThroughput(warehouse or Warehouse.scratch(spark), LandedTopics(data))
    return job.drain().table.read()


def stream_sliding_gas_price(
    spark: SparkSession, data: Data, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return gas price statistics per chain in 10-minute windows sliding every 2 minutes."""
    job = SlidingGasPrice(warehouse or Warehouse.scratch(spark), LandedTopics(data))
    return job.drain().table.read()


def stream_minute_volume(
    spark: SparkSession, data: Data, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return volume and fees per chain and minute, updated when late rows arrive."""
    job = MinuteVolume(warehouse or Warehouse.scratch(spark), LandedTopics(data))
    return job.drain().table.read()


def stream_address_totals(
    spark: SparkSession, data: Data, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return running totals per address. Each batch upserts only the totals that changed."""
    job = AddressTotals(warehouse or Warehouse.scratch(spark), LandedTopics(data))
    return job.drain().table.read()
