"""Streaming deduplication: drop resent messages, or keep the earliest row per transaction hash.

A duplicate can arrive weeks after the original, so no watermark is used. Previously seen rows are
stored in tables partitioned by block date, and each batch reads only the relevant partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.functions.transactions import block_date, inclusion_id
from chainloom.operators.ranking import first_per_key
from chainloom.operators.scratch import Saved
from chainloom.operators.skew import semi_join
from chainloom.plans.staging import EARLIEST_FIRST
from chainloom.schemas import TRANSACTION_COLUMNS, TRANSACTION_TYPES, to_ddl
from chainloom.sources.inputs import Data
from chainloom.sources.sinks import Batch, BatchLog, filter_unwritten_rows
from chainloom.sources.topics import LandedTopics, Topics
from chainloom.sources.warehouse import Table, Warehouse, collect_dates, date_filter
from chainloom.streaming.job import HashTrackingJob, TransactionStreamJob

IDENTITY_COLUMNS = "inclusion_id binary, block_date date"


def _daily_log_table(warehouse: Warehouse, name: str, schema_ddl: str) -> Table:
    return Table(
        warehouse, name, schema_ddl, partition_by=["block_date"], append_only=True
    )


def _deduplicate_inclusions(df: DataFrame, columns: Sequence[str]) -> Saved:
    """Deduplicate by inclusion ID, block date and `columns`, keeping the earliest `ingested_at`."""
    grouped = df.groupBy(inclusion_id(), block_date(), *columns)
    return Saved(
        grouped.agg(F.min("ingested_at").alias("ingested_at")),
        days=collect_dates("block_date"),
    )


def _filter_unseen(inclusions: Saved, seen: DataFrame) -> DataFrame:
    pruned = seen.where(date_filter("block_date", inclusions.measures["days"]))
    existing = semi_join(pruned, inclusions, ["inclusion_id"])
    return inclusions.rows.join(existing, "inclusion_id", "left_anti")


class ResendDeduplicator:
    """Deduplicates inclusions across batches, storing only their digests in `<name>_seen`."""

    def __init__(self, warehouse: Warehouse, name: str):
        schema_ddl = f"batch_no bigint, {IDENTITY_COLUMNS}"
        self._seen = _daily_log_table(warehouse, f"{name}_seen", schema_ddl)

    def admit(
        self, batch_df: DataFrame, batch: Batch, columns: Sequence[str]
    ) -> DataFrame:
        """Return `columns` of inclusions not seen in earlier batches. Retries get the same rows."""
        previously_seen = self._seen.read().where(F.col("batch_no") < batch.number)
        inclusions = _deduplicate_inclusions(batch_df, columns)
        unseen = (
            Saved(_filter_unseen(inclusions, previously_seen))
            if batch.number
            else inclusions
        )
        digests = unseen.rows.select("inclusion_id", "block_date").hint(
            "rebalance", "block_date"
        )
        self._seen.append(digests.withColumn("batch_no", F.lit(batch.number)))
        return unseen.rows.select(*columns)


class UniqueInclusions(TransactionStreamJob):
    """Appends transactions, deduplicated on every column except `ingested_at`."""

    def __init__(
        self, warehouse: Warehouse, topics: Topics, name: str = "unique_inclusions"
    ):
        super().__init__(warehouse, topics, name)
        schema_ddl = f"{to_ddl(TRANSACTION_TYPES)}, {IDENTITY_COLUMNS}"
        self.table = _daily_log_table(warehouse, name, schema_ddl)

    def handle(self, batch_df: DataFrame, batch: Batch) -> None:
        inclusions = _deduplicate_inclusions(
            batch_df, [name for name in batch_df.columns if name != "ingested_at"]
        )
        if inclusions.count:
            unseen = _filter_unseen(inclusions, self.table.read())
            self.table.append(unseen.hint("rebalance", "block_date"))


class StagedUpsert(HashTrackingJob):
    """Maintains the view `<name>` with the earliest row per hash, without rewriting any files.

    A row that sorts before all stored rows for its hash is appended to `<name>_winners`. Its hash
    is recorded in `<name>_replaced`, which hides the superseded rows. Any stored row that could
    take precedence over an incoming one is in the partition for the hash's `first_day`, so only
    those partitions are read.
    """

    def __init__(
        self, warehouse: Warehouse, topics: Topics, name: str = "staged_upsert"
    ):
        super().__init__(warehouse, topics, name)
        self._warehouse = warehouse
        schema_ddl = f"{to_ddl(TRANSACTION_TYPES)}, batch_no bigint, written_by string, block_date date"
        self._winners = _daily_log_table(warehouse, f"{name}_winners", schema_ddl)
        self._replaced = BatchLog(
            warehouse, f"{name}_replaced", "tx_hash string, batch_no bigint"
        )

    def relation(self) -> str:
        """Create or replace the view of the current rows and return its name."""
        self._winners.read()
        self._replaced.read()
        query = f"""
            SELECT {", ".join(TRANSACTION_COLUMNS)}
            FROM {self._winners.name} AS stored
            ANTI JOIN {self._replaced.name} AS later
                ON stored.tx_hash = later.tx_hash AND stored.batch_no < later.batch_no
        """
        self._warehouse.create_view(self.name, query)
        return self._warehouse.name(self.name)

    def day(self) -> Column:
        return block_date()

    def handle_sighted(
        self, batch_df: DataFrame, hash_stats: DataFrame, batch: Batch
    ) -> None:
        candidates = batch_df.withColumn("batch_no", F.lit(batch.number).cast("bigint"))
        if batch.number:
            duplicates = Saved(
                hash_stats.where("copies > 1"), days=collect_dates("first_day")
            )
            stored = self._winners.read().where(
                date_filter("block_date", duplicates.measures["days"])
            )
            existing = semi_join(
                stored.where(F.col("batch_no") < batch.number), duplicates, ["tx_hash"]
            )
            candidates = candidates.union(existing.select(*candidates.columns))
        elif batch.is_repeat or self._winners.is_new():
            self.relation()
        else:
            raise RuntimeError(
                f"{self._winners.name} and its checkpoint must be reset together"
            )
        earliest = first_per_key(candidates, ["tx_hash"], [*EARLIEST_FIRST, "batch_no"])
        upserts = earliest.where(F.col("batch_no") == batch.number).select(
            "*", block_date()
        )
        if batch.number:
            upserts = Saved(upserts).rows
        # Append new rows before marking old ones as replaced, so the view never misses a hash.
        unwritten = filter_unwritten_rows(self._winners, upserts, batch, "block_date")
        self._winners.append(unwritten.hint("rebalance", "block_date"))
        if batch.number and duplicates.count:
            replacements = semi_join(
                upserts.select("tx_hash", "batch_no"), duplicates, ["tx_hash"]
            )
            self._replaced.append_batch(replacements, batch)


def stream_drop_resends(
    spark: SparkSession, data: Data, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append each transaction inclusion once, dropping resends, and return the table."""
    job = UniqueInclusions(warehouse or Warehouse.scratch(spark), LandedTopics(data))
    return job.drain().table.read().select(*TRANSACTION_COLUMNS)


def stream_staged_upsert(
    spark: SparkSession, data: Data, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert directly from the topics into a dedicated staging table and return it."""
    job = StagedUpsert(warehouse or Warehouse.scratch(spark), LandedTopics(data))
    return spark.table(job.drain().relation())
