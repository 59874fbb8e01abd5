"""Base classes for streaming jobs: checkpointing, triggers and micro-batch handling."""

import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from concurrent.futures import Future
from dataclasses import replace
from datetime import timedelta
from threading import Event
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chainloom.ingest.messages import accepted_rows
from chainloom.operators.scratch import Saved, scratch_scope
from chainloom.sources import files
from chainloom.sources.sinks import Batch
from chainloom.sources.topics import Topics
from chainloom.sources.warehouse import Warehouse

DEFAULT_INTERVAL = "30 seconds"


class StreamJob(ABC):
    """A streaming job checkpointed in a warehouse under `name`.

    Spark retries the unfinished batch after a failure, so `handle` must be safe to rerun.
    """

    output_mode = "append"

    def __init__(self, warehouse: Warehouse, name: str):
        self.spark = warehouse.spark
        self.name = name
        self.checkpoint = warehouse.checkpoint(name)

    @abstractmethod
    def source(self) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to `handle`."""

    @abstractmethod
    def handle(self, batch_df: DataFrame, batch: Batch) -> None:
        """Write one micro-batch."""

    def start(self, interval: str | None = DEFAULT_INTERVAL) -> StreamingQuery:
        """Trigger a batch every `interval`, or if it is None, process available data and stop."""
        # Spark logs a batch's offsets before it runs the batch.
        offset_files = files.glob(self.spark, f"{self.checkpoint}/offsets/*")
        query_id: Future[str] = Future()

        def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch = Batch(self.name, batch_id, query_id=query_id.result())
            for path in (
                path for path in offset_files if path.endswith(f"/{batch_id}")
            ):
                # Subtract a day to allow for clock skew.
                day_before = files.modified_at(self.spark, path).date() - timedelta(
                    days=1
                )
                batch = replace(batch, is_repeat=True, not_before=day_before)
            with scratch_scope():
                self.handle(batch_df, batch)

        query = self._launch(handle_batch, interval)
        query_id.set_result(str(query.id))
        return query

    def drain(self) -> Self:
        """Process all available data, blocking until the query terminates."""
        self.start(interval=None).awaitTermination()
        return self

    def _launch(
        self, handle_batch: Callable[[DataFrame, int], None], interval: str | None
    ) -> StreamingQuery:
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.source()
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(handle_batch)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )


class TransactionStreamJob(StreamJob):
    """Consumes accepted transactions from the topics, starting at the earliest retained offset."""

    def __init__(self, warehouse: Warehouse, topics: Topics, name: str):
        super().__init__(warehouse, name)
        self.topics = topics

    def messages(self) -> DataFrame:
        return self.topics.stream(self.spark, start="earliest", fail_on_data_loss=False)

    def source(self) -> DataFrame:
        return accepted_rows(self.messages())


class HashTrackingJob(TransactionStreamJob):
    """A stateful job that tracks which partitions of its table may already hold a batch's hashes.

    For each hash, Spark's state store keeps a running count (`copies`) and the earliest date
    (`first_day`). A batch accesses only its own state keys, then reads only those date partitions.
    """

    output_mode = "update"

    @abstractmethod
    def day(self) -> Column:
        """Return the expression for a transaction's partition date in the job's table."""

    @abstractmethod
    def handle_sighted(
        self, batch_df: DataFrame, hash_stats: DataFrame, batch: Batch
    ) -> None:
        """Write one micro-batch. `hash_stats` has one row for each `tx_hash` in `batch_df`."""

    def source(self) -> DataFrame:
        transactions = super().source()
        aggregates = F.count("*").alias("copies"), F.min("day").alias("first_day")
        hash_stats = (
            transactions.withColumn("day", self.day())
            .groupBy("tx_hash")
            .agg(*aggregates)
        )
        return transactions.select(F.struct("*").alias("row")).unionByName(
            hash_stats.select(F.struct("*").alias("sighting")), allowMissingColumns=True
        )

    def handle(self, batch_df: DataFrame, batch: Batch) -> None:
        if (saved := Saved(batch_df)).count:
            split_dfs = (
                saved.rows.where(f"{c} IS NOT NULL").select(f"{c}.*")
                for c in batch_df.columns
            )
            self.handle_sighted(*split_dfs, batch)


def stop_between_batches(query: StreamingQuery, timeout_seconds: float = 120) -> None:
    """Wait up to `timeout_seconds` for the current batch to finish, then stop the query.

    An interrupted batch is retried on the next start.
    """
    deadline = time.monotonic() + timeout_seconds
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and time.monotonic() < deadline
    ):
        time.sleep(0.1)
    query.stop()


def run_until(
    stop_event: Event, jobs: Sequence[StreamJob], interval: str = DEFAULT_INTERVAL
) -> None:
    """Run jobs concurrently until `stop_event` is set. If one fails, stop all and re-raise."""
    queries: list[StreamingQuery] = []
    try:
        for job in jobs:
            queries.append(job.start(interval))
        while not stop_event.is_set() and all(query.isActive for query in queries):
            time.sleep(0.2)
    finally:
        for query in queries:
            stop_between_batches(query)
    for query in queries:
        query.awaitTermination()
