"""Sessionise each sender's transactions using a 30-minute inactivity gap.

Spark's `session_window` needs a watermark to emit anything, and sends all of a sender's rows to
one task. This job instead uses time buckets as wide as the session gap. Rows in a bucket always
share a session, so a sender is pre-aggregated to at most 48 spans a day before they are merged.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainloom.functions import utc
from chainloom.functions.transactions import block_date, is_address, has_block_timestamp
from chainloom.operators.scratch import Saved
from chainloom.operators.skew import HotKeys, find_hot_keys, semi_join, salted_join
from chainloom.sources.inputs import Data
from chainloom.sources.sinks import Batch
from chainloom.sources.topics import LandedTopics, Topics
from chainloom.sources.warehouse import Table, Warehouse, collect_dates, date_filter
from chainloom.streaming.job import TransactionStreamJob
from chainloom.streaming.live_table import LiveTable

SESSION_GAP_SECONDS = 30 * utc.MINUTE
SENDER_KEY = ["from_address", "chain"]
EVENT_COLUMNS = "from_address string, chain string, block_timestamp timestamp, tx_hash string, block_date date"


def _time_bucket(time_column: str) -> Column:
    return utc.period(time_column, SESSION_GAP_SECONDS)


def sessionise_spans(spans: DataFrame) -> DataFrame:
    """Assign session start and end times to each span from `first` to `last`.

    Only sessions that contain a span marked `is_new` are returned.
    """
    sender_window = Window.partitionBy(*SENDER_KEY).orderBy("first", "is_new")
    previous_end = F.max("last").over(
        sender_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    within_gap = (
        F.unix_seconds("first") - F.unix_seconds(previous_end) <= SESSION_GAP_SECONDS
    )
    with_starts = spans.withColumn(
        "opens", F.when(within_gap, None).otherwise(F.col("first"))
    )
    session_window = Window.partitionBy(*SENDER_KEY, "session_start")
    return (
        with_starts.withColumn("session_start", F.max("opens").over(sender_window))
        .withColumn("session_end", F.max("last").over(session_window))
        .withColumn("is_touched", F.max("is_new").over(session_window))
        .where("is_touched")
        .select(*SENDER_KEY, "first", "is_new", "opens", "session_start", "session_end")
    )


class SenderSessions(TransactionStreamJob):
    """Incrementally maintains a sessions table. A late row may extend a session or merge two.

    A transaction hash can occur at several timestamps, so counts are not additive. Sessions
    affected by a batch are recounted from their date partitions of the table `<name>_events`.
    """

    def __init__(
        self, warehouse: Warehouse, topics: Topics, name: str = "sender_sessions"
    ):
        super().__init__(warehouse, topics, name)
        keys = dict(chain="string", from_address="string", session_start="timestamp")
        values = dict(session_end="timestamp", tx_count="bigint")
        self.table = LiveTable(warehouse, name, keys, values)
        self._events = Table(
            warehouse, f"{name}_events", EVENT_COLUMNS, ["block_date"], append_only=True
        )

    def handle(self, batch_df: DataFrame, batch: Batch) -> None:
        valid_rows = batch_df.where(is_address("from_address") & has_block_timestamp())
        micros = F.unix_micros("block_timestamp")
        events = Saved(
            valid_rows.select(
                *SENDER_KEY, "block_timestamp", "tx_hash", block_date()
            ).distinct(),
            first=F.min(micros),
            last=F.max(micros),
        )
        if not events.count:
            return
        self._events.append(events.rows.hint("rebalance", "block_date"))
        new_spans = (
            events.rows.groupBy(*SENDER_KEY, _time_bucket("block_timestamp"))
            .agg(
                F.min("block_timestamp").alias("first"),
                F.max("block_timestamp").alias("last"),
            )
            .select(*SENDER_KEY, "first", "last", F.lit(True).alias("is_new"))
        )
        spans = Saved(
            sessionise_spans(new_spans.union(self._stored_near(events, batch)))
        ).rows

        sessions = spans.where(F.col("opens").isNotNull())
        superseded = spans.where(
            ~F.col("is_new") & (F.col("first") != F.col("session_start"))
        )
        hot_keys = find_hot_keys(events, *SENDER_KEY, _time_bucket("block_timestamp"))
        updates = self._count(sessions, hot_keys).withColumn("deleted", F.lit(False))
        tombstones = superseded.select(
            *SENDER_KEY,
            F.col("first").alias("session_start"),
            F.lit(True).alias("deleted"),
        )
        self.table.upsert(
            updates.unionByName(tombstones, allowMissingColumns=True), batch
        )

    def _stored_near(self, events: Saved, batch: Batch) -> DataFrame:
        """Return the senders' stored sessions within one gap of the event time range, as spans."""
        gap_micros = SESSION_GAP_SECONDS * utc.MICROS_PER_SECOND
        within_upper_bound = F.col("session_start") <= utc.from_epoch_micros(
            events.measures["last"] + gap_micros
        )
        within_lower_bound = F.col("session_end") >= utc.from_epoch_micros(
            events.measures["first"] - gap_micros
        )
        # A session's end only increases, so if a stale version passes this filter, so do later ones.
        is_candidate = within_upper_bound & (within_lower_bound | F.col("deleted"))
        versions = semi_join(
            self.table.versions_before(batch).where(is_candidate), events, SENDER_KEY
        )
        stored = self.table.newest(versions)
        return stored.select(*SENDER_KEY, "session_start", "session_end", F.lit(False))

    def _count(self, sessions: DataFrame, hot_keys: HotKeys) -> DataFrame:
        """Count distinct transaction hashes per session.

        Including the time bucket in the join key spreads a high-volume sender across tasks.
        """
        bucket_range = F.sequence(
            _time_bucket("session_start"), _time_bucket("session_end")
        )
        session_buckets = sessions.withColumn("slot", F.explode(bucket_range))
        day = utc.date(F.timestamp_seconds(F.col("slot") * SESSION_GAP_SECONDS))
        days = session_buckets.agg(collect_dates(day)).first()[0]
        events = self._events.read().where(date_filter("block_date", days))
        bucketed_events = events.withColumn("slot", _time_bucket("block_timestamp"))
        return (
            salted_join(
                bucketed_events, session_buckets, [*SENDER_KEY, "slot"], hot_keys
            )
            .groupBy(*SENDER_KEY, "session_start", "session_end")
            .agg(F.count_distinct("tx_hash").alias("tx_count"))
        )


def stream_sender_sessions(
    spark: SparkSession, data: Data, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return open and closed sessions per sender and chain, with distinct transaction counts."""
    job = SenderSessions(warehouse or Warehouse.scratch(spark), LandedTopics(data))
    return job.drain().table.read()
