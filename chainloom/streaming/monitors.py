"""Streaming monitors for the node feeds: head ordering and block fetch health."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainloom.functions import utc
from chainloom.ingest.heads import decode_heads, match_heads
from chainloom.operators.ordered import with_running_extreme
from chainloom.operators.scratch import Saved
from chainloom.operators.skew import semi_join, prefilter_if_broadcastable
from chainloom.schemas import to_ddl
from chainloom.sources.inputs import Data, stream_input
from chainloom.sources.node import FETCH_TIMEOUT_SECONDS
from chainloom.sources.sinks import Batch
from chainloom.sources.warehouse import Table, Warehouse, collect_dates, date_filter
from chainloom.streaming.feed_events import (
    EVENT_TYPES,
    split_heads_and_blocks,
    stream_events,
)
from chainloom.streaming.job import StreamJob
from chainloom.streaming.live_table import LiveTable

HEAD_ORDER = ["received_at", "frame_id"]
HEAD_FIELDS = [*HEAD_ORDER, "block_number", "block_hash"]


def classify_movements(heads: DataFrame) -> DataFrame:
    """Add `previous` (the chain's preceding head), `previous_number` and `movement` columns."""
    with_previous = with_running_extreme(
        heads, ["chain"], HEAD_ORDER, F.struct(*HEAD_FIELDS), "previous"
    )
    height_delta = F.col("block_number") - F.col("previous.block_number")
    same_hash = F.col("block_hash").eqNullSafe(F.col("previous.block_hash"))
    movement = (
        F.when(height_delta.isNull(), "first")
        .when(height_delta == 1, "next")
        .when(height_delta > 1, "jump")
        .when((height_delta == 0) & same_hash, "repeat")
        .otherwise("rewind")
    )
    new_columns = {
        "previous_number": F.col("previous.block_number"),
        "movement": movement,
    }
    return with_previous.withColumns(new_columns)


class HeadMonitor(StreamJob):
    """Classifies each chain's heads as `first`, `next`, `jump`, `repeat` or `rewind`.

    A late-arriving head also reclassifies the head after it. Heads are partitioned by received
    date, and the index table `<name>_days` locates the partitions holding a batch's adjacent heads.
    """

    def __init__(self, warehouse: Warehouse, data: Data, name: str = "head_monitor"):
        super().__init__(warehouse, name)
        self.data = data
        values = dict(
            chain="string",
            block_number="bigint",
            previous_number="bigint",
            movement="string",
            received_at="timestamp",
            block_hash="string",
            day="date",
        )
        self.table = LiveTable(
            warehouse, name, dict(frame_id="bigint"), values, partitioned=True
        )
        self._days = Table(warehouse, f"{name}_days", "chain string, day date")

    def source(self) -> DataFrame:
        frames = stream_input(self.spark, self.data, "head_frames")
        return decode_heads(frames).select("chain", *HEAD_FIELDS)

    def handle(self, batch_df: DataFrame, batch: Batch) -> None:
        received_micros = F.unix_micros("received_at")
        incoming = Saved(
            batch_df, first=F.min(received_micros), last=F.max(received_micros)
        )
        if not incoming.count:
            return
        start, end = (
            utc.from_epoch_micros(incoming.measures[bound])
            for bound in ("first", "last")
        )
        heads = incoming.rows
        day = utc.date("received_at")
        days = self._days_around(heads.select("chain", day.alias("day")))
        if batch.number:
            stored = self.table.versions_before(batch).where(date_filter("day", days))
            heads = heads.unionByName(
                _heads_with_neighbours(stored.select(*heads.columns), start, end)
            )
        classified = classify_movements(heads)
        dependency_id = F.explode(F.array("frame_id", "previous.frame_id")).alias(
            "cause"
        )
        incoming_ids = incoming.rows.select(F.col("frame_id").alias("cause"))
        changed = classified.select("*", dependency_id).join(
            incoming_ids, "cause", "left_semi"
        )
        self.table.upsert(
            changed.drop("cause").distinct().withColumn("day", day), batch
        )

    def _days_around(self, incoming_days: DataFrame) -> list[str]:
        """Index new (`chain`, `day`) pairs and return the dates to scan.

        These are the incoming dates plus each chain's nearest indexed dates on either side.
        """
        indexed_days = self._days.read().withColumn("arrives", F.lit(False))
        all_days = (
            indexed_days.union(incoming_days.withColumn("arrives", F.lit(True)))
            .groupBy("chain", "day")
            .agg(
                F.bool_or("arrives").alias("arrives"),
                F.bool_and("arrives").alias("is_new"),
            )
        )
        adjacent_window = Window.partitionBy("chain").orderBy("day").rowsBetween(-1, 1)
        days_to_scan = all_days.withColumn(
            "is_near", F.bool_or("arrives").over(adjacent_window)
        ).where("is_near")
        days = Saved(days_to_scan, days=collect_dates("day"), new=F.count_if("is_new"))
        if days.measures["new"]:
            self._days.append(days.rows.where("is_new"))
        return days.measures["days"]


def _heads_with_neighbours(stored: DataFrame, start: Column, end: Column) -> DataFrame:
    """Return the stored heads in a time range, plus each chain's nearest head on either side."""
    time = F.col("received_at")
    head = F.struct(*HEAD_FIELDS)
    nearest = F.array(
        F.max(F.when(time < start, head)), F.min(F.when(time > end, head))
    )
    neighbours = stored.groupBy("chain").agg(F.array_compact(nearest).alias("nearest"))
    in_range = stored.where(time.between(start, end)).distinct()
    return in_range.unionByName(neighbours.select("chain", F.inline("nearest")))


def hourly_fetch_health(events: DataFrame) -> DataFrame:
    """Aggregate heads and valid responses into head counts, misses and latency per chain-hour."""
    wait_ms = (F.unix_micros("fetched_at") - F.unix_micros("received_at")) / 1000
    return (
        match_heads(*split_heads_and_blocks(events))
        .groupBy("chain", utc.period_start("received_at", utc.HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("head_count"),
            F.count_if("missed").alias("missed_count"),
            F.avg(wait_ms).alias("avg_wait_ms"),
            F.max(wait_ms).alias("max_wait_ms"),
        )
    )


class FetchHealth(StreamJob):
    """Joins the head stream to the response stream, regardless of which one is ahead.

    A stream-stream join would delay the latest misses and drop events that fall behind its
    watermark. Instead, both streams are appended to the narrow table `<name>_events`, and the
    hours affected by each batch are recomputed from it.
    """

    def __init__(self, warehouse: Warehouse, data: Data, name: str = "fetch_health"):
        super().__init__(warehouse, name)
        self.data = data
        keys = dict(chain="string", hour_start="timestamp")
        values = dict(
            head_count="bigint",
            missed_count="bigint",
            avg_wait_ms="double",
            max_wait_ms="double",
        )
        self.table = LiveTable(warehouse, name, keys, values)
        schema = to_ddl(EVENT_TYPES | {"day": "date"})
        self._events = Table(
            warehouse, f"{name}_events", schema, ["day"], append_only=True
        )

    def source(self) -> DataFrame:
        return stream_events(self.spark, self.data).withColumn("day", utc.date("time"))

    def handle(self, batch_df: DataFrame, batch: Batch) -> None:
        incoming = Saved(batch_df)
        if not incoming.count:
            return
        self._events.append(incoming.rows.hint("rebalance", "day"))

        # A response can match a head from the previous hour, or even the previous day.
        timeout = F.make_dt_interval(secs=F.lit(FETCH_TIMEOUT_SECONDS))
        lookback_bounds = (F.col("time"), F.col("time") - timeout)
        hour = F.explode(
            F.array(*(utc.period_start(time, utc.HOUR) for time in lookback_bounds))
        )
        hour_end = F.col("hour_start") + F.make_dt_interval(hours=F.lit(1))
        affected_hours = Saved(
            incoming.rows.select("chain", hour.alias("hour_start")).distinct(),
            days=collect_dates(utc.date("hour_start")),
            next_days=collect_dates(utc.date(hour_end)),
        )
        days = {*affected_hours.measures["days"], *affected_hours.measures["next_days"]}
        stored = (
            self._events.read()
            .where(date_filter("day", days))
            .withColumn("hour_start", hour)
        )
        # Deduplicate: an event can affect two hours, and a replayed batch appends its events twice.
        events = (
            prefilter_if_broadcastable(stored, affected_hours, self.table.keys)
            .drop("hour_start")
            .distinct()
        )
        self.table.upsert(
            semi_join(hourly_fetch_health(events), affected_hours, self.table.keys),
            batch,
        )


def stream_head_monitor(
    spark: SparkSession, data: Data, warehouse: Warehouse | None = None
) -> DataFrame:
    """Monitor each chain's head feed for skipped block numbers, duplicates and reorgs."""
    job = HeadMonitor(warehouse or Warehouse.scratch(spark), data)
    return job.drain().table.read().drop("received_at", "block_hash", "day")


def stream_fetch_health(
    spark: SparkSession, data: Data, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return announced and missed block counts and fetch latency per chain and hour."""
    return FetchHealth(warehouse or Warehouse.scratch(spark), data).drain().table.read()
