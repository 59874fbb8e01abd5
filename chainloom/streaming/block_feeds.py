"""Producer sources for chain heads and their blocks: landed files or live nodes."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.functions.amounts import total
from chainloom.ingest.blocks import BLOCK_KEY, parse_valid_blocks
from chainloom.ingest.heads import match_heads
from chainloom.operators.scratch import Saved
from chainloom.sources.inputs import Data
from chainloom.sources.node import DEFAULT_CONNECTIONS, Node, fetch_blocks
from chainloom.sources.node_heads import stream_heads
from chainloom.sources.sinks import Batch
from chainloom.streaming.feed_events import (
    EventLog,
    split_heads_and_blocks,
    read_responses_between,
    stream_events,
)


class MatchedResponses(NamedTuple):
    """The heads to process in a batch, and their block responses.

    `matches` has one row per head, with `missed`, `tx_count` and the ID of its row in `responses`.
    """

    matches: Saved
    responses: DataFrame


def _save_matches(matches: DataFrame) -> Saved:
    fetched_micros = F.unix_micros("fetched_at")
    time_range = dict(first=F.min(fetched_micros), last=F.max(fetched_micros))
    return Saved(
        matches,
        missed=F.count_if("missed"),
        transactions=total("tx_count"),
        **time_range
    )


@dataclass(frozen=True)
class LandedFeed:
    """Reads the `head_frames` and `block_responses` files landed by a listener.

    Both inputs are streamed, so a response fetched in time is matched even if its file lands late.
    """

    data: Data

    def events(
        self, spark: SparkSession, chains: Sequence[str], checkpoint: str
    ) -> DataFrame:
        return stream_events(spark, self.data).where(F.col("chain").isin(*chains))

    def answer(
        self, events: DataFrame, batch: Batch, event_log: EventLog
    ) -> MatchedResponses | None:
        """Match the batch's heads to responses, including pending heads it newly resolves."""
        related_events = event_log.note(events, batch)
        if not related_events.count:
            return None
        matches = match_heads(*split_heads_and_blocks(related_events.rows), "tx_count")
        if related_events.measures["earlier"]:
            prior_events = split_heads_and_blocks(
                related_events.rows.where(F.col("batch_no") < batch.number)
            )
            prior_matches = match_heads(*prior_events).select("frame_id", "missed")
            matches = matches.join(prior_matches, prior_matches.columns, "left_anti")
        new_matches = _save_matches(
            matches.withColumn("failure", F.lit(None).cast("string"))
        )
        time_range = (new_matches.measures[bound] or 0 for bound in ("first", "last"))
        return MatchedResponses(
            new_matches,
            read_responses_between(events.sparkSession, self.data, *time_range),
        )


@dataclass(frozen=True)
class NodeFeed:
    """Streams heads from `node`, `confirmations` blocks behind its tip. Executors fetch the blocks.

    `headers` is an optional, cheaper client for the same node that omits transactions. A retried
    batch refetches its blocks, so its messages are resent with a later `ingested_at`.
    """

    node: Node
    confirmations: int = 0
    connections: int = DEFAULT_CONNECTIONS
    headers: Node | None = None

    def events(
        self, spark: SparkSession, chains: Sequence[str], checkpoint: str
    ) -> DataFrame:
        node = self.headers or self.node
        heads = stream_heads(spark, node, chains, checkpoint, self.confirmations)
        return heads.withColumn("frame_id", F.lit(None).cast("bigint"))

    def answer(
        self, events: DataFrame, batch: Batch, event_log: EventLog
    ) -> MatchedResponses | None:
        heads = Saved(events)
        if not heads.count:
            return None
        parallelism = events.sparkSession.sparkContext.defaultParallelism
        fetched = fetch_blocks(
            heads.rows, self.node, min(parallelism, heads.count), self.connections
        )
        responses = Saved(
            fetched.withColumn("response_id", F.monotonically_increasing_id())
        ).rows
        tx_counts = parse_valid_blocks(responses).select(
            *BLOCK_KEY, "response_id", "tx_count"
        )
        requests = heads.rows.join(
            responses.select(*BLOCK_KEY, "fetched_at", "failure"), BLOCK_KEY
        )
        matches = requests.join(tx_counts, BLOCK_KEY, "left")
        is_missed = F.col("response_id").isNull()
        return MatchedResponses(
            _save_matches(matches.withColumn("missed", is_missed)), responses
        )


BlockFeed = LandedFeed | NodeFeed
