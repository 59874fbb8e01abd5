"""Live tables match their definitions regardless of batching, arrival order and crashes."""

from pathlib import Path

import pytest
from chainloom.jobs import LIVE_TABLES
from chainloom.sources.sinks import Batch
from chainloom.streaming import (
    alerts,
    deduplicate,
    load,
    metrics,
    monitors,
    reorgs,
    sessions,
)
from chainloom.streaming.live_table import LiveTable
from tests.failures import crash_before_commit
from tests.rows import (
    DAY,
    address,
    block,
    entry,
    frame,
    write_inputs,
    message,
    record,
    response,
    values,
)

JOBS = [
    alerts.stream_flagged_alerts,
    deduplicate.stream_drop_resends,
    deduplicate.stream_staged_upsert,
    load.stream_past_lost_offsets,
    metrics.stream_address_totals,
    metrics.stream_load_throughput,
    metrics.stream_minute_volume,
    metrics.stream_sliding_gas_price,
    monitors.stream_fetch_health,
    monitors.stream_head_monitor,
    sessions.stream_sender_sessions,
]
STREAMED_INPUTS = ("topic_messages", "head_frames", "block_responses")
NUM_BATCHES = 3

# Columns whose values depend on which duplicate arrives first.
NONDETERMINISTIC_COLUMNS = {
    alerts.stream_flagged_alerts: ["block_number", "value_eth"],
    deduplicate.stream_drop_resends: ["ingested_at"],
}


def test_late_event_merges_two_sessions(spark, inbox, warehouse):
    def ingest_and_get_session_sizes(*seconds: int) -> list[int]:
        write_inputs(
            inbox, topic_messages=[message(n, record(str(n), n)) for n in seconds]
        )
        return values(
            sessions.stream_sender_sessions(spark, inbox, warehouse), "tx_count"
        )

    assert ingest_and_get_session_sizes(0, 3600, 5401) == [1, 1, 1]
    assert ingest_and_get_session_sizes(1800) == [1, 3]
    assert ingest_and_get_session_sizes(-1800) == [1, 4]
    assert ingest_and_get_session_sizes(7201) == [2, 4]


def test_reorg_replaces_blocks_regardless_of_stream_order(spark, inbox, warehouse):
    def make_head(frame_id: int, block_hash: str) -> dict:
        return frame(
            frame_id,
            dict(number=hex(int(block_hash[1])), hash=block_hash),
            second=frame_id,
        )

    def make_body(response_id: int, block_hash: str, *tx_hashes: str | None) -> dict:
        payload = block(*map(entry, tx_hashes), hash=block_hash)
        return response(response_id, int(block_hash[1]), payload, second=response_id)

    def ingest(heads: list[dict], bodies: list[dict]) -> list[tuple]:
        write_inputs(inbox, head_frames=heads, block_responses=bodies)
        return values(
            reorgs.stream_follow_reorgs(spark, inbox, warehouse),
            "block_hash",
            "tx_hash",
        )

    initial_bodies = [make_body(n, f"a{n}", f"old {n}") for n in (1, 2, 3, 4)]
    assert (
        len(ingest([make_head(n, f"a{n}") for n in (1, 2, 3, 4)], initial_bodies)) == 4
    )
    with crash_before_commit():
        ingest(
            [make_head(5, "b2"), make_head(6, "b3")],
            [make_body(6, "b3"), make_body(7, "b4", None)],
        )
    assert ingest([make_head(7, "b4"), make_head(8, "b4")], []) == [
        ("a1", "old 1"),
        ("b4", None),
    ]
    assert values(reorgs.ReorgFollower(warehouse, inbox).missed(), "block_hash") == [
        "b2"
    ]
    canonical_rows = ingest([make_head(99, "a4")], [make_body(5, "b2", "new", "new")])
    assert canonical_rows == [
        ("a1", "old 1"),
        ("a4", "old 4"),
        ("b2", "new"),
        ("b2", "new"),
    ]


@pytest.mark.parametrize("stored_number", [0, 5])
def test_upsert_fails_when_table_is_ahead_of_checkpoint(
    spark, warehouse, stored_number
):
    live_table = LiveTable(warehouse, "ids", {"id": "bigint"}, {})
    live_table.upsert(spark.range(1), Batch("ids", stored_number))
    with pytest.raises(RuntimeError, match="reset together"):
        live_table.upsert(spark.range(1), Batch("ids", 0))
