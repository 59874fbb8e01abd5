"""Tests for the raw load and the producer, including restarts and crash recovery."""

import json
import logging
from pathlib import Path
from threading import Event

import pytest
from pyspark.errors import StreamingQueryException

from chainloom.sources.sinks import Batch, ConnectorSink
from chainloom.sources.topics import (
    MESSAGE_COLUMNS,
    KafkaTopics,
    LandedTopics,
    TopicFolders,
    from_kafka_records,
)
from chainloom.sources.transaction_table import RAW_TABLE, TransactionTable
from chainloom.streaming.block_feeds import LandedFeed, NodeFeed
from chainloom.streaming.job import run_until
from chainloom.streaming.load import RawLoad
from chainloom.streaming.producer import Producer, blocks_to_staged
from tests.failures import crash_before_commit
from tests.rows import (
    DAY,
    block,
    entry,
    frame,
    write_inputs,
    message,
    record,
    response,
    table,
    values,
)


@pytest.fixture
def raw(warehouse) -> TransactionTable:
    return TransactionTable(warehouse, RAW_TABLE)


def send_messages(inbox: str, first_offset: int, *payloads) -> None:
    write_inputs(
        inbox,
        topic_messages=[message(*args) for args in enumerate(payloads, first_offset)],
    )


def test_load_resumes_without_data_loss_or_duplicates(inbox, warehouse, raw, caplog):
    def run_load() -> RawLoad:
        return RawLoad(warehouse, LandedTopics(inbox), raw, start="earliest").drain()

    caplog.set_level(logging.INFO, "chainloom")
    send_messages(inbox, 0, record("a"), record("a"), record("b"))
    run_load()
    assert "3 rows loaded" in caplog.text
    files = values(raw.read(), "_metadata.file_path")

    run_load()
    send_messages(inbox, 3, b"{", record("c", block_number=None))
    run_load()
    assert values(raw.read(), "_metadata.file_path") == files

    send_messages(inbox, 7, record("a"), record("d"), None)
    with crash_before_commit():
        run_load()
    load = run_load()
    assert values(raw.transactions(), "tx_hash") == list("aaabd")
    expected_rejects = [(3, "not_object"), (4, "bad_block_number"), (9, "no_value")]
    assert values(load.rejects.read(), "offset_no", "reason") == expected_rejects
    assert b"{" in values(load.rejects.read(), "value")
    assert values(load.progress(), "messages_read", "rows_loaded") == [(8, 5)]
    assert values(load.lost_offsets(), "first_missing", "last_missing") == [(5, 6)]


@pytest.mark.parametrize("backlog", [[], [record("old")]])
def test_latest_offset_skips_backlog_only_on_first_start(
    inbox, warehouse, raw, backlog
):
    for offset, payloads in enumerate([backlog, [record("new")]]):
        send_messages(inbox, offset, *payloads)
        RawLoad(warehouse, LandedTopics(inbox), raw).drain()
    assert values(raw.transactions(), "tx_hash") == ["new"]


def test_expired_messages_fail_load_only_with_fail_on_data_loss(inbox, warehouse, raw):
    def run_load(**options) -> None:
        RawLoad(
            warehouse, LandedTopics(inbox), raw, start="earliest", **options
        ).drain()

    send_messages(inbox, 0, record("written"))
    with crash_before_commit():
        run_load(fail_on_data_loss=True)
    send_messages(inbox, 1, record("unread"))
    for expired_file in Path(inbox, "topic_messages.parquet").iterdir():
        expired_file.unlink()
    send_messages(inbox, 2, record("survivor"))
    with pytest.raises(
        StreamingQueryException, match="were lost: .*'first_missing': 1"
    ):
        run_load(fail_on_data_loss=True)
    assert values(raw.transactions(), "tx_hash") == ["written"]
    run_load()
    assert values(raw.transactions(), "tx_hash") == ["survivor", "written"]


def test_load_appends_to_connector_sink(spark, inbox, warehouse, tmp_path):
    send_messages(inbox, 0, record("a"))
    sink = ConnectorSink("json", {"path": str(tmp_path / "out")})
    RawLoad(warehouse, LandedTopics(inbox), sink, start="earliest").drain()
    assert values(spark.read.json(sink.options["path"]), "tx_hash") == ["a"]


def test_graceful_shutdown_waits_for_running_batch(spark, inbox, warehouse, raw):
    stop_event = Event()

    class StopRequestingSink:
        def append_batch(self, df, batch):
            stop_event.set()
            raw.append_batch(df, batch)

    send_messages(inbox, 0, record("a"))
    run_until(
        stop_event,
        [
            RawLoad(
                warehouse, LandedTopics(inbox), StopRequestingSink(), start="earliest"
            )
        ],
    )
    assert values(raw.transactions(), "tx_hash") == ["a"]
    assert not spark.streams.active


def test_stream_failure_stops_all_streams_and_propagates_error(spark, inbox, warehouse):
    send_messages(inbox, 0, record("a"))
    load = RawLoad(
        warehouse, LandedTopics(inbox), ConnectorSink("nowhere"), start="earliest"
    )
    with pytest.raises(StreamingQueryException, match="nowhere"):
        run_until(
            Event(),
            [load, Producer(warehouse, LandedFeed(inbox), TopicFolders(warehouse))],
        )
    assert not spark.streams.active


def test_kafka_options_are_passed_to_connector(spark):
    kafka = KafkaTopics("broker:9092", options={"minPartitions": "64"})
    assert (
        kafka.read_options("latest", fail_on_data_loss=False).items()
        >= {
            "kafka.bootstrap.servers": "broker:9092",
            "subscribe": "eth_raw_transactions,base_raw_transactions",
            "startingOffsets": "latest",
            "failOnDataLoss": "false",
            "minPartitions": "64",
        }.items()
    )
    assert kafka.write_options()["kafka.acks"] == "all"
    schema = "key binary, value binary, topic string, partition int, offset long, "
    schema += "timestamp timestamp, timestampType int"
    landed_df = table(spark, "topic_messages", []).select(*MESSAGE_COLUMNS)
    assert (
        from_kafka_records(spark.createDataFrame([], schema)).dtypes == landed_df.dtypes
    )


def test_end_to_end_pipeline_resumes_after_crash(
    spark, inbox, warehouse, raw, caplog, as_if_large
):
    frames = [
        frame(n, {"number": hex(number)}) for n, number in enumerate([100, 100, 101])
    ]
    write_inputs(
        inbox, head_frames=frames, block_responses=[response(1, 100, block(entry("a")))]
    )
    with crash_before_commit():
        blocks_to_staged(spark, inbox, warehouse)
    assert "no block for 1 heads" in caplog.text
    write_inputs(inbox, head_frames=[frame(3, {"number": hex(102)})])
    write_inputs(
        inbox, block_responses=[response(2, 102, block(entry("b"), entry(None)))]
    )
    assert values(blocks_to_staged(spark, inbox, warehouse), "tx_hash") == ["a", "b"]
    assert values(raw.transactions(), "tx_hash") == ["a", "a", "b"]
    block_log_df = Producer(
        warehouse, LandedFeed(inbox), TopicFolders(warehouse)
    ).block_log.read()
    expected = [(0, False, 1), (1, False, 1), (2, True, 0), (3, False, 2)]
    assert values(block_log_df, "frame_id", "missed", "tx_sent") == expected


def test_response_arriving_after_head_is_published_once(inbox, warehouse):
    folders = TopicFolders(warehouse)
    producer = Producer(warehouse, LandedFeed(inbox), folders)
    write_inputs(
        inbox,
        head_frames=[frame(number, {"number": hex(number)}) for number in (100, 101)],
    )
    assert producer.drain().block_log.read().where("missed").count() == 2

    on_time = response(1, 100, block(entry("a")))
    too_late = response(2, 101, block(entry("b")), 11)
    write_inputs(inbox, block_responses=[on_time, too_late])
    with crash_before_commit():
        producer.drain()
    write_inputs(
        inbox, block_responses=[response(3, 100, block(entry("retry")), second=2)]
    )
    producer.drain()
    assert values(folders.table.read(), "key") == [b"a"]
    expected = [(100, False, 1), (100, True, 0), (101, True, 0)]
    assert (
        values(producer.block_log.read(), "frame_id", "missed", "tx_sent") == expected
    )


def test_topic_folders_partition_by_date_and_assign_unique_partition_offsets(
    spark, warehouse
):
    folders = TopicFolders(warehouse)
    df = spark.range(0, 6, 1, 2).selectExpr(
        "'t' AS topic", "X'00' AS key", "X'01' AS value"
    )
    for batch_id in range(2):
        folders.append_batch(df, Batch("producer", batch_id))
    stored_df = folders.table.read()
    assert values(stored_df, "offset_no") == [0] * 4 + [1] * 4 + [2] * 4
    assert (
        stored_df.select("partition_no", "offset_no").dropna().distinct().count() == 12
    )
    assert all("/topic=t/written_on=" in path for path in stored_df.inputFiles())


def test_multi_file_batch_writes_one_file_per_partition(inbox, warehouse, raw):
    for i in range(8):
        send_messages(inbox, 2 * i, record(f"a{i}"), record(f"b{i}", DAY))
    RawLoad(warehouse, LandedTopics(inbox), raw, start="earliest").drain()
    assert raw.read().count() == 16 and len(raw.read().inputFiles()) == 2


def test_infinite_amount_is_loaded_as_null(inbox, warehouse, raw):
    payload = json.dumps(record("a", value_eth=7.5, tx_fee_eth=8.5))
    send_messages(
        inbox, 0, payload.replace("7.5", "1e999").replace("8.5", "-1e999").encode()
    )
    RawLoad(warehouse, LandedTopics(inbox), raw, start="earliest").drain()
    assert values(raw.read(), "value_eth", "gas_price_gwei", "tx_fee_eth") == [
        (None, 20.0, None)
    ]


def test_producer_polls_node_and_catches_up_after_restart(warehouse, tmp_path):
    tip_file = tmp_path / "tip"
    bodies = {
        n: json.dumps({"result": block(entry(str(n), n))})
        for n in (99, 100, 101, 103, 104)
    }

    # Simulate a node that times out on block 102.
    def fake_fetch_block(_: str, block_number: int | None) -> tuple:
        if block_number is None:
            return 200, json.dumps({"result": {"number": tip_file.read_text()}})
        return (200, bodies[block_number]) if block_number in bodies else (None, None)

    folders = TopicFolders(warehouse)
    producer = Producer(
        warehouse,
        NodeFeed(fake_fetch_block, confirmations=2),
        folders,
        {"optimism": "op"},
    )
    tip_file.write_text("unknown")
    with pytest.raises(StreamingQueryException, match="does not tell its newest block"):
        producer.drain()
    for height in (102, 102, 105):
        tip_file.write_text(hex(height))
        producer.drain()
    published = values(folders.table.read(), "topic", "key")
    assert published == [("op", b"100"), ("op", b"101"), ("op", b"103")]
    assert values(producer.block_log.read().where("missed"), "block_number") == [102]
