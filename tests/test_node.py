"""Tests for block fetching. Nodes and their responses are mocked, so no network is needed."""

import io
import json
import socket
import ssl
import urllib.error
import urllib.request
from urllib.response import addinfourl

import pytest

from chainloom.plans.backfill import (
    backfill,
    fetch_gaps,
    fetch_missing_blocks,
    fetchable_gaps,
    explode_gaps,
    responses_table,
)
from chainloom.plans.raw_table import open_raw_table
from chainloom.sources import node
from chainloom.sources.inputs import Dataset
from chainloom.sources.node_heads import stream_heads
from tests.rows import answer, block, entry, write_inputs, transaction, values

URL = "https://node.invalid/"


@pytest.mark.parametrize(
    "outcome, expected",
    [
        (addinfourl(io.BytesIO(b"{}"), {}, URL, 200), (200, "{}")),
        (
            urllib.error.HTTPError(URL, 429, "", {}, io.BytesIO(b"slow down")),
            (429, "slow down"),
        ),
        (TimeoutError(), (None, "timeout")),
        (urllib.error.URLError(socket.gaierror()), (None, "dns")),
        (urllib.error.URLError(ssl.SSLError()), (None, "tls")),
        (ConnectionResetError(), (None, "connection")),
    ],
)
def test_block_is_requested_once_with_timeout(monkeypatch, outcome, expected):
    calls = []

    def mock_urlopen(request, timeout):
        payload = json.loads(request.data)
        calls.append((request.full_url, payload["method"], payload["params"], timeout))
        if isinstance(outcome, Exception):
            raise outcome
        return outcome

    monkeypatch.setattr(urllib.request, "urlopen", mock_urlopen)
    assert node.http_node({"base": URL})("base", 255) == expected
    assert calls == [(URL, "eth_getBlockByNumber", ["0xff", True], 10)]


def test_fetches_all_blocks_with_long_gaps_and_large_bodies(spark, monkeypatch):
    monkeypatch.setattr(node, "HANDOVER_CHARS", 1000)
    gaps = spark.createDataFrame(
        [("base", 5, 20_005)], ["chain", "first_missing", "last_missing"]
    )
    fetched = node.fetch_blocks(
        explode_gaps(gaps, 2), lambda _, number: (200, str(number)), 2
    )
    assert values(fetched, "block_number", "body") == [
        (n, str(n)) for n in range(5, 20_006)
    ]


class FakeNode:
    """A fake node that encodes each chain as a string with one branch ID letter per block."""

    def __init__(self, spark, folder):
        self._spark, self._folder = spark, folder

    def _announce(self, state: dict[str, str | None]) -> None:
        temp_file = self._folder / "draft"
        temp_file.write_text(json.dumps(state))
        temp_file.replace(self._folder / "chains")

    def follow(self, *states: dict[str, str | None]) -> list[tuple[str, int]]:
        """Run the stream through each chain state, stop it, and return the heads from this run."""
        state_file = self._folder / "chains"
        checkpoint = str(self._folder / "progress")
        heads = []

        def request_block(chain: str, number: int | None) -> tuple:
            if (branches := json.loads(state_file.read_text())[chain]) is None:
                return None, "connection"
            number = len(branches) - 1 if number is None else number
            head = number < len(branches) and dict(
                number=hex(number), hash=branches[: number + 1]
            )
            return 200, json.dumps({"result": head or None})

        self._announce(states[0])
        writer = stream_heads(
            self._spark, request_block, list(states[0]), checkpoint
        ).writeStream
        writer = writer.foreachBatch(
            lambda df, _: heads.extend(map(tuple, df.collect()))
        )
        query = writer.option("checkpointLocation", checkpoint).start()
        try:
            for state in states:
                self._announce(state)
                # The first call may return after a poll that started before the state update.
                query.processAllAvailable()
                query.processAllAvailable()
        finally:
            query.stop()
        return sorted(heads)


def test_heads_are_not_skipped_or_duplicated_when_node_fails_or_lags(spark, tmp_path):
    def make_state(a: int | None, b: int) -> dict:
        return dict(a=a and "x" * (a + 1), b="x" * (b + 1))

    follow = FakeNode(spark, tmp_path).follow
    heads = follow(
        make_state(10, 50), make_state(None, 51), make_state(8, 51), make_state(12, 51)
    )
    assert heads == [("a", 10), ("a", 11), ("a", 12), ("b", 50), ("b", 51)]
    assert follow(make_state(11, 51), make_state(14, 51)) == [("a", 13), ("a", 14)]


def test_all_reorged_blocks_are_reemitted_even_after_restart(spark, tmp_path):
    def follow(*states: str) -> list[int]:
        heads = FakeNode(spark, tmp_path).follow(
            *(dict(a=branches) for branches in states)
        )
        return [number for _, number in heads]

    assert follow("xx", "xxxxx", "xxyyyy") == [1, 2, 2, 3, 3, 4, 4, 5]
    assert follow("xxyzzz") == [3, 4, 5]
    assert follow("xxyzzz", "xxyzzzz") == [6]


def test_second_fetch_retries_only_failed_blocks(spark, inbox, warehouse):
    boundary_txs = [
        transaction(str(number), block_number=number) for number in (100, 104, 10**15)
    ]
    raw_table = open_raw_table(
        warehouse, write_inputs(inbox, raw_transactions=boundary_txs)
    )
    bodies = {
        n: json.dumps({"result": block(entry(str(n), n))}) for n in range(101, 104)
    }
    head_body = json.dumps({"result": {"number": hex(200)}})
    gaps = fetchable_gaps(
        raw_table.transactions(), lambda *_: (200, head_body), ["ethereum"]
    )
    responses = responses_table(warehouse)

    def fetch(failing: int | None) -> list[tuple]:
        def request_block(_: str, number: int) -> tuple:
            return (None, "tls") if number == failing else (200, bodies[number])

        return values(
            fetch_gaps(gaps, request_block, responses, tasks=2),
            "outcome",
            "failure",
            "request_count",
        )

    assert fetch(failing=102) == [("no_answer", "tls", 1), ("ok", None, 2)]
    assert fetch(failing=None) == [("ok", None, 1)]
    assert len(set(values(responses.read(), "response_id"))) == 4
    backfill(raw_table, Dataset(relations={"block_responses": responses.relation()}))
    assert values(raw_table.transactions(), "block_number") == [
        *range(100, 105),
        10**15,
    ]


def test_failed_fetch_preserves_committed_batches(spark, warehouse):
    gaps = spark.createDataFrame(
        [("base", 1, 6)], ["chain", "first_missing", "last_missing"]
    )
    responses = responses_table(warehouse)
    body = json.dumps({"result": block()})

    def request_block(_: str, number: int) -> tuple:
        if number == 5:
            raise RuntimeError("staged crash")
        return 200, body

    with pytest.raises(Exception, match="staged crash"):
        fetch_gaps(gaps, request_block, responses, tasks=2, instalment=2)
    assert values(responses.read(), "block_number") == [1, 2, 3, 4]


def test_recorded_responses_are_counted_once_excluding_retries(spark, inbox, warehouse):
    full_block = block(entry("a"), entry("b"))
    recorded_responses = [
        answer(1, 100, full_block),
        answer(2, 101, full_block, latency_ms=10_000),
        answer(3, 102, full_block, latency_ms=10_001),
        answer(4, 103, None, transport_error="dns", http_status=None),
        answer(5, 103, full_block),
        answer(6, 104, full_block, http_status=500, latency_ms=None),
        answer(7, 200, full_block),
    ]
    boundary_txs = [
        transaction(str(number), block_number=number) for number in (100, 107)
    ]
    write_inputs(inbox, raw_transactions=boundary_txs, node_answers=recorded_responses)
    for _ in range(2):
        outcomes = fetch_missing_blocks(spark, inbox, warehouse)
        assert values(outcomes, "outcome", "failure", "request_count") == [
            ("http_error", None, 1),
            ("no_answer", "dns", 1),
            ("no_answer", "timeout", 1),
            ("ok", None, 1),
            ("unanswered", None, 2),
        ]
    assert values(responses_table(warehouse).read(), "block_number") == [
        101,
        102,
        103,
        104,
    ]
