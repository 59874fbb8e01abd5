"""Fetch full blocks from a chain's JSON-RPC node on the executors.

Executor-side code is defined in closures that are serialised with the tasks, so executors do not
need this package installed.
"""

import http.client
import json
import socket
import ssl
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

FETCH_TIMEOUT_SECONDS = 10
DEFAULT_CONNECTIONS = 4
# A response body can be several megabytes, so each connection flushes its buffer at this size.
HANDOVER_CHARS = 8 * 2**20

# Takes a chain and a block number, and returns (HTTP status, body) or (None, failure reason).
# A block number of None requests the latest block without its full transactions.
Node = Callable[[str, int | None], tuple[int | None, str | None]]


def http_node(
    urls: Mapping[str, str],
    timeout: float = FETCH_TIMEOUT_SECONDS,
    transactions: bool = True,
) -> Node:
    """Create a node client with one HTTP endpoint per chain. Requests are not retried.

    Transport errors are reported as `timeout`, `dns`, `tls` or `connection`.
    """
    urls = dict(urls)
    failure_reasons = {
        TimeoutError: "timeout",
        socket.gaierror: "dns",
        ssl.SSLError: "tls",
    }

    def request_block(
        chain: str, block_number: int | None
    ) -> tuple[int | None, str | None]:
        params = (
            ["latest", False]
            if block_number is None
            else [hex(block_number), transactions]
        )
        rpc_call = dict(
            jsonrpc="2.0",
            id=block_number or 0,
            method="eth_getBlockByNumber",
            params=params,
        )
        payload = json.dumps(rpc_call).encode()
        request = urllib.request.Request(
            urls[chain], payload, {"Content-Type": "application/json"}
        )
        try:
            try:
                response = urllib.request.urlopen(request, timeout=timeout)
            except urllib.error.HTTPError as http_error:
                response = http_error
            with response:
                return response.status, response.read().decode(errors="replace")
        except (OSError, http.client.HTTPException) as error:
            root_cause = (
                error.reason if isinstance(error, urllib.error.URLError) else error
            )
            matches = (
                reason
                for error_type, reason in failure_reasons.items()
                if isinstance(root_cause, error_type)
            )
            return None, next(matches, "connection")

    return request_block


def height_reader(node: Node) -> Callable[[str], int | None]:
    """Build a function that returns a chain's latest block number, or None on failure."""

    def fetch_height(chain: str) -> int | None:
        _, body = node(chain, None)
        try:
            return int(json.loads(body)["result"]["number"], 16)
        except (KeyError, TypeError, ValueError):
            return None

    return fetch_height


def hash_reader(node: Node) -> Callable[[str, int], str | None]:
    """Build a function that returns a block's hash, or None on failure."""

    def fetch_hash(chain: str, block_number: int) -> str | None:
        _, body = node(chain, block_number)
        try:
            return json.loads(body)["result"]["hash"]
        except (KeyError, TypeError, ValueError):
            return None

    return fetch_hash


def fetch_blocks(
    requests_df: DataFrame,
    node: Node,
    tasks: int,
    connections: int = DEFAULT_CONNECTIONS,
) -> DataFrame:
    """Fetch each (`chain`, `block_number`) from `node`, recording transport errors in `failure`.

    At most `tasks * connections` requests run concurrently. Every evaluation of the result sends
    the requests, so materialise it before reuse.
    """
    schema = pa.schema(
        {
            "chain": pa.string(),
            "fetched_at": pa.timestamp("us", "UTC"),
            "block_number": pa.int64(),
            "http_status": pa.int32(),
            "body": pa.string(),
            "failure": pa.string(),
        }
    )

    def fetch_chunk(queue: Iterator[tuple[str, int]]) -> list[tuple]:
        responses, buffered_chars = [], 0
        for chain, block_number in queue:
            status, text = node(chain, block_number)
            body, failure = (None, text) if status is None else (text, None)
            responses.append(
                (chain, time.time_ns() // 1000, block_number, status, body, failure)
            )
            buffered_chars += len(body or "")
            if buffered_chars >= HANDOVER_CHARS:
                break
        return responses

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(connections) as pool:
            for batch in batches:
                requests = list(zip(*batch.to_pydict().values()))
                queues = [iter(requests[i::connections]) for i in range(connections)]
                while chunks := [
                    responses
                    for responses in pool.map(fetch_chunk, queues)
                    if responses
                ]:
                    for responses in chunks:
                        yield pa.record_batch(list(zip(*responses)), schema=schema)

    repartitioned_df = requests_df.select("chain", "block_number").repartition(
        tasks, "chain", "block_number"
    )
    return repartitioned_df.mapInArrow(fetch_partition, from_arrow_schema(schema))
