"""Input row builders for tests. All hashes, addresses and amounts are synthetic."""

import json
import uuid
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from chainloom.schemas import CHAIN_TOPICS, INPUT_SCHEMAS, TIME_COLUMNS

# Monday, 11 March 2024, 00:00 UTC.
START = 1_710_115_200
DAY = 86_400

ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def to_datetime(epoch_seconds: float | None) -> datetime | None:
    if epoch_seconds is None:
        return None
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(seconds=epoch_seconds)


def address(number: int) -> str:
    return f"0x{number:040x}"


def record(tx_hash: str | None, second: int = 0, **overrides) -> dict:
    """Build the message payload for a transaction mined `second` seconds after `START`."""
    return {
        "chain": "ethereum",
        "tx_hash": tx_hash,
        "block_number": 100,
        "block_timestamp": START + second,
        "from_address": address(1),
        "to_address": address(2),
        "value_eth": 1.0,
        "gas_limit": 21_000,
        "gas_price_gwei": 20.0,
        "tx_fee_eth": 0.00042,
        "input_data": "0x",
        "ingested_at": START + second + 1,
    } | overrides


def raw_row(fields: dict) -> dict:
    """Convert a record to a raw table row, turning epoch seconds into datetimes."""
    return fields | {name: to_datetime(fields[name]) for name in TIME_COLUMNS}


def transaction(tx_hash: str, second: int = 0, **overrides) -> dict:
    return raw_row(record(tx_hash, second, **overrides))


def message(offset: int, value: dict | bytes | None, **overrides) -> dict:
    return {
        "topic": CHAIN_TOPICS["ethereum"],
        "partition_no": 0,
        "offset_no": offset,
        "appended_at": to_datetime(START + offset),
        "key": None,
        "value": json.dumps(value).encode() if isinstance(value, dict) else value,
    } | overrides


def frame(
    frame_id: int, head: dict | str | None, second: float = 0, chain="ethereum"
) -> dict:
    """Build a subscription frame row from a block header dict or raw frame text."""
    text = json.dumps({"params": {"result": head}}) if isinstance(head, dict) else head
    return dict(
        frame_id=frame_id,
        chain=chain,
        received_at=to_datetime(START + second),
        frame=text,
    )


def entry(tx_hash: str | None, number: int = 100, **overrides) -> dict:
    """Build a transaction in the JSON-RPC format returned by a node."""
    addresses = {"from": address(1), "to": address(2)}
    amounts = dict(value=hex(10**18), gas=hex(21_000), gasPrice=hex(20 * 10**9))
    return (
        dict(hash=tx_hash, blockNumber=hex(number), input="0x")
        | addresses
        | amounts
        | overrides
    )


def block(*entries, **overrides) -> dict:
    return (
        dict(hash="0xb1", timestamp=hex(START), transactions=list(entries)) | overrides
    )


def response(
    response_id: int,
    number: int,
    result: dict | str | None,
    second: float = 1,
    **overrides,
) -> dict:
    """Build an RPC response row. `result` is either a block dict or the raw body text."""
    return {
        "response_id": response_id,
        "chain": "ethereum",
        "fetched_at": to_datetime(START + second),
        "block_number": number,
        "http_status": 200,
        "body": json.dumps({"result": result}) if isinstance(result, dict) else result,
    } | overrides


def answer(answer_id: int, number: int, result: dict | str | None, **overrides) -> dict:
    """Build a recorded node response, extending a `response` row with its latency."""
    fields = response(answer_id, number, result, second=answer_id)
    metadata = dict(
        answer_id=answer_id, answered_at=fields["fetched_at"], latency_ms=50
    )
    return fields | metadata | overrides


def _to_arrow(name: str, rows: list[dict]) -> pa.Table:
    columns = (
        column.replace("`", "").split() for column in INPUT_SCHEMAS[name].split(", ")
    )
    schema = pa.schema({column: ARROW_TYPES[sql_type] for column, sql_type in columns})
    return pa.Table.from_pylist(rows, schema)


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from `rows` using the schema of the input table `name`."""
    return spark.createDataFrame(_to_arrow(name, rows))


def write_inputs(folder: Path | str, **inputs: list[dict]) -> str:
    """Append one Parquet file to each named input table in `folder` and return the folder path."""
    for name, rows in inputs.items():
        table_dir = Path(folder, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(_to_arrow(name, rows), table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(folder)


def values(df: DataFrame, *columns: str) -> list:
    """Collect one column as values, or several as tuples, sorted with nulls first."""
    rows = [tuple(row) for row in df.select(*columns).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return rows if len(columns) > 1 else [value for (value,) in rows]
