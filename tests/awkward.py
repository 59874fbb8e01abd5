"""Synthetic edge-case inputs with ties, nulls, duplicates, extreme values and corrupt text.

Values are sampled from short lists so that rows collide in every way that a job must handle.
"""

import json
from random import Random

from chainloom.schemas import CHAIN_TOPICS
from tests import rows
from tests.rows import DAY, START, address

# Avoids collisions with the IDs and offsets in the sample tables.
FIRST_ID = 900_000_000

CHAINS = ["ethereum"] * 6 + ["base"] * 6 + ["Base", "", "a/b=c"]
PARTIES = [address(number) for number in range(1, 13)] + [address(1)] * 5 + ["", None]
TRANSFER = "0xa9059cbb" + "0" * 24 + "ab" * 20
FIELD_VALUES = {
    "chain": CHAINS,
    "block_number": [0, -1, 100, 101, 102, 104, 110, 2**63 - 1],
    "block_timestamp": [0, -1, -62_135_596_800, 253_402_214_399]
    + [START + second for second in (0, 1, 1800, 3601, DAY - 1, DAY, DAY + 1, 7 * DAY)]
    * 3,
    "from_address": PARTIES,
    "to_address": PARTIES,
    "value_eth": [None, 0.0, -1.0, 0.5, 0.5, 2.25, 1e-10, 12345.6789012345],
    "gas_limit": [None, 0, 21_000, 21_000, 90_000, 2**63 - 1],
    "gas_price_gwei": [None, 0.0, 0.0001, 20.0, 20.0, 35.5],
    "tx_fee_eth": [None, 0.0, 0.00042, 0.00042, 0.0007455],
    "input_data": [
        None,
        "",
        "0x",
        "0x",
        "0x12",
        "0x6080aB",
        "0x6080Ab",
        "0x095EA7B3ff",
        TRANSFER,
    ]
    + [
        TRANSFER + f"{amount:064X}" + suffix
        for amount in (10**38 - 1, 10**38)
        for suffix in ("", "z")
    ],
    "ingested_at": [None, START - 5, START + 2, START + 2, START + 40, START + DAY + 3],
}

CORRUPT_MESSAGES = [
    *(
        None,
        b"",
        b" ",
        b"null",
        b"7",
        b"{}",
        b"[]",
        b"<html>",
        b'{"chain": "\xff", "tx_hash": ""}',
    ),
    b'{"chain": "base", "tx_hash": "cut',
    b'{"chain": "base", "tx_hash": "a"} trailing',
    b'{"chain": "base", "tx_hash": "a"}, {"chain": "base", "tx_hash": "b"}',
    b'[{"chain": "base", "tx_hash": "a"}]',
    b"{'chain': 'base', 'tx_hash': 'a'}",
    b'{"CHAIN": "base", "tx_hash": "a"}',
    b'\n{"chain": "base",\n "tx_hash": "a", "extra": {"deep": [1]}, "on": true, "list": []}\n',
]
TYPE_MISMATCHES = [
    dict(block_number="100"),
    dict(block_number=1.5),
    dict(block_number=2**63),
    dict(block_timestamp=START * 1000),
    dict(block_timestamp=None),
    dict(value_eth="1.5", gas_limit=[1], ingested_at=True),
    dict(value_eth=10**30, from_address=7),
    dict(tx_hash=None),
]

QUANTITIES = [
    None,
    7,
    "",
    "0x",
    "0xzz",
    "0X1F",
    "ff",
    "0x" + "0" * 70 + "1",
    hex(150_000),
]
QUANTITIES += [hex(amount) for amount in (2**63, 10**18, 10**27 - 1, 10**27, 2**200)]
CORRUPT_BODIES = [
    None,
    "",
    "<html>",
    "[]",
    '{"result": {"hash": "0x',
    '{"result": {}} {}',
]
CORRUPT_BODIES += [
    json.dumps({"result": result}) for result in (None, {}, [], "0x", {"other": 1})
]
CORRUPT_FRAMES = [
    None,
    "",
    "[]",
    '{"id": 1, "result": "0xab"}',
    '{"params": {"result": {"num',
]


def _random_records(rng: Random, count: int) -> list[dict]:
    """Generate transactions. About half duplicate an earlier one with at most one field changed."""
    records = []
    for index in range(count):
        field_values = {
            name: rng.choice(options) for name, options in FIELD_VALUES.items()
        }
        if records and rng.random() < 0.5:
            field = rng.choice(list(FIELD_VALUES))
            records.append(rng.choice(records) | {field: field_values[field]})
        else:
            tx_hash = rng.choice(
                [f"0x{index:064x}"] * 20 + ["", "0xAB", "0xab", " 0xab", "é"]
            )
            records.append(rows.record(tx_hash, **field_values))
    return records


def _messages(rng: Random, records: list[dict]) -> list[dict]:
    payloads = (
        records
        + CORRUPT_MESSAGES
        + [rows.record("0xodd") | overrides for overrides in TYPE_MISMATCHES]
    )
    offsets = rng.sample(range(len(payloads) + 30), len(payloads))
    return [
        rows.message(
            offset,
            payload,
            topic=rng.choice([*CHAIN_TOPICS.values()]),
            partition_no=FIRST_ID,
            key=rng.choice([None, b"", b"0xab"]),
        )
        for offset, payload in zip(offsets, payloads)
    ]


def _random_frame(rng: Random, frame_id: int) -> dict:
    height = rng.randrange(100, 112)
    head = {
        "number": rng.choice([hex(height)] * 12 + [f"{height:#010X}", *QUANTITIES[:5]]),
        "hash": rng.choice([f"{height}a"] * 3 + [f"{height}b", f"{height + 1}a", None]),
        "parentHash": rng.choice([f"{height - 1}a"] * 3 + [f"{height - 1}b", None]),
    }
    payload = rng.choice([head] * 25 + CORRUPT_FRAMES)
    offset_seconds = DAY + rng.choice([-10, -3, -3, 0, 0.000001, 5])
    return rows.frame(frame_id, payload, offset_seconds, rng.choice(CHAINS))


def _random_response(rng: Random, response_id: int) -> dict:
    height = rng.randrange(100, 114)

    def generate_transaction() -> dict:
        tx_hash = rng.choice([f"0x{rng.randrange(60):064x}"] * 8 + ["", None])
        fields = rows.entry(tx_hash, height)
        quantity = rng.choice(QUANTITIES)
        fields[rng.choice(["value", "gas", "gasPrice", "blockNumber"])] = quantity
        fields[rng.choice(["from", "to", "input"])] = rng.choice([None, "0xAbC"])
        return dict(rng.sample(sorted(fields.items()), len(fields) - rng.randrange(2)))

    result = rows.block(
        *(generate_transaction() for _ in range(rng.randrange(5))),
        timestamp=rng.choice(
            [hex(START + height)] * 6 + [None, hex(START * 1000), hex(2**64)]
        ),
    )
    return rows.response(
        response_id,
        height,
        rng.choice([result] * 30 + [result | {"transactions": None}] + CORRUPT_BODIES),
        DAY + rng.choice([-4, 0, 0, 7, 10, 10.000001, 15]),
        chain=rng.choice(CHAINS),
        http_status=rng.choice([200] * 16 + [None, 399, 400, 599]),
    )


def generate_edge_case_inputs(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table except the recorded answers."""
    rng = Random(seed)
    records = _random_records(rng, 700)
    labels = ["flagged", "Flagged", None, "exchange", "bot", "flagged"]
    return {
        "raw_transactions": [rows.raw_row(fields) for fields in records[:450]],
        "topic_messages": _messages(rng, records[400:]),
        "head_frames": [_random_frame(rng, FIRST_ID + index) for index in range(150)],
        "block_responses": [
            _random_response(rng, FIRST_ID + index) for index in range(150)
        ],
        "address_labels": [
            dict(address=address(number), label=label)
            for number, label in enumerate(labels, 9)
        ],
    }
