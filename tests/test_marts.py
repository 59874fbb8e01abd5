"""Tests for the marts against hand-calculated results on a small synthetic dataset."""

import hashlib
from datetime import date
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from chainloom.marts import activity, addresses, contracts, flows, gas, senders
from chainloom.quality import completeness
from tests.compare import assert_same_rows
from tests.rows import (
    DAY,
    START,
    address,
    to_datetime,
    write_inputs,
    transaction,
    values,
)

ETH, BASE = "ethereum", "base"
ANN = address(1)
BOB = address(2)
TOKEN = address(3)
MONDAY = date(2024, 3, 11)
NEXT_MONDAY = date(2024, 3, 18)
HOUR, WEEK = 3600, 7 * DAY


def at(offset_seconds: int):
    return to_datetime(START + offset_seconds)


def transfer_call(recipient: str, amount: int) -> str:
    return f"0xa9059cbb{recipient[2:]:0>64}{amount:064x}"


def make_payment(
    tx_hash, offset_seconds, block_number, sender, recipient, ether, gwei, **overrides
) -> dict:
    """Build a transaction whose fee in ether is 1/100 of its gas price, to keep totals simple."""
    amounts = dict(
        value_eth=float(ether), gas_price_gwei=float(gwei), tx_fee_eth=gwei / 100
    )
    parties = dict(from_address=sender, to_address=recipient)
    return transaction(
        tx_hash,
        offset_seconds,
        block_number=block_number,
        **parties | amounts | overrides,
    )


HISTORY = [
    make_payment("there", 0, 100, ANN, BOB, 4, 10),
    make_payment("there", 9 * HOUR, 107, ANN, BOB, 4, 10),
    make_payment("back", 12, 101, BOB, ANN, 1, 30),
    make_payment(
        "call",
        HOUR,
        104,
        ANN,
        TOKEN,
        0,
        60,
        input_data=transfer_call(BOB, 7),
        gas_limit=50_000,
    ),
    make_payment("deploy", WEEK, 110, ANN, "", 0, 50, input_data="0x60AB"),
    make_payment("bridged", 20, 100, BOB, ANN, 2, 3, chain=BASE),
    make_payment("clone", 20, 100, BOB, "", 0, 5, chain=BASE, input_data="0x60ab"),
]

EXPECTED = {
    activity.daily_chain_summary: [
        (ETH, MONDAY, 3, 3, 2, 3, 5.0, 1.0, 100 / 3),
        (ETH, NEXT_MONDAY, 1, 1, 1, 0, 0.0, 0.5, 50.0),
        (BASE, MONDAY, 2, 1, 1, 1, 2.0, 0.08, 4.0),
    ],
    activity.block_summary: [
        (ETH, 100, at(0), 1, 4.0, 21_000, 10.0, 10.0, None),
        (ETH, 101, at(12), 1, 1.0, 21_000, 30.0, 30.0, 12),
        (ETH, 104, at(HOUR), 1, 0.0, 50_000, 60.0, 60.0, None),
        (ETH, 110, at(WEEK), 1, 0.0, 21_000, 50.0, 50.0, None),
        (BASE, 100, at(20), 2, 2.0, 42_000, 3.0, 5.0, None),
    ],
    activity.largest_transfers: [
        (ETH, 1, "there", at(0), ANN, BOB, 4.0),
        (ETH, 2, "back", at(12), BOB, ANN, 1.0),
        (BASE, 1, "bridged", at(20), BOB, ANN, 2.0),
    ],
    gas.hourly_gas_percentiles: [
        (ETH, at(0), 2, 10.0, 12.0, 20.0, 28.0, 30.0),
        (ETH, at(HOUR), 1, 60.0, 60.0, 60.0, 60.0, 60.0),
        (ETH, at(WEEK), 1, 50.0, 50.0, 50.0, 50.0, 50.0),
        (BASE, at(0), 2, 3.0, 3.2, 4.0, 4.8, 5.0),
    ],
    gas.gas_price_trend: [
        (ETH, at(0), 20.0, 0, None, None),
        (ETH, at(HOUR), 60.0, 2, 20.0, 3.0),
        (ETH, at(WEEK), 50.0, 0, None, None),
        (BASE, at(0), 4.0, 0, None, None),
    ],
    gas.chain_fee_comparison: [
        ("bridged", at(20), 0.03, at(12), 0.3, 10.0),
        ("clone", at(20), 0.05, at(12), 0.3, 6.0),
    ],
    contracts.method_usage: [(ETH, TOKEN, "0xa9059cbb", 1, 1, 50_000.0, 1.0)],
    contracts.token_transfers: [("call", ETH, at(HOUR), TOKEN, ANN, BOB, 7)],
    contracts.token_holdings: [
        (ETH, TOKEN, ANN, 1, "-7", at(HOUR)),
        (ETH, TOKEN, BOB, 1, "7", at(HOUR)),
    ],
    contracts.contract_clones: [
        (hashlib.sha256(b"0x60ab").hexdigest(), 6, 2, 2, 2, "clone")
    ],
    addresses.address_profiles: [
        (ETH, ANN, 3, 1, 4.0, 1.0, 1.2, 2, at(0), at(WEEK)),
        (ETH, BOB, 1, 1, 1.0, 4.0, 0.3, 1, at(0), at(12)),
        (ETH, TOKEN, 0, 1, 0.0, 0.0, 0.0, 1, at(HOUR), at(HOUR)),
        (BASE, ANN, 0, 1, 0.0, 2.0, 0.0, 1, at(20), at(20)),
        (BASE, BOB, 2, 0, 2.0, 0.0, 0.08, 1, at(20), at(20)),
    ],
    addresses.top_addresses: [
        (ETH, MONDAY, "sender", 1, ANN, 2, 4.0),
        (ETH, MONDAY, "sender", 2, BOB, 1, 1.0),
        (ETH, MONDAY, "recipient", 1, ANN, 1, 1.0),
        (ETH, MONDAY, "recipient", 2, BOB, 1, 4.0),
        (ETH, MONDAY, "recipient", 3, TOKEN, 1, 0.0),
        (ETH, NEXT_MONDAY, "sender", 1, ANN, 1, 0.0),
        (BASE, MONDAY, "sender", 1, BOB, 2, 2.0),
        (BASE, MONDAY, "recipient", 1, ANN, 1, 2.0),
    ],
    addresses.address_running_flow: [
        (ETH, ANN, MONDAY, Decimal("-3.7"), Decimal("-3.7")),
        (ETH, ANN, NEXT_MONDAY, Decimal("-0.5"), Decimal("-4.2")),
        (ETH, BOB, MONDAY, Decimal("2.7"), Decimal("2.7")),
        (ETH, TOKEN, MONDAY, Decimal(0), Decimal(0)),
        (BASE, ANN, MONDAY, Decimal(2), Decimal(2)),
        (BASE, BOB, MONDAY, Decimal("-2.08"), Decimal("-2.08")),
    ],
    addresses.value_concentration: [(ETH, 2, 5.0, 0.8, 0.3), (BASE, 1, 2.0, 1.0, 0.0)],
    senders.active_senders_daily: [
        (ETH, MONDAY, 2, 2, 2),
        (ETH, NEXT_MONDAY, 1, 0, 1),
        (BASE, MONDAY, 1, 1, 1),
    ],
    senders.weekly_retention: [
        (ETH, MONDAY, 0, 2, 2, 1.0),
        (ETH, MONDAY, 1, 1, 2, 0.5),
        (BASE, MONDAY, 0, 1, 1, 1.0),
    ],
    senders.cross_chain_senders: [(BOB, 1, 2, at(12), at(20), ETH)],
    flows.pair_flows: [
        (ETH, ANN, BOB, 1, 1, 4.0, 1.0, at(12)),
        (BASE, ANN, BOB, 0, 1, 0.0, 2.0, at(20)),
    ],
    flows.round_trip_transfers: [("there", ETH, 4.0, "back", 1.0, 12)],
    flows.label_flows: [
        (ETH, MONDAY, "unlabelled", "exchange", 1, 4.0),
        (ETH, MONDAY, "exchange", "unlabelled", 1, 1.0),
        (BASE, MONDAY, "exchange", "unlabelled", 1, 2.0),
    ],
    completeness.block_gap_report: [
        (ETH, 102, 103, 2),
        (ETH, 105, 106, 2),
        (ETH, 108, 109, 2),
    ],
    completeness.ingestion_lag: [
        (ETH, MONDAY, 4, 0, 1, 1, 1, at(9 * HOUR)),
        (ETH, NEXT_MONDAY, 1, 0, 1, 1, 1, at(WEEK)),
        (BASE, MONDAY, 2, 0, 1, 1, 1, at(20)),
    ],
}


@pytest.fixture
def history(inbox) -> str:
    labels = [dict(address=ANN, label=None), dict(address=BOB, label="exchange")]
    return write_inputs(inbox, raw_transactions=HISTORY, address_labels=labels)


def assert_rows(actual_df: DataFrame, expected: list[tuple]) -> None:
    assert_same_rows(
        actual_df, pa.table(list(map(list, zip(*expected))), names=actual_df.columns)
    )


@pytest.mark.parametrize("job", EXPECTED)
def test_mart_returns_expected_rows(spark, history, job):
    assert_rows(job(spark, history), EXPECTED[job])


def test_cube_includes_all_subtotals(spark, history):
    cube_df = activity.transaction_kinds_cube(spark, history)
    assert cube_df.count() == 5 + (3 + 5 + 4) + (2 + 2 + 3) + 1
    expected_by_kind = [(None, 6, 2, 7.0), ("transfer", 3, 2, 7.0), ("call", 1, 1, 0.0)]
    totals_df = cube_df.where("chain IS NULL AND block_date IS NULL").drop(
        "chain", "block_date"
    )
    assert_rows(totals_df, [*expected_by_kind, ("creation", 2, 2, 0.0)])


def test_token_holdings_are_exact_beyond_spark_numeric_precision(spark, inbox):
    transfers = [(1, 2, 2 * 10**30), (3, 4, 2**255), (3, 4, 2**256 - 1), (4, 3, 1)]
    transfers += [(5, 6, 2**200), (6, 5, 2**200)]
    calls = [
        transaction(
            str(n),
            from_address=address(src),
            input_data=transfer_call(address(dst), amount),
        )
        for n, (src, dst, amount) in enumerate(transfers)
    ]
    holdings_df = contracts.token_holdings(
        spark, write_inputs(inbox, raw_transactions=calls)
    )
    net_amounts = [-2 * 10**30, 2 * 10**30, 2 - 3 * 2**255, 3 * 2**255 - 2, 0, 0]
    expected = [
        (address(n), str(net_amount)) for n, net_amount in enumerate(net_amounts, 1)
    ]
    assert values(holdings_df, "address", "net_amount") == expected
