"""End-to-end CLI tests, from argument parsing to warehouse tables."""

import signal

import pytest

from chainloom import jobs
from chainloom.cli import main
from chainloom.cli.arguments import build_parser
from chainloom.cli.settings import Settings
from chainloom.session import SQL_DEFAULTS
from chainloom.sources.topics import LandedTopics
from chainloom.streaming.load import RawLoad
from tests.rows import (
    block,
    entry,
    frame,
    write_inputs,
    message,
    record,
    response,
    transaction,
    values,
)


@pytest.fixture
def places(spark, inbox, warehouse):
    """Yield the CLI options required by every command and restore the Spark config on teardown."""
    original_conf = {key: spark.conf.get(key, None) for key in SQL_DEFAULTS}
    yield [
        "--warehouse",
        warehouse.root,
        "--database",
        warehouse.database,
        "--data",
        inbox,
    ]
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def hashes_in(spark, warehouse):
    def read_hashes(relation: str) -> list[str]:
        spark.catalog.refreshTable(warehouse.name(relation))
        return values(spark.table(warehouse.name(relation)), "tx_hash")

    return read_hashes


def test_report_reads_table_written_by_flow(spark, inbox, places, hashes_in, tmp_path):
    write_inputs(inbox, head_frames=[frame(n, {"number": hex(100)}) for n in (1, 2)])
    write_inputs(inbox, block_responses=[response(1, 100, block(entry("a")))])
    assert main(["flow", "--once", *places]) == 0
    assert hashes_in("staged") == ["a"]
    report_path = str(tmp_path / "report")
    options = ["--stored", "raw_transactions", "--output", report_path]
    main(["run", "check_unique_hashes", *options, *places])
    assert spark.read.parquet(report_path).collect() == [("a", 2)]


def test_sigterm_stops_load_after_current_batch(inbox, places, hashes_in, monkeypatch):
    original_handle = RawLoad.handle

    def signal_then_handle(*args):
        signal.raise_signal(signal.SIGTERM)
        original_handle(*args)

    monkeypatch.setattr(RawLoad, "handle", signal_then_handle)
    write_inputs(inbox, topic_messages=[message(0, record("a"))])
    assert main(["load", "--start", "earliest", *places]) == 0
    assert hashes_in("raw_transactions") == ["a"]


def test_maintenance_commands_share_raw_table(inbox, places, hashes_in, capsys):
    write_inputs(
        inbox,
        raw_transactions=[transaction("a")],
        topic_messages=[message(0, record("a"))],
    )
    write_inputs(inbox, block_responses=[response(1, 101, block(entry("b", 101)))])
    for command in ("import-history", "replay", "backfill"):
        main([command, *places])
    assert hashes_in("raw_transactions") == ["a", "a", "b"]
    main(["compact", *places])
    assert hashes_in("raw_transactions") == ["a", "b"]
    with pytest.raises(SystemExit, match="has rows already"):
        main(["import-history", *places])
    capsys.readouterr()
    main(["superseded", *places])
    assert "/raw_transactions/00000001-" in capsys.readouterr().out


def test_models_exit_nonzero_unless_failure_is_tolerated(places, capsys):
    assert main(["models", *places]) == 1
    assert "FAILED    first.not_null" in capsys.readouterr().out
    assert main(["models", "--tolerate", "first.not_null", *places]) == 0


def test_models_load_from_folder(inbox, places, hashes_in, tmp_path, capsys):
    query = "-- stored\n-- key: tx_hash\nSELECT * FROM $staged WHERE value_eth > 5\n"
    (tmp_path / "whales.sql").write_text(query)
    write_inputs(
        inbox, raw_transactions=[transaction("a"), transaction("b", value_eth=9.0)]
    )
    main(["models", "--folder", str(tmp_path), *places])
    assert hashes_in("whales") == ["b"]
    assert "passed    whales.unique" in capsys.readouterr().out


def test_check_results_determine_exit_code(inbox, places, capsys):
    write_inputs(inbox, raw_transactions=[transaction("a"), transaction("a")])
    assert main(["checks", "--check", "staged.tx_hash=unique", *places]) == 0
    assert main(["checks", "--check", "raw.tx_hash=unique", *places]) == 1
    assert (
        "FAILED    raw.tx_hash unique: 1 failures in 2 rows" in capsys.readouterr().out
    )


def test_all_marts_build_on_empty_inputs(spark, warehouse, places):
    main(["marts", *places])
    tables = {table.name for table in spark.catalog.listTables(warehouse.database)}
    assert jobs.MARTS.keys() - tables == {"approx_active_addresses"}
    assert tables >= {"daily_address_sketches", "staged_for_marts"}
    assert "staged_transactions" not in tables


def test_live_tables_are_registered_by_table_name(spark, inbox, warehouse, places):
    for name, factory in jobs.LIVE_TABLES.items():
        assert factory(warehouse, LandedTopics(inbox), inbox).name == name
    write_inputs(inbox, topic_messages=[message(0, record("a"))])
    main(["live", "sliding_gas_price", "--once", *places])
    assert (
        values(spark.table(warehouse.name("sliding_gas_price")), "avg_gwei")
        == [20.0] * 5
    )


def test_node_option_selects_producer_chains(places):
    def build_producer(*options: str):
        return Settings(
            build_parser().parse_args(["produce", *options, *places])
        ).producer

    producer = build_producer(
        "--node", "base=https://node.invalid/?a=b", "--kafka", "broker:9092"
    )
    assert producer.topics == {"base": "base_raw_transactions"}
    assert producer.sink.servers == "broker:9092"
    with pytest.raises(ValueError, match="optimism"):
        build_producer("--node", "optimism=https://node.invalid/")
