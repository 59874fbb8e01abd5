"""Tests for staging, SQL models and their data quality checks."""

import pytest

from chainloom.marts.activity import daily_chain_summary
from chainloom.plans.models import (
    PROJECT,
    Model,
    build_models,
    build_models_and_checks,
    declared_column_checks,
    stage_transactions,
)
from chainloom.plans.staging import keep_earliest, keep_latest_inclusion, store_staged
from chainloom.sources.inputs import read_input
from tests.compare import assert_same_rows
from tests.rows import write_inputs, table, transaction, values

COPIES = [
    transaction("reincluded", 200, block_number=1),
    transaction("reincluded", 100, block_number=2, ingested_at=2**31),
    transaction("two chains", 100, block_number=3),
    transaction("two chains", 150, block_number=4, chain="base"),
    transaction("tied", block_number=5),
    transaction("tied", block_number=6, ingested_at=None),
    transaction("TIED", block_number=7),
    transaction("", block_number=8),
    transaction("", block_number=9, block_timestamp=0),
]


def test_deduplication_keeps_earliest_record_regardless_of_input_order(spark):
    for rows in (COPIES, COPIES[::-1] * 2):
        staged_df = keep_earliest(table(spark, "raw_transactions", rows))
        assert values(staged_df, "block_number") == [2, 3, 6, 7, 9]
    assert_same_rows(keep_earliest(staged_df), staged_df)


def test_deduplication_keeps_latest_inclusion_per_chain(spark):
    staged_df = keep_latest_inclusion(table(spark, "raw_transactions", COPIES))
    assert values(staged_df, "block_number") == [1, 3, 4, 6, 7, 8]


def test_staged_view_reflects_later_appends(spark, inbox, warehouse):
    write_inputs(inbox, raw_transactions=[transaction("a", 50, block_number=2)])
    assert values(stage_transactions(spark, inbox, warehouse), "block_number") == [2]
    write_inputs(
        inbox, raw_transactions=[transaction("a", block_number=1), transaction("b")]
    )
    assert values(spark.table(warehouse.name("staged")), "block_number") == [1, 100]


def test_report_is_identical_for_materialized_staging_and_raw_input(
    spark, mixed, warehouse
):
    staged_input = store_staged(
        warehouse, read_input(spark, mixed, "raw_transactions")
    ).as_input()
    assert_same_rows(
        daily_chain_summary(spark, staged_input), daily_chain_summary(spark, mixed)
    )


def test_models_build_in_dependency_order_and_are_replaced_on_rerun(
    spark, inbox, warehouse
):
    chains_model = Model(
        "chains", "SELECT chain FROM $staged", stored=True, key="chain"
    )

    def ingest_and_get_failed_checks(*rows: dict) -> list[tuple]:
        write_inputs(inbox, raw_transactions=list(rows))
        results_df = build_models_and_checks(
            spark, inbox, warehouse, [chains_model, *PROJECT]
        )
        return values(results_df.where("NOT passed"), "relation_name", "check_name")

    assert ingest_and_get_failed_checks(transaction("a")) == [("first", "not_null")]
    expected = [("chains", "unique"), ("first", "not_null"), ("raw", "unique")]
    assert ingest_and_get_failed_checks(transaction("a"), transaction("b")) == expected
    table_types = {
        t.name: t.tableType for t in spark.catalog.listTables(warehouse.database)
    }
    assert table_types == dict(
        chains="EXTERNAL", first="EXTERNAL", second="VIEW", staged="VIEW"
    )


def test_checks_can_be_declared_individually_on_any_column(spark, inbox, warehouse):
    rows = [
        transaction(tx_hash, to_address=recipient)
        for tx_hash, recipient in zip("abcd", ["", "", "", None])
    ]
    write_inputs(inbox, raw_transactions=rows)
    column_checks = {"to_address": ["unique"], "value_eth": ["not_null"]}
    results_df = declared_column_checks(
        spark,
        inbox,
        warehouse,
        {"staged": column_checks, "raw": {"to_address": ["not_null"]}},
    )
    assert values(results_df, *results_df.columns) == [
        ("raw", "to_address", "not_null", 1, 1, False),
        ("staged", "to_address", "unique", 1, 3, False),
        ("staged", "value_eth", "not_null", 0, 0, True),
    ]
    model = Model("copy", "SELECT * FROM $raw", checks=column_checks)
    model_results_df = build_models_and_checks(spark, inbox, warehouse, [model]).where(
        "relation_name != 'raw'"
    )
    expected = [
        ("copy.to_address", "unique", False),
        ("copy.value_eth", "not_null", True),
    ]
    assert values(model_results_df, "relation_name", "check_name", "passed") == expected


def test_unknown_upstream_dependency_raises_error(warehouse):
    with pytest.raises(ValueError, match="nowhere"):
        build_models(warehouse, {}, [Model("lost", "SELECT * FROM $nowhere")])
