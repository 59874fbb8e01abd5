"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql import DataFrame

from chainloom.ingest.messages import parse_messages
from chainloom.jobs import REPORTS
from chainloom.marts.activity import largest_transfers
from chainloom.marts.senders import cross_chain_senders
from chainloom.operators.scratch import Saved
from chainloom.operators.skew import semi_join
from chainloom.plans.models import stage_transactions
from chainloom.plans.raw_table import open_raw_table
from chainloom.plans.staging import read_staged, with_stored_staging
from chainloom.quality.checks import check_not_null
from chainloom.sources.warehouse import date_filter

DECODERS = [
    "exact_block_amounts",
    "extract_heads",
    "normalise_transactions",
    "parse_messages",
    "unwrap_block_responses",
]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize("name", DECODERS)
def test_decoding_avoids_shuffles_and_python_udfs(spark, samples, name):
    plan = get_physical_plan(REPORTS[name](spark, samples))
    assert not re.search("Exchange|EvalPython|InArrow|InPandas", plan)


def test_filters_do_not_reparse_messages(spark, samples):
    plan_lines = get_physical_plan(parse_messages(spark, samples)).splitlines()
    assert sum("from_json" in line for line in plan_lines) == 1


def test_staging_deduplicates_before_its_only_shuffle(spark, samples):
    nodes = re.findall(
        "Exchange|Partial|Final", get_physical_plan(stage_transactions(spark, samples))
    )
    assert (
        nodes[-3:] == ["Final", "Exchange", "Partial"] and nodes.count("Exchange") == 1
    )


def test_top_n_applies_partial_limit_before_shuffle(spark, samples):
    plan = get_physical_plan(largest_transfers(spark, samples))
    assert re.search(r"WindowGroupLimit .*, 100, Partial", plan)


def test_report_prunes_unused_columns(spark, samples):
    (schema,) = re.findall(
        r"ReadSchema: struct<(.*)>",
        get_physical_plan(cross_chain_senders(spark, samples)),
    )
    assert (
        "from_address" in schema
        and "to_address" not in schema
        and "input_data" not in schema
    )


def test_null_check_is_pushed_down_to_scan(spark, samples):
    plan = get_physical_plan(check_not_null(spark, samples))
    assert re.search(r"PushedFilters: .*IsNull\(input_data\)", plan)


def test_materialized_staging_table_avoids_shuffle(spark, inbox, warehouse):
    assert "Exchange" not in get_physical_plan(
        read_staged(spark, with_stored_staging(warehouse, inbox))
    )


def test_date_filter_prunes_partitions(inbox, warehouse):
    df = open_raw_table(warehouse, inbox).transactions("block_date")
    filtered = df.where(date_filter("block_date", ["2024-03-11", "2024-03-12"]))
    assert re.search(
        r"PartitionFilters: \[block_date\S* IN", get_physical_plan(filtered)
    )


def test_keys_are_not_broadcast_above_row_limit(spark, as_if_large):
    joined = semi_join(spark.range(9), Saved(spark.range(3)), ["id"])
    assert "broadcast" not in joined._jdf.queryExecution().analyzed().toString()


def test_keys_are_deduplicated_before_semi_join(spark, as_if_large):
    duplicate_keys = Saved(spark.range(300).selectExpr("7L AS id"))
    plan_above_scan = get_physical_plan(
        semi_join(spark.range(9), duplicate_keys, ["id"])
    ).partition("FileScan")[0]
    assert (
        re.findall("Exchange hashpartitioning|HashAggregate", plan_above_scan)[-1]
        == "HashAggregate"
    )
