"""End-to-end repair of missing blocks: fetch, append, stage and aggregate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.marts.activity import summarise_days
from chainloom.operators.scratch import Saved, scratch_scope
from chainloom.operators.skew import prefilter_if_broadcastable
from chainloom.plans.backfill import (
    BACKFILL_TAG,
    backfill,
    select_block_lineage,
    land_recorded_answers,
    responses_table,
)
from chainloom.plans.daily_marts import DailyMart
from chainloom.plans.merge import StagedMerge, open_staged_table
from chainloom.plans.raw_table import open_raw_table
from chainloom.sources.inputs import Data, Dataset, read_input
from chainloom.sources.transaction_table import TransactionTable
from chainloom.sources.warehouse import Warehouse


def _rows(raw: TransactionTable, backfilled: bool) -> DataFrame:
    # A plain prefix predicate is pushed down to the reader, which skips files with no matches.
    is_backfilled = F.col("written_by").startswith(BACKFILL_TAG)
    condition = is_backfilled if backfilled else ~is_backfilled.eqNullSafe(True)
    return raw.transactions("written_by").where(condition).drop("written_by")


def _recovered_counts(
    raw: TransactionTable, backfilled_transactions: Saved
) -> DataFrame:
    """Count the staged transactions loaded only by a backfill, per chain and day."""
    existing_df = prefilter_if_broadcastable(
        _rows(raw, backfilled=False).select("tx_hash"),
        backfilled_transactions,
        ["tx_hash"],
    )
    recovered = Saved(
        backfilled_transactions.rows.join(
            existing_df.distinct(), "tx_hash", "left_anti"
        )
    )
    return recovered.rows.groupBy("chain", "block_date").agg(
        F.count("*").alias("recovered_count")
    )


def close_block_gaps(
    spark: SparkSession, data: Data, warehouse: Warehouse | None = None
) -> DataFrame:
    """Backfill the raw table's gaps from recorded node responses, and update downstream tables.

    Each stage derives its pending work from the previous stage's tables, so the job is safe to
    rerun after an interruption at any point. Returns the `daily_activity` table, with each group's
    `recovered_count` of transactions that the raw table did not have in any other block.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    raw = open_raw_table(warehouse, data)
    staged = open_staged_table(warehouse, raw.as_input())
    mart = DailyMart(warehouse, "daily_activity", staged, summarise_days)
    if mart.table.is_new():
        mart.refresh()
    with scratch_scope() as retained_tables:
        landing_table = responses_table(warehouse)
        recorded_df = read_input(spark, data, "node_answers")
        lineage_df = Saved(select_block_lineage(raw).distinct()).rows
        land_recorded_answers(
            lineage_df.where(F.col("loaded_for").isNull()), recorded_df, landing_table
        )
        backfill(
            raw,
            Dataset(relations={"block_responses": landing_table.relation()}),
            lineage_df,
        )
        merge = StagedMerge(staged, _rows(raw, backfilled=True))
        merge.apply()
        backfilled_transactions = Saved(
            merge.outcome("block_date").select("tx_hash", "chain", "block_date")
        )
        retained_tables.append(backfilled_transactions)
    mart.refresh()
    activity_df = mart.read().join(
        _recovered_counts(raw, backfilled_transactions), ["chain", "block_date"], "left"
    )
    return activity_df.fillna({"recovered_count": 0})
