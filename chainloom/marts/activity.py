"""Activity aggregated by day, block and transaction kind."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.functions import utc
from chainloom.functions.amounts import total
from chainloom.functions.transactions import block_date, count_addresses, selector
from chainloom.operators.ranking import top_per_group
from chainloom.operators.scratch import Saved
from chainloom.plans.staging import read_staged
from chainloom.sources.inputs import Data
from chainloom.sources.warehouse import Warehouse, rebuild_table


def summarise_days(staged: DataFrame) -> DataFrame:
    """Aggregate transaction, block and address counts, volume and fees per chain and UTC day."""
    return staged.groupBy("chain", block_date()).agg(
        F.count("*").alias("tx_count"),
        F.count_distinct("block_number").alias("block_count"),
        count_addresses("from_address").alias("sender_count"),
        count_addresses("to_address").alias("recipient_count"),
        total("value_eth").alias("total_value_eth"),
        total("tx_fee_eth").alias("total_fee_eth"),
        F.avg("gas_price_gwei").alias("avg_gas_price_gwei"),
    )


def cube_kinds(staged: DataFrame) -> DataFrame:
    """Compute all subtotals by chain, day and kind. A null dimension means all of its values."""
    recipient = F.col("to_address")
    call_data = F.col("input_data")
    kind = (
        F.when(recipient == "", "creation")
        .when(recipient.isNull() | call_data.isNull(), "unknown")
        .when(call_data.isin("0x", ""), "transfer")
        .otherwise("call")
    )
    # The cube expands its input eightfold, so pre-aggregate to one row per sender and cell.
    senders = staged.groupBy(
        "chain", block_date(), kind.alias("kind"), "from_address"
    ).agg(F.count("*").alias("tx_count"), F.sum("value_eth").alias("value_eth"))
    return senders.cube("chain", "block_date", "kind").agg(
        F.sum("tx_count").alias("tx_count"),
        count_addresses("from_address").alias("sender_count"),
        total("value_eth").alias("total_value_eth"),
    )


def summarise_blocks(staged: DataFrame) -> DataFrame:
    """Return one row per known block, with the seconds elapsed since block `block_number - 1`."""
    blocks = (
        staged.where(F.col("block_number") > 0)
        .groupBy("chain", "block_number")
        .agg(
            F.max("block_timestamp").alias("block_time"),
            F.count("*").alias("tx_count"),
            total("value_eth").alias("total_value_eth"),
            total(F.col("gas_limit").cast("decimal(38,0)")).alias("total_gas_limit"),
            F.min("gas_price_gwei").alias("min_gwei"),
            F.max("gas_price_gwei").alias("max_gwei"),
        )
    )
    blocks = Saved(blocks).rows
    previous = blocks.where(utc.is_known_time(F.col("block_time"))).select(
        "chain",
        F.try_add("block_number", F.lit(1)).alias("block_number"),
        F.unix_seconds("block_time").alias("previous_second"),
    )
    elapsed = F.unix_seconds("block_time") - F.col("previous_second")
    return blocks.join(previous, ["chain", "block_number"], "left").select(
        *blocks.columns,
        F.when(utc.is_known_time(F.col("block_time")), elapsed).alias(
            "seconds_since_previous"
        ),
    )


def rank_by_value(staged: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the `top_n` largest transactions per chain by ether value."""
    output_cols = [
        "tx_hash",
        "block_timestamp",
        "from_address",
        "to_address",
        "value_eth",
    ]
    transfers = staged.where(F.col("value_eth") > 0).select("chain", *output_cols)
    ranked = top_per_group(
        transfers, ["chain"], [F.desc("value_eth"), "tx_hash"], top_n, "value_rank"
    )
    return ranked.select("chain", "value_rank", *output_cols)


def daily_chain_summary(
    spark: SparkSession, data: Data, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the dashboard's main table: activity, volume and fees per chain and day."""
    staged = read_staged(spark, data, upto="tx_fee_eth")
    return rebuild_table(warehouse, "daily_chain_summary", summarise_days(staged))


def transaction_kinds_cube(
    spark: SparkSession, data: Data, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the table that splits activity into transfers, contract calls and creations."""
    staged = read_staged(spark, data, call_data=selector())
    return rebuild_table(warehouse, "transaction_kinds_cube", cube_kinds(staged))


def block_summary(
    spark: SparkSession, data: Data, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the block summary table: size, value, gas demand, price range and block interval."""
    staged = read_staged(spark, data, upto="gas_price_gwei")
    return rebuild_table(warehouse, "block_summary", summarise_blocks(staged))


def largest_transfers(spark: SparkSession, data: Data) -> DataFrame:
    """Report the 100 largest transactions per chain by ether value."""
    return rank_by_value(read_staged(spark, data, upto="value_eth"))
