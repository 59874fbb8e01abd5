"""Per-address totals, leaderboards and balances.

Rows are pre-aggregated before any grouping by address alone. This limits skew, since a high-volume
contract is shuffled as only a few partial sums.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainloom.functions.amounts import total
from chainloom.functions.transactions import (
    block_date,
    explode_sides,
    is_address,
    has_block_timestamp,
)
from chainloom.operators.ordered import with_running_count
from chainloom.operators.ranking import top_per_group
from chainloom.operators.scratch import Saved
from chainloom.plans.staging import read_staged
from chainloom.sources.inputs import Data
from chainloom.sources.warehouse import Warehouse, rebuild_table


def explode_by_party(transactions: DataFrame) -> DataFrame:
    """Explode each transaction into sender and recipient rows, dropping unknown addresses."""
    return transactions.select("*", explode_sides()).where(is_address("address"))


def side_totals() -> list[Column]:
    """Return aggregates over `explode_by_party` rows: sent and received counts and ether totals."""
    is_sender = F.col("side") == "sender"
    value = F.col("value_eth")
    return [
        F.count_if(is_sender).alias("sent_count"),
        F.count_if(~is_sender).alias("received_count"),
        total(F.when(is_sender, value)).alias("sent_eth"),
        total(F.when(~is_sender, value)).alias("received_eth"),
    ]


def profile_addresses(staged: DataFrame) -> DataFrame:
    """Aggregate totals, fees, counterparties and first and last activity per chain and address."""
    known_time = F.when(has_block_timestamp(), F.col("block_timestamp"))
    has_counterparty = is_address("counterparty") & (
        F.col("counterparty") != F.col("address")
    )
    return (
        explode_by_party(staged)
        .groupBy("chain", "address")
        .agg(
            *side_totals(),
            total(F.when(F.col("side") == "sender", F.col("tx_fee_eth"))).alias(
                "fees_eth"
            ),
            F.count_distinct(F.when(has_counterparty, F.col("counterparty"))).alias(
                "counterparty_count"
            ),
            F.min(known_time).alias("first_seen"),
            F.max(known_time).alias("last_seen"),
        )
    )


def rank_daily_addresses(staged: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` addresses by transaction count per chain, day and side."""
    group_keys = ["chain", "block_date", "side"]
    counts = (
        explode_by_party(staged)
        .groupBy("chain", block_date(), "side", "address")
        .agg(
            F.count("*").alias("tx_count"), total("value_eth").alias("total_value_eth")
        )
    )
    ranked = top_per_group(
        counts, group_keys, [F.desc("tx_count"), "address"], top_n, "address_rank"
    )
    return ranked.select(
        *group_keys, "address_rank", "address", "tx_count", "total_value_eth"
    )


def compute_running_flows(staged: DataFrame) -> DataFrame:
    """Compute the exact daily net flow after fees, and its running total, per chain and address."""

    def to_decimal(column: str) -> Column:
        valid_amount = F.when(F.abs(column) < 1e18, F.col(column)).otherwise(0.0)
        return valid_amount.cast("decimal(28,10)")

    value, fee = F.col("value"), F.col("fee")
    net_flow = F.when(F.col("side") == "sender", -(value + fee)).otherwise(value)
    daily_flows = (
        explode_by_party(
            staged.withColumns(
                {"value": to_decimal("value_eth"), "fee": to_decimal("tx_fee_eth")}
            )
        )
        .groupBy("chain", "address", block_date())
        .agg(F.sum(net_flow).alias("net_eth"))
    )
    # Each window partition has one row per day, so high-volume addresses do not cause skew.
    running_window = Window.partitionBy("address", "chain").orderBy("block_date")
    return daily_flows.withColumn("running_eth", F.sum("net_eth").over(running_window))


def compute_concentration(staged: DataFrame) -> DataFrame:
    """Compute each chain's Gini coefficient and share of ether sent by the top 1% of senders."""
    transfers = staged.where((F.col("value_eth") > 0) & is_address("from_address"))
    # Floating-point sums can differ in the last bit across task attempts, so materialise them.
    totals = Saved(
        transfers.groupBy("chain", "from_address").agg(F.sum("value_eth").alias("sent"))
    )
    with_tiebreaker = totals.rows.select(
        "chain", "sent", F.xxhash64("from_address").alias("tie")
    )
    ranked = with_running_count(with_tiebreaker, ["chain"], ["sent", "tie"], F.lit(1))
    sent = F.col("sent")
    n_below = F.col("count_before")
    n_above = F.col("group_count") - n_below - 1
    in_top_percent = n_above * 100 < F.col("group_count")
    return ranked.groupBy("chain").agg(
        F.count("*").alias("sender_count"),
        F.sum(sent).alias("total_value_eth"),
        (F.sum(F.when(in_top_percent, sent)) / F.sum(sent)).alias("top_percent_share"),
        # In the sum of pairwise differences, each total is added once per smaller total and
        # subtracted once per larger total.
        (F.sum(sent * (n_below - n_above)) / (F.count("*") * F.sum(sent))).alias(
            "gini"
        ),
    )


def address_profiles(
    spark: SparkSession, data: Data, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the address dimension: totals, counterparties and first and last activity."""
    staged = read_staged(spark, data, upto="tx_fee_eth")
    return rebuild_table(warehouse, "address_profiles", profile_addresses(staged))


def top_addresses(
    spark: SparkSession, data: Data, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the daily leaderboards of each chain's ten most active senders and recipients."""
    staged = read_staged(spark, data, upto="value_eth")
    return rebuild_table(warehouse, "top_addresses", rank_daily_addresses(staged))


def address_running_flow(
    spark: SparkSession, data: Data, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the daily net flow table. Running totals are 0 at the start of the loaded history."""
    staged = read_staged(spark, data, upto="tx_fee_eth")
    return rebuild_table(
        warehouse, "address_running_flow", compute_running_flows(staged)
    )


def value_concentration(spark: SparkSession, data: Data) -> DataFrame:
    """Report how concentrated each chain's ether volume is among senders."""
    return compute_concentration(read_staged(spark, data, upto="value_eth"))
