"""Ether flows between address pairs and between address labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.functions import utc
from chainloom.functions.amounts import total
from chainloom.functions.transactions import (
    block_date,
    has_block_timestamp,
    is_transfer,
)
from chainloom.operators.as_of import as_of_join
from chainloom.operators.scratch import Saved
from chainloom.operators.skew import find_hot_keys, skew_aware_join, salted_join
from chainloom.plans.staging import read_staged
from chainloom.sources.inputs import Data, read_input
from chainloom.sources.warehouse import Warehouse, rebuild_table


def read_transfers(spark: SparkSession, data: Data) -> DataFrame:
    """Read the staged transactions that transfer ether between two distinct addresses."""
    return read_staged(spark, data, upto="value_eth").where(is_transfer())


def flows_by_pair(transfers: DataFrame) -> DataFrame:
    """Count transfers and sum ether in each direction, per chain and unordered address pair."""
    a_to_b = F.col("from_address") < F.col("to_address")
    value = F.col("value_eth")
    return transfers.groupBy(
        "chain",
        F.least("from_address", "to_address").alias("address_a"),
        F.greatest("from_address", "to_address").alias("address_b"),
    ).agg(
        F.count_if(a_to_b).alias("a_to_b_count"),
        F.count_if(~a_to_b).alias("b_to_a_count"),
        total(F.when(a_to_b, value)).alias("a_to_b_eth"),
        total(F.when(~a_to_b, value)).alias("b_to_a_eth"),
        F.max("block_timestamp").alias("last_transfer"),
    )


def find_return_transfers(
    transfers: DataFrame, within_seconds: int = utc.DAY
) -> DataFrame:
    """Find transfers with a return transfer within `within_seconds`, keeping the earliest match."""
    join_keys = ["from_address", "to_address", "chain"]
    time_col = "block_timestamp"
    timestamped = Saved(
        transfers.where(has_block_timestamp()).select(
            *join_keys, time_col, "tx_hash", "value_eth"
        )
    )
    # Few address pairs are bidirectional, and only their transfers need to be sorted by time.
    bidirectional = flows_by_pair(timestamped.rows).where(
        "a_to_b_count > 0 AND b_to_a_count > 0"
    )
    directions = F.stack(F.lit(2), "address_a", "address_b", "address_b", "address_a")
    outbound = Saved(
        skew_aware_join(
            timestamped,
            bidirectional.select(directions, "chain").toDF(*join_keys),
            *join_keys,
        )
    ).rows
    timestamped.discard()
    inbound = outbound.withColumns(
        {"from_address": F.col(join_keys[1]), "to_address": F.col(join_keys[0])}
    )
    joined = as_of_join(
        outbound,
        inbound,
        join_keys,
        time_col,
        time_col,
        forward=True,
        strict=True,
        within_seconds=within_seconds,
    )
    return_tx = F.col("match")
    return joined.where(return_tx.isNotNull()).select(
        "tx_hash",
        "chain",
        "value_eth",
        return_tx["tx_hash"].alias("return_tx_hash"),
        return_tx["value_eth"].alias("return_value_eth"),
        (F.unix_seconds(return_tx[time_col]) - F.unix_seconds(time_col)).alias(
            "seconds_apart"
        ),
    )


def flows_by_label(transfers: DataFrame, labels: DataFrame) -> DataFrame:
    """Count transfers and sum ether per chain, day and label pair."""
    pairs = Saved(
        transfers.groupBy("chain", block_date(), "from_address", "to_address").agg(
            F.count("*").alias("transfers"), F.sum("value_eth").alias("ether")
        )
    )
    flows = pairs.rows
    # The labels table grows with the address count, so let Spark decide whether to broadcast it.
    for side in ("from", "to"):
        join_key = f"{side}_address"
        side_labels = labels.select("address", "label").toDF(join_key, f"{side}_label")
        flows = salted_join(
            flows, side_labels, [join_key], find_hot_keys(pairs, join_key), "left"
        )
    return (
        flows.fillna("unlabelled", ["from_label", "to_label"])
        .groupBy("chain", "block_date", "from_label", "to_label")
        .agg(
            F.sum("transfers").alias("transfer_count"),
            F.sum("ether").alias("total_value_eth"),
        )
    )


def pair_flows(
    spark: SparkSession, data: Data, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the edge table of the payment graph."""
    return rebuild_table(
        warehouse, "pair_flows", flows_by_pair(read_transfers(spark, data))
    )


def round_trip_transfers(spark: SparkSession, data: Data) -> DataFrame:
    """Report transfers followed by a return transfer within a day, a sign of wash trading."""
    return find_return_transfers(read_transfers(spark, data))


def label_flows(
    spark: SparkSession, data: Data, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the table of daily flows between address labels, such as exchange inflows."""
    flows = flows_by_label(
        read_transfers(spark, data), read_input(spark, data, "address_labels")
    )
    return rebuild_table(warehouse, "label_flows", flows)
