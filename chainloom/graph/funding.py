"""Trace each address's chain of first funders back to its root."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.functions.transactions import explode_sides, has_block_timestamp
from chainloom.marts.flows import read_transfers
from chainloom.operators.iterate import iterate_until_converged
from chainloom.operators.scratch import Saved
from chainloom.operators.skew import find_hot_keys, salted_join, with_group_totals
from chainloom.sources.inputs import Data


def find_first_funders(transfers: DataFrame) -> DataFrame:
    """Return each `address` with its first `funder`, or null if it had already sent ether by then."""
    is_sender = F.col("side") == "sender"
    payment = F.struct("block_timestamp", "tx_hash", "counterparty")
    first_transfers = (
        transfers.where(has_block_timestamp())
        .select("block_timestamp", "tx_hash", explode_sides())
        .groupBy("address")
        .agg(
            F.min(F.when(~is_sender, payment)).alias("funding"),
            F.min(F.when(is_sender, F.col("block_timestamp"))).alias("first_sent"),
        )
    )
    already_funded = F.col("first_sent") <= F.col("funding.block_timestamp")
    funder = F.when(already_funded, None).otherwise(F.col("funding.counterparty"))
    return first_transfers.select("address", funder.alias("funder"))


def build_funding_families(funders: DataFrame) -> DataFrame:
    """Add each address's `root_address`, its `depth` from the root and the root's `family_size`.

    Uses pointer jumping: each iteration replaces an address's farthest known ancestor with that
    ancestor's own, doubling the distance covered.
    """

    def pointer_jump(state: Saved) -> DataFrame:
        rows = state.rows
        ancestors = rows.select("address", "root_address", "depth", "active")
        joined = salted_join(
            rows.where("active"),
            ancestors.toDF("root_address", "next_root", "further", "goes_on"),
            ["root_address"],
            find_hot_keys(state, "root_address"),
        )
        depth = F.col("depth") + F.col("further")
        updated = joined.select("address", "funder", "next_root", depth, "goes_on")
        return rows.where("NOT active").union(updated)

    is_funded = F.col("funder").isNotNull()
    initial = funders.withColumns(
        {
            "root_address": F.coalesce("funder", "address"),
            "depth": is_funded.cast("int"),
            "active": is_funded,
        }
    )
    converged = iterate_until_converged(initial, pointer_jump)
    families = with_group_totals(converged, "root_address", family_size=F.count("*"))
    return families.select("address", "funder", "root_address", "depth", "family_size")


def funding_roots(spark: SparkSession, data: Data) -> DataFrame:
    """Group wallets by their root funding source, found by tracing first funders."""
    return build_funding_families(find_first_funders(read_transfers(spark, data)))
