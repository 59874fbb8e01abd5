"""Trace ether forward in time from flagged addresses.

Laundered funds pass through thousands of new wallets in sequence, and a naive search would need an
iteration for each. A wallet with a single payer is treated as a relay, however often it is paid:
each outgoing transfer can be joined in advance to the latest earlier incoming one. The search
then runs on the resulting contracted path segments, skipping over the relays.
"""

from functools import cache

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainloom.functions import utc
from chainloom.functions.transactions import has_block_timestamp
from chainloom.marts.flows import read_transfers
from chainloom.operators.as_of import as_of_join
from chainloom.operators.iterate import join_active, iterate_until_converged
from chainloom.operators.scratch import Saved, scratch_scope
from chainloom.operators.skew import find_hot_keys, skew_aware_join
from chainloom.sources.inputs import Data, read_flagged

# A leg is a path segment of `length` strictly time-ordered transfers from `address` to `payee`.
LEG_COLUMNS = ["address", "payee", "leaves_at", "arrives_at", "length"]


def _extend_back(legs: DataFrame, inbound_legs: DataFrame) -> DataFrame:
    """Prepend the latest earlier inbound leg to each `active` leg (one that starts at a relay).

    Active legs with no match are dropped.
    """
    prior_legs = inbound_legs.select(
        F.col("payee").alias("address"),
        "arrives_at",
        F.struct(*LEG_COLUMNS, "active").alias("prior"),
    )
    joined = as_of_join(
        legs.where("active"),
        prior_legs,
        ["address"],
        "leaves_at",
        "arrives_at",
        strict=True,
    )
    prior = F.col("match.prior")
    prior_columns = {name: prior[name] for name in ("address", "leaves_at", "active")}
    extended = joined.withColumns(
        {**prior_columns, "length": prior["length"] + F.col("length")}
    )
    return legs.where("NOT active").unionByName(
        extended.where(prior.isNotNull()).drop("match")
    )


def _build_legs(transfers: DataFrame, sources: DataFrame) -> Saved:
    """Extend each valid transfer backwards through relays, doubling the distance per iteration."""
    time_col = "block_timestamp"
    timestamped = (
        transfers.where(has_block_timestamp())
        .select("from_address", "to_address", time_col)
        .distinct()
    )
    with scratch_scope() as retained:
        payments = Saved(timestamped.select("*", time_col, F.lit(1)).toDF(*LEG_COLUMNS))
        has_single_payer = (F.min("address") == F.max("address")).alias("active")
        payees = (
            payments.rows.groupBy("payee")
            .agg(has_single_payer)
            .toDF("address", "active")
        )
        relays = payees.where("active").join(sources, "address", "left_anti")
        with_relay_flag = Saved(
            skew_aware_join(payments, relays, "address", how="left").fillna(
                {"active": False}
            )
        )
        initial = skew_aware_join(
            with_relay_flag, relays.select(F.col("address").alias("payee")), "payee"
        )
        inbound_legs = iterate_until_converged(
            initial, lambda state: _extend_back(state.rows, state.rows)
        )
        retained.append(
            legs := Saved(
                _extend_back(with_relay_flag.rows, inbound_legs.rows).select(
                    *LEG_COLUMNS
                )
            )
        )
    return legs


def trace_funds(transfers: DataFrame, sources: DataFrame) -> DataFrame:
    """Find the addresses reachable from any source `address` by strictly time-ordered transfers.

    Each address keeps the Pareto frontier of its arrivals by time and hop count, and propagates
    the new ones. The earliest gives `first_reached`, and the shortest gives `min_hops`.
    """
    legs = _build_legs(transfers, sources)
    get_hot_keys = cache(lambda: find_hot_keys(legs, "address"))
    reached = F.col("reached")
    hops_window = Window.partitionBy("address").orderBy("hops")
    earliest_with_fewer_hops = F.min(reached).over(
        hops_window.rowsBetween(Window.unboundedPreceding, -1)
    )

    def step(state: Saved) -> DataFrame:
        outbound_legs = join_active(legs.rows, state, "address", get_hot_keys).where(
            F.col("leaves_at") > reached
        )
        candidates = outbound_legs.select(
            "payee", F.col("hops") + F.col("length"), "arrives_at", F.lit(True)
        )
        is_new = ~F.min(reached).eqNullSafe(F.min(F.when(~F.col("active"), reached)))
        # Aggregate first so the window has one row per hop count, however often the address is paid.
        return (
            state.rows.withColumn("active", F.lit(False))
            .union(candidates)
            .groupBy("address", "hops")
            .agg(F.min(reached).alias("reached"), is_new.alias("active"))
            .withColumn("beaten", earliest_with_fewer_hops <= reached)
            .where("beaten IS NOT TRUE")
            .drop("beaten")
        )

    initial = sources.select("address", F.lit(0), utc.from_epoch_micros(0), F.lit(True))
    converged = iterate_until_converged(
        initial.toDF("address", "hops", "reached", "active"), step
    )
    legs.discard()
    aggregations = (
        F.min(reached).alias("first_reached"),
        F.min("hops").alias("min_hops"),
    )
    return (
        converged.rows.groupBy("address")
        .agg(*aggregations)
        .where(F.col("min_hops") > 0)
    )


def trace_flagged_funds(spark: SparkSession, data: Data) -> DataFrame:
    """Find addresses that flagged funds could have reached, with earliest time and minimum hops."""
    return trace_funds(read_transfers(spark, data), read_flagged(spark, data))
