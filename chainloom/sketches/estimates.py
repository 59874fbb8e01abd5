"""Approximate aggregations using fixed-size sketches, built per task and merged by Spark."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.functions import utc
from chainloom.functions.transactions import block_date, is_address
from chainloom.marts.addresses import explode_by_party
from chainloom.plans.staging import read_staged
from chainloom.sources.inputs import Data
from chainloom.sources.warehouse import Warehouse, rebuild_table

# 2**14 registers: about 16 KB per sketch and a standard error of 0.8%.
HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2_000
PERCENT_LEVELS = [25, 50, 75, 95, 99]
# With this many counters, estimates overcount by less than 0.1% of the rows and never undercount.
TRACKED_RECIPIENTS = 4_096
HEAVY_HITTER_SHARE = 0.0075


def daily_address_sketches(staged_df: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of the active addresses per chain and day."""
    sketch = F.hll_sketch_agg("address", HLL_BITS).alias("sketch")
    return explode_by_party(staged_df).groupBy("chain", block_date()).agg(sketch)


def estimate_active_addresses(sketches_df: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate daily, weekly and all-time distinct address counts."""
    grain, day = F.col("grain"), F.col("block_date")
    period = (
        F.when(grain == "day", day)
        .when(grain == "week", utc.start_of_week(day))
        .alias("period")
    )
    return (
        sketches_df.withColumn("grain", F.explode(F.lit(["day", "week", "all"])))
        .groupBy("chain", "grain", period)
        .agg(F.min(day).alias("first_day"), F.hll_union_agg("sketch").alias("merged"))
        .select(
            "chain",
            "grain",
            F.coalesce("period", "first_day").alias("period_start"),
            F.hll_sketch_estimate("merged").alias("address_estimate"),
        )
    )


def estimate_price_quantiles(staged_df: DataFrame) -> DataFrame:
    """Estimate gas price quantiles per chain and day."""
    fractions = [level / 100 for level in PERCENT_LEVELS]
    price_quantiles = F.percentile_approx("gas_price_gwei", fractions, RANK_ACCURACY)
    daily_df = (
        staged_df.where(F.col("gas_price_gwei").isNotNull())
        .groupBy("chain", block_date())
        .agg(F.count("*").alias("tx_count"), price_quantiles.alias("prices"))
    )
    levels = F.explode(F.map_from_arrays(F.lit(PERCENT_LEVELS), "prices"))
    exploded_df = daily_df.select("*", levels.alias("percent_level", "price_gwei"))
    return exploded_df.select(
        "chain", "block_date", "percent_level", "tx_count", "price_gwei"
    )


def estimate_heavy_recipients(staged_df: DataFrame) -> DataFrame:
    """Return recipients with an estimated `HEAVY_HITTER_SHARE` or more of their chain's rows."""
    k = int(2 / HEAVY_HITTER_SHARE)
    top_recipients = F.expr(f"approx_top_k(to_address, {k}, {TRACKED_RECIPIENTS})")
    return (
        staged_df.where(is_address("to_address"))
        .groupBy("chain")
        .agg(top_recipients.alias("busiest"), F.count("*").alias("chain_total"))
        .select(
            "chain",
            F.inline("busiest").alias("to_address", "count_estimate"),
            "chain_total",
        )
        .where(F.col("count_estimate") >= HEAVY_HITTER_SHARE * F.col("chain_total"))
    )


def approx_active_addresses(
    spark: SparkSession, data: Data, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store a mergeable sketch per chain and day, and use them to estimate active addresses."""
    sketches_df = daily_address_sketches(read_staged(spark, data, upto="to_address"))
    return estimate_active_addresses(
        rebuild_table(warehouse, "daily_address_sketches", sketches_df)
    )


def approx_gas_quantiles(spark: SparkSession, data: Data) -> DataFrame:
    """Estimate daily gas price quantiles for fee recommendations, with at most 0.05% rank error."""
    return estimate_price_quantiles(read_staged(spark, data, upto="gas_price_gwei"))


def approx_heavy_recipients(spark: SparkSession, data: Data) -> DataFrame:
    """Find the heavy-hitter recipients on each chain.

    Includes every recipient with at least 1% of the chain's transactions and none below 0.5%.
    """
    return estimate_heavy_recipients(read_staged(spark, data, upto="to_address"))
