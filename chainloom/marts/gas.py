"""Gas prices and fees over time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.functions import utc
from chainloom.functions.amounts import total
from chainloom.functions.transactions import block_hour, has_block_timestamp
from chainloom.operators import quantiles
from chainloom.operators.as_of import as_of_join
from chainloom.operators.scratch import Saved
from chainloom.operators.skew import find_hot_keys, salted_join
from chainloom.plans.staging import read_staged
from chainloom.sources.inputs import Data
from chainloom.sources.warehouse import Warehouse, rebuild_table

HOUR_KEY = ["chain", "hour_start"]


def price_percentiles(staged: DataFrame) -> DataFrame:
    """Compute the min, max and exact p10, p50 and p90 gas prices per chain and hour."""
    price_col = "gas_price_gwei"
    ranked = quantiles.ranked_values(
        staged.select("chain", block_hour(), price_col), HOUR_KEY, price_col
    )
    return ranked.groupBy(*HOUR_KEY).agg(
        quantiles.group_size().alias("tx_count"),
        F.min(price_col).alias("min_gwei"),
        *(
            quantiles.interpolated_percentile(price_col, pct).alias(f"p{pct}_gwei")
            for pct in (10, 50, 90)
        ),
        F.max(price_col).alias("max_gwei"),
    )


def hourly_prices(staged: DataFrame) -> DataFrame:
    """Count and sum gas prices per chain and `hour` since the epoch.

    System transactions (zero gas price) and rows without a known timestamp are excluded.
    """
    paid_txs = staged.where((F.col("gas_price_gwei") > 0) & has_block_timestamp())
    return paid_txs.groupBy(
        "chain", utc.period("block_timestamp", utc.HOUR).alias("hour")
    ).agg(F.count("*").alias("price_count"), F.sum("gas_price_gwei").alias("price_sum"))


def explode_trailing_hours(hourly: DataFrame, trailing_hours: int) -> DataFrame:
    """Explode each row into its own hour and the next `trailing_hours`, with `age` as the offset."""
    exploded = hourly.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(trailing_hours)))
    )
    return exploded.withColumn("hour", F.col("hour") + F.col("age"))


def price_trend(staged: DataFrame, trailing_hours: int = 24) -> DataFrame:
    """Compare each hour's mean gas price with the transaction-weighted trailing mean."""
    is_current = F.col("age") == 0
    count = F.col("price_count")
    price_sum = F.col("price_sum")
    trend = (
        explode_trailing_hours(hourly_prices(staged), trailing_hours)
        .groupBy(
            "chain", F.timestamp_seconds(F.col("hour") * utc.HOUR).alias("hour_start")
        )
        .agg(
            F.max(F.when(is_current, price_sum / count)).alias("avg_gwei"),
            total(F.when(~is_current, count)).alias("trailing_count"),
            (
                F.sum(F.when(~is_current, price_sum))
                / F.sum(F.when(~is_current, count))
            ).alias("trailing_avg_gwei"),
        )
        .where(F.col("avg_gwei").isNotNull())
    )
    return trend.withColumn(
        "spike_ratio", F.try_divide("avg_gwei", "trailing_avg_gwei")
    )


def compare_fees(
    staged: DataFrame, chain: str = "base", reference_chain: str = "ethereum"
) -> DataFrame:
    """Compare each fee on `chain` with the mean fee of the then-latest `reference_chain` block."""
    time_col = "block_timestamp"
    fee_col = "tx_fee_eth"
    paid_txs = staged.where(
        (F.col(fee_col) > 0)
        & has_block_timestamp()
        & F.col("chain").isin(chain, reference_chain)
    )
    saved = Saved(paid_txs.select("chain", "tx_hash", time_col, fee_col))
    chain_txs = saved.rows.where(F.col("chain") == chain)
    reference_fees = (
        saved.rows.where(F.col("chain") == reference_chain)
        .groupBy(time_col)
        .agg(F.avg(fee_col).alias(fee_col))
    )
    # Run the as-of join on distinct block timestamps only, then join back to the transactions.
    latest_fees = as_of_join(
        chain_txs.select("chain", time_col).distinct(),
        reference_fees.withColumn("chain", F.lit(chain)),
        ["chain"],
        row_time=time_col,
        event_time=time_col,
    )
    return salted_join(
        chain_txs, latest_fees.drop("chain"), [time_col], find_hot_keys(saved, time_col)
    ).select(
        "tx_hash",
        time_col,
        fee_col,
        F.col("match")[time_col].alias(f"{reference_chain}_time"),
        F.col("match")[fee_col].alias(f"{reference_chain}_fee_eth"),
        (F.col("match")[fee_col] / F.col(fee_col)).alias("fee_ratio"),
    )


def hourly_gas_percentiles(
    spark: SparkSession, data: Data, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the gas tracker table: exact gas price percentiles per chain and hour."""
    staged = read_staged(spark, data, upto="gas_price_gwei")
    return rebuild_table(warehouse, "hourly_gas_percentiles", price_percentiles(staged))


def gas_price_trend(spark: SparkSession, data: Data) -> DataFrame:
    """Report each hour's mean gas price relative to the preceding 24 hours to detect congestion."""
    return price_trend(read_staged(spark, data, upto="gas_price_gwei"))


def chain_fee_comparison(spark: SparkSession, data: Data) -> DataFrame:
    """Compare each Base transaction's fee with the mean Ethereum fee as of its timestamp."""
    return compare_fees(read_staged(spark, data, upto="tx_fee_eth"))
