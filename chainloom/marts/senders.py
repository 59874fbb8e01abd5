"""Sender growth and retention metrics for each chain."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainloom.functions import utc
from chainloom.functions.transactions import block_date, is_address, has_block_timestamp
from chainloom.plans.staging import read_staged
from chainloom.sources.inputs import Data
from chainloom.sources.warehouse import Warehouse, rebuild_table


def _filter_valid_senders(staged_df: DataFrame) -> DataFrame:
    return staged_df.where(is_address("from_address") & has_block_timestamp())


def count_active_senders(staged_df: DataFrame) -> DataFrame:
    """Count active, new and seven-day active senders per chain and day."""
    sender_days_df = (
        _filter_valid_senders(staged_df)
        .select("chain", "from_address", block_date())
        .distinct()
    )
    sender_window = Window.partitionBy("from_address", "chain").orderBy("block_date")
    # An active day counts for a week or until the sender's next one, to avoid double counting.
    days_until_next = F.datediff(F.lead("block_date").over(sender_window), "block_date")
    spans_df = sender_days_df.select(
        "chain",
        "block_date",
        F.lag("block_date").over(sender_window).isNull().alias("is_new"),
        F.least(days_until_next, F.lit(7)).alias("span"),
    )
    counts_df = spans_df.groupBy("chain", "block_date", "span").agg(
        F.count("*").alias("senders"), F.count_if("is_new").alias("newcomers")
    )
    is_same_day = F.col("age") == 0
    return (
        counts_df.withColumn("age", F.explode(F.sequence(F.lit(0), F.col("span") - 1)))
        .groupBy("chain", F.date_add("block_date", "age").alias("block_date"))
        .agg(
            F.sum(F.when(is_same_day, F.col("senders"))).alias("active_senders"),
            F.sum(F.when(is_same_day, F.col("newcomers"))).alias("new_senders"),
            F.sum("senders").alias("active_senders_7d"),
        )
        .where(F.col("active_senders").isNotNull())
    )


def cohort_retention(staged_df: DataFrame) -> DataFrame:
    """Compute weekly sender retention per chain, with cohorts defined by first active week."""
    week = utc.start_of_week(utc.date("block_timestamp")).alias("week")
    sender_weeks_df = (
        _filter_valid_senders(staged_df)
        .select("chain", "from_address", week)
        .distinct()
    )
    first_week = F.min("week").over(Window.partitionBy("from_address", "chain"))
    weeks_later = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    )
    cohort_counts_df = (
        sender_weeks_df.withColumn("cohort_week", first_week)
        .groupBy("chain", "cohort_week", weeks_later)
        .agg(F.count("*").alias("active_senders"))
    )
    # Every member is active in the cohort's first week, so the maximum is the cohort size.
    cohort_size = F.max("active_senders").over(
        Window.partitionBy("chain", "cohort_week")
    )
    return cohort_counts_df.withColumns(
        {"cohort_size": cohort_size, "retention": F.col("active_senders") / cohort_size}
    )


def find_cross_chain_senders(
    staged_df: DataFrame, chain_a: str = "ethereum", chain_b: str = "base"
) -> DataFrame:
    """Return the addresses that send on both chains, with the chain each one used first."""
    chain_filters = {chain: F.col("chain") == chain for chain in (chain_a, chain_b)}
    timestamp = F.col("block_timestamp")
    senders_df = (
        _filter_valid_senders(staged_df)
        .groupBy(F.col("from_address").alias("address"))
        .agg(
            *(
                F.count_if(is_on_chain).alias(f"{chain}_count")
                for chain, is_on_chain in chain_filters.items()
            ),
            *(
                F.min(F.when(is_on_chain, timestamp)).alias(f"{chain}_first")
                for chain, is_on_chain in chain_filters.items()
            ),
        )
    )
    first_seen_a = F.col(f"{chain_a}_first")
    first_seen_b = F.col(f"{chain_b}_first")
    first_chain = F.when(first_seen_a < first_seen_b, chain_a).when(
        first_seen_b < first_seen_a, chain_b
    )
    cross_chain_df = senders_df.where(
        first_seen_a.isNotNull() & first_seen_b.isNotNull()
    )
    return cross_chain_df.withColumn("first_chain", first_chain.otherwise("both"))


def active_senders_daily(
    spark: SparkSession, data: Data, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the table of exact daily active, new and seven-day active senders."""
    staged_df = read_staged(spark, data, upto="from_address")
    return rebuild_table(
        warehouse, "active_senders_daily", count_active_senders(staged_df)
    )


def weekly_retention(
    spark: SparkSession, data: Data, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the table of weekly sender retention by cohort."""
    staged_df = read_staged(spark, data, upto="from_address")
    return rebuild_table(warehouse, "weekly_retention", cohort_retention(staged_df))


def cross_chain_senders(spark: SparkSession, data: Data) -> DataFrame:
    """Return the addresses that send on both ethereum and base, with the chain each used first."""
    return find_cross_chain_senders(read_staged(spark, data, upto="from_address"))
