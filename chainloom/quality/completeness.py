"""Completeness and ingestion latency reports for the raw table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.functions.amounts import total
from chainloom.functions.transactions import has_block_timestamp
from chainloom.functions.utc import date
from chainloom.ingest.blocks import BLOCK_KEY, get_latest_blocks, parse_valid_blocks
from chainloom.operators import quantiles
from chainloom.operators.ranges import gaps_between
from chainloom.operators.scratch import Saved
from chainloom.operators.skew import prefilter_if_broadcastable
from chainloom.sources.inputs import Data, read_input

# A row counts as late if its lag exceeds the load's default interval.
LATE_AFTER_SECONDS = 30


def find_block_gaps(raw: DataFrame) -> DataFrame:
    """Return the ranges of missing block numbers between each chain's first and last block."""
    number = F.col("block_number")
    loaded = raw.where(number > 0).select(*BLOCK_KEY).distinct()
    return gaps_between(
        loaded.withColumns({"first": number, "last": number}), ["chain"]
    )


def reconcile(responses: DataFrame, raw: DataFrame) -> DataFrame:
    """Compare the hashes in each block's latest fetch with those loaded for that block number."""
    hashes = F.col("block.transactions.hash").alias("hashes")
    fetched = Saved(
        get_latest_blocks(parse_valid_blocks(responses)).select(*BLOCK_KEY, hashes)
    )
    # An empty block keeps one row with a null hash, so that it is reported too.
    expected = fetched.rows.select(
        *BLOCK_KEY,
        F.explode_outer("hashes").alias("tx_hash"),
        F.lit(True).alias("expected")
    )
    prefiltered = prefilter_if_broadcastable(raw, fetched, BLOCK_KEY)
    loaded = prefiltered.select(*BLOCK_KEY, "tx_hash", F.lit(False).alias("expected"))
    hash_status = (
        expected.unionByName(loaded)
        .groupBy(*BLOCK_KEY, "tx_hash")
        .agg(
            F.bool_or("expected").alias("listed"),
            F.bool_or(~F.col("expected")).alias("loaded"),
        )
    )
    is_expected = F.col("listed") & F.col("tx_hash").isNotNull()
    is_loaded = F.col("loaded")
    counts = hash_status.groupBy(*BLOCK_KEY).agg(
        F.count_if(is_expected).alias("expected_count"),
        F.count_if(is_loaded).alias("loaded_count"),
        F.count_if(is_expected & ~is_loaded).alias("missing_count"),
        F.count_if(is_loaded & ~is_expected).alias("extra_count"),
        F.bool_and(is_loaded == is_expected).alias("in_sync"),
        F.bool_or("listed").alias("was_fetched"),
    )
    return counts.where("was_fetched").drop("was_fetched")


def daily_lag(raw: DataFrame) -> DataFrame:
    """Compute exact percentiles of block-to-producer lag in seconds, per chain and ingest date."""
    keys = ["chain", "ingest_date"]
    lags = raw.where(has_block_timestamp()).select(
        "chain",
        "block_timestamp",
        date("ingested_at").alias("ingest_date"),
        (F.unix_seconds("ingested_at") - F.unix_seconds("block_timestamp")).alias(
            "lag"
        ),
    )
    ranked = quantiles.ranked_values(
        lags, keys, "lag", F.max("block_timestamp").alias("newest")
    )
    return ranked.groupBy(*keys).agg(
        quantiles.group_size().alias("row_count"),
        total(F.when(F.col("lag") > LATE_AFTER_SECONDS, F.col("value_count"))).alias(
            "late_count"
        ),
        quantiles.nearest_rank("lag", 50).alias("p50_seconds"),
        quantiles.nearest_rank("lag", 99).alias("p99_seconds"),
        F.max("lag").alias("max_seconds"),
        F.max("newest").alias("newest_block_time"),
    )


def block_gap_report(spark: SparkSession, data: Data) -> DataFrame:
    """Report the block ranges that are missing from the raw table and need a backfill.

    Blocks without transactions produce no rows, so they are listed as well.
    """
    return find_block_gaps(read_input(spark, data, "raw_transactions"))


def reconcile_blocks_to_raw(spark: SparkSession, data: Data) -> DataFrame:
    """Count missing transactions, and extra ones from orphaned blocks, per fetched block."""
    return reconcile(
        read_input(spark, data, "block_responses"),
        read_input(spark, data, "raw_transactions"),
    )


def ingestion_lag(spark: SparkSession, data: Data) -> DataFrame:
    """Report the block-to-producer lag of transactions per chain and day."""
    return daily_lag(read_input(spark, data, "raw_transactions"))
