"""Anomaly scoring of transactions against chain and sender baselines."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.functions import utc
from chainloom.functions.transactions import block_hour, has_block_timestamp
from chainloom.marts.gas import HOUR_KEY
from chainloom.operators.scratch import Saved
from chainloom.operators.skew import (
    HotKeys,
    find_hot_keys,
    skew_aware_join,
    salted_join,
    with_group_totals,
)
from chainloom.plans.staging import read_staged
from chainloom.sources.inputs import Data

OUTPUT_COLUMNS = ("tx_hash", "chain", "from_address", "block_timestamp")
SENDER_KEY = ("chain", "sender")
AMOUNT_FEATURES = ("value", "gas_limit", "gas_price")
# Time of day is encoded cyclically so that 23:59 is close to 00:01.
TIME_FEATURES = ("clock_x", "clock_y")
FEATURES = (*AMOUNT_FEATURES, *TIME_FEATURES)

# Weight of the chain-level prior in each sender's baseline, as a number of transactions.
PRIOR_ROWS = 5
# Variance floor, so that tiny deviations are not flagged for senders with constant values.
MIN_VARIANCE = 0.01
ANOMALY_THRESHOLD = 4.0


def _extract_features(staged: DataFrame) -> DataFrame:
    """Extract each transaction's log-amount and time-of-day features."""
    epoch_seconds = F.when(has_block_timestamp(), F.unix_seconds("block_timestamp"))
    angle = epoch_seconds % utc.DAY * (2 * math.pi / utc.DAY)
    return staged.select(
        *OUTPUT_COLUMNS,
        F.coalesce("from_address", F.lit("")).alias("sender"),
        # The logarithm is null for zero amounts, which carry no information about magnitude.
        F.log("value_eth").alias("value"),
        F.log("gas_limit").alias("gas_limit"),
        F.when(has_block_timestamp(), F.log("gas_price_gwei")).alias("gas_price"),
        F.cos(angle).alias("clock_x"),
        F.sin(angle).alias("clock_y"),
        block_hour(),
    )


def _normalise_gas_price(features: Saved) -> DataFrame:
    """Subtract the chain's hourly mean from the log gas price so that congestion is not flagged."""
    hourly_means = Saved(
        features.rows.groupBy(*HOUR_KEY).agg(F.avg("gas_price").alias("going_rate"))
    )
    joined = skew_aware_join(features, hourly_means.rows, *HOUR_KEY)
    return joined.withColumn("gas_price", F.col("gas_price") - F.col("going_rate"))


def _with_baseline_stats(features: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Add each feature's count, sum and sum of squares, per sender and per chain."""
    aggregations = {}
    for name in FEATURES:
        aggregations[f"{name}_count"] = F.count(name)
        aggregations[f"{name}_sum"] = F.sum(name)
        aggregations[f"{name}_squares"] = F.sum(F.col(name) * F.col(name))
    sender_aggregations = (
        aggregate.alias(name) for name, aggregate in aggregations.items()
    )
    sender_stats = Saved(features.groupBy(*SENDER_KEY).agg(*sender_aggregations))
    baselines = with_group_totals(
        sender_stats, "chain", **{f"chain_{name}": F.sum(name) for name in aggregations}
    )
    return salted_join(features, baselines, SENDER_KEY, hot_keys)


def _squared_deviation(name: str) -> Column:
    """Return a feature's squared z-score against the sender's other rows and the chain prior."""
    value = F.col(name)

    def estimate_moment(stat: str, row_contribution: Column) -> Column:
        # Exclude the current row so that an outlier does not inflate its own baseline.
        leave_one_out_sum = F.col(f"{name}_{stat}") - row_contribution
        chain_prior = F.try_divide(f"chain_{name}_{stat}", f"chain_{name}_count")
        return (leave_one_out_sum + PRIOR_ROWS * chain_prior) / (
            F.col(f"{name}_count") - 1 + PRIOR_ROWS
        )

    mean = estimate_moment("sum", value)
    variance = F.greatest(
        estimate_moment("squares", value * value) - mean * mean, F.lit(MIN_VARIANCE)
    )
    return (value - mean) * (value - mean) / variance


def score_transactions(staged: DataFrame) -> DataFrame:
    """Compute each transaction's per-feature scores, in standard deviations, and overall score.

    `score` is the Euclidean norm of the four feature scores, and `reason` names the largest. A
    feature score that cannot be computed is null. `is_unusual` flags overall scores of 4 or more.
    """
    features = Saved(_extract_features(staged))
    z_scores = {name: F.sqrt(_squared_deviation(name)) for name in AMOUNT_FEATURES}
    z_scores["timing"] = F.sqrt(
        sum(map(_squared_deviation, TIME_FEATURES)) / len(TIME_FEATURES)
    )
    scored = _with_baseline_stats(
        _normalise_gas_price(features), find_hot_keys(features, *SENDER_KEY)
    ).select(
        *OUTPUT_COLUMNS,
        *(z_score.alias(f"{name}_score") for name, z_score in z_scores.items()),
    )
    filled_scores = {name: F.coalesce(f"{name}_score", F.lit(0.0)) for name in z_scores}
    named_scores = (
        F.struct(filled_scores[name].alias("size"), F.lit(name).alias("name"))
        for name in filled_scores
    )
    score = F.col("score")
    return (
        scored.withColumn("score", F.sqrt(sum(z * z for z in filled_scores.values())))
        .withColumn("reason", F.when(score > 0, F.greatest(*named_scores)["name"]))
        .withColumn("is_unusual", score >= ANOMALY_THRESHOLD)
    )


def score_unusual_transactions(spark: SparkSession, data: Data) -> DataFrame:
    """Score each staged transaction's value, gas and time of day against its sender's baseline.

    A sender with little history is scored mostly against the chain-level baseline.
    """
    return score_transactions(read_staged(spark, data, upto="gas_price_gwei"))
