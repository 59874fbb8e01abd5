"""Gas price forecasting and gas limit prediction."""

import logging
import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.functions import utc
from chainloom.functions.transactions import has_block_timestamp, selector
from chainloom.marts.gas import hourly_prices, explode_trailing_hours
from chainloom.operators.scratch import Saved
from chainloom.operators.skew import find_hot_keys, salted_join
from chainloom.plans.staging import read_staged
from chainloom.sources.inputs import Data

log = logging.getLogger(__name__)

# Train/test split: rows before this UTC date are used for training, the rest for testing.
DEFAULT_TEST_FROM = "2024-03-25"

HISTORY_HOURS = 48
HALF_LIVES_HOURS = (0.5, 3, 24)
# The predicted log price is clipped to within this distance of the chain's mean log price.
MAX_LOG_SWING = 10.0

# Grouping keys, from coarsest to finest. Each level refines the previous level's estimate.
GAS_GROUPS = (
    ("is_creation", "size_class"),
    ("is_creation", "selector", "size_class"),
    ("to_address", "selector", "size_class"),
)
# Shrinkage strength: a group's median only nears full weight with many more rows than this.
PRIOR_ROWS = 1.0


def log_error(predicted: Column | str, actual: Column | str) -> Column:
    """Return an aggregate for the mean absolute log error, |ln(predicted / actual)|."""
    return F.avg(F.abs(F.log(predicted) - F.log(actual)))


def _build_price_features(hours: DataFrame) -> tuple[DataFrame, list[str]]:
    """Build hourly features: exponentially weighted means of past `swing`, and time of day."""
    age = F.col("age")
    ewma_cols = []
    for index, half_life in enumerate(HALF_LIVES_HOURS):
        weight = F.when(age > 0, F.pow(0.5, (age - 1) / half_life)).otherwise(0.0)
        # The constant shrinks the mean towards the baseline price when recent hours are missing.
        mean = F.sum(weight * F.col("swing")) / (F.sum(weight) + 0.01)
        ewma_cols.append(mean.alias(f"recent_{index}"))
    current = F.max(
        F.when(age == 0, F.struct("actual_gwei", "swing", "usual", "constant_gwei"))
    )
    features_df = (
        explode_trailing_hours(hours, HISTORY_HOURS)
        .groupBy("chain", "hour")
        .agg(current.alias("own"), *ewma_cols)
        .where(F.col("own").isNotNull())
    )
    angle = F.col("hour") % 24 * (2 * math.pi / 24)
    fourier_terms = {
        f"{trig_fn.__name__}_{harmonic}": trig_fn(angle * harmonic)
        for trig_fn in (F.sin, F.cos)
        for harmonic in (1, 2)
    }
    names = [f"recent_{index}" for index in range(len(ewma_cols))] + list(fourier_terms)
    return (
        features_df.withColumns(fourier_terms).select("chain", "hour", "own.*", *names),
        names,
    )


def forecast_prices(staged: DataFrame, test_from: str = DEFAULT_TEST_FROM) -> Saved:
    """Forecast the gas price for each hour from `test_from` onwards, using the preceding hours.

    A single ridge regression across all chains predicts the deviation from each chain's mean log
    price. The `model_error` and `constant_error` metrics compare it with a baseline that always
    predicts the chain's mean training price.
    """
    is_training = F.col("hour") < utc.period(utc.start_of_day(test_from), utc.HOUR)
    price = (F.col("price_sum") / F.col("price_count")).alias("actual_gwei")
    hours = Saved(hourly_prices(staged).select("chain", "hour", price)).rows
    baselines = (
        hours.where(is_training)
        .groupBy("chain")
        .agg(F.avg(F.log("actual_gwei")), F.avg("actual_gwei"))
        .toDF("chain", "usual", "constant_gwei")
    )
    deviations = hours.join(baselines, "chain").withColumn(
        "swing", F.log("actual_gwei") - F.col("usual")
    )
    features_df, feature_cols = _build_price_features(deviations)
    examples = Saved(features_df)

    df = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        examples.rows
    )
    # Only chains with training data have examples, so there may be nothing to fit or forecast.
    if examples.count:
        regression = LinearRegression(labelCol="swing", regParam=0.01, solver="normal")
        df = regression.fit(df.where(is_training)).transform(df)
    else:
        df = df.withColumn("prediction", F.lit(None).cast("double"))
    deviation = F.greatest(
        F.least("prediction", F.lit(MAX_LOG_SWING)), F.lit(-MAX_LOG_SWING)
    )
    forecasts = df.where(~is_training).select(
        "chain",
        F.timestamp_seconds(F.col("hour") * utc.HOUR).alias("hour_start"),
        "actual_gwei",
        F.exp(F.col("usual") + deviation).alias("predicted_gwei"),
        "constant_gwei",
    )
    return Saved(
        forecasts,
        model_error=log_error("predicted_gwei", "actual_gwei"),
        constant_error=log_error("constant_gwei", "actual_gwei"),
    )


def call_shape() -> Column:
    """Extract the method selector and total length of `input_data` for the gas limit model."""
    return F.struct(selector().alias("selector"), F.length("input_data").alias("chars"))


def suggest_gas_limits(
    transactions: DataFrame, test_from: str = DEFAULT_TEST_FROM
) -> DataFrame:
    """Predict the gas limit of each transaction from `test_from` onwards, using earlier ones.

    `transactions` holds staged rows with `input_data` replaced by `call_shape()`. The model is a
    hierarchy of median log gas limits, from the global median down to each contract method. One
    parameter per method is too many for a single machine, so the model is kept in DataFrames.
    """
    features = {
        "is_creation": F.col("to_address").eqNullSafe(""),
        "to_address": F.coalesce("to_address", F.lit("unknown")),
        "selector": F.coalesce(F.lower("input_data.selector"), F.lit("unknown")),
        "size_class": F.coalesce(F.floor(F.log2("input_data.chars") * 2), F.lit(-1)),
        "is_training": F.col("block_timestamp") < utc.start_of_day(test_from),
    }
    valid_df = transactions.where(
        (F.col("gas_limit") > 0) & has_block_timestamp()
    ).withColumns(features)
    examples = Saved(valid_df.select("tx_hash", "gas_limit", *features))
    train_df = examples.rows.where("is_training")
    median = F.percentile_approx(F.log("gas_limit"), 0.5, 200)
    global_median = train_df.agg(median).first()[0]

    df = examples.rows.where(~F.col("is_training") & F.lit(global_median is not None))
    df = df.withColumn("estimate", F.lit(global_median).cast("double"))
    for keys in GAS_GROUPS:
        weight = F.count("*") / (F.count("*") + PRIOR_ROWS)
        group_stats = train_df.groupBy(*keys).agg(
            median.alias("median"), weight.alias("trust")
        )
        correction = F.coalesce(
            F.col("trust") * (F.col("median") - F.col("estimate")), F.lit(0)
        )
        df = salted_join(df, group_stats, keys, find_hot_keys(examples, *keys), "left")
        df = df.withColumn("estimate", F.col("estimate") + correction).drop(
            "median", "trust"
        )
    return df.select("tx_hash", "gas_limit", F.exp("estimate").alias("predicted_gas"))


def forecast_gas_price(
    spark: SparkSession, data: Data, test_from: str = DEFAULT_TEST_FROM
) -> DataFrame:
    """Return one-hour-ahead forecasts of each chain's mean gas price, with the actual prices.

    Logs the test error of the model and of a constant baseline.
    """
    forecasts = forecast_prices(
        read_staged(spark, data, upto="gas_price_gwei"), test_from
    )
    log.info(
        "mean absolute log error: %(model_error)s; of a constant forecast: %(constant_error)s",
        forecasts.measures,
    )
    return forecasts.rows.drop("constant_gwei")


def predict_gas_limit(
    spark: SparkSession, data: Data, test_from: str = DEFAULT_TEST_FROM
) -> DataFrame:
    """Predict a gas limit for each test-period transaction from its recipient and call data."""
    transactions = read_staged(spark, data).withColumn("input_data", call_shape())
    return suggest_gas_limits(transactions, test_from)
