"""Test the ML models for held-out accuracy and data leakage."""

import math
from random import Random
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from chainloom.functions import utc
from chainloom.functions.transactions import block_hour, has_block_timestamp, selector
from chainloom.learning import gas_models, sender_models
from chainloom.learning.anomalies import score_unusual_transactions
from chainloom.plans.staging import read_staged
from chainloom.sources.inputs import read_input
from tests.compare import assert_same_rows
from tests.rows import DAY, address, write_inputs, transaction, values


def is_test_split():
    return F.col("block_timestamp") >= utc.start_of_day(gas_models.DEFAULT_TEST_FROM)


def test_price_forecast_beats_training_mean(spark, samples):
    priced_df = read_staged(spark, samples).where(
        (F.col("gas_price_gwei") > 0) & has_block_timestamp()
    )
    hourly_df = (
        priced_df.where(~is_test_split())
        .groupBy("chain", block_hour())
        .avg("gas_price_gwei")
    )
    baseline_df = hourly_df.groupBy("chain").avg().toDF("chain", "constant")
    joined_df = gas_models.forecast_gas_price(spark, samples).join(baseline_df, "chain")
    errors = (
        gas_models.log_error(name, "actual_gwei")
        for name in ("predicted_gwei", "constant")
    )
    model_error, baseline_error = joined_df.agg(*errors).first()
    assert model_error < baseline_error


def test_price_forecast_has_no_lookahead_leakage(spark, mixed):
    staged = read_staged(spark, mixed)
    baseline_df = gas_models.forecast_prices(staged).rows
    hours = values(baseline_df, F.unix_seconds("hour_start"))
    cutoff = F.timestamp_seconds(F.lit(hours[len(hours) // 2]))
    factor = F.when(F.col("block_timestamp") >= cutoff, 50).otherwise(1)
    inflated_df = staged.withColumn("gas_price_gwei", F.col("gas_price_gwei") * factor)
    expected, actual = (
        df.where(F.col("hour_start") <= cutoff).select(
            "chain", "hour_start", "predicted_gwei"
        )
        for df in (baseline_df, gas_models.forecast_prices(inflated_df).rows)
    )
    assert_same_rows(actual, expected)
    assert all(0 < price < math.inf for price in values(baseline_df, "predicted_gwei"))


@pytest.mark.parametrize("training_hours", [1, 12])
def test_price_forecast_uses_linear_regression_on_short_history(
    spark, inbox, monkeypatch, training_hours
):
    hours = [*range(24 - training_hours, 24), 24]
    write_inputs(
        inbox, raw_transactions=[transaction(str(hour), hour * 3600) for hour in hours]
    )
    regression_spy = Mock(wraps=gas_models.LinearRegression)
    monkeypatch.setattr(gas_models, "LinearRegression", regression_spy)
    forecasts = gas_models.forecast_gas_price(spark, inbox, test_from="2024-03-12")
    assert (
        values(forecasts, "predicted_gwei") == pytest.approx([20.0])
        and regression_spy.called
    )


def test_gas_limit_prediction_uses_row_kept_by_staging_deduplication(spark, inbox):
    long_call = "0x12345678" + "0" * 400
    short_call = "0x12345678ff"
    train_data = [(long_call, 400_000), (short_call, 30_000)] * 40
    rows = [
        transaction(str(n), input_data=a, gas_limit=b)
        for n, (a, b) in enumerate(train_data)
    ]
    rows += [
        transaction("copied", DAY, input_data=call) for call in (long_call, short_call)
    ]
    write_inputs(inbox, raw_transactions=rows)
    predictions = gas_models.predict_gas_limit(spark, inbox, test_from="2024-03-12")
    assert values(predictions, "predicted_gas") == pytest.approx([400_000], rel=0.01)


def test_gas_limit_prediction_beats_training_median(spark, samples):
    valid_df = read_staged(spark, samples).where(
        (F.col("gas_limit") > 0) & has_block_timestamp()
    )
    median = F.lit(
        valid_df.where(~is_test_split()).agg(F.median("gas_limit")).first()[0]
    )
    errors = (
        gas_models.log_error(estimate, "gas_limit")
        for estimate in ("predicted_gas", median)
    )
    model_error, median_error = (
        gas_models.predict_gas_limit(spark, samples).agg(*errors).first()
    )
    assert model_error <= 0.8 * median_error


def test_gas_limit_prediction_has_no_target_leakage(spark, mixed, as_if_large):
    staged = read_staged(spark, mixed).withColumn("input_data", gas_models.call_shape())
    limit = F.col("gas_limit")
    masked = staged.withColumn(
        "gas_limit", F.when(is_test_split() & (limit > 0), 1).otherwise(limit)
    )
    expected, actual = (
        gas_models.suggest_gas_limits(df).drop("gas_limit").toArrow()
        for df in (staged, masked)
    )
    assert_same_rows(actual, expected)
    assert expected.num_rows == staged.where(is_test_split() & (limit > 0)).count()
    assert all(0 < gas < math.inf for gas in expected["predicted_gas"].to_pylist())


def test_address_classifier_macro_recall_on_held_out_labels(spark, samples):
    predictions = sender_models.classify_addresses(spark, samples)
    is_correct = (F.col("label") == F.col("predicted_label")).cast("int")
    recalls = (
        predictions.where("held_out")
        .groupBy("label")
        .agg(F.avg(is_correct).alias("recall"))
    )
    assert np.mean(values(recalls, "recall")) >= 0.45


def test_held_out_labels_do_not_leak_into_predictions(spark, mixed):
    features = sender_models.build_sender_features(
        read_staged(spark, mixed, call_data=selector())
    )
    labels = read_input(spark, mixed, "address_labels")
    masked_label = F.when(F.col("address").rlike("[0-3]$"), "hidden").otherwise(
        F.col("label")
    )
    expected, actual = (
        sender_models.predict_labels(features, df).select("address", "predicted_label")
        for df in (labels, labels.withColumn("label", masked_label))
    )
    assert_same_rows(actual, expected)


def test_segments_explain_at_least_half_of_variance(spark, mixed):
    senders = sender_models.cluster_senders(spark, mixed).toPandas()
    features = np.log1p(senders[["tx_count", "sent_eth"]]).join(senders.call_share)
    features = (features - features.mean()) / features.std(ddof=0)
    residuals = features - features.groupby(senders.segment).transform("mean")
    assert set(senders.segment) == set(range(5))
    assert (residuals**2).sum().sum() <= (features**2).sum().sum() / 2


def test_injected_outliers_are_flagged_with_correct_reason(spark, inbox, as_if_large):
    rng = Random(0)

    def make_tx(tx_hash: str, sender: int, hour: int = 9, **overrides) -> dict:
        second = rng.randrange(3) * DAY + hour * 3600 + rng.randrange(3600)
        defaults = dict(
            from_address=address(sender), value_eth=rng.uniform(1, 2) * sender
        )
        return transaction(tx_hash, second, **defaults | overrides)

    rows = [
        make_tx(f"{sender}-{n}", sender) for sender in range(1, 6) for n in range(60)
    ]
    rows += [
        make_tx(
            "nulls",
            1,
            from_address=None,
            value_eth=None,
            gas_limit=0,
            block_timestamp=0,
        )
    ]
    outliers = [
        make_tx("value", 1, value_eth=5000.0),
        make_tx("gas_limit", 2, gas_limit=5_000_000),
        make_tx("gas_price", 3, gas_price_gwei=900.0),
        make_tx("timing", 4, hour=21),
    ]
    write_inputs(inbox, raw_transactions=rows + outliers)
    scored = score_unusual_transactions(spark, inbox).collect()
    assert len(scored) == len(rows + outliers) and all(row.score >= 0 for row in scored)
    anomaly_reasons = {row.tx_hash: row.reason for row in scored if row.is_unusual}
    assert anomaly_reasons == {row["tx_hash"]: row["tx_hash"] for row in outliers}
