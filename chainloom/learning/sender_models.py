"""Classification and clustering of senders by their behaviour."""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.functions.amounts import total
from chainloom.functions.transactions import (
    has_call_data,
    is_address,
    has_block_timestamp,
    selector,
)
from chainloom.marts.addresses import explode_by_party
from chainloom.operators.scratch import Saved
from chainloom.plans.staging import read_staged
from chainloom.sources.inputs import Data, read_input

SEED = 7
SEGMENTS = 5
# Labelled addresses ending in one of these digits (about a quarter) are held out for testing.
HELD_OUT_DIGITS = ("0", "1", "2", "3")


def build_sender_features(staged: DataFrame) -> DataFrame:
    """Return one row of numeric features per sender `address`, aggregated across chains."""
    is_sender = F.col("side") == "sender"
    sent_at = F.when(
        is_sender & has_block_timestamp(), F.unix_seconds("block_timestamp")
    )

    def log_if_positive(column: str) -> Column:
        return F.when(F.col(column) > 0, F.log(column))

    def indicator(condition: Column) -> Column:
        return F.coalesce(condition, F.lit(False)).cast("double")

    on_base = F.col("chain") == "base"
    avg_inputs = {
        "call_share": indicator(has_call_data()),
        "creation_share": indicator(F.col("to_address") == ""),
        "paying_share": indicator(F.col("value_eth") > 0),
        "base_share": indicator(on_base),
        "log_value": log_if_positive("value_eth"),
        "log_gas_limit": log_if_positive("gas_limit"),
        "log_price_on_base": F.when(on_base, log_if_positive("gas_price_gwei")),
        "log_price_elsewhere": F.when(~on_base, log_if_positive("gas_price_gwei")),
    }
    sent_count = F.count_if(is_sender)
    payee_count = F.count_distinct(F.when(is_sender, F.col("counterparty")))
    features = {
        name: F.avg(F.when(is_sender, value)) for name, value in avg_inputs.items()
    } | {
        "sent_count": sent_count,
        "received_count": F.count_if(~is_sender),
        "sent_share": sent_count / F.count("*"),
        "payee_count": payee_count,
        "payees_per_row": F.try_divide(payee_count, sent_count),
        "gas_limit_spread": F.stddev_pop(
            F.when(is_sender, log_if_positive("gas_limit"))
        ),
        "log_value_received": F.avg(F.when(~is_sender, log_if_positive("value_eth"))),
        "active_seconds": F.max(sent_at) - F.min(sent_at),
    }
    # Trees only compare values, so nulls can be filled with a sentinel far below any real value.
    columns = (
        F.coalesce(value, F.lit(-1e3)).alias(name) for name, value in features.items()
    )
    return (
        explode_by_party(staged)
        .groupBy("address")
        .agg(*columns)
        .where(F.col("sent_count") > 0)
    )


def predict_labels(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Train a random forest on the labels that are not held out, and classify every address."""
    label = F.col("label")
    is_held_out = label.isNotNull() & F.right("address", F.lit(1)).isin(
        *HELD_OUT_DIGITS
    )
    joined_df = features.join(labels, "address", "left").withColumn(
        "held_out", is_held_out
    )
    senders = Saved(joined_df).rows
    is_training = label.isNotNull() & ~F.col("held_out")
    counts = dict(sorted(senders.where(is_training).groupBy("label").count().collect()))
    output_cols = ["address", "label", "held_out"]
    if len(counts) < 2:
        constant_label = F.lit(next(iter(counts), None)).cast("string")
        return senders.select(*output_cols, constant_label.alias("predicted_label"))

    class_names = F.lit(list(counts))
    feature_cols = [name for name in features.columns if name != "address"]
    vectors = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        senders
    )
    # Balance the class weights, or the forest would classify nearly every sender as a person.
    weights = F.lit(
        [sum(counts.values()) / len(counts) / count for count in counts.values()]
    )
    index = (F.array_position(class_names, label) - 1).cast("int")
    train_df = vectors.where(is_training).withColumns(
        {"class": index, "weight": weights[index]}
    )
    forest = RandomForestClassifier(
        labelCol="class",
        weightCol="weight",
        numTrees=40,
        maxDepth=6,
        minInstancesPerNode=3,
        seed=SEED,
    )
    predicted_label = class_names[F.col("prediction").cast("int")].alias(
        "predicted_label"
    )
    return forest.fit(train_df).transform(vectors).select(*output_cols, predicted_label)


def segment_senders(staged: DataFrame, num_segments: int = SEGMENTS) -> DataFrame:
    """Cluster senders with k-means on transaction count, ether sent and share of contract calls."""
    value = F.col("value_eth")
    totals = (
        staged.where(is_address("from_address"))
        .groupBy(F.col("from_address").alias("address"))
        .agg(
            F.count("*").alias("tx_count"),
            total(F.when(value > 0, value)).alias("sent_eth"),
            (F.count_if(has_call_data()) / F.count("*")).alias("call_share"),
        )
    )
    features = dict(
        often=F.log1p("tx_count"), much=F.log1p("sent_eth"), calls=F.col("call_share")
    )
    stats = {
        name: F.array(F.avg(col), F.stddev_pop(col)) for name, col in features.items()
    }
    senders = Saved(totals, **stats)
    if not senders.count:
        return senders.rows.withColumn("segment", F.lit(0))
    for name, (mean, stddev) in senders.measures.items():
        features[name] = (features[name] - mean) / stddev if stddev else F.lit(0.0)
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    vectors = assembler.transform(senders.rows.withColumns(features))
    model = KMeans(k=num_segments, predictionCol="segment", tol=0.01, seed=SEED).fit(
        vectors
    )
    return model.transform(vectors).select(*totals.columns, "segment")


def classify_addresses(spark: SparkSession, data: Data) -> DataFrame:
    """Classify each sender (person, bot, exchange, etc.) with a model trained on analyst labels."""
    features = build_sender_features(read_staged(spark, data, call_data=selector()))
    return predict_labels(features, read_input(spark, data, "address_labels"))


def cluster_senders(spark: SparkSession, data: Data) -> DataFrame:
    """Cluster senders into five behavioural segments, without using labels."""
    return segment_senders(read_staged(spark, data, call_data=selector()))
