"""Data quality checks on the raw table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.functions import amounts
from chainloom.functions.transactions import inclusion_id, has_block_timestamp
from chainloom.schemas import CHAIN_TOPICS
from chainloom.sources.inputs import Data, read_input

# The fee and gas price are rounded separately, which can cause differences up to this amount.
FEE_TOLERANCE_ETH = 2e-9

COLUMN_CHECKS = ("unique", "not_null")


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return each distinct value of a column with its `row_count`."""
    return df.groupBy(column).agg(F.count("*").alias("row_count"))


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the non-null values of a column that occur more than once."""
    return value_counts(df, column).where(
        F.col(column).isNotNull() & (F.col("row_count") > 1)
    )


def find_null_cells(df: DataFrame, *id_columns: str) -> DataFrame:
    """Return one row per null cell, with its `column_name` and the row's `id_columns`."""
    null_columns = F.array(*(F.when(F.col(name).isNull(), name) for name in df.columns))
    # This predicate is pushed down to the scan, which skips row groups that have no nulls.
    rows_with_nulls = df.where(" OR ".join(f"`{name}` IS NULL" for name in df.columns))
    cells = rows_with_nulls.select(
        F.explode(null_columns).alias("column_name"), *id_columns
    )
    return cells.where(F.col("column_name").isNotNull())


def run_column_checks(
    df: DataFrame, column: str, checks: Sequence[str] = COLUMN_CHECKS
) -> DataFrame:
    """Check a column in one pass and return one row per check. Only `unique` needs a shuffle.

    `failures` counts duplicated non-null values for `unique` and nulls for `not_null`.
    `failing_rows` counts the affected rows, and `row_count` counts all rows.
    """
    if unknown := set(checks) - set(COLUMN_CHECKS):
        raise ValueError(f"there is no check named {', '.join(sorted(unknown))}")
    values = df.select(F.col(column).alias("value"), F.lit(1).alias("row_count"))
    counts_df = value_counts(values, "value") if "unique" in checks else values
    count = F.col("row_count")
    is_null = F.col("value").isNull()
    is_duplicate = ~is_null & (count > 1)
    nulls = amounts.total(F.when(is_null, count))
    failures = dict(
        unique=(F.count_if(is_duplicate), amounts.total(F.when(is_duplicate, count))),
        not_null=(nulls, nulls),
    )
    outcomes = F.array(
        *(F.struct(F.lit(name), *failures[name]) for name in sorted(set(checks)))
    )
    summary = counts_df.agg(
        amounts.total(count).alias("row_count"), outcomes.alias("outcomes")
    )
    results = summary.select(
        "row_count",
        F.inline("outcomes").alias("check_name", "failures", "failing_rows"),
    )
    return results.withColumn("passed", F.col("failures") == 0)


def value_rules() -> dict[str, Column]:
    """Return the validation rules for raw rows. A rule is null if any of its inputs is null."""

    def is_hex(column: str, digits: int) -> Column:
        return F.col(column).rlike(rf"\A0x[0-9a-f]{{{digits}}}\z")

    expected_fee = (
        F.col("gas_price_gwei") * amounts.TRANSFER_GAS / amounts.GWEI_PER_ETHER
    )
    return {
        "chain": F.col("chain").isin(*CHAIN_TOPICS),
        "tx_hash": is_hex("tx_hash", 64),
        "from_address": is_hex("from_address", 40),
        "to_address": is_hex("to_address", 40) | (F.col("to_address") == ""),
        "block_number": F.col("block_number") > 0,
        "block_timestamp": has_block_timestamp(),
        "ingested_at": F.col("ingested_at") >= F.col("block_timestamp"),
        "tx_fee_eth": F.abs(F.col("tx_fee_eth") - expected_fee) <= FEE_TOLERANCE_ETH,
    }


def count_failures(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Count the checked and failing rows for each rule in a single scan."""
    results = df.select(*(rule.alias(name) for name, rule in rules.items()))
    rule_counts = (
        F.struct(
            F.lit(name).alias("rule_name"),
            F.count(name).alias("checked"),
            F.count_if(~F.col(name)).alias("failures"),
        )
        for name in rules
    )
    return results.agg(F.array(*rule_counts).alias("tallies")).select(
        F.inline("tallies")
    )


def explain_duplicates(raw: DataFrame) -> DataFrame:
    """Return the row count, distinct version count and cause for each duplicate hash."""
    # Contents are compared by digest, which keeps the wide columns out of the shuffles.
    version_key = ("tx_hash", "chain", "block_number", "ingested_at", inclusion_id())
    versions = raw.groupBy(*version_key).agg(F.count("*").alias("copies"))

    def has_multiple_values(column: str) -> Column:
        return F.min(column) != F.max(column)

    cause = (
        F.when(has_multiple_values("chain"), "cross_chain")
        .when(has_multiple_values("block_number"), "reincluded")
        .when(F.count("*") == 1, "replayed")
        .when(has_multiple_values("inclusion_id"), "conflict")
        .otherwise("resent")
    )
    hash_stats = versions.groupBy("tx_hash").agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("versions"),
        cause.alias("cause"),
        F.min("ingested_at").alias("first_ingested"),
        F.max("ingested_at").alias("last_ingested"),
    )
    return hash_stats.where(F.col("copies") > 1)


def check_unique_hashes(spark: SparkSession, data: Data) -> DataFrame:
    """Return the duplicate hashes in the raw table. The check passes if the result is empty."""
    return find_duplicate_values(read_input(spark, data, "raw_transactions"), "tx_hash")


def check_not_null(spark: SparkSession, data: Data) -> DataFrame:
    """Return the column and row of every null in the raw table. An empty result is a pass."""
    raw = read_input(spark, data, "raw_transactions")
    return find_null_cells(raw, "chain", "tx_hash", "block_number")


def check_value_rules(spark: SparkSession, data: Data) -> DataFrame:
    """Count raw rows with default, malformed or inconsistent values, which the load accepts."""
    return count_failures(read_input(spark, data, "raw_transactions"), value_rules())


def duplicate_causes(spark: SparkSession, data: Data) -> DataFrame:
    """Classify each duplicate hash by cause.

    The hash is on several chains (`cross_chain`) or in several blocks (`reincluded`), a batch was
    written twice (`replayed`), its block was sent again later (`resent`), or its rows have
    different contents (`conflict`).
    """
    return explain_duplicates(read_input(spark, data, "raw_transactions"))
