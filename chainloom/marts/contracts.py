"""Call data analysis: method usage, token transfers and contract clones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.functions import hexadecimal, wide_sums
from chainloom.functions.transactions import (
    SELECTOR_CHARS,
    count_addresses,
    has_call_data,
    is_address,
    selector,
)
from chainloom.marts.addresses import explode_by_party
from chainloom.operators.scratch import Saved
from chainloom.operators.skew import with_group_totals
from chainloom.plans.staging import read_staged
from chainloom.sources.inputs import Data
from chainloom.sources.warehouse import Warehouse, rebuild_table

# Matches an ERC-20 transfer(address,uint256) call: the selector and two ABI words. The token
# contract ignores any trailing data.
TRANSFER_CALL_PATTERN = r"\A0xa9059cbb[0-9a-f]{128}"
WORD_CHARS = 64
ADDRESS_CHARS = 40
TRANSFER_CALL_CHARS = SELECTOR_CHARS + 2 * WORD_CHARS


def count_methods(staged: DataFrame) -> DataFrame:
    """Count calls and callers per chain, contract and selector, with each method's call share."""
    with_selector = staged.withColumns(
        {"contract": F.col("to_address"), "selector": F.lower(selector())}
    )
    calls = with_selector.where(
        is_address("contract") & F.col("selector").rlike(r"\A0x[0-9a-f]{8}")
    )
    methods = calls.groupBy("chain", "contract", "selector").agg(
        F.count("*").alias("call_count"),
        count_addresses("from_address").alias("caller_count"),
        F.avg("gas_limit").alias("avg_gas_limit"),
    )
    # Groups can be skewed: an address that receives arbitrary data has one selector per call.
    count = F.col("call_count")
    with_totals = with_group_totals(
        Saved(methods), "chain", "contract", all_calls=F.sum(count)
    )
    return with_totals.select(
        *methods.columns, (count / F.col("all_calls")).alias("call_share")
    )


def decode_token_transfers(staged: DataFrame) -> DataFrame:
    """Decode ERC-20 transfer calls, extracting the recipient and the hex amount (`word`)."""
    call = F.col("call")
    normalised = staged.withColumn("call", F.lower("input_data"))
    amount_start = SELECTOR_CHARS + WORD_CHARS + 1
    calls = normalised.where(
        is_address("to_address") & call.rlike(TRANSFER_CALL_PATTERN)
    )
    recipient = call.substr(amount_start - ADDRESS_CHARS, ADDRESS_CHARS)
    return calls.select(
        "tx_hash",
        "chain",
        "block_timestamp",
        F.col("to_address").alias("token"),
        F.col("from_address").alias("sender"),
        F.concat(F.lit("0x"), recipient).alias("recipient"),
        call.substr(amount_start, WORD_CHARS).alias("word"),
    )


def compute_net_holdings(transfers: DataFrame) -> DataFrame:
    """Compute the amount received minus the amount sent per address and token, in base units.

    Amounts use up to 256 bits, so the exact `net_amount` is returned as a signed decimal string.
    """
    renamed = transfers.withColumnsRenamed(
        {"sender": "from_address", "recipient": "to_address"}
    )
    limb_sums = {
        f"limb_{index}": F.sum(F.when(F.col("side") == "sender", -limb).otherwise(limb))
        for index, limb in enumerate(wide_sums.split_into_limbs(F.col("word")))
    }
    group_keys = ["chain", "token", "address"]
    totals = (
        explode_by_party(renamed)
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("transfer_count"),
            F.max("block_timestamp").alias("last_transfer"),
            *(limb.alias(name) for name, limb in limb_sums.items()),
        )
    )
    net_amount = wide_sums.to_decimal_string(list(limb_sums)).alias("net_amount")
    return totals.select(*group_keys, "transfer_count", net_amount, "last_transfer")


def group_by_code(staged: DataFrame) -> DataFrame:
    """Aggregate contract creations by bytecode across chains, including the first deployment."""
    code = F.lower("input_data")
    creations = staged.where((F.col("to_address") == "") & has_call_data())
    return creations.groupBy(
        F.sha2(code, 256).alias("code_digest"),
        F.length(code).cast("bigint").alias("code_chars"),
    ).agg(
        F.count("*").alias("deployment_count"),
        count_addresses("from_address").alias("deployer_count"),
        F.count_distinct("chain").alias("chain_count"),
        F.min(F.struct("block_timestamp", "tx_hash"))["tx_hash"].alias("first_tx_hash"),
    )


def method_usage(
    spark: SparkSession, data: Data, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the method usage table: call and caller counts per contract method."""
    staged = read_staged(spark, data, call_data=selector())
    return rebuild_table(warehouse, "method_usage", count_methods(staged))


def _read_token_transfers(spark: SparkSession, data: Data) -> DataFrame:
    call_prefix = F.substring("input_data", 1, TRANSFER_CALL_CHARS)
    return decode_token_transfers(read_staged(spark, data, call_data=call_prefix))


def token_transfers(
    spark: SparkSession, data: Data, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the table of token transfers, which are not reflected in the ether value.

    `amount` is a decimal, and is null for values of 10^38 or more.
    """
    decoded = _read_token_transfers(spark, data)
    trimmed = decoded.withColumn("word", hexadecimal.significant_digits(F.col("word")))
    with_amount = trimmed.withColumn("amount", hexadecimal.to_decimal(F.col("word")))
    return rebuild_table(warehouse, "token_transfers", with_amount.drop("word"))


def token_holdings(
    spark: SparkSession, data: Data, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the table of net holdings per address and token over the loaded history."""
    holdings = compute_net_holdings(_read_token_transfers(spark, data))
    return rebuild_table(warehouse, "token_holdings", holdings)


def contract_clones(spark: SparkSession, data: Data) -> DataFrame:
    """Group contract creations by identical bytecode to find templates and mass-deployed clones."""
    creation_code = F.when(F.col("to_address") == "", F.col("input_data"))
    return group_by_code(read_staged(spark, data, call_data=creation_code))
