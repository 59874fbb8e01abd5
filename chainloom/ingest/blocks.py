"""Parse and validate block responses, and flatten their transactions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.functions import amounts, hexadecimal, json_text
from chainloom.operators.ranking import first_per_key
from chainloom.schemas import to_ddl
from chainloom.sources.inputs import Data, read_input

BLOCK_KEY = ["chain", "block_number"]

# The fields read from each transaction. Variants preserve what a string field would lose: whether
# a quantity was a JSON number, and whether `input` is null or missing.
ENTRY_TYPES = {
    "hash": "string",
    "blockNumber": "variant",
    "from": "string",
    "to": "string",
    "value": "variant",
    "gas": "variant",
    "gasPrice": "variant",
    "input": "variant",
}
HASH_ONLY_TYPES = {"hash": "string"}

# No real amount approaches a billion ether, and excluding such values keeps sums within 38 digits.
OVERSIZED_WEI = 10**27


def parse_responses(
    responses: DataFrame, entry_types: Mapping[str, str] = HASH_ONLY_TYPES
) -> DataFrame:
    """Add `outcome` to each response, plus the parsed `block` and `tx_count` for valid ones.

    `outcome` is `no_answer`, `http_error`, `bad_body`, `no_block` or `ok`. Only the transaction
    fields in `entry_types` are kept; the parser skips the rest.
    """
    entry_schema = to_ddl(entry_types)

    def build_body_schema(entry_type: str) -> str:
        return f"result struct<hash string, timestamp variant, transactions array<{entry_type}>>"

    def parse_per_entry(text: Column) -> Column:
        # Parse entries individually so that a non-object entry does not invalidate the whole array.
        body = json_text.read(text, build_body_schema("string"))
        entries = F.transform(
            body["result"]["transactions"], lambda e: json_text.read(e, entry_schema)
        )
        return body.withField("result.transactions", entries)

    status = F.col("http_status")
    is_http_error = status.between(400, 599)
    body = json_text.parse_object(
        F.when(~is_http_error, F.col("body")),
        build_body_schema(f"struct<{entry_schema}>"),
        parse_per_entry,
    )
    block = F.col("_body.result")
    result_map = json_text.read(F.col("body"), "result map<string,string>")["result"]
    outcome = (
        F.when(status.isNull(), "no_answer")
        .when(is_http_error, "http_error")
        .when(F.col("_body").isNull(), "bad_body")
        .when(block["hash"].isNotNull() | (F.size(result_map) > 0), "ok")
        .otherwise("no_block")
    )
    is_valid = F.col("outcome") == "ok"
    tx_count = F.coalesce(F.array_size(block["transactions"]), F.lit(0)).cast("bigint")
    return (
        responses.select("*", body.alias("_body"))
        .withColumn("outcome", outcome)
        .withColumns(
            {"block": F.when(is_valid, block), "tx_count": F.when(is_valid, tx_count)}
        )
        .drop("_body", "body")
    )


def parse_valid_blocks(
    responses: DataFrame, entry_types: Mapping[str, str] = HASH_ONLY_TYPES
) -> DataFrame:
    """Parse the responses and keep only those that contain a block."""
    return (
        parse_responses(responses, entry_types)
        .where(F.col("outcome") == "ok")
        .drop("outcome")
    )


def get_latest_blocks(blocks: DataFrame) -> DataFrame:
    """Deduplicate by chain and block number, treating the latest response as authoritative."""
    return first_per_key(
        blocks, BLOCK_KEY, [F.desc("fetched_at"), F.desc("response_id")]
    )


def _parse_quantity(value: Column) -> Column:
    """Extract the hex digits of a JSON value, defaulting to 0 if it is not a hex string."""
    return F.coalesce(
        hexadecimal.significant_digits(json_text.string_value(value)), F.lit("0")
    )


def flatten_blocks(
    blocks: DataFrame, keep: Sequence[str] = (), fee_gas: int = amounts.TRANSFER_GAS
) -> DataFrame:
    """Return one row per transaction: the `keep` columns, `tx_index` and the twelve message fields.

    `blocks` must have been parsed with `ENTRY_TYPES`. Times are epoch seconds, and the fee
    is estimated as the gas price times `fee_gas`.
    """
    entries = blocks.withColumns(
        {
            "block_timestamp": _parse_quantity(F.col("block.timestamp")),
            "ingested_at": F.unix_seconds("fetched_at"),
        }
    ).select(
        *keep,
        "chain",
        "block_timestamp",
        "ingested_at",
        F.posexplode("block.transactions").alias("tx_index", "entry"),
    )
    quantity_fields = ("blockNumber", "value", "gas", "gasPrice")
    parsed = entries.withColumns(
        {name: _parse_quantity(F.col("entry")[name]) for name in quantity_fields}
    )
    gas_price = F.col("gasPrice")
    scaled = parsed.withColumns(
        {
            "ether": hexadecimal.to_double(F.col("value")) / amounts.WEI_PER_ETHER,
            "gwei": hexadecimal.to_double(gas_price) / amounts.WEI_PER_GWEI,
            "fee": hexadecimal.to_double(gas_price, fee_gas) / amounts.WEI_PER_ETHER,
        }
    )
    call_data = F.col("entry.input")
    return scaled.select(
        *keep,
        "tx_index",
        "chain",
        F.col("entry.hash").alias("tx_hash"),
        hexadecimal.to_bigint(F.col("blockNumber")).alias("block_number"),
        hexadecimal.to_bigint(F.col("block_timestamp")).alias("block_timestamp"),
        F.lower(F.coalesce("entry.from", F.lit(""))).alias("from_address"),
        F.lower(F.coalesce("entry.to", F.lit(""))).alias("to_address"),
        amounts.round_exactly(F.col("ether"), amounts.ETHER_PLACES).alias("value_eth"),
        hexadecimal.to_bigint(F.col("gas")).alias("gas_limit"),
        amounts.round_exactly(F.col("gwei"), amounts.GWEI_PLACES).alias(
            "gas_price_gwei"
        ),
        amounts.round_exactly(F.col("fee"), amounts.ETHER_PLACES).alias("tx_fee_eth"),
        F.when(call_data.isNull(), "0x")
        .otherwise(call_data.cast("string"))
        .alias("input_data"),
        "ingested_at",
    )


def compute_exact_totals(responses: DataFrame) -> DataFrame:
    """Compute each valid response's total value and estimated fees, summing in wei within the row."""
    blocks = parse_valid_blocks(
        responses, {name: "variant" for name in ("value", "gasPrice")}
    )

    def parse_wei_amounts(entry: Column) -> Column:
        digits = F.array(
            _parse_quantity(entry["value"]), _parse_quantity(entry["gasPrice"])
        )
        return F.transform(
            digits, lambda amount: hexadecimal.to_decimal(amount, OVERSIZED_WEI)
        )

    def sum_amounts(index: int) -> Column:
        zero = F.lit(0).cast("decimal(38,0)")
        return F.aggregate("counted", zero, lambda acc, pair: acc + pair[index])

    pairs = F.transform("block.transactions", parse_wei_amounts)
    valid_pairs = F.filter(
        pairs, lambda pair: pair[0].isNotNull() & pair[1].isNotNull()
    )
    return blocks.withColumn("counted", F.coalesce(valid_pairs, F.array())).select(
        "response_id",
        *BLOCK_KEY,
        "tx_count",
        (F.col("tx_count") - F.size("counted")).alias("oversized_count"),
        amounts.exact_ether(sum_amounts(0)).alias("total_value_eth"),
        amounts.exact_ether(sum_amounts(1) * amounts.TRANSFER_GAS).alias(
            "total_fee_eth"
        ),
    )


def unwrap_block_responses(spark: SparkSession, data: Data) -> DataFrame:
    """Return each block request's outcome, with the hash and transaction count of any block received."""
    return parse_responses(read_input(spark, data, "block_responses")).select(
        "response_id",
        *BLOCK_KEY,
        "outcome",
        F.col("block.hash").alias("block_hash"),
        "tx_count",
    )


def normalise_transactions(spark: SparkSession, data: Data) -> DataFrame:
    """Flatten valid responses into one record per transaction, in the producer's message format."""
    blocks = parse_valid_blocks(read_input(spark, data, "block_responses"), ENTRY_TYPES)
    return flatten_blocks(blocks, keep=["response_id"])


def exact_block_amounts(spark: SparkSession, data: Data) -> DataFrame:
    """Return each fetched block's total value and estimated fees, exact to the wei, for accounting.

    Transactions with an out-of-range value or price are excluded and counted in `oversized_count`.
    """
    return compute_exact_totals(read_input(spark, data, "block_responses"))
