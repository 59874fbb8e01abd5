"""Backfill the raw table by fetching and loading its missing blocks."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.ingest import blocks, messages
from chainloom.ingest.blocks import BLOCK_KEY
from chainloom.operators.ordered import with_running_count
from chainloom.operators.ranking import first_per_key
from chainloom.operators.scratch import Saved
from chainloom.operators.skew import (
    skew_aware_join,
    semi_join,
    prefilter_if_broadcastable,
)
from chainloom.plans.raw_table import open_raw_table
from chainloom.quality.completeness import find_block_gaps
from chainloom.schemas import INPUT_SCHEMAS, TRANSACTION_COLUMNS
from chainloom.sources.inputs import Data, read_input
from chainloom.sources.node import (
    DEFAULT_CONNECTIONS,
    FETCH_TIMEOUT_SECONDS,
    Node,
    fetch_blocks,
    height_reader,
)
from chainloom.sources.transaction_table import RAW_TABLE, TransactionTable, to_stored
from chainloom.sources.warehouse import Table, Warehouse

BACKFILL_TAG = "backfill-of-block:"
NUMBERS_PER_CHUNK = 10_000
# Responses are written one batch at a time, so this bounds the work lost on a failure.
REQUESTS_PER_BATCH = 100_000


def responses_table(warehouse: Warehouse) -> Table:
    """Return the landing table: the `block_responses` input schema plus a `failure` reason."""
    schema = f"{INPUT_SCHEMAS['block_responses']}, failure string"
    return Table(warehouse, "block_responses", schema)


def _next_response_id(landing_table: Table) -> int:
    return (
        0
        if landing_table.is_new()
        else landing_table.read().agg(F.max("response_id")).first()[0] + 1
    )


def _count_outcomes(responses_df: DataFrame) -> DataFrame:
    """Count requests and transactions per chain, outcome and failure reason."""
    return (
        blocks.parse_responses(responses_df)
        .groupBy("chain", "outcome", "failure")
        .agg(F.count("*").alias("request_count"), F.sum("tx_count").alias("tx_count"))
    )


def fetchable_gaps(raw: DataFrame, node: Node, chains: Iterable[str]) -> DataFrame:
    """Return the block gaps in `chains`, ignoring rows with block numbers above the node's tip."""
    get_height = height_reader(node)
    is_mined = F.lit(False)
    for chain in chains:
        if (tip := get_height(chain)) is None:
            raise ConnectionError(f"the node of {chain} does not tell its newest block")
        is_mined |= (F.col("chain") == chain) & (F.col("block_number") <= tip)
    return find_block_gaps(raw.where(is_mined))


def explode_gaps(gaps_df: DataFrame, tasks: int) -> DataFrame:
    """Explode gaps into `chain` and `block_number` rows, splitting long gaps across tasks first."""
    chunk_starts = F.sequence("first_missing", "last_missing", F.lit(NUMBERS_PER_CHUNK))
    chunks_df = gaps_df.withColumn("start", F.explode(chunk_starts)).repartition(
        tasks, "chain", "start"
    )
    end_offset = F.least(
        F.col("last_missing") - F.col("start"), F.lit(NUMBERS_PER_CHUNK - 1)
    )
    block_numbers = F.sequence("start", F.col("start") + end_offset)
    return chunks_df.select("chain", F.explode(block_numbers).alias("block_number"))


def fetch_gaps(
    gaps_df: DataFrame,
    node: Node,
    landing_table: Table,
    tasks: int | None = None,
    connections: int = DEFAULT_CONNECTIONS,
    instalment: int = REQUESTS_PER_BATCH,
) -> DataFrame:
    """Request each missing block from `node` once, and append the responses to `landing_table`.

    Responses are written in batches of about `instalment`. Blocks that already have a valid
    response are skipped, so a rerun requests only failed and remaining blocks. Returns the
    outcome counts for this run.
    """
    tasks = tasks or gaps_df.sparkSession.sparkContext.defaultParallelism
    fetched_df = (
        blocks.parse_valid_blocks(landing_table.read()).select(*BLOCK_KEY).distinct()
    )
    missing_df = explode_gaps(gaps_df, tasks).join(fetched_df, BLOCK_KEY, "left_anti")
    pending_blocks = Saved(with_running_count(missing_df, [], BLOCK_KEY, F.lit(1)))
    first_response_id = _next_response_id(landing_table)
    for batch_start in range(0, pending_blocks.count, instalment):
        batch_df = pending_blocks.rows.where(
            F.col("count_before").between(batch_start, batch_start + instalment - 1)
        )
        responses_df = fetch_blocks(batch_df, node, tasks, connections)
        response_id = F.monotonically_increasing_id() + _next_response_id(landing_table)
        landing_table.append(responses_df.withColumn("response_id", response_id))
    return _count_outcomes(
        landing_table.read().where(F.col("response_id") >= first_response_id)
    )


def land_recorded_answers(
    raw: DataFrame, recorded_df: DataFrame, landing_table: Table
) -> DataFrame:
    """Replay recorded node responses for the gaps in `raw` into `landing_table`, without retries.

    Each request gets the first response recorded for its block, or a timeout if that response
    was too slow. No response is appended twice. Returns the outcome counts, with blocks that
    have no recorded response reported as `unanswered`.
    """
    block_number = F.col("block_number")
    loaded_df = Saved(raw.where(block_number > 0).select(*BLOCK_KEY).distinct()).rows
    bounds = F.min(block_number).alias("lowest"), F.max(block_number).alias("highest")
    missing_count = (
        F.max(block_number) - F.min(block_number) + 1 - F.count("*")
    ).alias("missing")
    ranges_df = loaded_df.groupBy("chain").agg(*bounds, missing_count)
    first_responses_df = first_per_key(
        recorded_df.select(*BLOCK_KEY, "answer_id"), BLOCK_KEY, ["answer_id"]
    )
    unloaded_blocks = Saved(first_responses_df.join(loaded_df, BLOCK_KEY, "left_anti"))
    is_in_range = block_number.between(F.col("lowest"), F.col("highest"))
    requested_blocks = Saved(
        skew_aware_join(unloaded_blocks, ranges_df, "chain").where(is_in_range)
    )

    is_timeout = F.col("latency_ms") > 1000 * FETCH_TIMEOUT_SECONDS
    failure = F.when(is_timeout, "timeout").otherwise(F.col("transport_error"))
    responses_df = semi_join(recorded_df, requested_blocks, ["answer_id"]).select(
        *BLOCK_KEY,
        F.col("answered_at").alias("fetched_at"),
        *(
            F.when(failure.isNull(), F.col(name)).alias(name)
            for name in ("http_status", "body")
        ),
        failure.alias("failure"),
    )
    new_responses_df = responses_df.join(
        landing_table.read(), [*BLOCK_KEY, "fetched_at"], "left_anti"
    )
    response_id = F.monotonically_increasing_id() + _next_response_id(landing_table)
    landing_table.append(new_responses_df.withColumn("response_id", response_id))

    unanswered_df = ranges_df.join(
        requested_blocks.rows.groupBy("chain").count(), "chain", "left"
    ).select(
        "chain",
        F.lit("unanswered").alias("outcome"),
        (F.col("missing") - F.coalesce("count", F.lit(0))).alias("request_count"),
    )
    return _count_outcomes(responses_df).unionByName(
        unanswered_df.where("request_count > 0"), True
    )


def fetch_missing_blocks(
    spark: SparkSession, data: Data, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write recorded node responses for missing raw blocks to the backfill landing table.

    Returns the number of requests per chain, outcome and failure reason.
    """
    landing_table = responses_table(warehouse or Warehouse.scratch(spark))
    raw_df, recorded_df = (
        read_input(spark, data, name) for name in (RAW_TABLE, "node_answers")
    )
    return land_recorded_answers(raw_df, recorded_df, landing_table)


def select_block_lineage(raw: TransactionTable) -> DataFrame:
    """Return each row's block key and, for backfilled rows, the requested block as `loaded_for`."""
    # A transaction may report the wrong block, so rows also record which block was requested.
    written_by = F.col("written_by")
    loaded_for = F.when(
        written_by.startswith(BACKFILL_TAG), F.substring_index(written_by, ":", -1)
    )
    transactions_df = raw.transactions("written_by")
    return transactions_df.select(
        *BLOCK_KEY, loaded_for.cast("bigint").alias("loaded_for")
    )


def backfill(
    raw: TransactionTable, data: Data, lineage_df: DataFrame | None = None
) -> DataFrame:
    """Append the transactions of fetched blocks that are missing from `raw`, and return them.

    Pass an existing `select_block_lineage` result as `lineage_df` to avoid rescanning the table.
    """
    responses_df = read_input(raw.spark, data, "block_responses")
    lineage_df = select_block_lineage(raw) if lineage_df is None else lineage_df
    block_numbers = F.explode(F.array_compact(F.array("block_number", "loaded_for")))
    loaded_df = lineage_df.select(
        "chain", block_numbers.alias("block_number"), F.lit(True).alias("loaded")
    )
    requested_df = responses_df.select(*BLOCK_KEY, F.lit(False).alias("loaded"))
    load_status_df = (
        requested_df.unionByName(loaded_df)
        .groupBy(*BLOCK_KEY)
        .agg(F.bool_or("loaded").alias("loaded"))
    )
    missing_blocks = Saved(load_status_df.where("NOT loaded").select(*BLOCK_KEY))

    valid_blocks_df = blocks.parse_valid_blocks(
        prefilter_if_broadcastable(responses_df, missing_blocks, BLOCK_KEY),
        blocks.ENTRY_TYPES,
    )
    latest_blocks_df = semi_join(
        blocks.get_latest_blocks(valid_blocks_df), missing_blocks, BLOCK_KEY
    )
    tagged_df = latest_blocks_df.withColumn(
        "written_by", F.concat(F.lit(BACKFILL_TAG), "block_number")
    )
    transactions_df = messages.with_timestamps(
        blocks.flatten_blocks(tagged_df, keep=["written_by"])
    )
    valid_df = Saved(transactions_df).rows.where(
        messages.missing_column_reason().isNull()
    )
    raw.append(to_stored(valid_df).hint("rebalance", "chain", "block_date"))
    return valid_df.select(*TRANSACTION_COLUMNS)


def backfill_missing_blocks(
    spark: SparkSession, data: Data, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the raw table's missing blocks directly from previously fetched responses.

    A partially loaded block counts as loaded. Returns the appended rows.
    """
    return backfill(open_raw_table(warehouse or Warehouse.scratch(spark), data), data)
